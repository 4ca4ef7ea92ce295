"""Apply corrections to stored facts and totals, and report their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.sales import monthly_sales
from tillhouse.folders import Folder
from tillhouse.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    percent_change,
    processed_refund,
    total,
)
from tillhouse.operators.changes import get_latest_changes
from tillhouse.operators.frames import sum_partial_totals
from tillhouse.schema import RETURNS
from tillhouse.scratch import materialize
from tillhouse.warehouse.dated import DatedTable
from tillhouse.warehouse.totals import IncrementalTotals


def daily_coverage(fact_sales: DataFrame) -> DataFrame:
    """Return daily receipt count, store count and revenue, to detect a missed load and verify its backfill."""
    return fact_sales.groupBy("transaction_date").agg(
        F.count("*").alias("transaction_count"),
        F.count_distinct("store_id").alias("store_count"),
        total("net_amount").alias("total_revenue"),
    )


def daily_layout(fact_sales: DatedTable) -> DataFrame:
    """Return `daily_coverage` with each partition's file count, to detect fragmentation and verify compaction."""
    file_counts = fact_sales.files().select("transaction_date", "file_count")
    return file_counts.join(daily_coverage(fact_sales.read()), "transaction_date")


def monthly_sales_totals(folder: Folder, fact_sales: DataFrame) -> IncrementalTotals:
    """Return the stored monthly totals of the sales fact, excluding receipts with a null date."""
    return IncrementalTotals(
        folder,
        fact_sales.drop(
            "customer_id", "store_id", "transaction_time", "payment_method"
        ),
        key="transaction_id",
        summarize=lambda df, per: monthly_sales(
            df.filter("transaction_date IS NOT NULL"), per=per
        ),
        by=["month"],
        count="transaction_count",
    )


def restated_months(totals: IncrementalTotals) -> DataFrame:
    """Compare initial and current monthly revenue and receipt counts, with the restated month-over-month change."""
    snapshots = (
        df.selectExpr(
            "month",
            f"total_revenue AS revenue_{suffix}",
            f"transaction_count AS count_{suffix}",
        )
        for suffix, df in (("before", totals.initial()), ("after", totals.current()))
    )
    monthly_df = sum_partial_totals(snapshots, ["month"]).withColumn(
        "previous", F.lag("revenue_after").over(Window.orderBy("month"))
    )
    mom_change = percent_change("revenue_after", "previous").alias("mom_revenue_pct")
    return monthly_df.select(
        "month",
        "revenue_before",
        "revenue_after",
        "count_before",
        "count_after",
        mom_change,
    )


def merge_returns(fact: DatedTable, changes: DataFrame) -> DataFrame:
    """Merge a change log into the stored returns fact and report each logged return's effect on paid refunds."""
    latest_changes = get_latest_changes(changes, "return_id")

    def read_row_images(alias: str) -> DataFrame:
        return latest_changes.matching(fact.read()).selectExpr(
            "return_id", f"struct({', '.join(RETURNS.columns)}) AS {alias}"
        )

    fact.recover()
    before_images = materialize(read_row_images("old"))
    fact.merge(latest_changes)

    paid_refunds = {
        image: zero_if_null(
            processed_refund(f"{image}.refund_amount", f"{image}.refund_status")
        )
        for image in ("old", "new")
    }
    outcome_sql = """CASE WHEN old IS NULL THEN if(new IS NULL, 'ignored', 'inserted') WHEN new IS NULL THEN 'deleted'
        WHEN old = new THEN 'unchanged' ELSE 'updated' END"""
    return (
        latest_changes.rows.join(before_images, "return_id", "left")
        .join(read_row_images("new"), "return_id", "left")
        .select(
            "return_id",
            F.expr(outcome_sql).alias("outcome"),
            F.col("old.refund_status").alias("old_status"),
            F.col("new.refund_status").alias("new_status"),
            (paid_refunds["new"] - paid_refunds["old"])
            .cast(TOTAL_TYPE)
            .alias("processed_delta"),
        )
    )
