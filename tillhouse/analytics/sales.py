"""Sales metrics over time, computed from the sales fact table, `warehouse.star.fact_sales`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import bitmaps
from tillhouse.functions.calendar import is_weekend, month_start, sunday_week
from tillhouse.functions.money import (
    TOTAL_TYPE,
    cast_totals_to_double,
    cast_money_to_decimal,
    percent_change,
    total,
)
from tillhouse.functions.text import normalize_label
from tillhouse.operators.frames import sum_partial_totals
from tillhouse.operators.joins import join_dimension
from tillhouse.period import Period

# Maps each monthly total to its source column. Revenue is net: gross minus discount plus tax.
MONTHLY_AMOUNTS = {
    "total_revenue": "net_amount",
    "gross_sales": "gross_amount",
    "discounts": "discount_amount",
    "tax_amount": "tax_amount",
}


def monthly_sales(
    sales: DataFrame, period: Period | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Compute exact totals and the transaction count for each month with sales. Supports streaming input."""
    if period:
        sales = sales.filter(period.holds("transaction_date"))
    sum_exprs = (
        F.expr(f"coalesce(sum({amount_col}), 0) AS {name}")
        for name, amount_col in MONTHLY_AMOUNTS.items()
    )
    by_month = cast_money_to_decimal(sales).groupBy(
        *per, month_start("transaction_date").alias("month")
    )
    return by_month.agg(*sum_exprs, F.count("*").alias("transaction_count"))


def month_over_month(monthly_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compare revenue with the previous row. Months without sales have no row and are skipped."""
    return _compare_with_lag(
        monthly_df, per, 1, "previous_month_revenue", "mom_revenue_pct"
    )


def year_over_year(monthly_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compare revenue with 12 rows earlier. The lag is row-based, so a month without sales shifts the baseline."""
    return _compare_with_lag(
        monthly_df, per, 12, "prior_year_revenue", "yoy_revenue_pct"
    )


def _compare_with_lag(
    monthly_df: DataFrame,
    per: Sequence[str],
    offset: int,
    lag_col: str,
    change_col: str,
) -> DataFrame:
    # The window processes one row per month, regardless of the size of the fact table.
    lagged = F.lag("total_revenue", offset).over(
        Window.partitionBy(*per).orderBy("month")
    )
    return monthly_df.withColumn(lag_col, lagged).withColumn(
        change_col, percent_change("total_revenue", lag_col)
    )


def sales_metrics(
    sales: DataFrame, period: Period, per: Sequence[str] = ()
) -> DataFrame:
    """Return monthly totals with MoM and YoY changes, in date order. Sales before the period are excluded."""
    metrics_df = year_over_year(
        month_over_month(monthly_sales(sales, period, per), per), per
    )
    return cast_totals_to_double(metrics_df).orderBy(*per, "month")


def subtotals(sales: DataFrame) -> DataFrame:
    """Aggregate transactions, customers, revenue and discounts over a cube of month, store and payment method.

    `subtotal_level` is the grouping ID: it adds 4, 2 and 1 when month, store and payment method are rolled up.
    Sums are pre-aggregated at the finest grain, and exact distinct customer counts use bitmaps.
    """
    dimensions = ["month", "store_id", "payment_method"]
    sales = sales.withColumns(
        {
            "month": month_start("transaction_date"),
            "payment_method": normalize_label("payment_method"),
        }
    )
    base_totals_df = sales.groupBy(*dimensions).agg(
        F.count("*").alias("receipts"),
        F.sum("net_amount").alias("net"),
        F.sum("discount_amount").alias("discount"),
    )
    level = F.grouping_id().alias("subtotal_level")
    totals_df = base_totals_df.cube(*dimensions).agg(
        level,
        F.sum("receipts").alias("transaction_count"),
        F.lit(0).cast("bigint").alias("customer_count"),
        total("net").alias("total_revenue"),
        total("discount").alias("discounts"),
    )
    grouping_sets = [
        ["block", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    customer_counts_df = (
        sales.filter("customer_id IS NOT NULL")
        .selectExpr(
            *dimensions,
            f"{bitmaps.block_index('customer_id')} AS block",
            f"{bitmaps.bit_mask('customer_id')} AS bit",
        )
        .groupingSets(grouping_sets, "block", *dimensions)
        .agg(level, F.bit_count(F.bit_or("bit")).alias("customer_count"))
        .drop("block")
    )
    return sum_partial_totals(
        [totals_df, customer_counts_df], ["subtotal_level", *dimensions]
    )


def weekly_by_tier_and_city(
    sales: DataFrame, customers: DataFrame, period: Period
) -> DataFrame:
    """Aggregate revenue by Sunday-based week, loyalty tier and city. Tier and city are `unknown` for guests."""
    segment_cols = ("loyalty_tier", "city")
    segments_df = customers.select(
        "customer_id", *(normalize_label(name).alias(name) for name in segment_cols)
    )
    sales = sales.filter(period.holds("transaction_date"))
    return (
        join_dimension(
            sales, segments_df, "customer_id", "left", spread_by="transaction_id"
        )
        .groupBy(
            F.expr("bigint(year(transaction_date)) AS year"),
            sunday_week("transaction_date").alias("week_of_year"),
            *(
                F.expr(f"if({name} != '', {name}, 'unknown') AS {name}")
                for name in segment_cols
            ),
        )
        .agg(
            F.count("*").alias("transaction_count"),
            total("net_amount").alias("total_revenue"),
            total(F.when(is_weekend("transaction_date"), F.col("net_amount"))).alias(
                "weekend_revenue"
            ),
        )
    )


def daily_store_trend(sales: DataFrame, period: Period) -> DataFrame:
    """Return each store's revenue for every day of the period, with rolling 7-day and year-to-date totals."""
    extended_period = Period(
        min(period.start - timedelta(6), period.start.replace(month=1, day=1)),
        period.end,
    )
    daily_revenue_df = (
        sales.filter(extended_period.holds("transaction_date"))
        .groupBy("store_id", F.col("transaction_date").alias("calendar_date"))
        .agg(total("net_amount").alias("revenue"))
    )
    date_spine_df = (
        sales.select("store_id")
        .distinct()
        .select("store_id", extended_period.each_day().alias("calendar_date"))
    )
    rolling_7d_window = "PARTITION BY store_id ORDER BY calendar_date ROWS 6 PRECEDING"
    ytd_window = "PARTITION BY store_id, year(calendar_date) ORDER BY calendar_date"
    return (
        sum_partial_totals(
            [daily_revenue_df, date_spine_df], ["store_id", "calendar_date"]
        )
        .selectExpr(
            "*",
            f"cast(sum(revenue) OVER ({rolling_7d_window}) AS {TOTAL_TYPE}) AS revenue_7d",
            f"cast(sum(revenue) OVER ({ytd_window}) AS {TOTAL_TYPE}) AS revenue_ytd",
        )
        .filter(period.holds("calendar_date"))
    )
