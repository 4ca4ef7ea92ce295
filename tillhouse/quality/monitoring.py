"""Feed-level monitoring for anomalies that row-level validation cannot detect."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_label
from tillhouse.operators.frames import union_with_label, union_all
from tillhouse.operators.joins import adaptive_skew_join
from tillhouse.operators.ordered import with_neighbourhood
from tillhouse.period import date_literal

# Low-cardinality categorical columns whose values are entered manually.
LABEL_COLUMNS = {
    "customers": ["city", "loyalty_tier"],
    "sales_transactions": ["payment_method"],
    "product_returns": ["return_reason", "refund_status"],
}
# The event date column of each table that receives new rows daily.
FEED_DATES = {
    "sales_transactions": "transaction_date",
    "voucher_redemptions": "redemption_date",
    "product_returns": "return_date",
}


def check_daily_volume(
    transactions: DataFrame,
    as_of: date | None = None,
    weeks: int = 8,
    factor: float = 2,
) -> DataFrame:
    """Compare each day's transaction count with a rolling baseline for its weekday.

    The baseline is the median of the previous `weeks` occurrences of that weekday that had transactions, so an
    outage of any length never lowers it. Dates run from the first transaction to `as_of`, or by default to the
    last transaction. `status` is `missing` for a day with a baseline but no transactions, `low` or `high` when
    the count deviates by more than `factor` (e.g. after a partial or duplicate load), and otherwise `ok`.
    """
    # Aggregate first so the windows process one row per day, regardless of transaction volume.
    daily_counts_df = transactions.groupBy(
        F.col("transaction_date").alias("day")
    ).count()
    end_date = date_literal(as_of) if as_of else F.col("day")
    gap_end = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), end_date
    )
    weekday_window = Window.partitionBy(F.dayofweek("day")).orderBy("day")
    rolling_median = F.percentile("count", 0.5).over(
        weekday_window.rowsBetween(1 - weeks, 0)
    )
    previous_median = F.last("median", ignorenulls=True).over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    count = F.col("transaction_count")
    baseline = F.col("usual_count")
    status = (
        F.when((count == 0) & (baseline > 0), "missing")
        .when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .otherwise("ok")
    )
    return (
        daily_counts_df.filter(F.col("day") <= end_date)
        .withColumns({"median": rolling_median, "until": gap_end})
        .selectExpr(
            "count", "median", "posexplode(sequence(day, until)) AS (silent, day)"
        )
        .selectExpr(
            "day",
            "if(silent = 0, count, 0) AS transaction_count",
            "if(silent = 0, median, NULL) AS median",
        )
        .select("day", count, previous_median.alias("usual_count"))
        .withColumn("status", status)
    )


def get_latest_feed_date(tables: Mapping[str, DataFrame]) -> date | None:
    """Return the latest event date across all feeds. A stalled feed lags behind this date."""
    dates_df = union_all(
        tables[name].select(F.col(column).alias("day"))
        for name, column in FEED_DATES.items()
    )
    return dates_df.agg(F.max("day")).first()[0]


def find_late_entries(
    transactions: DataFrame, min_days: int = 7, window_radius: int = 10
) -> DataFrame:
    """Return transactions dated at least `min_days` before their estimated entry date.

    These entries restate days that were already reported. Ids are assigned in entry order, so the entry date is
    estimated as the median date of the transaction and the `window_radius` ids on either side. The median is
    robust to an incorrect future date or a run of late entries. Even-sized windows use the lower median.
    """
    sales_df = transactions.select(
        "transaction_id", "store_id", "transaction_date", "net_amount"
    )
    entry_date_sql = "sort_array(nearby)[int((size(nearby) - 1) DIV 2)]"
    return (
        with_neighbourhood(
            sales_df,
            "transaction_id",
            "transaction_date",
            reach=window_radius,
            name="nearby",
        )
        .selectExpr(
            *sales_df.columns,
            f"bigint(datediff({entry_date_sql}, transaction_date)) AS days_late",
        )
        .filter(F.col("days_late") >= min_days)
    )


def find_inconsistent_labels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return labels that differ only in case or padding from their most frequent form, `usual_spelling`."""
    unpivoted = {
        name: tables[name].unpivot([], columns, "column_name", "spelling")
        for name, columns in LABEL_COLUMNS.items()
    }
    spellings_df = (
        union_with_label(unpivoted)
        .filter("spelling IS NOT NULL")
        .groupBy("table_name", "column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("label", normalize_label("spelling"))
    )
    join_keys = ["table_name", "column_name", "label"]
    most_common = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).alias(
        "usual_spelling"
    )
    return (
        adaptive_skew_join(
            spellings_df, spellings_df.groupBy(*join_keys).agg(most_common), join_keys
        )
        .filter("spelling != usual_spelling")
        .select("table_name", "column_name", "spelling", "usual_spelling", "row_count")
    )
