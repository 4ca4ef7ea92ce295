"""Revenue growth drivers: store openings and closures, and changes in price, volume and assortment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.sales import monthly_sales
from tillhouse.functions.money import zero_if_null, percent, ratio, total
from tillhouse.period import Period
from tillhouse.scratch import materialize


def like_for_like(sales: DataFrame, period: Period) -> DataFrame:
    """Compute monthly year-over-year revenue growth for all stores and for comparable stores.

    A store is comparable if it had sales in both months, so openings and closures do not count as growth.
    """
    current_sales = monthly_sales(sales, period, ["store_id"]).selectExpr(
        "store_id", "month", "total_revenue AS now"
    )
    prior_sales = monthly_sales(sales, period.year_before(), ["store_id"]).selectExpr(
        "store_id", "add_months(month, 12) AS month", "total_revenue AS before"
    )
    store_sales = current_sales.join(prior_sales, ["store_id", "month"], "full")
    is_comparable = F.col("now").isNotNull() & F.col("before").isNotNull()
    current_revenue = total("now")
    prior_revenue = total("before")
    current_comp_revenue, prior_comp_revenue = (
        total(F.when(is_comparable, F.col(name))) for name in ("now", "before")
    )
    return store_sales.groupBy("month").agg(
        current_revenue.alias("total_revenue"),
        prior_revenue.alias("prior_year_revenue"),
        percent(current_revenue - prior_revenue, prior_revenue).alias("growth_pct"),
        F.count_if(is_comparable).alias("comparable_stores"),
        percent(current_comp_revenue - prior_comp_revenue, prior_comp_revenue).alias(
            "like_for_like_pct"
        ),
    )


def store_closures(
    sales: DataFrame, stores: DataFrame, shutdowns: DataFrame, min_days: int = 14
) -> DataFrame:
    """Find gaps of at least `min_days` days without transactions after a store's first sale.

    A gap indicates a closure or a data feed outage. `reopened` is false if it extends to the latest sales date
    across all stores. `expected_receipts` is the gap length times the store's average daily transactions outside
    the gap; the higher it is, the less likely the gap is due to chance. `unexplained_days` counts days when the
    store master lists the store as open, which suggests a feed outage; it is null for stores not in the master.
    """
    gaps = materialize(_find_sales_gaps(sales, min_days))
    gap_keys = ["store_id", "closed_from"]
    gap_days = gaps.join(stores, "store_id").withColumn(
        "day", F.explode(F.sequence("closed_from", "closed_to"))
    )
    in_shutdown = F.expr(
        "store_id = shut_store AND day BETWEEN first_day AND coalesce(last_day, day)"
    )
    is_open = (
        "day BETWEEN opened_on AND coalesce(closed_on, day) AND shutdown_id IS NULL"
    )
    unexplained_counts = (
        gap_days.join(
            shutdowns.withColumnRenamed("store_id", "shut_store"), in_shutdown, "left"
        )
        .groupBy(*gap_keys)
        .agg(F.expr(f"count_if({is_open}) AS unexplained_days"))
    )
    return gaps.join(unexplained_counts, gap_keys, "left")


def _find_sales_gaps(sales: DataFrame, min_days: int) -> DataFrame:
    max_date = sales.agg(F.max("transaction_date")).scalar()
    # The windows run over daily aggregates, so partition size is bounded by the number of days.
    store_window = Window.partitionBy("store_id")
    daily_sales = (
        sales.groupBy("store_id", F.col("transaction_date").alias("day"))
        .count()
        .withColumns(
            {
                "last_day": max_date,
                "next_day": F.lead("day").over(store_window.orderBy("day")),
                "first_day": F.min("day").over(store_window),
                "receipts": F.sum("count").over(store_window),
            }
        )
        .withColumn("closed_to", F.coalesce(F.date_sub("next_day", 1), "last_day"))
        .withColumn("closed_days", F.datediff("closed_to", "day").cast("bigint"))
    )
    days_outside_gap = F.datediff("last_day", "first_day") + 1 - F.col("closed_days")
    return daily_sales.filter(F.col("closed_days") >= min_days).select(
        "store_id",
        F.date_add("day", 1).alias("closed_from"),
        "closed_to",
        "closed_days",
        F.col("next_day").isNotNull().alias("reopened"),
        (ratio("receipts", days_outside_gap) * F.col("closed_days")).alias(
            "expected_receipts"
        ),
    )


def revenue_bridge(
    line_items: DataFrame,
    dim_product: DataFrame,
    prior_period: Period,
    current_period: Period,
) -> DataFrame:
    """Decompose each category's change in gross sales between two periods into four additive components.

    For a product with positive units in both, `volume_effect` values the change in units at the prior
    average price, and `price_effect` is the remainder. Other products count as `new_products` if they have
    positive units in the current period, and as `lost_products` otherwise.
    """

    def sum_in_period(period: Period, measure: str) -> Column:
        return zero_if_null(
            F.sum(F.when(period.holds("transaction_date"), F.col(measure)))
        )

    product_sales = (
        line_items.filter(
            prior_period.holds("transaction_date")
            | current_period.holds("transaction_date")
        )
        .groupBy("product_id")
        .agg(
            sum_in_period(prior_period, "quantity").alias("units_before"),
            sum_in_period(current_period, "quantity").alias("units_after"),
            sum_in_period(prior_period, "line_total").alias("before"),
            sum_in_period(current_period, "line_total").alias("after"),
        )
    )
    sold_in_prior = F.col("units_before") > 0
    sold_in_current = F.col("units_after") > 0
    sales_change = F.col("after") - F.col("before")
    volume_effect = (F.col("units_after") - F.col("units_before")) * ratio(
        "before", "units_before"
    )
    return (
        product_sales.join(dim_product, "product_id")
        .groupBy("category_id", "category_name")
        .agg(
            total("before").alias("sales_before"),
            total("after").alias("sales_after"),
            zero_if_null(
                F.sum(F.when(sold_in_prior & sold_in_current, volume_effect))
            ).alias("volume_effect"),
            zero_if_null(
                F.sum(
                    F.when(
                        sold_in_prior & sold_in_current, sales_change - volume_effect
                    )
                )
            ).alias("price_effect"),
            total(F.when(~sold_in_prior & sold_in_current, sales_change)).alias(
                "new_products"
            ),
            total(F.when(~sold_in_current, sales_change)).alias("lost_products"),
        )
    )
