"""Return and refund metrics relative to sales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import (
    cast_money_to_decimal,
    is_processed,
    zero_if_null,
    percent,
    processed_refund,
    total,
)
from tillhouse.functions.text import normalize_label, trimmed
from tillhouse.operators.frames import sum_partial_totals
from tillhouse.period import Period

QUICK_RETURN_DAYS = 30
# Inclusive lower bound, in days, of each age band for unpaid refunds.
AGE_BANDS = (0, 7, 30, 90, 365)


def sold_by_product(
    line_items: DataFrame, period: Period, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum units and gross sales for each product with line items in the period."""
    return (
        cast_money_to_decimal(line_items.filter(period.holds("transaction_date")))
        .groupBy(*group_cols, "product_id")
        .agg(
            F.sum("quantity").alias("sold_qty"),
            F.sum("line_total").alias("gross_sales"),
        )
    )


def returned_by_product(
    returns: DataFrame, period: Period, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum each product's units returned in the period, regardless of status or sale date, and processed refunds."""
    return (
        cast_money_to_decimal(returns.filter(period.holds("return_date")))
        .groupBy(*group_cols, "product_id")
        .agg(
            F.sum("return_quantity").alias("returned_qty"),
            zero_if_null(F.sum(processed_refund())).alias("refund_amount"),
        )
    )


def product_activity(
    products: DataFrame,
    line_items: DataFrame,
    returns: DataFrame,
    period: Period,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join pre-aggregated sales and returns to every product, including products with no activity."""
    join_keys = [*group_cols, "product_id"]
    return (
        products.join(
            sold_by_product(line_items, period, group_cols), join_keys, "left"
        )
        .join(returned_by_product(returns, period, group_cols), join_keys, "left")
        .fillna(0, ["sold_qty", "gross_sales", "returned_qty", "refund_amount"])
        .withColumn("return_rate_pct", percent("returned_qty", "sold_qty"))
    )


def category_returns(activity: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate product activity by category. The return rate is a ratio of sums and may exceed 100%."""
    sold_qty = F.sum("sold_qty")
    returned_qty = F.sum("returned_qty")
    return activity.groupBy(
        *group_cols,
        F.col("category_id").cast("string").alias("category_id"),
        "category_name",
    ).agg(
        sold_qty.alias("sold_quantity"),
        returned_qty.alias("returned_quantity"),
        percent(returned_qty, sold_qty).alias("return_rate_pct"),
        F.sum("refund_amount").cast("double").alias("revenue_impact"),
    )


def returns_analysis(
    warehouse: Mapping[str, DataFrame], period: Period, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute return rate and processed refunds for each category with products, sorted by refunds descending."""
    tables = (
        warehouse[name] for name in ("dim_product", "fact_sales_item", "fact_returns")
    )
    category_totals = category_returns(
        product_activity(*tables, period, group_cols), group_cols
    )
    return category_totals.orderBy(*group_cols, *refund_impact_order())


def refund_impact_order() -> list:
    """Return the category sort order used by every report: refunds descending, then name, then numeric ID."""
    numeric_id = F.col("category_id").try_cast("decimal(20,0)")
    return [
        F.desc("revenue_impact"),
        F.asc_nulls_last("category_name"),
        numeric_id.asc_nulls_last(),
        "category_id",
    ]


def returned_share(category_totals: DataFrame) -> DataFrame:
    """Compute pie chart slices of returned units from category rows with `returned_quantity` and `revenue_impact`."""
    # Unpartitioned windows are safe here because there is only one row per category.
    window = Window.orderBy(*refund_impact_order())
    cumulative_qty = F.sum("returned_quantity").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_qty = F.sum("returned_quantity").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return category_totals.filter("returned_quantity > 0").select(
        "category_id",
        "category_name",
        F.row_number().over(window).cast("bigint").alias("slice_no"),
        "returned_quantity",
        percent("returned_quantity", total_qty).alias("share_pct"),
        percent(cumulative_qty - F.col("returned_quantity"), total_qty).alias(
            "start_pct"
        ),
        percent(cumulative_qty, total_qty).alias("end_pct"),
    )


def returned_by_category(
    returns: DataFrame, dim_product: DataFrame, period: Period
) -> DataFrame:
    """Compute only the returned units and refunds of `returns_analysis`, which avoids scanning sales."""
    return (
        returned_by_product(returns, period)
        .join(dim_product, "product_id")
        .groupBy("category_id", "category_name")
        .agg(
            F.sum("returned_qty").alias("returned_quantity"),
            F.sum("refund_amount").alias("revenue_impact"),
        )
    )


def monthly_category_returns(
    returns: DataFrame, products: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate count, units and processed refunds by return month and category, for dated returns of known products."""
    by_product = (
        returns.filter("return_date IS NOT NULL")
        .groupBy(*group_cols, month_start("return_date").alias("month"), "product_id")
        .agg(
            F.count("*").alias("return_count"),
            F.sum("return_quantity").alias("returned_quantity"),
            total(processed_refund()).alias("revenue_impact"),
        )
    )
    return sum_partial_totals(
        [_join_category(by_product, products)], [*group_cols, "month", "category_id"]
    )


def _join_category(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Replace `product_id` with `category_id`, dropping unknown products. Pre-aggregated input avoids join skew."""
    return product_totals.join(
        products.select("product_id", "category_id"), "product_id"
    ).drop("product_id")


def rate_by_sale_month(
    line_items: DataFrame, products: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute return rate and units returned within `QUICK_RETURN_DAYS`, by the original sale's month and category."""
    # Aggregate each line item's returns by day first, so the collected array is bounded by the number of days.
    returns_by_item = (
        returns.groupBy("item_id", "return_date")
        .agg(F.sum("return_quantity").alias("units"))
        .groupBy("item_id")
        .agg(F.expr("collect_list(struct(return_date, units)) AS comebacks"))
    )
    is_quick_return = f"datediff(comeback.return_date, transaction_date) BETWEEN 0 AND {QUICK_RETURN_DAYS}"
    quantities = (
        line_items.join(returns_by_item, "item_id", "left")
        .selectExpr("*", "posexplode_outer(comebacks) AS (place, comeback)")
        .selectExpr(
            "trunc(transaction_date, 'month') AS sale_month",
            "product_id",
            "if(place > 0, 0, quantity) AS sold_quantity",
            "comeback.units AS returned_quantity",
            f"if({is_quick_return}, comeback.units, 0) AS returned_within_30d",
        )
    )
    by_product = _join_category(
        sum_partial_totals([quantities], ["sale_month", "product_id"]), products
    )
    return_rate = percent("returned_quantity", "sold_quantity")
    return sum_partial_totals([by_product], ["sale_month", "category_id"]).withColumn(
        "return_rate_pct", return_rate
    )


def reasons_by_category(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate returns by category and reason.

    `missed_refunds` are processed refunds that other reports omit because the status is padded with whitespace.
    """
    is_processed_raw = is_processed()
    is_processed_trimmed = is_processed(trimmed("refund_status"))
    refund = F.col("refund_amount")
    by_product = returns.groupBy(
        "product_id", normalize_label("return_reason").alias("reason")
    ).agg(
        F.count("*").alias("return_count"),
        F.sum("return_quantity").alias("returned_quantity"),
        total(F.when(is_processed_raw, refund)).alias("processed_refunds"),
        total(F.when(is_processed_trimmed & ~is_processed_raw, refund)).alias(
            "missed_refunds"
        ),
        total(F.when(~is_processed_trimmed, refund)).alias("other_refunds"),
    )
    return sum_partial_totals(
        [_join_category(by_product, products)], ["category_id", "reason"]
    )


def unpaid_by_age(returns: DataFrame, bands: Sequence[int] = AGE_BANDS) -> DataFrame:
    """Aggregate unpaid refund claims by status and age band, as of the latest return date.

    Other reports include these in returned units but not in refund amounts. Open claims are a liability.
    """
    age_days = F.datediff(returns.agg(F.max("return_date")).scalar(), "return_date")
    age_band = F.coalesce(
        *(
            F.when(F.col("age") >= min_days, min_days)
            for min_days in sorted(bands, reverse=True)
        )
    )
    return (
        returns.withColumns(
            {"age": age_days, "status": normalize_label("refund_status")}
        )
        .filter(~is_processed("status"))
        .groupBy("status", age_band.cast("bigint").alias("min_age_days"))
        .agg(
            F.count("*").alias("return_count"),
            total("refund_amount").alias("claimed_amount"),
            F.min("return_date").alias("oldest_return_date"),
        )
    )
