"""Product performance: margins, best sellers and stock cover."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.returns import product_activity
from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import zero_if_null, percent, ratio, total
from tillhouse.operators.joins import adaptive_skew_join
from tillhouse.operators.ordered import running_sum, scan
from tillhouse.period import Period
from tillhouse.warehouse.star import (
    fact_sales_item,
    filter_sales_by_period,
    with_category_name,
)


def category_margin(
    items: DataFrame,
    transactions: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Compute monthly gross margin by category, allocating transaction discounts to line items pro rata by value."""
    basket_totals = items.groupBy("transaction_id").agg(
        F.sum("line_total").alias("basket_total")
    )
    discount_rates = transactions.join(basket_totals, "transaction_id").select(
        "transaction_id",
        month_start("transaction_date").alias("month"),
        zero_if_null(ratio("discount_amount", "basket_total")).alias("discount_rate"),
    )
    agg_exprs = (
        "sum(quantity) AS units",
        "sum(line_total) AS sold",
        "sum(discount_rate * line_total) AS discount",
    )
    # Pre-aggregate to one row per product and month so that hot keys do not skew the product join.
    monthly_margins = (
        adaptive_skew_join(items, discount_rates, ["transaction_id"])
        .groupBy("month", "product_id")
        .agg(*map(F.expr, agg_exprs))
        .join(products.select("product_id", "category_id", "cost_price"), "product_id")
        .groupBy("month", "category_id")
        .agg(
            F.sum("units").alias("units"),
            total("sold").alias("gross_sales"),
            total(F.expr("units * cost_price")).alias("cost_of_goods"),
            F.sum("discount").alias("allocated_discount"),
        )
        .withColumn(
            "margin", F.expr("gross_sales - cost_of_goods - allocated_discount")
        )
    )
    return with_category_name(monthly_margins, categories)


def top_by_store(
    items: DataFrame, transactions: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each store's `top_n` known products by gross sales in `transactions`, breaking ties by lowest ID."""
    # Spark keeps only the top rows per store within each task before shuffling for this window.
    rank_window = Window.partitionBy("store_id").orderBy(
        F.desc("gross_sales"), "product_id"
    )
    top_products = (
        items.join(transactions.select("transaction_id", "store_id"), "transaction_id")
        .groupBy("store_id", "product_id")
        .agg(
            F.sum("quantity").alias("sold_qty"),
            total("line_total").alias("gross_sales"),
        )
        .join(products.select("product_id", "product_name"), "product_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return top_products.selectExpr(
        "store_id",
        "bigint(place) AS sales_rank",
        "product_id",
        "product_name",
        "sold_qty",
        "gross_sales",
    )


def revenue_share(items: DataFrame) -> DataFrame:
    """Rank all products with positive gross sales and compute their individual and cumulative share of the total."""
    product_sales = (
        items.groupBy("product_id")
        .agg(total("line_total").alias("gross_sales"))
        .filter("gross_sales > 0")
    )
    ranked = scan(
        product_sales.withColumn("descending", -F.col("gross_sales")),
        order=["descending", "product_id"],
        sales_rank=running_sum(F.lit(1)),
        sold_so_far=running_sum(F.col("gross_sales")),
    )
    return ranked.withColumn(
        "all_sales", ranked.agg(F.sum("gross_sales")).scalar()
    ).select(
        "product_id",
        "gross_sales",
        "sales_rank",
        percent("gross_sales", "all_sales").alias("share_pct"),
        percent("sold_so_far", "all_sales").alias("cumulative_pct"),
    )


def stock_cover(source: Mapping[str, DataFrame], lookback_days: int = 90) -> DataFrame:
    """Compute days of cover per active product from net units sold in the `lookback_days` up to the latest sale."""
    max_date = (
        source["sales_transactions"].agg(F.max("transaction_date")).first()[0]
        or date.max
    )
    lookback_period = Period(max_date - timedelta(lookback_days - 1), max_date)
    sales = filter_sales_by_period(source, lookback_period)
    line_items = fact_sales_item(sales["sales_items"], sales["sales_transactions"])
    activity = product_activity(
        source["products"].filter("is_active"),
        line_items,
        source["product_returns"],
        lookback_period,
    )
    net_units = F.col("sold_qty") - F.col("returned_qty")
    days_of_cover = F.when(
        net_units > 0,
        F.col("stock_quantity").cast("double") * lookback_days / net_units,
    )
    return activity.select(
        "product_id",
        "stock_quantity",
        "sold_qty",
        "returned_qty",
        days_of_cover.alias("days_of_cover"),
    )
