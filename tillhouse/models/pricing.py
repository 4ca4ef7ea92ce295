"""Price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio


def estimate_price_elasticity(
    items: DataFrame, products: DataFrame, min_lines: int = 30, min_spread: float = 0.01
) -> DataFrame:
    """Fit a least-squares regression of y = ln(quantity) on x = ln(price paid / list price) per category.

    The slope is the price `elasticity`. Coefficients are null for categories with too few line items or
    too little price variation. The list price only shifts a product's x by a constant, so line items are
    aggregated to per-product moments before the join with `products`, then pooled by category.
    """
    x = F.col("mean_log_price") - F.log("unit_price")
    y = F.col("mean_y")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("lines")) / F.sum("lines")

    covariance = weighted_mean(F.col("covariance") + x * y) - weighted_mean(
        x
    ) * weighted_mean(y)
    variance = weighted_mean(F.col("variance") + x * x) - weighted_mean(
        x
    ) * weighted_mean(x)
    slope = F.try_divide(covariance, variance)
    spread = F.max(F.log(ratio("highest_price", "unit_price"))) - F.min(
        F.log(ratio("lowest_price", "unit_price"))
    )
    has_enough_data = (F.sum("lines") >= min_lines) & (spread >= min_spread)
    return (
        _compute_product_moments(items)
        .join(products.filter("unit_price > 0"), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.when(has_enough_data, slope).alias("elasticity"),
            F.when(has_enough_data, weighted_mean(y) - slope * weighted_mean(x)).alias(
                "intercept"
            ),
        )
    )


def _compute_product_moments(items: DataFrame) -> DataFrame:
    log_price = F.log("unit_price")
    log_quantity = F.log("quantity")
    return (
        items.filter("quantity > 0 AND unit_price > 0")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.avg(log_price).alias("mean_log_price"),
            F.avg(log_quantity).alias("mean_y"),
            F.var_pop(log_price).alias("variance"),
            F.covar_pop(log_price, log_quantity).alias("covariance"),
            F.min("unit_price").alias("lowest_price"),
            F.max("unit_price").alias("highest_price"),
        )
    )
