"""Approximate analytics using sketches and samples, whose cost does not grow with cardinality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.operators.joins import join_dimension

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Sketches are merged in this many groups first, so that no task receives one from every input file.
_MERGE_GROUPS = 256


def customer_sketches(
    items: DataFrame, transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a HyperLogLog sketch of buyers and an exact count of their line items by category and month."""
    customer_transactions = transactions.filter("customer_id IS NOT NULL").select(
        "transaction_id", "customer_id", "transaction_date"
    )
    line_items = items.join(customer_transactions, "transaction_id")
    product_categories = products.select("product_id", "category_id")
    return (
        join_dimension(
            line_items,
            product_categories,
            "product_id",
            "inner",
            spread_by="item_id",
            uses=items,
        )
        .groupBy("category_id", month_start("transaction_date").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("buyers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by category and month, with all rollups, using only `customer_sketches` output."""
    grain = "CASE grouping_id() WHEN 0 THEN 'category_month' WHEN 1 THEN 'category' WHEN 2 THEN 'month' ELSE 'all' END"
    return (
        sketches.cube("category_id", "month")
        .agg(
            F.expr(grain).alias("grain"),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
        .select("grain", "category_id", "month", "line_count", "approx_customers")
    )


def basket_quantiles(transactions: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 transaction amount by store and year. Results are observed values."""
    quantiles = F.percentile_approx(
        "net_amount", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        transactions.groupBy(
            "store_id", F.expr("bigint(year(transaction_date)) AS year")
        )
        .agg(F.count("*").alias("transaction_count"), quantiles.alias("at"))
        .selectExpr(
            "store_id",
            "year",
            "transaction_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def best_sellers(
    items: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all products on at least `min_share` of line items, and none below `min_share - tolerance`, in one pass.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of all line items. It is sized to
    keep that under half the tolerance, and the threshold is the midpoint of the tolerance interval.
    """
    num_counters = math.ceil(3.5 / (tolerance / 2))
    threshold = min_share - tolerance / 2
    partial_sketches = items.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
        F.count("*").alias("lines"),
    )
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("lines").alias("total_lines"),
    )
    # Upper bound on the number of products that can each account for `min_share - tolerance` of the line items.
    max_candidates = math.ceil(1 / (min_share - tolerance))
    return merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (product_id, approx_lines)",
        "total_lines",
    ).filter(F.col("approx_lines") >= threshold * F.col("total_lines"))


def audit_sample(
    transactions: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to `sample_size` transactions per store and month, with sampling weights.

    Transactions are ordered by a hash of their ID, so the sample is independent of partitioning and row order.
    """
    strata_cols = ["store_id", "month"]
    population = transactions.withColumn("month", month_start("transaction_date"))
    sample_window = Window.partitionBy(*strata_cols).orderBy(
        F.xxhash64(F.lit(seed), "transaction_id"), "transaction_id"
    )
    sample = population.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= sample_size
    )
    return sample.join(
        population.groupBy(*strata_cols).count(), strata_cols
    ).selectExpr(
        *strata_cols,
        "bigint(draw) AS draw_no",
        "transaction_id",
        "net_amount",
        "count AS stratum_size",
        f"count / least(count, {sample_size}) AS weight",
    )
