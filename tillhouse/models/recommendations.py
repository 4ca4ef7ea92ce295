"""Top-k recommendations of products that a customer has not bought yet.

A purchase is modelled as two choices: a category, by customer affinity, and a product within it,
by popularity. Affinity (`taste`) is the number of products the customer has bought per category,
smoothed with pseudo-counts based on catalogue-wide popularity.

The exact top k is found without a cross join of customers and products. A product group (`shelf`) is
either a category or the whole catalogue. The ranking within a group is the same for all customers, so
if a customer has bought n of its products, their top k unpurchased products are within its top n + k.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_variants
from tillhouse.operators.joins import join_dimension, adaptive_skew_join
from tillhouse.operators.ordered import running_sum, scan
from tillhouse.period import date_literal
from tillhouse.scratch import materialize

# Weight of the global popularity prior in a customer's affinity, as a pseudo-count of purchases.
POPULARITY_WEIGHT = 5
_ALL_PRODUCTS = "all"
# Maximum candidate ranks per row, which bounds the array size regardless of how much a customer has bought.
_PAGE_SIZE = 1_000


def recommend(
    items: DataFrame,
    transactions: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_k: int = 10,
) -> DataFrame:
    """Recommend the `top_k` active products for each customer, based on purchases before `cutoff`.

    `bought_later` indicates whether the customer bought the product on or after `cutoff`.
    """
    purchases = materialize(
        items.join(transactions.filter("customer_id IS NOT NULL"), "transaction_id")
        .groupBy("customer_id", "product_id")
        .agg((F.min("transaction_date") < date_literal(cutoff)).alias("owned"))
        .join(products.select("product_id", "category_id", "is_active"), "product_id")
    )
    product_groups = [
        {"shelf": "coalesce(string(category_id), 'none')"},
        {"shelf": f"'{_ALL_PRODUCTS}'"},
    ]
    history = explode_variants(
        purchases.filter("owned"),
        ["customer_id", "product_id", "is_active"],
        product_groups,
    )

    # The top catalogue-wide ranks are candidates for every customer, so this join key is skewed.
    join_key = F.concat_ws("/", "shelf", "place")
    candidate_ranks = _generate_candidate_ranks(history, top_k).select(
        "customer_id", "taste", join_key.alias("spot")
    )
    ranked_products = materialize(
        _rank_products_by_group(history)
        .withColumn("spot", join_key)
        .drop("shelf", "place")
    )
    candidates = join_dimension(
        candidate_ranks, ranked_products, "spot", "inner", spread_by="customer_id"
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.groupBy("customer_id", "product_id")
        .agg(
            F.expr(
                f"max(taste * share_of_shelf + {POPULARITY_WEIGHT} * share_of_range) AS score"
            )
        )
        .join(
            purchases.select("customer_id", "product_id", "owned"),
            ["customer_id", "product_id"],
            "left",
        )
        .filter("owned IS NOT TRUE")
        .withColumn("slot", F.row_number().over(score_window))
        .filter(F.col("slot") <= top_k)
        .selectExpr(
            "customer_id",
            "bigint(slot) AS slot",
            "product_id",
            "owned IS NOT NULL AS bought_later",
        )
    )


def _rank_products_by_group(history: DataFrame) -> DataFrame:
    """Rank each group's active products by buyer count and compute their shares of group and total purchases."""
    buyer_counts = materialize(
        history.groupBy("shelf", "product_id", "is_active").count()
    )
    group_totals = buyer_counts.groupBy("shelf").agg(F.sum("count").alias("on_shelf"))
    total_purchases = (
        buyer_counts.filter(F.col("shelf") == _ALL_PRODUCTS)
        .agg(F.sum("count"))
        .scalar()
    )
    ranked_products = scan(
        buyer_counts.filter("is_active").withColumn("descending", -F.col("count")),
        by=["shelf"],
        order=["descending", "product_id"],
        place=running_sum(F.lit(1)),
    )
    return adaptive_skew_join(ranked_products, group_totals, ["shelf"]).select(
        "shelf",
        "place",
        "product_id",
        (F.col("count") / F.col("on_shelf")).alias("share_of_shelf"),
        (F.col("count") / total_purchases).alias("share_of_range"),
    )


def _generate_candidate_ranks(history: DataFrame, top_k: int) -> DataFrame:
    """Return each customer's affinity (`taste`) and candidate ranks (`place`) for every group they bought from."""
    affinities = history.groupBy("customer_id", "shelf").agg(
        F.expr(f"if(shelf = '{_ALL_PRODUCTS}', 0, count(*)) AS taste"),
        F.expr(f"count_if(is_active) + {top_k} AS depth"),
    )
    return affinities.selectExpr(
        "*", f"explode(sequence(1L, depth, {_PAGE_SIZE}L)) AS first"
    ).selectExpr(
        "customer_id",
        "shelf",
        "taste",
        f"explode(sequence(first, least(first + {_PAGE_SIZE - 1}, depth))) AS place",
    )
