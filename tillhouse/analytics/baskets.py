"""Market basket analysis. A basket is the set of distinct products in one transaction."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from tillhouse.operators.cooccurrence import Baskets
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.pagerank import pagerank
from tillhouse.scratch import materialize


def _select_basket_items(items: DataFrame) -> DataFrame:
    return items.selectExpr("transaction_id AS basket", "product_id AS item")


def product_pairs(items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with confidence and lift."""
    baskets = Baskets.gather(_select_basket_items(items), min_baskets)
    item_counts = materialize(baskets.item_counts())
    pairs = baskets.frequent_pairs().toDF("product_a", "product_b", "pair_baskets")
    for side in "ab":
        pairs = pairs.join(
            item_counts.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}"
        )
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        "pair_baskets / baskets_a AS confidence_a_to_b",
        "pair_baskets / baskets_b AS confidence_b_to_a",
        f"double(pair_baskets) * {baskets.count} / (double(baskets_a) * baskets_b) AS lift",
    )


def product_centrality(items: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count."""
    edges = (
        Baskets.gather(_select_basket_items(items), min_baskets)
        .frequent_pairs()
        .withColumnRenamed("baskets", "weight")
    )
    return pagerank(edges).withColumnRenamed("node", "product_id")


def frequent_itemsets(
    items: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return itemsets of any size that meet both the `min_baskets` count and the `min_support` fraction."""
    total_baskets = items.select("transaction_id").distinct().count()
    return find_frequent_itemsets(
        _select_basket_items(items),
        max(min_baskets, math.ceil(total_baskets * min_support)),
    ).selectExpr(
        "array_join(cast(items AS array<string>), ',') AS product_ids",
        "bigint(size(items)) AS set_size",
        "baskets AS basket_count",
        f"try_divide(baskets, {total_baskets}) AS support",
    )
