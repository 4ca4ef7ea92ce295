"""Level-wise mining of frequent itemsets of any size.

Each level is an aggregation and a join, which can spill to disk and split skewed keys. By contrast,
MLlib's FPGrowth keeps a tree of all the baskets in a partition in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import Folder
from tillhouse.operators.cooccurrence import TILE_SIZE, Baskets, collect_basket_items
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.scratch import (
    alternate_scratch_folders,
    materialize,
    materialize_and_measure,
)


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each itemset found in at least `min_baskets` baskets, as sorted `items` with a `baskets` count.

    `lines` has `basket` and `item` columns. Infrequent items are filtered out before baskets are
    collected. With a minimum support of a fraction s of all baskets, at most (mean lines per
    basket) / s items remain, which bounds even the widest basket. Pairs are counted first, and an
    itemset is then extended only with items that form a frequent pair with each of its members.
    """
    baskets = Baskets.gather(lines, min_baskets, tile_size)
    is_frequent = f"baskets >= {min_baskets}"
    pairs, metrics = materialize_and_measure(baskets.frequent_pairs(), sets="count(*)")
    levels = [
        baskets.item_counts()
        .filter(is_frequent)
        .selectExpr("array(item) AS items", "baskets"),
        pairs.selectExpr("array(a, b) AS items", "baskets"),
    ]
    partners_by_item = pairs.groupBy(F.col("a").alias("item")).agg(
        F.collect_list("b").alias("partners")
    )
    pair_lookup = broadcast_if_small(materialize(partners_by_item), metrics["sets"])

    # A branch holds a frequent itemset, its candidate extensions within a basket, and the count of such baskets.
    basket_items = union_all(
        [baskets.ordinary, baskets.wide and collect_basket_items(baskets.wide)]
    ).filter("size(items) > 2")
    roots = basket_items.selectExpr(
        "slice(items, 1, 0) AS items", "items AS rest", "1L AS baskets"
    )
    candidates = _extend_itemsets(
        _extend_itemsets(roots, pair_lookup).filter("size(rest) > 1"), pair_lookup
    )
    scratch_folders = alternate_scratch_folders(lines.sparkSession, "branches")
    # Apriori property: a frequent itemset of size n + 1 has n + 1 frequent subsets of size n.
    while metrics["sets"] > len(levels):
        branches = candidates.filter("size(rest) > 0").join(
            levels[-1], "items", "left_semi"
        )
        candidates = _extend_itemsets(
            _merged(branches, next(scratch_folders)), pair_lookup
        )
        support_counts = candidates.groupBy("items").agg(
            F.expr("sum(baskets) AS baskets")
        )
        level, metrics = materialize_and_measure(
            support_counts.filter(is_frequent), sets="count(*)"
        )
        levels.append(level)
    return union_all(levels)


def _merged(branches: DataFrame, output_folder: Folder) -> DataFrame:
    # Group by a single struct so that AQE can still split a skewed itemset in the upstream join.
    merged = branches.groupBy(F.expr("struct(items, rest) AS branch")).agg(
        F.expr("sum(baskets) AS baskets")
    )
    return materialize(merged.select("branch.*", "baskets"), output_folder)


def _extend_itemsets(branches: DataFrame, pair_lookup: DataFrame) -> DataFrame:
    return (
        branches.withColumn("item", F.explode("rest"))
        .join(pair_lookup, "item", "left")
        .selectExpr(
            "array_append(items, item) AS items",
            "array_intersect(rest, partners) AS rest",
            "baskets",
        )
    )
