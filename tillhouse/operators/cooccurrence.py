"""Exact item co-occurrence counts across baskets.

A basket of n items has O(n^2) pairs, so a self-join on basket is avoided. Items too rare to reach
the support threshold are filtered out first. Pairs from ordinary baskets, whose size is bounded, are
then generated locally and pre-aggregated before the shuffle. A wide basket cannot make a pair frequent
on its own, so it is only probed for candidate pairs found elsewhere. Within wide baskets, pairs are
generated only for items that occur in enough of them, in tiles distributed across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import KeyedRows, adaptive_skew_join
from tillhouse.scratch import materialize, materialize_and_measure

TILE_SIZE = 256


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets. Items that appear on fewer than `min_baskets` lines may be omitted."""

    count: int
    """The number of baskets before infrequent items were filtered out."""
    min_baskets: int
    tile_size: int
    ordinary: DataFrame
    """The sorted, distinct `items` of each basket with at most `tile_size` lines."""
    wide_count: int
    wide: DataFrame | None
    """One row per `basket` and `item` for the larger baskets, or None if there are none."""

    @classmethod
    def gather(
        cls, lines: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
    ) -> Baskets:
        """Build baskets from (`basket`, `item`) rows, which may contain duplicates."""
        basket_sizes = lines.groupBy("basket").count()
        is_wide = f"count > {tile_size}"
        (wide_baskets, metrics), frequent_lines = run_concurrently(
            lines.sparkSession,
            lambda: materialize_and_measure(
                basket_sizes,
                keep=is_wide,
                baskets="count(*)",
                wide=f"count_if({is_wide})",
            ),
            lambda: _find_frequent_items(lines, min_baskets).matching(lines),
        )
        wide_lines = None
        if metrics["wide"]:
            wide_lines = materialize(
                adaptive_skew_join(
                    frequent_lines, wide_baskets, ["basket"], "left_semi"
                ).distinct()
            )
            frequent_lines = adaptive_skew_join(
                frequent_lines, wide_baskets, ["basket"], "left_anti"
            )
        return cls(
            metrics["baskets"],
            min_baskets,
            tile_size,
            materialize(collect_basket_items(frequent_lines)),
            metrics["wide"],
            wide_lines,
        )

    def item_counts(self) -> DataFrame:
        """Return the number of `baskets` that contain each `item`."""
        item_dfs = [self.ordinary.selectExpr("explode(items) AS item"), self.wide]
        return _count_items(union_all(item_dfs))

    def frequent_pairs(self) -> DataFrame:
        """Return each pair `a` < `b` found in at least `min_baskets` baskets, with its count as `baskets`."""
        exploded = self.ordinary.selectExpr("posexplode(items) AS (place, a)", "items")
        pairs = exploded.selectExpr(
            "a", "explode(slice(items, place + 2, size(items))) AS b", "1L AS baskets"
        )
        if self.wide is not None:
            pairs = self._with_wide_baskets(pairs)
        return _sum_pair_counts(pairs).filter(f"baskets >= {self.min_baskets}")

    def _with_wide_baskets(self, pairs: DataFrame) -> DataFrame:
        """Add the wide-basket counts for every pair that could reach the support threshold."""
        recurrence = _count_items(self.wide).selectExpr(
            "item", f"baskets >= {self.min_baskets} AS recurs"
        )
        basket_items = materialize(adaptive_skew_join(self.wide, recurrence, ["item"]))
        pair_counts = _sum_pair_counts(
            union_all(
                [
                    pairs,
                    _generate_tiled_pairs(
                        basket_items.filter("recurs"), self.tile_size
                    ),
                ]
            )
        )
        candidates = materialize(
            pair_counts.filter(f"baskets + {self.wide_count} >= {self.min_baskets}")
        )

        # A non-recurring item is in fewer than `min_baskets` wide baskets, so probe those for the pair's other item.
        directed_pairs = candidates.selectExpr(
            "a", "b", "stack(2, a, b, b, a) AS (item, partner)"
        )
        probes = directed_pairs.join(
            basket_items.filter("NOT recurs").select("item", "basket"), "item"
        )
        matches = probes.join(
            basket_items.withColumnRenamed("item", "partner"), ["basket", "partner"]
        )
        return union_all(
            [
                candidates,
                matches.filter("recurs OR item = a").selectExpr(
                    "a", "b", "1L AS baskets"
                ),
            ]
        )


def _find_frequent_items(lines: DataFrame, min_lines: int) -> KeyedRows:
    """Return the items on at least `min_lines` lines. Only these can appear in that many baskets."""
    return KeyedRows(
        lines.groupBy("item").count().filter(f"count >= {min_lines}").select("item"),
        "item",
    )


def collect_basket_items(lines: DataFrame) -> DataFrame:
    """Collect each basket into a sorted array of distinct `items`. The caller must bound the basket size."""
    return (
        lines.groupBy("basket")
        .agg(F.expr("sort_array(collect_set(item)) AS items"))
        .select("items")
    )


def _count_items(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(F.expr("count(*) AS baskets"))


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.expr("sum(baskets) AS baskets"))


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs for wide baskets. No task holds more than two tiles of a basket at a time."""
    tile_counts = basket_items.groupBy("basket").agg(
        F.expr(f"ceil(count(*) / {tile_size}) AS tiles")
    )
    tiles = (
        adaptive_skew_join(basket_items, tile_counts, ["basket"])
        .groupBy("basket", "tiles", F.expr("pmod(xxhash64(item), tiles) AS tile"))
        .agg(F.expr("collect_list(item) AS items"))
    )
    lower_tiles = tiles.selectExpr(
        "basket", "tile AS low", "explode(sequence(tile, tiles - 1)) AS high", "items"
    )
    upper_tiles = tiles.selectExpr(
        "basket",
        "explode(sequence(0L, tile)) AS low",
        "tile AS high",
        "items AS partners",
    )
    join_keys = ["basket", "low", "high"]
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        lower_tiles.repartition(num_partitions, *join_keys)
        .join(upper_tiles, join_keys)
        .selectExpr("low < high AS apart", "explode(items) AS item", "partners")
        .selectExpr("apart", "item", "explode(partners) AS partner")
        .filter("apart OR item < partner")
        .selectExpr(
            "least(item, partner) AS a", "greatest(item, partner) AS b", "1L AS baskets"
        )
    )
