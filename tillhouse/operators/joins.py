"""Joins that stay parallel when keys are skewed, and cheap when one side is small."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import Folder
from tillhouse.scratch import materialize_and_measure

# A hash table of this many rows with one or two numeric columns takes under 200 MB.
BROADCAST_ROWS = 2_000_000

# Roughly the number of ids in one Parquet row group, and the most ranges that are still cheap to evaluate per row.
_IDS_PER_RANGE = 1_000_000
_MAX_RANGES = 50
# Above this many clusters, ids are regrouped into wider buckets before the clusters are collected.
_MAX_CLUSTERS = 10_000

# A key with this fraction of a join's rows is salted across this many buckets.
HOT_KEY_FRACTION = 0.001
_SALT_BUCKETS = 512


def adaptive_skew_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed keys.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no downstream step
    relies on the join's partitioning. Joining to an aggregate on the same key, or grouping by that
    key afterwards, silently disables the optimization. Adding a hash of the key as an extra join column
    gives the join its own partitioning, which no upstream or downstream operator can share.
    """
    key_hash = f"xxhash64({', '.join(on)}) AS _tag"
    return (
        rows.selectExpr("*", key_hash)
        .join(other.selectExpr("*", key_hash), [*on, "_tag"], how)
        .drop("_tag")
    )


def repeats(
    rows: DataFrame, key: Sequence[str], *, position: str, first: str
) -> DataFrame:
    """Return rows that duplicate the `key` of a row at a lower `position`, with the lowest position as `first`.

    Only duplicate keys are joined back, and no group is sorted. Keys containing a null are never duplicates.
    """
    key_counts = rows.groupBy(*key).agg(
        F.min(position).alias(first), F.count("*").alias("_uses")
    )
    return adaptive_skew_join(
        rows, key_counts.filter("_uses > 1").drop("_uses"), key
    ).filter(F.col(position) > F.col(first))


def broadcast_if_small(
    rows: DataFrame, row_count: int, max_rows: int | None = None
) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `max_rows`. The default threshold assumes narrow rows."""
    return F.broadcast(rows) if row_count <= (max_rows or BROADCAST_ROWS) else rows


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    *,
    spread_by: str,
    uses: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join to a narrow dimension without sending all rows of a hot or null key to one task.

    The dimension is counted, and broadcast if it is small. Otherwise hot keys are detected with a sketch over `uses`
    (default: `rows`). Rows with a hot or null key are salted with a hash of the `spread_by` column, and only the
    dimension rows for hot keys are replicated across the salt buckets.
    """
    if dimension.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(dimension), key, how)
    hot_keys = (
        (uses or rows).dropna(subset=key).freqItems([key], HOT_KEY_FRACTION).first()[0]
    )
    is_hot = F.col(key).isin(hot_keys)
    salt = F.when(
        is_hot | F.isnull(key), F.pmod(F.hash(spread_by), F.lit(_SALT_BUCKETS))
    ).otherwise(0)
    dimension_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, _SALT_BUCKETS - 1).otherwise(0))
    )
    return (
        rows.withColumn("_part", salt)
        .join(dimension.withColumn("_part", dimension_salts), [key, "_part"], how)
        .drop("_part")
    )


def filter_by_min_max(rows: DataFrame, probe: DataFrame, column: str) -> DataFrame:
    """Filter `rows` to the min/max range of `column` in `probe`, since rows outside it cannot match.

    The bounds are collected eagerly, because only literals are pushed down to the Parquet scan for file skipping.
    """
    return rows.filter(
        F.col(column).between(*probe.agg(F.min(column), F.max(column)).first())
    )


def filter_by_id_ranges(history: DataFrame, probe: DataFrame, column: str) -> DataFrame:
    """Like `filter_by_min_max`, for a batch of integer ids.

    Each cluster of ids gets its own range, so that a few old ids do not force a scan of everything
    written since. If there are too many clusters, the closest ones are merged.
    """
    clusters = _find_id_ranges(probe.dropna(subset=column), column)
    widest_gaps = sorted(
        range(1, len(clusters)), key=lambda i: clusters[i - 1][1] - clusters[i][0]
    )
    boundaries = sorted({0, *widest_gaps[: _MAX_RANGES - 1], len(clusters)})
    ranges = (
        (clusters[start][0], clusters[end - 1][1])
        for start, end in pairwise(boundaries)
    )
    return history.filter(
        " OR ".join(
            f"({column} >= {low} AND {column} <= {high})" for low, high in ranges
        )
        or "false"
    )


def _find_id_ranges(rows: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return the minimum and maximum id of each cluster, in ascending order."""
    bucket_width = _IDS_PER_RANGE
    while True:
        clusters = (
            rows.groupBy(F.expr(f"{column} DIV {bucket_width}"))
            .agg(F.min(column), F.max(column))
            .take(_MAX_CLUSTERS + 1)
        )
        if len(clusters) <= _MAX_CLUSTERS:
            return sorted((min_id, max_id) for _, min_id, max_id in clusters)
        bucket_width *= 100


class KeyedRows:
    """Materialized rows with a unique key, such as a day's changes, for lookups against a much larger table.

    The large table is scanned only within the key range, and is not shuffled if the keys can be broadcast.
    `into` and `metrics` are passed to `scratch.materialize_and_measure`.
    """

    def __init__(
        self, rows: DataFrame, key: str, *, into: Folder | None = None, **metrics: str
    ):
        self.key = key
        self.rows, self.measured = materialize_and_measure(
            rows,
            into=into,
            keys="count(*)",
            lowest=f"min({key})",
            highest=f"max({key})",
            **metrics,
        )

    def matching(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` that match one of the keys (semi join)."""
        in_range = F.col(self.key).between(
            self.measured["lowest"], self.measured["highest"]
        )
        return table.filter(in_range).join(self._keys(), self.key, "left_semi")

    def excluding(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` that match none of the keys (anti join)."""
        return table.join(self._keys(), self.key, "left_anti")

    def _keys(self) -> DataFrame:
        return broadcast_if_small(self.rows.select(self.key), self.measured["keys"])
