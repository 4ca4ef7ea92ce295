"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in path length, the edge count never increases, and no step collects all of a node's
neighbours in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import adaptive_skew_join
from tillhouse.scratch import (
    alternate_scratch_folders,
    materialize,
    materialize_and_measure,
)


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node in its component. Roots themselves are omitted."""
    oriented = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(oriented.filter("high > low").distinct())
    scratch_folders = alternate_scratch_folders(input_edges.sparkSession, "edges")
    while True:
        next_edges = _small_star(_large_star(edges))
        edges, metrics = materialize_and_measure(
            next_edges, into=next(scratch_folders), moved="bool_or(moved)"
        )
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return adaptive_skew_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    return (
        adaptive_skew_join(edges, _min_neighbours(edges), ["high"])
        .groupBy(
            F.expr("if(low = lowest, high, low) AS high"), F.col("lowest").alias("low")
        )
        .agg(F.expr("bool_or(moved OR low != lowest) AS moved"))
    )
