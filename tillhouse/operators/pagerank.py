"""Weighted PageRank of an undirected graph.

With y = score / weight, the PageRank equation is the symmetric, positive definite system
(D - damping * W) y = (1 - damping) / n, where W holds the edge weights and D their sums per node.
The conjugate gradient method, preconditioned by D, solves it in a fraction of the passes over the
edges that power iteration needs.

The edges are partitioned once and cached on the executors. Each pass shuffles one value per node to
those partitions, and only a few aggregates are returned to the driver.
"""

from __future__ import annotations

import math
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.scratch import (
    alternate_scratch_folders,
    materialize,
    materialize_and_measure,
)

MAX_PASSES = 500

ARCS_PER_TASK = 1_000_000
# The arcs of a node with more neighbours than this are salted to spread them across tasks.
ARCS_PER_PART = 50_000


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute `node`, `neighbour_count`, `total_weight` and `score` from edges (`a`, `b`, `weight`) listed once.

    Every score is within the relative `tolerance` of the exact value: the inverse of the system matrix
    has no negative entries, so a score's error is bounded by the largest residual relative to the
    right-hand side.
    """
    arcs = materialize(edges).selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "weight"
    )
    degrees = arcs.groupBy("node").agg(
        F.count("*").alias("neighbour_count"), F.sum("weight").alias("degree")
    )
    degrees, graph_stats = materialize_and_measure(
        degrees,
        nodes="count(*)",
        weight="sum(degree)",
        arcs="coalesce(sum(neighbour_count), 0)",
    )
    arcs = _partition_arcs(arcs, degrees, graph_stats["arcs"]).persist()
    try:
        # Populate the cache first: Spark only reuses the partitioning of cached data once it has been computed.
        arcs.count()
        return _solve(arcs, degrees, graph_stats, damping, tolerance)
    finally:
        arcs.unpersist()


def _parts() -> str:
    return f"ceil(neighbour_count / {ARCS_PER_PART})"


def _partition_arcs(arcs: DataFrame, degrees: DataFrame, count: int) -> DataFrame:
    """Repartition the arcs by `neighbour` and the salt column `part`. `count` is the total number of arcs."""
    hubs = degrees.selectExpr("node AS neighbour", f"{_parts()} AS parts").filter(
        "parts > 1"
    )
    num_partitions = max(
        math.ceil(count / ARCS_PER_TASK),
        arcs.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        arcs.join(broadcast_if_small(hubs, count // ARCS_PER_PART), "neighbour", "left")
        .selectExpr(
            "node",
            "neighbour",
            "weight",
            "pmod(xxhash64(node), coalesce(parts, 1)) AS part",
        )
        .repartition(num_partitions, "neighbour", "part")
    )


def _solve(
    arcs: DataFrame,
    degrees: DataFrame,
    graph_stats: dict,
    damping: float,
    tolerance: float,
) -> DataFrame:
    # Initializing scores in proportion to weighted degree keeps their sum at 1 in every iteration.
    teleport = (1 - damping) / max(graph_stats["nodes"], 1)
    initial_y = 1 / (graph_stats["weight"] or 1)
    residual = f"({teleport}D - {(1 - damping) * initial_y}D * degree)"
    state = degrees.selectExpr(
        "*",
        f"{initial_y}D AS y",
        f"{residual} AS residual",
        f"{residual} / degree AS step",
    )

    for folder in islice(
        alternate_scratch_folders(arcs.sparkSession, "scores"), MAX_PASSES
    ):
        state, metrics = materialize_and_measure(
            _with_matvec_product(state, arcs, damping),
            into=folder,
            worst="max(abs(residual))",
            gap="sum(residual * residual / degree)",
            overlap="sum(residual * effect / degree)",
            effect="sum(effect * effect / degree)",
            curvature="sum(step * effect)",
        )
        if (metrics["worst"] or 0) <= tolerance * teleport:
            return state.selectExpr(
                "node",
                "neighbour_count",
                "degree AS total_weight",
                "y * degree AS score",
            )
        state = _conjugate_gradient_step(state, metrics)
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {MAX_PASSES} passes"
    )


def _with_matvec_product(
    state: DataFrame, arcs: DataFrame, damping: float
) -> DataFrame:
    """Add `effect`, the system matrix times `step`. Messages to a hub are pre-aggregated before the shuffle."""
    directions = state.selectExpr(
        "node AS neighbour", "step", f"explode(sequence(0L, {_parts()} - 1)) AS part"
    )
    joined_arcs = arcs.join(directions.hint("shuffle_hash"), ["neighbour", "part"])
    messages = joined_arcs.selectExpr("node", f"-{damping}D * weight * step AS effect")
    diagonal_terms = state.selectExpr("*", "degree * step AS effect")
    state_aggs = [f"max({name}) AS {name}" for name in state.columns if name != "node"]
    return (
        union_all([diagonal_terms, messages])
        .groupBy("node")
        .agg(*map(F.expr, [*state_aggs, "sum(effect) AS effect"]))
    )


def _conjugate_gradient_step(state: DataFrame, metrics: dict) -> DataFrame:
    """Take the optimal step along the search direction `step`, then compute the next direction."""
    step_size = metrics["gap"] / metrics["curvature"]
    next_norm_sq = (
        metrics["gap"]
        - 2 * step_size * metrics["overlap"]
        + step_size**2 * metrics["effect"]
    )
    residual = f"(residual - {step_size}D * effect)"
    return state.selectExpr(
        "node",
        "neighbour_count",
        "degree",
        f"y + {step_size}D * step AS y",
        f"{residual} AS residual",
        f"{residual} / degree + {max(next_norm_sq, 0) / metrics['gap']}D * step AS step",
    )
