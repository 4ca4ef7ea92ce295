"""Tests for the generic operators on skewed data, validated against window functions and brute-force results."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_df, sort_rows, collect_sorted
from tillhouse.operators.changes import get_latest_records
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import Baskets
from tillhouse.operators.frames import count_rows
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import (
    KeyedRows,
    repeats,
    adaptive_skew_join,
    filter_by_id_ranges,
)
from tillhouse.operators.ordered import (
    as_of,
    next_row,
    previous_row,
    running_max,
    running_sum,
    scan,
    add_surrogate_keys,
    with_neighbourhood,
)
from tillhouse.operators.pagerank import pagerank
from tillhouse.scratch import materialize_and_measure


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(2)
    keys = [*[1] * 20, None, None, *range(2, 12)]
    rows = [
        (rng.choice(keys), position, rng.choice([None, -3, 1, position]))
        for position in range(400)
    ]
    rng.shuffle(rows)
    return make_df(spark, "key bigint, place bigint, value bigint", rows)


@pytest.fixture(scope="module")
def lines() -> list[tuple[int, int]]:
    """Return (basket, item) rows with a hot item and duplicates, for many small baskets and a few large ones."""
    rng = Random(4)
    sizes = [*(rng.randint(1, 5) for _ in range(150)), 12, 14, 18, 25, 30, 35, 200]
    return [
        (basket, rng.choice([0] * 8 + [*range(30)]))
        for basket, size in enumerate(sizes)
        for _ in range(size)
    ]


@pytest.mark.parametrize("by", [["key"], []], ids=["grouped", "whole table"])
def test_scan_matches_window_functions(skewed, many_slices, by):
    value = F.col("value")
    window = Window.partitionBy(*by).orderBy("place")
    scans = {
        "a": running_sum(value),
        "b": running_max(value),
        "c": previous_row("value"),
        "d": next_row("value"),
    }
    window_exprs = [
        F.sum(F.coalesce(value, F.lit(0))),
        F.max(value),
        F.lag(F.struct(value)),
        F.lead(F.struct(value)),
    ]
    expected_df = skewed.select("*", *(expr.over(window) for expr in window_exprs))
    assert collect_sorted(
        scan(skewed, by=by, order=["place"], **scans)
    ) == collect_sorted(expected_df)


def test_surrogate_keys_follow_id_order_regardless_of_partitioning(spark, many_slices):
    ids = [-7, *range(0, 900, 3), 2**62]
    df = make_df(
        spark, "id bigint", [(natural_key,) for natural_key in ids]
    ).repartition(5)
    assert collect_sorted(add_surrogate_keys(df, "id", "key")) == list(
        enumerate(ids, 1)
    )
    assert (
        collect_sorted(add_surrogate_keys(df.filter("id IS NULL"), "id", "key")) == []
    )


def test_neighbourhoods_span_block_boundaries(skewed, many_slices):
    actual_df = with_neighbourhood(
        skewed, "place", "value", reach=3, name="nearby", block_rows=7
    )
    expected_df = skewed.select(
        "place",
        F.collect_list("value").over(Window.orderBy("place").rowsBetween(-3, 3)),
    )
    assert collect_sorted(actual_df, "place", "nearby") == collect_sorted(expected_df)


def test_task_retry_does_not_change_rows_or_metrics(spark, many_slices):
    @F.udf("bigint")
    def fail_on_first_attempt(value):
        if value % 250 == 249 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")
        return value

    df = spark.range(500, numPartitions=2).select(
        fail_on_first_attempt("id").alias("id")
    )
    assert materialize_and_measure(df, count="count(*)")[1] == {"count": 500}
    assert collect_sorted(add_surrogate_keys(df, "id", "key")) == list(
        enumerate(range(500), 1)
    )


def test_as_of_join_prefers_highest_eligible_version_over_latest_timestamp(
    spark, many_slices
):
    rng = Random(5)
    events = [
        (rng.choice([1, 1, 1, 2]), version, rng.randrange(10, 30))
        for version in range(60)
    ]
    lookups = [
        (lookup_id, rng.choice([1, 1, 2, 3, None]), rng.choice([None, *range(32)]))
        for lookup_id in range(200)
    ]
    joined_df = as_of(
        make_df(spark, "number bigint, key bigint, asked_at bigint", lookups),
        make_df(spark, "key bigint, version bigint, at bigint", events * 2),
        by="key",
        at="asked_at",
        event_at="at",
        version="version",
        name="event",
    )
    assert collect_sorted(joined_df, "number", "event.version") == [
        (
            lookup_id,
            max(
                (
                    v
                    for k, v, event_at in events
                    if k == key and as_of is not None and event_at <= as_of
                ),
                default=None,
            ),
        )
        for lookup_id, key, as_of in lookups
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_adaptive_skew_join_matches_standard_join(spark, skewed, how):
    right_df = make_df(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (None, "c"), (99, "d")]
    )
    assert collect_sorted(
        adaptive_skew_join(skewed, right_df, ["key"], how)
    ) == collect_sorted(skewed.join(right_df, "key", how))


def test_latest_records_and_duplicates_are_selected_by_order_column(spark):
    df = make_df(
        spark,
        "key bigint, place bigint",
        [(1, 5), (1, 3), (1, 9), (2, 1), (None, 2), (None, 4)],
    )
    assert collect_sorted(get_latest_records(df, "key", "place")) == [
        (1, 9),
        (2, 1),
        (None, 4),
    ]
    assert collect_sorted(repeats(df, ["key"], position="place", first="first")) == [
        (1, 5, 3),
        (1, 9, 3),
    ]


@pytest.mark.parametrize("keys", [[], [2, 4, 77]], ids=["none", "some"])
def test_keyed_rows_split_table_into_matched_and_unmatched(spark, keys):
    keyed_rows = KeyedRows(make_df(spark, "id bigint", [(key,) for key in keys]), "id")
    df = spark.range(6)
    assert collect_sorted(keyed_rows.matching(df)) == [
        (key,) for key in range(6) if key in keys
    ]
    assert collect_sorted(keyed_rows.excluding(df)) == [
        (key,) for key in range(6) if key not in keys
    ]


@pytest.mark.parametrize(
    ("probed", "read"),
    [([], 0), ([0, 90, 91], 3), ([*range(0, 104, 2), 199], 56)],
    ids=["none", "few", "many"],
)
def test_id_range_filter_prunes_history_without_dropping_matches(spark, probed, read):
    history_df = spark.range(200).selectExpr("id * 5000000 AS id")
    probe_df = history_df.filter((F.col("id") / 5_000_000).isin(probed))
    filtered_rows = collect_sorted(filter_by_id_ranges(history_df, probe_df, "id"))
    assert len(filtered_rows) == read
    assert set(collect_sorted(probe_df)) <= set(filtered_rows)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = Random(6).sample(range(1_000), 400)
    edges = [
        *pairwise(nodes[:100]),
        *((nodes[100], leaf) for leaf in nodes[101:390]),
        *pairwise(nodes[390:] * 2),
    ]
    actual_df = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, (1_001, 1_001)]), "a", "b"
    )
    expected = brute_force.lowest_reachable(edges)
    assert collect_sorted(actual_df) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(2, 256), (2, 6), (4, 6)])
def test_frequent_pairs_are_exact_regardless_of_tile_size(
    spark, lines, min_baskets, tile_size
):
    baskets = Baskets.gather(
        make_df(spark, "basket bigint, item bigint", lines), min_baskets, tile_size
    )
    expected = brute_force.group_baskets(lines)
    assert baskets.count == len(expected)
    assert collect_sorted(baskets.frequent_pairs()) == sort_rows(
        brute_force.count_pairs(expected, min_baskets)
    )


@pytest.mark.parametrize("tile_size", [256, 6])
def test_finds_frequent_itemsets_of_every_size(spark, lines, tile_size):
    actual_df = find_frequent_itemsets(
        make_df(spark, "basket bigint, item bigint", lines), 4, tile_size
    )
    expected = brute_force.frequent_itemsets(brute_force.group_baskets(lines), 4)
    assert max(map(len, expected)) >= 4
    assert sort_rows(
        (tuple(items), count) for items, count in actual_df.collect()
    ) == sort_rows(expected.items())


def test_pagerank_is_within_tolerance_on_star_path_and_disconnected_component(spark):
    edges = [
        *((0, leaf, 1 + leaf**3) for leaf in range(1, 30)),
        *((a, b, 2) for a, b in pairwise(range(29, 36))),
    ]
    edges.append((100, 101, 7))
    actual = collect_sorted(
        pagerank(make_df(spark, "a bigint, b bigint, weight bigint", edges))
    )
    expected = brute_force.pagerank(edges)
    assert actual == [
        (node, *totals, pytest.approx(score, rel=5e-4))
        for node, (*totals, score) in expected.items()
    ]
    assert sum(row[-1] for row in actual) == pytest.approx(1, abs=1e-9)


def test_count_rows_includes_empty_tables(spark):
    assert collect_sorted(
        count_rows({"empty": spark.range(0), "full": spark.range(3)})
    ) == [("empty", 0), ("full", 3)]
