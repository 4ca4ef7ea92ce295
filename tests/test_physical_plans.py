"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from collections import Counter
from unittest import mock

import pytest

from tests import brute_force
from tests.rows import receipt_row
from tests.support import executed_plan, make_df, sort_rows, collect_sorted, settings
from tillhouse.catalog import QUERIES
from tillhouse.operators import joins, pagerank
from tillhouse.operators.changes import get_latest_records
from tillhouse.period import Period
from tillhouse.sources import csv_records
from tillhouse.warehouse.dated import DatedTable

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_sql_query_pushes_down_period_filter_and_prunes_columns(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = executed_plan(QUERIES["sales_metrics"](spark, small_dir))
    assert "GreaterThanOrEqual(transaction_date,2023-01-01)" in plan
    assert "customer_id" not in plan


@pytest.mark.parametrize(
    "name", ["returns_analysis", "top_products_by_store", "stock_cover"]
)
def test_transaction_id_range_is_pushed_down_to_line_item_scan(spark, small_dir, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = executed_plan(QUERIES[name](spark, small_dir))
    assert re.search(
        r"sales_items.parquet.*PushedFilters.*GreaterThanOrEqual\(transaction_id", plan
    )


def test_period_filter_prunes_fact_partitions(spark, folder):
    fact = DatedTable(folder / "fact", "transaction_date", "transaction_id")
    fact.create(
        make_df(
            spark,
            "sales_transactions",
            [receipt_row(1, "2024-01-05"), receipt_row(2, "2024-02-05")],
        )
    )
    plan = executed_plan(fact.read(Period.parse("2024-02-03", "2024-02-09")))
    assert re.search(
        r"PartitionFilters: \[[^]]*transaction_date#\d+ >= 2024-02-03", plan
    )


@pytest.mark.parametrize(
    "name",
    ["returns_analysis", "quality_report", "stock_cover", "daily_store_revenue_trend"],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, name):
    plan = executed_plan(QUERIES[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    small_partition_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(spark, NO_BROADCAST | small_partition_conf):
        joined_df = joins.adaptive_skew_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").max("value", "count")
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_dimension_join_spreads_skewed_and_null_keys_across_tasks(
    spark, monkeypatch, many_slices, how
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    fact_df = spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    dimension_df = spark.range(5_000).selectExpr("id AS key", "-id AS value")
    with settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = joins.join_dimension(
            fact_df, dimension_df, "key", how, spread_by="id"
        )
        rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5
    assert sort_rows(row[:-1] for row in rows) == collect_sorted(
        fact_df.join(dimension_df, "key", how)
    )


@pytest.mark.parametrize(
    "name", ["etl_csv_to_raw", "quality_report", "strict_quality_report"]
)
def test_csv_records_are_split_once(spark, small_dir, name):
    with mock.patch.object(
        csv_records, "_split", wraps=csv_records._split
    ) as split_spy:
        plan = executed_plan(QUERIES[name](spark, small_dir))
    assert split_spy.call_count == 1
    assert "csv_records.parquet" not in plan and "regexp_extract_all" not in plan


def test_get_latest_records_applies_partial_limit_before_shuffle(spark):
    changes_df = spark.range(100, numPartitions=4).selectExpr(
        "id % 2 AS key", "id AS change_id"
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(get_latest_records(changes_df, "key")),
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_keys_are_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    with settings(spark, NO_BROADCAST):
        plan = executed_plan(
            joins.KeyedRows(spark.range(10), "id").matching(spark.range(100))
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_pagerank_iteration_does_not_broadcast_scores_or_shuffle_edges(
    spark, monkeypatch
):
    edges = [*((0, leaf, 1 + leaf % 2) for leaf in range(1, 20)), (30, 31, 5)]
    original_materialize = pagerank.materialize_and_measure
    plans = []

    def capture_plan_and_materialize(df, **options):
        if "effect" in df.columns:
            plans.append(executed_plan(df).rpartition("== Initial Plan ==")[0])
        return original_materialize(df, **options)

    monkeypatch.setattr(
        pagerank, "materialize_and_measure", capture_plan_and_materialize
    )
    monkeypatch.setattr(pagerank, "ARCS_PER_PART", 4, raising=False)
    actual = collect_sorted(
        pagerank.pagerank(make_df(spark, "a bigint, b bigint, weight bigint", edges))
    )
    assert plans and not any(
        re.search("BroadcastHashJoin .*Inner", plan) for plan in plans
    )
    assert {
        len(re.findall(r"hashpartitioning\(neighbour.*ENSURE_REQUIREMENTS", plan))
        for plan in plans
    } == {1}
    expected = brute_force.pagerank(edges)
    assert actual == [
        (node, *sums, pytest.approx(score, rel=5e-4))
        for node, (*sums, score) in expected.items()
    ]
