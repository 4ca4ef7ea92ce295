"""Tests for approximate aggregations and sampling, validated against exact results from DuckDB."""

from __future__ import annotations

from collections import Counter
from statistics import mean

import pytest

from tests.support import connect_duckdb, collect_sorted
from tillhouse.analytics import estimates, queries
from tillhouse.sources.extract import Extract


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_customers_is_within_tolerance_at_every_grain(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT ['category_month', 'category', 'month', 'all'][grouping(category_id, month) + 1],
                  category_id, month, count(*), count(DISTINCT customer_id)
           FROM sales_items JOIN products USING (product_id)
           JOIN (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM sales_transactions)
           USING (transaction_id)
           WHERE customer_id IS NOT NULL GROUP BY CUBE (category_id, month)"""
    )
    estimated = {
        row[:4]: row[4]
        for row in queries.approx_active_customers(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(
        {row[:4]: row[4] for row in exact.fetchall()}, rel=0.05, abs=3
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT store_id, year(transaction_date), list(net_amount) FROM sales_transactions GROUP BY ALL"
    groups = {row[:2]: row[2] for row in connect_duckdb(data_dir).sql(sql).fetchall()}
    for store_id, year, count, *quantiles in queries.approx_basket_quantiles(
        spark, data_dir
    ).collect():
        amounts = groups.pop((store_id, year))
        assert count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (probability + 0.002) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (probability - 0.002) * count - 1
            )
    assert not groups


def assert_best_sellers(actual: list, counts: Counter) -> None:
    line_count = counts.total()
    assert {key for key, count in counts.items() if count >= 0.005 * line_count} <= {
        row.product_id for row in actual
    }
    for key, estimate, total in actual:
        assert total == line_count
        assert counts[key] >= 0.004 * line_count
        assert abs(estimate - counts[key]) <= 0.001 * line_count


def test_approx_best_sellers_finds_all_heavy_hitters(spark, data_dir):
    counts = Counter(
        dict(
            connect_duckdb(data_dir)
            .sql("SELECT product_id, count(*) FROM sales_items GROUP BY ALL")
            .fetchall()
        )
    )
    assert_best_sellers(queries.approx_best_sellers(spark, data_dir).collect(), counts)


def test_best_sellers_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 120 = 1 THEN -2 WHEN id % 270 = 2 THEN -3 ELSE id END"
    items_df = spark.range(300_000, numPartitions=6).selectExpr(
        f"{product_expr} AS product_id"
    )
    assert_best_sellers(
        estimates.best_sellers(items_df).collect(),
        Counter(items_df.toArrow()["product_id"].to_pylist()),
    )


def test_approx_best_sellers_is_empty_for_empty_input(spark, empty_dir):
    assert queries.approx_best_sellers(spark, empty_dir).collect() == []


def test_audit_sample_covers_every_stratum_without_bias(spark, data_dir):
    sql = """SELECT store_id, date_trunc('month', transaction_date)::DATE, list(transaction_id ORDER BY transaction_id)
             FROM sales_transactions GROUP BY ALL"""
    strata = {row[:2]: row[2] for row in connect_duckdb(data_dir).sql(sql).fetchall()}
    sample = queries.sample_transactions_for_audit(spark, data_dir).collect()
    expected_draws = [
        (*stratum, i + 1)
        for stratum, ids in strata.items()
        for i in range(min(5, len(ids)))
    ]
    assert sorted(row[:3] for row in sample) == sorted(expected_draws)
    assert len({row.transaction_id for row in sample}) == len(sample)
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(map(len, strata.values()))
    )
    ranks = [
        (strata[row[:2]].index(row.transaction_id) + 0.5) / row.stratum_size
        for row in sample
    ]
    assert mean(ranks) == pytest.approx(0.5, abs=2 / len(sample) ** 0.5)


def test_audit_sample_is_independent_of_partitioning(spark, medium_dir):
    sales_df = Extract(spark, medium_dir)["sales_transactions"]
    assert collect_sorted(estimates.audit_sample(sales_df)) == collect_sorted(
        estimates.audit_sample(sales_df.repartition(7))
    )
