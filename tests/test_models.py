"""Tests for the models: holdout accuracy, data leakage and handling of edge-case rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.rows import line_item_row, receipt_row
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
    write_extract,
)
from tillhouse.models import queries
from tillhouse.sources.extract import SCHEMAS

LABELLED_LINES = """
    SELECT item_id, category_id, transaction_date, EXISTS (
        SELECT 1 FROM product_returns r
        WHERE r.item_id = i.item_id AND return_date - transaction_date BETWEEN 0 AND 30
    ) AS came_back
    FROM sales_items i JOIN sales_transactions USING (transaction_id) JOIN products USING (product_id)"""
PURCHASES = """
    SELECT DISTINCT customer_id, product_id, is_active, transaction_date < DATE '2024-10-01'
    FROM sales_items JOIN sales_transactions USING (transaction_id) JOIN products USING (product_id)
    WHERE customer_id IS NOT NULL"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def copy_without_holdout(
    data_dir: str, output_dir: Path, table: str, date_column: str
) -> str:
    """Copy an extract, filtering `table` to rows dated before the holdout period."""
    connection = connect_duckdb(data_dir)
    for name in SCHEMAS:
        predicate = (
            f"{date_column} < DATE '{queries.HOLDOUT_PERIOD.start}'"
            if name == table
            else "true"
        )
        connection.sql(f"SELECT * FROM {name} WHERE {predicate}").write_parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_return_risk_is_calibrated_and_matches_category_baseline_auc(spark, medium_dir):
    line_items = connect_duckdb(medium_dir).sql(LABELLED_LINES).df()
    return_rates = (
        line_items[line_items.transaction_date < "2024-09-01"]
        .groupby("category_id")
        .came_back.mean()
    )
    holdout = line_items[
        line_items.transaction_date.between("2024-10-01", "2024-12-31")
    ]
    scored = (
        queries.return_risk_model(spark, medium_dir)
        .toPandas()
        .merge(holdout, on="item_id", how="outer")
    )
    assert (scored.returned == scored.came_back).all()
    assert scored.risk.mean() == pytest.approx(scored.returned.mean(), abs=0.02)
    baseline_auc = area_under_roc(
        scored.category_id.map(return_rates).fillna(0), scored.returned
    )
    assert area_under_roc(scored.risk, scored.returned) >= baseline_auc - 0.03


def test_lapse_risk_is_calibrated_and_matches_recency_baseline_auc(spark, medium_dir):
    expected = connect_duckdb(medium_dir).sql(
        """SELECT customer_id, min(age) FILTER (age >= 0) AS recency, NOT bool_or(age BETWEEN -90 AND -1)
           FROM (SELECT *, DATE '2024-09-30' - transaction_date AS age FROM sales_transactions)
           JOIN customers USING (customer_id) GROUP BY customer_id HAVING recency IS NOT NULL"""
    )
    result_df = queries.customer_lapse_model(spark, medium_dir)
    assert_same_rows(result_df.drop("risk").collect(), expected.fetchall())
    scored = result_df.toPandas()
    assert scored.risk.mean() == pytest.approx(scored.lapsed.mean(), abs=0.1)
    assert (
        area_under_roc(scored.risk, scored.lapsed)
        >= area_under_roc(scored.recency_days, scored.lapsed) - 0.03
    )


@pytest.mark.parametrize(
    ("scale", "allowed"), [("sf0.001", 1.1), ("sf0.01", 1.1), ("sf0.1", 1.0)]
)
def test_forecast_error_is_within_tolerance_of_trailing_mean_baseline(
    spark, data_root, scale, allowed
):
    forecast = queries.store_revenue_forecast(spark, str(data_root / scale)).toPandas()
    actual = forecast.actual_revenue.astype(float)
    assert ((forecast.forecast_revenue - actual) ** 2).sum() < allowed * (
        (forecast.baseline_revenue - actual) ** 2
    ).sum()


def test_forecast_covers_every_day_for_stores_with_sales_history(spark, awkward_dir):
    expected = connect_duckdb(awkward_dir).sql(
        """SELECT store_id, day, coalesce(sum(net_amount) FILTER (transaction_date = day), 0),
                  coalesce(sum(net_amount) FILTER (DATE '2024-10-01' - transaction_date BETWEEN 1 AND 56), 0) / 56
           FROM (SELECT *, DATE '2024-10-01' + unnest(range(28))::INT AS day FROM sales_transactions)
           GROUP BY ALL HAVING min(transaction_date) < DATE '2024-10-01'"""
    )
    forecast = queries.store_revenue_forecast(spark, awkward_dir).collect()
    assert_same_rows((row[:4] for row in forecast), expected.fetchall())
    assert np.isfinite([row.forecast_revenue for row in forecast]).all()


def test_segments_are_compact_and_non_empty(spark, medium_dir):
    customers = queries.customer_segments(spark, medium_dir).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "transaction_count", "spend"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(customers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == customers.segment).mean() >= 0.9
    assert (
        distances[np.arange(len(customers)), customers.segment - 1].sum()
        <= (scaled.to_numpy() ** 2).sum() / 2
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_recommendations_are_unseen_active_complete_and_comparable_to_popularity_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    buyer_counts = Counter()
    for customer, product, is_active, in_training in (
        connect_duckdb(data_dir).sql(PURCHASES).fetchall()
    ):
        if in_training:
            train_purchases[customer].add(product)
            buyer_counts[product] += is_active
        else:
            holdout_purchases.add((customer, product))
    popular = sorted(
        +buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [item for item in popular if item not in seen][:10]
        for customer, seen in train_purchases.items()
    }

    recommendations = collect_sorted(queries.product_recommendations(spark, data_dir))
    expected_ranks = [
        (customer, i + 1)
        for customer in sorted(baseline)
        for i in range(len(baseline[customer]))
    ]
    assert [row[:2] for row in recommendations] == expected_ranks
    assert len(
        {(customer, product) for customer, _, product, _ in recommendations}
    ) == len(recommendations)
    for customer, _, product, bought_later in recommendations:
        assert buyer_counts[product] and product not in train_purchases[customer]
        assert bought_later == ((customer, product) in holdout_purchases)
    baseline_hits = sum(
        (customer, item) in holdout_purchases
        for customer, products in baseline.items()
        for item in products
    )
    assert (
        baseline_hits < 100
        or sum(row[3] for row in recommendations) >= 0.75 * baseline_hits
    )


def test_anomaly_scores_rank_fully_refunded_customer_and_store_first(spark, tmp_path):
    rng = Random(8)
    sales = [(key, rng.randrange(40), rng.randrange(8)) for key in range(2_000)]
    returned = [
        (key, customer)
        for key, customer, store in sales
        if customer == 13 or store == 5 or rng.random() < 0.05
    ]
    tables = {
        "sales_transactions": [
            receipt_row(key, "2024-01-01", store=store, buyer=customer)
            for key, customer, store in sales
        ],
        "sales_items": [line_item_row(key, key, key % 10) for key, *_ in sales],
        "product_returns": [
            (n, n, n, customer, n % 10, "2024-01-02", 1, "Faulty", 2, "Open")
            for n, customer in returned
        ],
    }
    ranked_df = queries.refund_anomaly_scores(spark, write_extract(tmp_path, tables))
    assert collect_sorted(
        ranked_df.where("anomaly_score > 4"), "subject", "subject_id", "anomaly_rank"
    ) == [
        ("customer", 13, 1),
        ("store", 5, 1),
    ]
    assert ranked_df.count() == 48


@pytest.mark.parametrize(
    ("model", "table", "column", "outcome"),
    [
        (queries.return_risk_model, "product_returns", "return_date", "returned"),
        (
            queries.customer_lapse_model,
            "sales_transactions",
            "transaction_date",
            "lapsed",
        ),
        (
            queries.store_revenue_forecast,
            "sales_transactions",
            "transaction_date",
            "actual_revenue",
        ),
        (
            queries.product_recommendations,
            "sales_transactions",
            "transaction_date",
            "bought_later",
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model, table, column, outcome
):
    without_holdout = (
        model(spark, copy_without_holdout(awkward_dir, tmp_path, table, column))
        .drop(outcome)
        .collect()
    )
    assert without_holdout and all(None not in tuple(row) for row in without_holdout)
    assert_same_rows(model(spark, awkward_dir).drop(outcome).collect(), without_holdout)


@pytest.mark.parametrize(
    "model", [queries.customer_segments, queries.refund_anomaly_scores]
)
def test_negative_amounts_and_unknown_ids_produce_no_nulls(spark, awkward_dir, model):
    result = model(spark, awkward_dir).toPandas()
    assert len(result) and result.notna().all(axis=None)
