"""Test report logic and ordering on handwritten rows, and compare graph and basket queries with brute-force results."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tests import awkward, brute_force
from tests.rows import customer_row, line_item_row, product_row, receipt_row, refund_row
from tests.support import assert_same_rows, make_df, collect_sorted, write_extract
from tillhouse.analytics import growth, procedures, queries, returns, sales
from tillhouse.period import CALENDAR, REPORT_YEAR, Period
from tillhouse.sources.extract import Extract
from tillhouse.warehouse.star import StarSchema, fact_sales


def make_sales_fact(spark, receipts: list[tuple]):
    return fact_sales(make_df(spark, "sales_transactions", receipts))


@pytest.fixture(scope="module")
def awkward_baskets() -> list[set[int]]:
    return brute_force.group_baskets(
        row[1:3] for row in awkward.tables()["sales_items"]
    )


def test_month_over_month_uses_previous_row_within_period(spark):
    revenue_by_date = {
        "2024-05-01": 10,
        "2023-12-31": 5,
        "2024-01-01": 100,
        "2024-03-31": 150,
        "2024-04-15": 0,
    }
    fact_df = make_sales_fact(
        spark,
        [receipt_row(key, *sale) for key, sale in enumerate(revenue_by_date.items())],
    )
    metrics = sales.sales_metrics(fact_df, REPORT_YEAR).collect()
    assert [(row.month.month, row.mom_revenue_pct) for row in metrics] == [
        (1, None),
        (3, 50),
        (4, -100),
        (5, None),
    ]


def test_missing_month_shifts_year_over_year_but_not_like_for_like(spark):
    days = [
        *(f"2023-{month:02}-01" for month in range(1, 13) if month != 6),
        "2024-01-01",
        "2024-02-01",
    ]
    receipts = [receipt_row(key, day, key) for key, day in enumerate(days, 1)]
    metrics = sales.sales_metrics(make_sales_fact(spark, receipts), CALENDAR)
    assert [row.prior_year_revenue for row in metrics.collect()] == [None] * 12 + [1]

    with_new_store_df = make_sales_fact(
        spark, [*receipts, receipt_row(99, "2024-02-01", 7, store=2)]
    )
    february_df = growth.like_for_like(with_new_store_df, REPORT_YEAR).filter(
        "month = DATE'2024-02-01'"
    )
    assert collect_sorted(
        february_df, "prior_year_revenue", "growth_pct", "like_for_like_pct"
    ) == [(2, 900, 550)]


def test_returns_count_units_in_any_status_and_refunds_only_when_processed(
    spark, tmp_path
):
    statuses = ["PROCESSED", "Open", "Processed\r", " Processed"]
    tables = {
        "categories": [
            (1, "Busy", None),
            (2, "Idle", None),
            (3, "Returns only", None),
            (4, "No products", None),
        ],
        "products": [product_row(key, category=key) for key in (1, 2, 3)],
        "sales_transactions": [
            receipt_row(1, "2024-01-01"),
            receipt_row(2, "2023-12-31"),
        ],
        "sales_items": [
            line_item_row(1, 1, 1, quantity=2),
            line_item_row(2, 2, 3),
            line_item_row(3, 1, 99),
            line_item_row(4, 99, 1),
        ],
        "product_returns": [
            *(
                refund_row(key, 1, "2024-12-31", status=status)
                for key, status in enumerate(statuses)
            ),
            refund_row(9, 3, "2024-01-02", quantity=12, amount=5, status="Processed"),
        ],
    }
    result = returns.returns_analysis(
        StarSchema(spark, Extract(spark, write_extract(tmp_path, tables))), REPORT_YEAR
    )
    assert result.collect() == [
        ("3", "Returns only", 0, 12, None, 5),
        ("1", "Busy", 2, 4, 200, 2),
        ("2", "Idle", 0, 0, None, 0),
    ]
    assert collect_sorted(
        returns.returned_share(result), "slice_no", "start_pct", "end_pct"
    ) == [(1, 0, 75), (2, 75, 100)]


def test_sql_procedures_match_dataframe_rows_and_order(spark, awkward_dir):
    star = StarSchema(spark, Extract(spark, awkward_dir))
    period = Period.parse("2022-12-29", "2025-03-02")
    procedures.register(spark, star)
    expected = {
        "sales_metrics": sales.sales_metrics(star["fact_sales"], period),
        "returns_analysis": returns.returns_analysis(star, period),
    }
    for name, expected_df in expected.items():
        actual_df = spark.sql(
            f"SELECT * FROM {name}(DATE'2022-12-29', DATE'2025-03-02')"
        )
        assert (actual_df.dtypes, actual_df.collect()) == (
            expected_df.dtypes,
            expected_df.collect(),
        )


def test_queries_do_not_modify_registered_procedures_or_views(
    spark, small_dir, awkward_dir
):
    star = StarSchema(spark, Extract(spark, small_dir))
    procedures.register(spark, star)
    views = spark.catalog.listTables()
    query_results = [
        query(spark, awkward_dir)
        for query in (queries.sales_metrics, queries.returns_analysis)
    ]
    procedure_df = spark.sql(
        "SELECT * FROM sales_metrics(DATE'2023-01-01', DATE'2024-12-31')"
    )
    assert (
        procedure_df.collect()
        == sales.sales_metrics(star["fact_sales"], CALENDAR).collect()
        != query_results[0].collect()
    )
    assert spark.catalog.listTables() == views


def test_unknown_procedure_raises(spark):
    with pytest.raises(ValueError, match="unknown procedure"):
        procedures.call(spark, {}, "range", REPORT_YEAR)


def test_receipt_discount_is_prorated_across_all_line_items_by_value(spark, tmp_path):
    tables = {
        "products": [product_row(1), product_row(2, category=2)],
        "sales_transactions": [
            (1, None, 1, "2024-01-05", "12:00:00", "Cash", 20, 5, 0, 15)
        ],
        "sales_items": [
            line_item_row(key, 1, *item)
            for key, item in enumerate([(1, 3), (1, 2), (2, 1), (99, 4)])
        ],
    }
    margins = queries.category_margin(spark, write_extract(tmp_path, tables))
    assert collect_sorted(margins.drop("month", "category_name")) == [
        (1, 5, 10, 5, 2.5, 2.5),
        (2, 1, 2, 1, 0.5, 0.5),
    ]


def test_unpaid_refund_aging_is_relative_to_latest_return_date(spark):
    refunds = [
        ("2024-06-30", "Processed\r"),
        ("2024-06-01", " OPEN"),
        ("2024-05-31", "Open"),
        ("2024-01-01", "open"),
    ]
    rows = [
        refund_row(key, 1, day, amount=10**key, status=status)
        for key, (day, status) in enumerate(refunds)
    ]
    aging_df = returns.unpaid_by_age(
        make_df(spark, "product_returns", rows), bands=[0, 30]
    )
    assert collect_sorted(aging_df.drop("oldest_return_date")) == [
        ("open", 0, 1, 10),
        ("open", 30, 2, 1100),
    ]


def test_subtotals_count_distinct_customers_at_every_level(spark, tmp_path):
    receipts = [
        receipt_row(1, "2024-01-05", buyer=7),
        receipt_row(2, "2024-02-05", store=2, buyer=7),
        receipt_row(3, "2024-02-06"),
    ]
    subtotals = queries.sales_subtotals(
        spark, write_extract(tmp_path, {"sales_transactions": receipts})
    )
    by_level = subtotals.groupBy("subtotal_level").sum(
        "customer_count", "total_revenue"
    )
    assert collect_sorted(by_level) == [
        (level, 2 if level < 6 else 1, 30) for level in range(8)
    ]


def test_rfm_scores_are_based_on_count_of_strictly_lower_ranked_customers(
    spark, tmp_path
):
    purchases = [
        (1, "2024-01-10", 50),
        (1, "2024-01-01", 50),
        (2, "2024-01-10", 70),
        (3, "2024-01-05", 70),
    ]
    tables = {
        "customers": [customer_row(key) for key in range(1, 5)],
        "sales_transactions": [
            receipt_row(key, day, amount, buyer=buyer)
            for key, (buyer, day, amount) in enumerate(purchases)
        ],
        "product_returns": [
            refund_row(1, 1, "2024-01-11", amount=40, status="Processed"),
            refund_row(2, 1, "2024-01-11"),
        ],
    }
    assert collect_sorted(
        queries.customer_value_scores(spark, write_extract(tmp_path, tables))
    ) == [
        (1, 0, 2, 60, 2, 4, 1),
        (2, 0, 1, 70, 2, 1, 2),
        (3, 5, 1, 70, 1, 1, 2),
    ]


def test_revenue_bridge_components_sum_to_revenue_change(spark, small_dir):
    for row in queries.category_revenue_bridge(spark, small_dir).collect():
        total_effect = (
            row.volume_effect
            + row.price_effect
            + float(row.new_products + row.lost_products)
        )
        assert total_effect == pytest.approx(float(row.sales_after - row.sales_before))


def test_identity_groups_match_brute_force(spark, awkward_dir):
    ids_by_match_key = defaultdict(list)
    for customer_id, _, _, email, phone, *_ in awkward.tables()["customers"]:
        digits = re.sub("[^0-9]", "", phone or "").lstrip("0")
        local_part, at_sign, domain = email.lower().strip(" \t\r\n").partition("@")
        for match_key in (
            customer_id,
            digits if len(digits) >= 7 else customer_id,
            (local_part.partition("+")[0], domain) if at_sign else customer_id,
        ):
            ids_by_match_key[match_key].append(customer_id)
    roots = brute_force.lowest_reachable(ids_by_match_key.values())
    expected = [
        (customer_id, root, list(roots.values()).count(root))
        for customer_id, root in roots.items()
    ]
    assert_same_rows(
        queries.customer_identity_groups(spark, awkward_dir).collect(), expected
    )


def test_frequent_product_sets_match_brute_force(spark, awkward_dir, awkward_baskets):
    expected = [
        (",".join(map(str, items)), len(items), count, count / len(awkward_baskets))
        for items, count in brute_force.frequent_itemsets(awkward_baskets, 10).items()
    ]
    assert_same_rows(
        queries.frequent_product_sets(spark, awkward_dir).collect(), expected
    )


def test_product_centrality_matches_exact_pagerank(spark, awkward_dir, awkward_baskets):
    exact_ranks = brute_force.pagerank(brute_force.count_pairs(awkward_baskets, 2))
    expected = [
        (product_id, *totals, pytest.approx(score, rel=1e-3))
        for product_id, (*totals, score) in exact_ranks.items()
    ]
    assert collect_sorted(queries.product_centrality(spark, awkward_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_identity_groups,
        queries.frequent_product_sets,
        queries.product_centrality,
    ],
)
def test_iterative_queries_terminate_on_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
