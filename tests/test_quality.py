"""Tests for the data quality gate and its checks, using synthetic violations."""

from __future__ import annotations

import unicodedata

import pytest

from tests.awkward import VALID_DELIVERY, delivery_records, with_extra_lines
from tests.rows import line_item_row, product_row, receipt_row
from tests.support import make_df, collect_sorted, write_extract
from tillhouse.functions.text import fold_case_and_accents
from tillhouse.quality.findings import CHECK_COLUMNS, QualityError, raise_on_failures
from tillhouse.quality.gate import GATE_CHECKS, validate_deliveries, validate_tables
from tillhouse.quality.keys import validate_table_keys
from tillhouse.quality.receipts import find_duplicate_transactions
from tillhouse.quality.totals import find_line_total_mismatches
from tillhouse.scratch import materialize
from tillhouse.sources.extract import Extract


def collect_failed_checks(report_df) -> list[tuple]:
    return collect_sorted(
        report_df.filter("violations > 0"), *CHECK_COLUMNS, "violations"
    )


@pytest.fixture(scope="module")
def report(spark):
    invalid = with_extra_lines(
        categories=["1,Again,", "1.0,Again,", ",Keyless,", "A7,Keyless,"],
        sales_items=["7,100,99,1,1,1", "8,100,99,1,1,1", "9,100,,2,5,10.01"],
    )
    return materialize(
        validate_deliveries(
            make_df(
                spark, "csv_records", delivery_records(good=VALID_DELIVERY, bad=invalid)
            )
        )
    )


def test_valid_delivery_passes_all_checks(report):
    valid_report_df = report.filter("delivery = 'good'")
    assert valid_report_df.count() == len(GATE_CHECKS) == 28
    raise_on_failures(valid_report_df)


def test_violations_are_counted_per_row(report):
    assert collect_failed_checks(report) == [
        ("duplicate_key", "categories", "category_id", 3),
        ("line_total", "sales_items", "line_total", 1),
        ("null_key", "categories", "category_id", 2),
        ("orphan", "sales_items", "product_id", 2),
    ]


def test_quality_gate_raises_with_failed_check_count(report):
    with pytest.raises(QualityError, match="4 failed check") as exc_info:
        raise_on_failures(report)
    assert exc_info.value.issue_count == 4


def test_line_totals_are_compared_in_cents_with_nulls_as_zero(spark):
    line_items = [
        (3, 0.10, 0.30),
        (None, 5, 0),
        (None, 5, None),
        (1, 1.015, 1.01),
        (2, 5, 10.01),
        (2, 5, None),
    ]
    mismatches_df = find_line_total_mismatches(
        make_df(
            spark, "quantity double, unit_price double, line_total double", line_items
        )
    )
    assert collect_sorted(mismatches_df, "expected_total", "actual_total") == [
        (10.0, 0.0),
        (10.0, 10.01),
    ]


@pytest.mark.parametrize(
    ("keys", "used", "expected"),
    [
        ([-1, 0, 63, 64, 2**63 - 1, -(2**63)], [64, None, -1], []),
        ([63], [-1, -1, 63, 127], [("orphan", "products", "category_id", 3)]),
        ([5, 5, 69], [5], [("duplicate_key", "categories", "category_id", 1)]),
        ([None], [None], [("null_key", "categories", "category_id", 1)]),
    ],
    ids=["sound", "orphans on the same bit", "repeat", "null"],
)
def test_bitmap_precheck_detects_all_key_violations(
    spark, tmp_path, keys, used, expected
):
    products = [product_row(key, category) for key, category in enumerate(used)]
    tables = {"categories": [(key, "Tea", None) for key in keys], "products": products}
    findings = validate_table_keys(Extract(spark, write_extract(tmp_path, tables)))
    assert (
        findings is None
        if not expected
        else collect_failed_checks(findings) == expected
    )


def test_strict_checks_detect_violations_masked_by_cleaning(spark, tmp_path):
    sales_tables = {
        "sales_transactions": [receipt_row(1, "2024-01-01", 3)],
        "sales_items": [line_item_row(1, 1, 1)],
    }
    categories = [(1, "Café", None), (2, "CAFE", None)]
    tables = dict(
        Extract(
            spark, write_extract(tmp_path, {**sales_tables, "categories": categories})
        )
    )
    schema = "product_id string, product_name string, category_id string, unit_price string, cost_price string"
    tables["products"] = make_df(
        spark, schema, [product_row(1)[:5], ("2.0", None, "1", "cheap", "-1")]
    )
    assert collect_failed_checks(validate_tables(tables, strict=True)) == [
        ("domain", "products", "unit_price", 1),
        ("missing_value", "products", "product_name", 1),
        ("transaction_total", "sales_transactions", "total_amount", 1),
        ("unique_key", "categories", "category_name", 1),
        ("value_rule", "products", "cost_price", 1),
    ]


def test_composed_and_decomposed_hangul_normalize_to_same_key(spark):
    texts = [
        "한글 가 힣 É",
        unicodedata.normalize("NFD", "한글 가 힣 É"),
        "한글 각 힣 É",
    ]
    keys = (
        make_df(spark, "name string", [(text,) for text in texts])
        .select(fold_case_and_accents("name"))
        .collect()
    )
    assert keys[0] == keys[1] != keys[2]


def test_detects_duplicate_transactions_across_midnight_in_any_line_order(spark):
    timestamps = [
        ("2024-01-01", "23:59:30"),
        ("2024-01-02", "00:01:30"),
        ("2024-01-02", "00:01:40"),
    ]
    receipts = [
        (key, None, 1, *timestamp, "Cash", 4, 0, 0, 4)
        for key, timestamp in enumerate(timestamps)
    ]
    basket_items = [(0, 1), (0, 2), (1, 2), (1, 1), (2, 1), (2, 2), (2, 2)]
    line_items = [line_item_row(key, *item) for key, item in enumerate(basket_items)]
    duplicates_df = find_duplicate_transactions(
        make_df(spark, "sales_transactions", receipts),
        make_df(spark, "sales_items", line_items),
    )
    assert collect_sorted(
        duplicates_df, "transaction_id", "previous_transaction_id", "gap_seconds"
    ) == [(1, 0, 120)]
