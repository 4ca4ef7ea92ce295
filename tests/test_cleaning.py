"""Tests for cleaning string and typed columns. Phone numbers and corrupt values are synthetic test data."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import make_df, collect_sorted
from tillhouse.cleaning.ids import normalize_ids
from tillhouse.cleaning.tables import (
    apply_defaults,
    clean_table,
    coerce_dates,
    normalize_phone,
)
from tillhouse.schema import CATEGORIES, CUSTOMERS, ITEMS, PRODUCTS, TRANSACTIONS


def make_indexed_df(spark, column_ddl: str, values: list):
    return make_df(spark, f"place bigint, {column_ddl}", enumerate(values))


def second_column(df) -> list:
    return [row[1] for row in collect_sorted(df)]


@pytest.mark.parametrize(
    ("delivered", "expected"),
    [
        (
            ["1.0", "007", "A7", None, "9007199254740993"],
            ["1", "7", None, None, "9007199254740993"],
        ),
        (["1.5", "007"], ["1.5", "007"]),
        (["A", "B"], ["A", "B"]),
    ],
    ids=["whole numbers", "one fraction", "no number"],
)
def test_ids_are_normalized_per_column(spark, delivered, expected):
    assert (
        second_column(
            normalize_ids(
                make_indexed_df(spark, "category_id string", delivered), CATEGORIES
            )
        )
        == expected
    )


def test_ids_are_normalized_independently_per_delivery(spark):
    df = make_df(
        spark,
        "delivery string, category_id string",
        [("a", "1.0"), ("b", "1.0"), ("b", "2.5")],
    )
    assert collect_sorted(normalize_ids(df, CATEGORIES, ["delivery"])) == [
        ("a", "1"),
        ("b", "1.0"),
        ("b", "2.5"),
    ]


def test_phones_are_normalized_to_integer_strings_or_null(spark):
    phones_df = make_indexed_df(
        spark, "phone string", ["+15550100", "0555", "555-0100", "5.5"]
    )
    assert second_column(normalize_phone(phones_df)) == ["15550100", "555", None, None]


def test_dates_are_parsed_with_explicit_format(spark):
    dates_df = make_indexed_df(
        spark, "day string", ["29/02/2024", "30/02/2024", "junk"]
    )
    assert second_column(coerce_dates(dates_df, ["day"], "dd/MM/yyyy")) == [
        date(2024, 2, 29),
        None,
        None,
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = apply_defaults(
        make_df(spark, "product_id bigint, stock_quantity bigint", [(1, None)]),
        PRODUCTS,
    )
    assert collect_sorted(df, "stock_quantity", "is_active") == [(None, True)]


def test_skips_missing_columns_and_preserves_undeclared_columns(spark):
    schema = "product_id double, unit_price string, is_active string, note string"
    df = make_df(spark, schema, [(7, "1e1", " Y", "007")])
    assert collect_sorted(clean_table(df, PRODUCTS)) == [("7", 10.0, True, "007")]


def test_normalizes_undeclared_ids_and_casts_other_numeric_columns_to_double(spark):
    schema = "product_id string, supplier_id double, batch_id bigint, shelf_id string, weight bigint, phone string"
    df = make_df(spark, schema, [("1.0", 7, 8, "A7", 3, "555-0100")]).withColumnRenamed(
        "weight", "it's `net.kg`"
    )
    cleaned_df = clean_table(df, PRODUCTS)
    assert (
        cleaned_df.columns == df.columns
        and dict(cleaned_df.dtypes)["it's `net.kg`"] == "double"
    )
    assert collect_sorted(cleaned_df) == [("1", "7", "8", "A7", 3.0, "555-0100")]


def test_database_time_is_formatted_as_string(spark):
    df = make_df(
        spark,
        "transaction_id bigint, transaction_time timestamp_ntz",
        [(1, "1970-01-01 10:11:12")],
    )
    assert collect_sorted(clean_table(df, TRANSACTIONS)) == [("1", "10:11:12")]


@pytest.mark.parametrize(
    ("table", "column", "delivered", "expected"),
    [
        (ITEMS, "quantity double", [2.0, 2.5, "nan", 1e30], [2, None, None, None]),
        (ITEMS, "unit_price double", [2.5, "nan", "inf"], [2.5, None, None]),
        (ITEMS, "item_id decimal(12,2)", [7], ["7"]),
        (PRODUCTS, "is_active bigint", [1, 0, 2], [True, False, None]),
        (CUSTOMERS, "phone double", [5550100123.0, 5.5], ["5550100123", None]),
    ],
    ids=["quantity", "money", "id", "flag", "phone"],
)
def test_inferred_numeric_types_follow_same_rules_as_strings(
    spark, table, column, delivered, expected
):
    assert (
        second_column(clean_table(make_indexed_df(spark, column, delivered), table))
        == expected
    )
