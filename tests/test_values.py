"""Tests comparing the value parsers and text helpers with plain Python. The malformed inputs are synthetic."""

from __future__ import annotations

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_FIELDS
from tests.support import make_df, collect_sorted
from tillhouse.functions import values
from tillhouse.functions.display import format_for_display
from tillhouse.functions.money import cast_money_to_decimal
from tillhouse.functions.text import fold_case_and_accents, normalize_label


def read(spark, sql_expr: str, texts) -> dict:
    return dict(
        make_df(spark, "text string", [(text,) for text in texts])
        .select("text", F.expr(sql_expr))
        .collect()
    )


def exact_number(text: str) -> Decimal | None:
    text = text.strip(" \t\r\n")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return Decimal(text) if Decimal(text).copy_abs() < 10**20 else None


@pytest.fixture(scope="module")
def numerals() -> dict[str, Decimal | None]:
    rng = Random(3)
    parts = (
        ["", "", " ", "\t"],
        ["", "", "+", "-"],
        ["", "0", "007", "12", "500", "9007199254740993", "9" * 20, "1" + "0" * 20],
        ["", "", ".", ".0", ".5", ".005", ".125000", "." + "0" * 40 + "1"],
        ["", "", "", "e0", "E+2", "e-2", "e19", "e-400", "e400", "e", "f"],
        ["", "", " ", "\r\n"],
    )
    texts = {"".join(map(rng.choice, parts)) for _ in range(3_000)} | set(
        EDGE_CASE_FIELDS
    )
    return {text: exact_number(text) for text in texts}


def test_numbers_are_parsed_without_rounding(spark, numerals):
    expected = {
        text: None if value is None else float(value)
        for text, value in numerals.items()
    }
    assert read(spark, values.number("text"), numerals) == expected


def test_integers_keep_full_precision(spark, numerals):
    integers = {
        text: str(int(value))
        for text, value in numerals.items()
        if value is not None and value == int(value)
    }
    assert (
        read(spark, values.whole_text("text"), numerals)
        == dict.fromkeys(numerals) | integers
    )


def test_money_is_rounded_half_up_and_null_on_overflow(spark, numerals):
    with localcontext(prec=100, rounding=ROUND_HALF_UP):
        rounded = {
            text: round(value, 2)
            for text, value in numerals.items()
            if value is not None
        }
    in_range = {text: value for text, value in rounded.items() if abs(value) < 10**10}
    assert (
        read(spark, values.decimal("text", "decimal(12,2)"), numerals)
        == dict.fromkeys(numerals) | in_range
    )


def test_float_amounts_cast_to_decimals_matching_their_string_form(spark):
    amounts = ["0.1", "-19.99", "1.015", "999999999999.99", "1e19", "0", "1e-7"]
    df = make_df(spark, "text string, amount double", zip(amounts, amounts))
    assert dict(cast_money_to_decimal(df).collect()) == {
        text: Decimal(text) for text in amounts
    }


def test_date_parser_accepts_only_valid_iso_dates(spark):
    valid = ["2024-02-29", " 2024-02-29\r", "2024-02-29T25:00", "2024-02-29 soon"]
    invalid = [
        "2023-02-29",
        "2024",
        "2024-2-9",
        "29/02/2024",
        "2024-02-29x",
        "0000-01-01",
        "",
    ]
    expected = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid)
    assert read(spark, values.day("text"), expected) == expected


def test_boolean_parser_accepts_only_supported_literals(spark):
    expected = {
        **dict.fromkeys(["TRUE", "1", "\tYes\t", "y"], True),
        **dict.fromkeys(["False", "0", "no\r", "N"], False),
        **dict.fromkeys(["t", "1.0", "", "yes no"]),
    }
    assert read(spark, values.boolean("text"), expected) == expected


def test_time_parser_accepts_only_strict_hh_mm_ss(spark):
    expected = {"23:59:59": "23:59:59"} | dict.fromkeys(
        ["24:00:00", "9:00:00", " 09:00:00", "09:00:00\n", "09:60:00"]
    )
    assert read(spark, values.time_of_day("text"), expected) == expected


def test_folding_ignores_case_and_accents_but_not_spaces(spark):
    expected = {
        "CAFÉ": "cafe",
        "cafe\u0301": "cafe",
        "Cafe ": "cafe ",
        "Øl": "øl",
        "ÅNGSTRÖM": "angstrom",
    }
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", fold_case_and_accents("text")).collect()) == expected


def test_labels_are_lowercased_and_trimmed(spark):
    assert collect_sorted(
        make_df(spark, "text string", [(" \tGift  CARD\r\n",)]).select(
            normalize_label("text")
        )
    ) == [("gift  card",)]


def test_display_formats_floats_with_thousands_separators_and_nulls_as_dashes(spark):
    df = make_df(
        spark,
        "a double, b double, c bigint, d date, e string",
        [(1234.5, 0.125, 1200, "2024-01-01", None)],
    )
    assert collect_sorted(format_for_display(df)) == [
        ("1,234.50", "0.12", "1200", "2024-01-01", "-")
    ]
