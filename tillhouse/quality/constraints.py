"""Check the operational database's constraints on CSV deliveries that bypass the database.

Each check parses a record once, skips malformed records, and includes zero counts in its result.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import values
from tillhouse.functions.text import fold_case_and_accents
from tillhouse.operators.frames import (
    sum_partial_totals,
    with_columns_no_inline,
    explode_variants,
)
from tillhouse.schema import FIELDS, TABLES, Field, Kind, Table
from tillhouse.sources.csv_records import (
    case_by_field_sql,
    cells,
    deliveries,
    fill_missing_column_counts,
    select_text_columns,
)

_SCOPE_COLUMNS = ["delivery", "table_name"]


def count_missing_values(records: DataFrame) -> DataFrame:
    """Count missing values in each non-nullable column. A column with a default may be omitted from the header."""
    required_fields = [field for field in FIELDS if not field.nullable]
    is_required_sql = case_by_field_sql(
        {
            field: "true" if field.default is None else "named"
            for field in required_fields
        }
    )
    counts_df = (
        cells(records, required_fields, ["delivery"])
        .groupBy("delivery", "field_no")
        .agg(
            F.expr("count(*) AS rows_checked"),
            F.expr(f"count_if(value IS NULL AND {is_required_sql}) AS violations"),
        )
    )
    return fill_missing_column_counts(counts_df, records, required_fields).fillna(0)


def count_domain_violations(records: DataFrame) -> DataFrame:
    """Count values that violate their column's declared type, range, precision or length."""
    integer_text_sql = case_by_field_sql(
        {
            field: values.whole_text("value")
            for field in FIELDS
            if field.kind is Kind.WHOLE
        }
    )
    is_valid_sql = case_by_field_sql({field: _in_domain_sql(field) for field in FIELDS})
    counts_df = (
        with_columns_no_inline(
            cells(records, keep=["delivery"]).filter("value IS NOT NULL"),
            {"whole": integer_text_sql},
        )
        .groupBy("delivery", "field_no")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr(f"count_if(NOT {is_valid_sql}) AS violations"),
        )
    )
    return fill_missing_column_counts(counts_df, records, FIELDS).fillna(0)


def _in_domain_sql(field: Field) -> str:
    domain = field.domain
    cast_sql = (
        f"try_cast(whole AS {domain.sql_type})"
        if field.kind is Kind.WHOLE
        else values.cast_to_domain("value", domain)
    )
    return values.in_domain(cast_sql, domain)


def count_unique_key_violations(records: DataFrame) -> DataFrame:
    """Count duplicates of each unique key.

    Text comparison ignores case and accents, ids are compared numerically, and null keys are skipped.
    """
    tables = {name: table for name, table in TABLES.items() if table.unique}
    key_columns = list(
        dict.fromkeys(name for table in tables.values() for name in table.unique)
    )
    key_clauses = " ".join(
        f"WHEN '{name}' THEN {_unique_key_sql(table)}" for name, table in tables.items()
    )
    counts_df = (
        with_columns_no_inline(
            select_text_columns(records, tables, key_columns, _SCOPE_COLUMNS),
            {"key": f"CASE table_name {key_clauses} END"},
        )
        .filter("key IS NOT NULL")
        .groupBy(*_SCOPE_COLUMNS, fold_case_and_accents("key"))
        .count()
        .filter("count > 1")
        .groupBy(*_SCOPE_COLUMNS)
        .agg(
            F.expr("count(*) AS repeated_keys"), F.expr("sum(count - 1) AS violations")
        )
    )
    labels = (
        {"table_name": f"'{t.name}'", "column_name": f"'{','.join(t.unique)}'"}
        for t in tables.values()
    )
    return (
        explode_variants(deliveries(records), ["delivery"], labels)
        .join(counts_df, _SCOPE_COLUMNS, "left")
        .fillna(0)
    )


def _unique_key_sql(table: Table) -> str:
    return " || ',' || ".join(
        values.exact_number_key(name) if table.field(name).is_id else name
        for name in table.unique
    )


def count_rule_violations(records: DataFrame) -> DataFrame:
    """Count violations of each declared rule. Numbers are compared unrounded; missing and unparseable values pass."""
    tables = [table for table in TABLES.values() if table.rules]
    zero_counts_df = explode_variants(
        deliveries(records),
        ["delivery"],
        (_rule_row(t, name, "0L") for t in tables for name in t.rules),
    )
    return sum_partial_totals(
        [
            zero_counts_df,
            *(_count_table_rule_violations(records, table) for table in tables),
        ],
        [*_SCOPE_COLUMNS, "rule_name"],
    )


def _count_table_rule_violations(records: DataFrame, table: Table) -> DataFrame:
    rule_tokens = set(re.findall(r"\w+", " ".join(table.rules.values())))
    operands = {
        field.name: _operand(field)
        for field in table.fields
        if field.name in rule_tokens
    }
    parsed_df = with_columns_no_inline(
        select_text_columns(records, [table.name], list(operands), ["delivery"]),
        operands,
    )
    agg_exprs = (
        F.expr(f"count_if(NOT ({rule})) AS {name}")
        for name, rule in table.rules.items()
    )
    counts_df = parsed_df.groupBy("delivery").agg(*agg_exprs)
    return explode_variants(
        counts_df, ["delivery"], (_rule_row(table, name, name) for name in table.rules)
    )


def _rule_row(table: Table, rule_name: str, violations_sql: str) -> dict[str, str]:
    return {
        "table_name": f"'{table.name}'",
        "rule_name": f"'{rule_name}'",
        "violations": violations_sql,
    }


def _operand(field: Field) -> str:
    return (
        values.day(field.name) if field.kind is Kind.DATE else values.number(field.name)
    )
