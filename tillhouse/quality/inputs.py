"""Detect structural errors that make a delivery unreadable and block all other checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_variants
from tillhouse.schema import TABLES
from tillhouse.sources.csv_records import deliveries, header_contains_sql, split_lines


def fill_missing_tables(counts_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return counts by `delivery` and `table_name` for all eight tables, filling missing counts with zero."""
    expected_df = explode_variants(
        deliveries(records),
        ["delivery"],
        ({"table_name": f"'{name}'"} for name in TABLES),
    )
    return expected_df.join(counts_df, ["delivery", "table_name"], "left").fillna(0)


def validate_required_inputs(records: DataFrame) -> DataFrame:
    """Check, per delivery, that each table is present, its header includes the primary key, and its records parse."""
    return validate_header_counts(count_by_header(split_lines(records)), records)


def count_by_header(split_records: DataFrame) -> DataFrame:
    """Return the `record_count` and `malformed_count` of split records by `delivery`, `table_name` and `header`."""
    agg_exprs = ("count(*) AS record_count", "count_if(malformed) AS malformed_count")
    return split_records.groupBy("delivery", "table_name", "header").agg(
        *map(F.expr, agg_exprs)
    )


def validate_header_counts(
    header_counts: DataFrame, expected_deliveries: DataFrame
) -> DataFrame:
    """Build the `validate_required_inputs` result from `count_by_header` output, for each expected delivery."""
    has_key_clauses = " ".join(
        f"WHEN '{name}' THEN {header_contains_sql(table.key)}"
        for name, table in TABLES.items()
    )
    agg_exprs = (
        "sum(record_count) AS record_count",
        "sum(malformed_count) AS malformed_count",
        f"sum(if(NOT CASE table_name {has_key_clauses} END, record_count, 0)) AS keyless_count",
    )
    counts_df = header_counts.groupBy("delivery", "table_name").agg(
        *map(F.expr, agg_exprs)
    )
    status_sql = """CASE WHEN record_count = 0 THEN 'missing_table' WHEN keyless_count > 0 THEN 'missing_key_column'
        WHEN malformed_count > 0 THEN 'malformed' ELSE 'ok' END AS status"""
    return fill_missing_tables(counts_df, expected_deliveries).selectExpr(
        "*", status_sql
    )


def find_missing_foreign_key_columns(records: DataFrame) -> DataFrame:
    """Return the `delivery`, `table_name` and `column_name` of each foreign key missing from any of its table's headers."""
    when_clauses = []
    for name, table in TABLES.items():
        missing_keys_sql = ", ".join(
            f"if({header_contains_sql(parent.key)}, NULL, '{parent.key}')"
            for parent in table.parents
        )
        when_clauses.append(f"WHEN '{name}' THEN array({missing_keys_sql})")
    headers_df = records.select("delivery", "table_name", "header").distinct()
    missing_df = headers_df.withColumn(
        "column_name", F.expr(f"explode(CASE table_name {' '.join(when_clauses)} END)")
    )
    return missing_df.drop("header").dropna().distinct()


def find_missing_inputs(tables: Mapping[str, DataFrame]) -> list[str]:
    """Return a message for each missing table, primary key column and foreign key column."""
    issues = []
    for name, table in TABLES.items():
        if name not in tables:
            issues.append(f"table {name} is missing")
            continue
        key_roles = {table.key: "key"} | {
            parent.key: "reference" for parent in table.parents
        }
        issues += [
            f"table {name} lacks its {key_roles[key]} {key}"
            for key in key_roles
            if key not in tables[name].columns
        ]
    return issues
