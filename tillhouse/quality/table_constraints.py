"""Constraint validation for typed tables, such as those from an extract or a database.

All row-level checks share a single pass over each table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.cleaning.tables import apply_defaults
from tillhouse.functions import values
from tillhouse.functions.text import fold_case_and_accents
from tillhouse.operators.frames import explode_variants
from tillhouse.quality.findings import Check
from tillhouse.schema import INTEGER_TYPES, TABLES, Field, Kind, Table


def validate_constraints(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return violation counts, including zeros, for each non-nullable column, domain, value rule and unique key."""
    findings = []
    for name, table in TABLES.items():
        typed_df = _with_declared_types(apply_defaults(tables[name], table), table)
        findings.append(_check_row_constraints(typed_df, table))
        if table.unique:
            findings.append(_check_unique_key(typed_df, table))
    return findings


def _with_declared_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast each column to its declared type (null on failure) and flag non-null source values in `has_<column>`."""
    source_types, select_exprs = dict(df.dtypes), []
    for field in table.fields:
        if field.name in source_types:
            source_sql = field.name
            cast_sql = _cast_to_declared_type(field, source_types[field.name])
        else:
            source_sql = cast_sql = f"cast(NULL AS {field.domain.sql_type})"
        select_exprs += [
            f"{source_sql} IS NOT NULL AS has_{field.name}",
            f"{cast_sql} AS {field.name}",
        ]
    return df.selectExpr(*select_exprs)


def _cast_to_declared_type(field: Field, source_type: str) -> str:
    # JDBC reads TIME columns as timestamps.
    compatible_types = {
        Kind.WHOLE: INTEGER_TYPES,
        Kind.TIME: {"timestamp", "timestamp_ntz"},
    }
    if source_type in compatible_types.get(field.kind, {field.domain.sql_type}):
        return field.name
    return values.cast_to_domain(f"string({field.name})", field.domain)


def _check_row_constraints(df: DataFrame, table: Table) -> DataFrame:
    violations = {
        Check("value_rule", table.name, name): f"NOT ({rule})"
        for name, rule in table.rules.items()
    }
    for field in table.fields:
        in_domain_sql = values.in_domain(field.name, field.domain)
        violations[Check("domain", table.name, field.name)] = (
            f"has_{field.name} AND NOT {in_domain_sql}"
        )
        if not field.nullable:
            violations[Check("missing_value", table.name, field.name)] = (
                f"NOT has_{field.name}"
            )
    counts_df = df.selectExpr(
        *(
            f"count_if({sql}) AS {check.name}_{check.column}"
            for check, sql in violations.items()
        )
    )
    return explode_variants(
        counts_df,
        [],
        (check.finding(f"{check.name}_{check.column}") for check in violations),
    )


def _check_unique_key(df: DataFrame, table: Table) -> DataFrame:
    key_cols = (
        name if table.field(name).is_id else fold_case_and_accents(name)
        for name in table.unique
    )
    counts_df = df.dropna(subset=table.unique).groupBy(*key_cols).count()
    check = Check("unique_key", table.name, ",".join(table.unique))
    return explode_variants(
        counts_df.selectExpr("coalesce(sum(count - 1), 0) AS repeats"),
        [],
        [check.finding("repeats")],
    )
