"""The quality gate: checks that data must pass before it can overwrite the raw layer.

There are 28 checks: null and duplicate primary keys in eight tables, eleven foreign keys, and line totals.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.cleaning.tables import clean_records, clean_table
from tillhouse.operators.frames import explode_variants, union_with_label
from tillhouse.quality import constraints
from tillhouse.quality.findings import CHECK_COLUMNS, Check, build_quality_report
from tillhouse.quality.keys import (
    KEY_CHECKS,
    KEY_FIELDS,
    validate_delivery_keys,
    validate_table_keys,
)
from tillhouse.quality.readings import ValidationProjection
from tillhouse.quality.table_constraints import validate_constraints
from tillhouse.quality.totals import (
    find_line_total_mismatches,
    find_transaction_total_mismatches,
)
from tillhouse.schema import INTEGER_TYPES, ITEMS, TABLES, TRANSACTIONS, Table

LINE_TOTAL = Check("line_total", ITEMS.name, "line_total")
TRANSACTION_TOTAL = Check("transaction_total", TRANSACTIONS.name, "total_amount")
GATE_CHECKS = (*KEY_CHECKS, LINE_TOTAL)


def validate_tables(
    tables: Mapping[str, DataFrame], *, strict: bool = False
) -> DataFrame:
    """Return the quality report for a set of tables after cleaning. Checks on missing columns report no violations.

    `strict` also checks the declared constraints on the uncleaned values, and reconciles transaction
    totals with their line items.
    """
    tables = {
        name: _select_declared_columns(tables[name], table)
        for name, table in TABLES.items()
    }
    cleaned_tables = (
        tables
        if _is_typed(tables)
        else {name: clean_table(tables[name], TABLES[name]) for name in TABLES}
    )
    items = cleaned_tables[ITEMS.name]
    checks = list(GATE_CHECKS)
    findings = [validate_table_keys(cleaned_tables)]
    if {"quantity", "unit_price", "line_total"} <= set(items.columns):
        findings.append(LINE_TOTAL.broken_by(find_line_total_mismatches(items)))
    if strict:
        mismatched_transactions = find_transaction_total_mismatches(
            cleaned_tables[TRANSACTIONS.name], items
        )
        findings += [
            *validate_constraints(tables),
            TRANSACTION_TOTAL.broken_by(mismatched_transactions),
        ]
        checks.append(TRANSACTION_TOTAL)
    return build_quality_report(
        findings, checks, items.sparkSession.range(1, numPartitions=1).select()
    )


def _select_declared_columns(df: DataFrame, table: Table) -> DataFrame:
    declared_columns = [name for name in df.columns if name in table.columns]
    return df if declared_columns == df.columns else df.select(declared_columns)


def _is_typed(tables: Mapping[str, DataFrame]) -> bool:
    """Return whether the validated columns are already typed, so cleaning would only reformat their values.

    Ids are much cheaper to compare as numbers.
    """
    id_types = {
        dtype
        for name in TABLES
        for column, dtype in tables[name].dtypes
        if column.endswith("_id")
    }
    amount_types = {
        dtype
        for column, dtype in tables[ITEMS.name].dtypes
        if not column.endswith("_id")
    }
    return id_types <= INTEGER_TYPES and "string" not in amount_types


def validate_deliveries(records: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the quality report for each CSV delivery, after id normalisation. Each record is split once.

    `strict` also checks the operational database's constraints, and reconciles transaction totals
    with their line items.
    """
    return validate_projection(
        ValidationProjection(records, keep_records=strict), strict=strict
    )


def validate_projection(
    projection: ValidationProjection, *, strict: bool = False
) -> DataFrame:
    """Build the `validate_deliveries` report from a projection. `strict` requires one built with `keep_records=True`."""
    scope_columns = ["delivery"]
    scopes_df = projection.deliveries.select("delivery")
    line_total_findings = explode_variants(
        projection.deliveries, scope_columns, [LINE_TOTAL.finding("wrong_lines")]
    )
    findings = [validate_delivery_keys(projection.ids(KEY_FIELDS)), line_total_findings]
    if not strict:
        return build_quality_report(findings, GATE_CHECKS, scopes_df)
    findings += _strict_findings(projection.rows, projection.modes)
    return build_quality_report(findings, [*GATE_CHECKS, TRANSACTION_TOTAL], scopes_df)


def _strict_findings(records: DataFrame, modes: DataFrame) -> list[DataFrame]:
    constraint_findings = {
        "missing_value": constraints.count_missing_values(records),
        "domain": constraints.count_domain_violations(records),
        "unique_key": constraints.count_unique_key_violations(records),
        "value_rule": constraints.count_rule_violations(records).withColumnRenamed(
            "rule_name", "column_name"
        ),
    }
    transactions, items = (
        clean_records(records, table, modes) for table in (TRANSACTIONS, ITEMS)
    )
    mismatched_transactions = find_transaction_total_mismatches(
        transactions, items, ["delivery"]
    )
    return [
        union_with_label(constraint_findings, "check_name").select(
            "delivery", *CHECK_COLUMNS, "violations"
        ),
        TRANSACTION_TOTAL.broken_by(mismatched_transactions, ["delivery"]),
    ]
