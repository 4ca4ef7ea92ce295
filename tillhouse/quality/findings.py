"""Shared result schema and failure handling for data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_variants, union_all

log = logging.getLogger(__name__)

CHECK_COLUMNS = ("check_name", "table_name", "column_name")


class Check(NamedTuple):
    name: str
    table: str
    column: str

    def finding(self, violations_sql: str) -> dict[str, str]:
        """Return the SQL expression for each column of a finding, given the expression for its violation count."""
        return {
            **{key: f"'{value}'" for key, value in zip(CHECK_COLUMNS, self)},
            "violations": f"bigint({violations_sql})",
        }

    def broken_by(
        self, violations_df: DataFrame, group_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return one finding per group, counting every row of `violations_df` as a violation."""
        return explode_variants(
            violations_df.groupBy(*group_columns).count(),
            group_columns,
            [self.finding("count")],
        )


class QualityError(ValueError):
    """Raised when data fails a quality gate. `issues` describes each failed check."""

    def __init__(self, issues: Sequence[str]):
        super().__init__(f"{len(issues)} failed check(s): {'; '.join(issues)}")
        self.issues = list(issues)
        self.issue_count = len(issues)


def build_quality_report(
    findings: Iterable[DataFrame | None], checks: Iterable[Check], scopes_df: DataFrame
) -> DataFrame:
    """Return the violation count of each check for each scope in `scopes_df`, including zero counts.

    `issue_count` is the number of failed checks in the scope, not the number of failed rows.
    """
    scope_columns = scopes_df.columns
    zero_counts_df = explode_variants(
        scopes_df, scope_columns, (check.finding("0") for check in checks)
    )
    # Findings are pre-aggregated to a few rows per check, so one shuffle by scope serves both the groupBy and the window.
    combined_df = union_all([zero_counts_df, *findings]).repartition(
        *(scope_columns or [1])
    )
    totals_df = combined_df.groupBy(*scope_columns, *CHECK_COLUMNS).agg(
        F.sum("violations").alias("violations")
    )
    return totals_df.withColumn(
        "issue_count",
        F.count_if(F.col("violations") > 0).over(Window.partitionBy(*scope_columns)),
    )


def log_failures(report: DataFrame) -> list[str]:
    """Log every failed check in a report and return the messages."""
    issues = []
    for row in report.filter("violations > 0").collect():
        prefix = f"delivery {row.delivery}: " if "delivery" in row else ""
        issues.append(
            f"{prefix}{row.check_name} on {row.table_name}.{row.column_name} in {row.violations} row(s)"
        )
    for issue in sorted(issues):
        log.warning("failed check: %s", issue)
    return sorted(issues)


def raise_on_failures(report: DataFrame) -> None:
    """Raise `QualityError`, with the issue count, if any check in the report failed."""
    if issues := log_failures(report):
        raise QualityError(issues)
