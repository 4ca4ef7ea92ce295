"""ETL jobs that extract, clean and validate data, and overwrite the raw layer only if every check passes."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleaning.tables import clean_records, clean_values, conform_raw
from tillhouse.concurrency import run_concurrently, map_concurrently
from tillhouse.operators.frames import (
    sum_partial_totals,
    explode_variants,
    count_rows,
    union_with_label,
)
from tillhouse.quality.findings import QualityError, log_failures
from tillhouse.quality.gate import LINE_TOTAL, validate_projection, validate_tables
from tillhouse.quality.inputs import (
    count_by_header,
    validate_header_counts,
    find_missing_inputs,
    find_missing_foreign_key_columns,
)
from tillhouse.quality.readings import ValidationProjection
from tillhouse.schema import TABLES, Table
from tillhouse.scratch import materialize
from tillhouse.sources.csv_files import read_csv_folder
from tillhouse.sources.csv_records import find_undeclared_columns
from tillhouse.sources.database import Database
from tillhouse.sources.layer import Layer
from tillhouse.sources.profiles import null_cells

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    audit: DataFrame
    """Rows read, failed checks and rows loaded, per table."""
    loaded: Layer | None
    """The part of the raw layer that this run overwrote, or None if it wrote nothing."""
    issues: list[str]
    """A message for each failed check."""


def load_csv_folder(
    spark: SparkSession, folder: str, target: str, *, strict: bool = False
) -> LoadResult:
    """Load a folder of CSV files whose headers must include all key columns. See `load_deliveries`."""
    records = read_csv_folder(spark, folder)
    return load_deliveries(
        records, Layer(spark, target), strict=strict, require_references=True
    )


def load_deliveries(
    records: DataFrame,
    raw_layer: Layer,
    *,
    strict: bool = False,
    whole_quantities: bool = False,
    require_references: bool = False,
) -> LoadResult:
    """Overwrite the raw tables of each readable delivery that passes validation, including undeclared columns.

    An `unreadable` or `rejected` delivery keeps its existing data in the raw layer. With `require_references`,
    a header missing a foreign key column makes the delivery unreadable; otherwise those values are treated as missing.
    See `quality.gate.validate_deliveries` for `strict`. `whole_quantities` validates line totals as they would be
    stored, with fractional quantities set to null. Each record is split into fields only once.
    """
    projection = ValidationProjection(
        records, whole_quantities=whole_quantities, keep_records=True
    )
    report, input_validation = run_concurrently(
        raw_layer.spark,
        lambda: materialize(validate_projection(projection, strict=strict)),
        lambda: _InputValidation(projection.rows, require_references),
    )
    report = report.join(input_validation.faults, "delivery", "left_anti")
    # Every report row includes its delivery's issue count, so filtering to one check gives one row per delivery.
    delivery_results = report.filter(F.col("check_name") == LINE_TOTAL.name)
    delivery_results = delivery_results.selectExpr(
        "delivery", "issue_count AS failed_checks"
    )
    valid_deliveries = delivery_results.filter("failed_checks = 0").select("delivery")
    failures, delivery_names, undeclared_cols = run_concurrently(
        raw_layer.spark,
        lambda: log_failures(report),
        lambda: [row.delivery for row in valid_deliveries.collect()],
        lambda: find_undeclared_columns(
            input_validation.headers.join(valid_deliveries, "delivery", "left_semi")
        ),
    )

    target_layer = raw_layer.for_deliveries(delivery_names) if delivery_names else None
    counts = [
        input_validation.inputs.selectExpr(
            "delivery", "table_name", "record_count AS rows_read", "0L AS rows_loaded"
        )
    ]
    if target_layer is not None:
        accepted_df = projection.rows.join(valid_deliveries, "delivery", "left_semi")

        def load_table(table: Table) -> DataFrame:
            cleaned_df = clean_records(
                accepted_df, table, projection.modes, undeclared_cols[table.name]
            )
            target_layer.replace(table.name, cleaned_df.drop("record_id"))
            return target_layer[table.name].selectExpr(
                "delivery", f"'{table.name}' AS table_name", "1L AS rows_loaded"
            )

        with target_layer.updating():
            counts += map_concurrently(raw_layer.spark, load_table, TABLES.values())

    status = "CASE WHEN failed_checks = 0 THEN 'loaded' WHEN failed_checks > 0 THEN 'rejected' ELSE 'unreadable' END"
    audit = (
        sum_partial_totals(counts, ["delivery", "table_name"])
        .join(delivery_results, "delivery", "left")
        .selectExpr(
            "delivery",
            "table_name",
            f"{status} AS status",
            "failed_checks",
            "rows_read",
            "rows_loaded",
        )
    )
    return LoadResult(audit, target_layer, input_validation.issues + failures)


class _InputValidation:
    """Detects unreadable deliveries from one record count by header, as `faults` rows and `issues` messages."""

    def __init__(self, parsed_records: DataFrame, require_references: bool):
        self.headers = materialize(count_by_header(parsed_records))
        self.inputs = materialize(validate_header_counts(self.headers, self.headers))
        self.faults = self.inputs.filter("status != 'ok'").selectExpr(
            "delivery", "status || ' in ' || table_name"
        )
        if require_references:
            message_expr = (
                "'table ' || table_name || ' lacks its reference ' || column_name"
            )
            self.faults = self.faults.union(
                find_missing_foreign_key_columns(self.headers).selectExpr(
                    "delivery", message_expr
                )
            )
        self.issues = sorted(
            f"delivery {name}: {error}" for name, error in self.faults.collect()
        )
        for issue in self.issues:
            log.warning("unreadable: %s", issue)


def load_database(
    database: Database, raw_layer: Layer, *, strict: bool = False
) -> LoadResult:
    """Load from a live database. Each table is read once, so the same rows are validated and stored."""
    snapshots = map_concurrently(
        raw_layer.spark,
        lambda table: materialize(database.read(table)),
        TABLES.values(),
    )
    return load_tables(dict(zip(TABLES, snapshots)), raw_layer, strict=strict)


def load_tables(
    source: Mapping[str, DataFrame], raw_layer: Layer, *, strict: bool = False
) -> LoadResult:
    """Overwrite the raw layer with the eight cleaned tables from `source`. Write nothing if any check fails."""
    if missing := find_missing_inputs(source):
        raise QualityError(missing)
    cleaned_tables = {
        name: clean_values(source[name], table) for name, table in TABLES.items()
    }
    report = materialize(validate_tables(source, strict=strict))
    issues = log_failures(report)

    failures = report.selectExpr(
        "table_name", "bigint(violations > 0) AS failed_checks", "0L AS rows_loaded"
    )
    if issues:
        profiles = union_with_label(
            {
                name: df.select(_profile_metrics(df))
                for name, df in cleaned_tables.items()
            }
        )
        return LoadResult(
            sum_partial_totals([profiles, failures], ["table_name"]), None, issues
        )

    observations = {name: Observation() for name in TABLES}
    observed_tables = {
        name: df.observe(observations[name], *_profile_metrics(df))
        for name, df in cleaned_tables.items()
    }
    raw_layer.replace_all(
        {name: conform_raw(df, TABLES[name]) for name, df in observed_tables.items()}
    )
    metrics = (
        {"table_name": f"'{name}'"}
        | {key: f"{n}L" for key, n in observations[name].get.items()}
        for name in TABLES
    )
    profiles = explode_variants(raw_layer.spark.range(1, numPartitions=1), [], metrics)
    loaded_counts = count_rows(
        {name: raw_layer[name] for name in TABLES}
    ).withColumnRenamed("row_count", "rows_loaded")
    return LoadResult(
        sum_partial_totals([profiles, failures, loaded_counts], ["table_name"]),
        raw_layer,
        issues,
    )


def _profile_metrics(df: DataFrame) -> list[Column]:
    return [F.expr("count(*) AS rows_read"), F.expr(f"{null_cells(df)} AS null_cells")]
