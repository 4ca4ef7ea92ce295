"""Run the warehouse jobs from a shell or a scheduler.

A target is a folder in which each job keeps its layers, such as `raw`, `warehouse` and `results`. The
exit status is 0 on success, 3 if the data failed a check, and another number on any other error.
"""

from __future__ import annotations

import argparse
import configparser
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import QUERIES
from tillhouse.folders import Folder
from tillhouse.period import CALENDAR, REPORT_YEAR, Period
from tillhouse.plans import etl, operational, warehouses
from tillhouse.plans.incremental import CurrentWarehouse
from tillhouse.plans.refresh import (
    Target,
    refresh_from_csv_folder,
    refresh_keyed,
    resumable_refresh,
)
from tillhouse.plans.report import publish_report
from tillhouse.quality.findings import QualityError
from tillhouse.schema import TABLES
from tillhouse.session import build_session
from tillhouse.sources.csv_export import export_tables
from tillhouse.sources.database import Database
from tillhouse.sources.extract import Extract
from tillhouse.sources.layer import Layer
from tillhouse.sources.profiles import table_profiles
from tillhouse.streaming.changes import CategoryReturns, ChangeMonitor, RefundSettlement
from tillhouse.streaming.ingest import CsvIngest
from tillhouse.streaming.sales import LineFact, MonthlyStoreSales
from tillhouse.warehouse import erasure
from tillhouse.warehouse.dated import DatedTable

SUCCESS, CHECK_FAILED = 0, 3
MAX_DISPLAY_ROWS = 200
STREAM_JOBS = {
    "csv_ingest": CsvIngest,
    "monthly_sales": MonthlyStoreSales,
    "fact_sales_item": LineFact,
    "category_returns": CategoryReturns,
    "change_monitor": ChangeMonitor,
    "refund_settlement": RefundSettlement,
}

Command = Callable[[SparkSession, argparse.Namespace], int]


def load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Clean and check a source, and replace the raw layer if it passes."""
    raw = Target.at(spark, options.target).raw
    if options.csv:
        result = etl.load_csv_folder(
            spark, options.csv, raw.folder.path, strict=options.strict
        )
    elif options.database:
        result = etl.load_database(
            _database_from_config(spark, options.database), raw, strict=options.strict
        )
    else:
        result = etl.load_tables(
            Extract(spark, options.extract), raw, strict=options.strict
        )
    return _report_result(result.audit, result.issues)


def bulk_load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load CSV files into the operational tables, setting aside the records that break a constraint."""
    database = (
        _database_from_config(spark, options.database) if options.database else None
    )
    return _report_result(
        operational.load_csv_folder(
            spark, options.csv, f"{options.target}/operational", database
        )
    )


def build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild the star schema from the raw layer."""
    target = _build_target(spark, options)
    warehouses.build_star(target.raw, target.warehouse, options.period, options.by_date)
    return _report_result(warehouses.audit_star(target.warehouse))


def build_keyed(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild the partitioned, clustered star schema with surrogate keys from the raw layer."""
    target = _build_target(spark, options)
    if not options.extract:
        warehouses.build_keyed_from_raw(target.raw, target.keyed, options.period)
    elif (
        result := refresh_keyed(Extract(spark, options.extract), target, options.period)
    ).issues:
        return _report_result(result.audit, result.issues)
    return _report_result(warehouses.audit_keyed(target.keyed))


def compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge the small files of a date-partitioned fact table, leaving tidy days alone."""
    table = DatedTable(
        Folder(spark, options.table),
        options.date_column,
        options.key,
        options.cluster_by,
    )
    print(f"rewrote {len(table.compact(options.rows_per_file))} day(s)")
    return SUCCESS


def erase(spark: SparkSession, options: argparse.Namespace) -> int:
    """Erase closed loyalty accounts from a layer of operational tables and change logs."""
    layer = Layer(spark, options.layer)
    return _report_result(
        erasure.audit_erasure(layer, erasure.erase_closed_accounts(layer))
    )


def publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Name the tables of a layer in Spark's catalog, for SQL users."""
    Layer(spark, options.layer).publish(options.schema)
    return SUCCESS


def report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish the sales and returns report of a period from the warehouse."""
    target = _build_target(spark, options)
    return _report_result(
        publish_report(target.warehouse, target.results, options.start, options.end)
    )


def refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Take CSV files through the raw layer and the warehouse to the stored sales and returns results."""
    result, _ = refresh_from_csv_folder(
        spark, options.csv, options.target, options.start, options.end
    )
    return _report_result(result.audit, result.issues)


def resume(spark: SparkSession, options: argparse.Namespace) -> int:
    """Copy a trusted extract to the raw layer and build the warehouse, skipping what this run has stored."""
    written = resumable_refresh(
        Extract(spark, options.extract),
        Target.at(spark, options.target),
        options.run_id,
    )
    print(f"wrote {', '.join(written) or 'nothing'}")
    return SUCCESS


def merge(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge an extract's change logs, or its differences from the previous extract, into the current tables."""
    warehouse = CurrentWarehouse(Folder(spark, options.target) / "current")
    extract = Extract(spark, options.extract)
    warehouse.seed(extract)
    if options.previous:
        warehouse.apply_differences(
            Extract(spark, options.previous), extract, options.version
        )
    else:
        warehouse.apply(extract)
    return _report_result(warehouse.audit())


def stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a streaming job on the files in a landing folder, resuming where it last stopped."""
    kind = STREAM_JOBS[options.job]
    folder = Folder(spark, options.target) / "streams" / options.job
    job = (
        kind(folder, Extract(spark, options.extract))
        if kind is CategoryReturns
        else kind(folder)
    )
    job.follow(options.landing, options.every).awaitTermination()
    return SUCCESS


def export(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write the operational tables of an extract as canonical CSV, and profile the files."""
    extract = Extract(spark, options.extract)
    return _report_result(
        table_profiles(
            export_tables(
                spark, {name: extract[name] for name in TABLES}, options.output
            )
        )
    )


def query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named query on an extract, and store its result as Parquet or show its first rows."""
    result = QUERIES[options.name](spark, options.extract, **_query_dates(options))
    if not options.output:
        return _report_result(result)
    result.write.parquet(options.output)
    return SUCCESS


def _query_dates(options: argparse.Namespace) -> dict[str, Period | date]:
    return {
        name: value for name in ("period", "as_of") if (value := getattr(options, name))
    }


def _report_result(rows: DataFrame, issues: Sequence[str] = ()) -> int:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)
    return CHECK_FAILED if issues else SUCCESS


def _build_target(spark: SparkSession, options: argparse.Namespace) -> Target:
    target = Target.at(spark, options.target)
    return (
        target
        if options.delivery is None
        else target.for_deliveries([options.delivery])
    )


def _database_from_config(spark: SparkSession, path: str) -> Database:
    """From a file with `url` and further JDBC options under `[jdbc]`, and other table names under `[tables]`."""
    settings = configparser.ConfigParser(interpolation=None)
    settings.optionxform = str
    settings.read_string(Path(path).read_text(encoding="utf-8"))
    jdbc = dict(settings["jdbc"])
    names: Mapping[str, str] = settings["tables"] if "tables" in settings else {}
    return Database(spark, jdbc.pop("url"), jdbc, dict(names))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name it"
    )
    parser.set_defaults(start=None, end=None)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in folders:
            added.add_argument(f"--{name}", required=True, metavar="FOLDER")
        return added

    loading = command(load, "target")
    source = loading.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--csv",
        metavar="FOLDER",
        help="headed CSV files; the folder's name names the delivery",
    )
    source.add_argument(
        "--extract", metavar="FOLDER", help="one Parquet file or folder per table"
    )
    source.add_argument(
        "--database", metavar="FILE", help="an INI file with the JDBC settings"
    )
    loading.add_argument(
        "--strict",
        action="store_true",
        help="also check declared constraints and receipt totals",
    )

    building = _add_date_arguments(command(build, "target"), CALENDAR)
    building.add_argument(
        "--by-date", action="store_true", help="partition the facts by day"
    )
    keyed_source = _add_date_arguments(
        command(build_keyed, "target"), CALENDAR
    ).add_mutually_exclusive_group()
    keyed_source.add_argument(
        "--extract",
        metavar="FOLDER",
        help="check this extract and load it as raw layer first",
    )
    for step in (
        building,
        keyed_source,
        _add_date_arguments(command(report, "target"), REPORT_YEAR),
    ):
        step.add_argument(
            "--delivery",
            help="the delivery to work on, if the target was loaded from CSV",
        )
    _add_date_arguments(command(refresh, "csv", "target"), REPORT_YEAR)
    command(resume, "extract", "target").add_argument("--run-id", required=True)
    command(publish, "layer").add_argument("--schema", required=True)
    command(bulk_load, "csv", "target").add_argument(
        "--database", metavar="FILE", help="append the sound rows here"
    )
    command(export, "extract", "output")
    command(erase, "layer")

    compacting = command(compact, "table")
    compacting.add_argument("--date-column", default="transaction_date")
    compacting.add_argument("--key", default="transaction_id")
    compacting.add_argument(
        "--cluster-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="the order within a day",
    )
    compacting.add_argument("--rows-per-file", type=int, default=1_000_000)

    merging = command(merge, "extract", "target")
    merging.add_argument(
        "--previous",
        metavar="FOLDER",
        help="the extract of the last run, if there are no logs",
    )
    merging.add_argument(
        "--version",
        type=int,
        help="with --previous: the change number, by default the next",
    )

    streaming = command(stream, "landing", "target")
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute', say",
    )
    streaming.add_argument(
        "--extract",
        metavar="FOLDER",
        help="the extract that category_returns starts from",
    )

    querying = _add_date_arguments(command(query, "extract"), None)
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    querying.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="DATE",
        help="the last day that a monitor checks",
    )
    querying.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )
    return parser


def _add_date_arguments(
    command: argparse.ArgumentParser, default: Period | None
) -> argparse.ArgumentParser:
    command.add_argument(
        "--start",
        metavar="DATE",
        default=default and str(default.start),
        help="the first day",
    )
    command.add_argument(
        "--end",
        metavar="DATE",
        default=default and str(default.end),
        help="the last day",
    )
    return command


def _validate_options(options: argparse.Namespace) -> argparse.Namespace:
    """The options with their `period`; raises ValueError if they do not fit together."""
    if (options.start is None) != (options.end is None):
        raise ValueError("--start and --end go together")
    options.period = options.start and Period.parse(options.start, options.end)
    if options.run is query:
        if (
            unwanted := _query_dates(options).keys()
            - signature(QUERIES[options.name]).parameters.keys()
        ):
            raise ValueError(f"{options.name} takes no {' or '.join(sorted(unwanted))}")
    if options.run is merge and options.version is not None and not options.previous:
        raise ValueError("--version needs --previous")
    if (
        options.run is stream
        and STREAM_JOBS[options.job] is CategoryReturns
        and not options.extract
    ):
        raise ValueError(f"{options.job} needs --extract")
    return options


def main(arguments: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    try:
        options = _validate_options(parser.parse_args(arguments))
    except ValueError as mistake:
        parser.error(str(mistake))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        return options.run(build_session(options.master), options)
    except QualityError as failure:
        logging.error("%s", failure)
        return CHECK_FAILED
