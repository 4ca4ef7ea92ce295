"""Full refreshes from the source through the raw layer to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.returns import returns_analysis
from tillhouse.analytics.sales import sales_metrics
from tillhouse.cleaning.tables import clean_table
from tillhouse.concurrency import map_concurrently
from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.operators.frames import sum_partial_totals, union_with_label
from tillhouse.period import CALENDAR, Period
from tillhouse.plans.etl import LoadResult, load_deliveries, load_tables
from tillhouse.plans.warehouses import build_keyed_from_raw, build_star
from tillhouse.schema import TABLES
from tillhouse.sources.csv_files import read_csv_folder
from tillhouse.sources.layer import Layer
from tillhouse.warehouse.star import StarSchema

_RUN_MARKER = "_REFRESHED_BY"


@dataclass(frozen=True)
class Target:
    """The output layers of a refresh, stored under one root folder."""

    raw: Layer
    warehouse: Layer
    results: Layer
    keyed: Layer
    """Surrogate keys are assigned over a single source, so this layer is never partitioned by delivery."""

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Target:
        return cls(
            *(
                Layer(spark, f"{path}/{name}")
                for name in ("raw", "warehouse", "results", "keyed")
            )
        )

    def for_deliveries(self, names: Collection[str]) -> Target:
        return Target(
            *(
                layer.for_deliveries(names)
                for layer in (self.raw, self.warehouse, self.results)
            ),
            self.keyed,
        )


def refresh_from_csv_folder(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    start_date: str,
    end_date: str,
) -> tuple[LoadResult, Layer | None]:
    """Refresh from a folder of CSV files with headers for the period between two ISO dates."""
    period = Period.parse(start_date, end_date)
    return refresh_deliveries(
        read_csv_folder(spark, source_path),
        Target.at(spark, target_path),
        period,
        require_references=True,
    )


def refresh_deliveries(
    records: DataFrame,
    target: Target,
    period: Period,
    *,
    require_references: bool = False,
) -> tuple[LoadResult, Layer | None]:
    """Refresh the raw layer, the warehouse and both analytics tables for each valid delivery.

    Each step reads the previous step's stored output. Returns the load result and the layer containing
    `sales_metrics` and `returns_analysis`. The layer is None if no delivery passed the quality gate.
    """
    load_result = load_deliveries(
        records,
        target.raw,
        whole_quantities=True,
        require_references=require_references,
    )
    if load_result.loaded is None:
        return load_result, None
    target = target.for_deliveries(load_result.loaded.names)
    warehouse = target.warehouse
    results = target.results
    build_star(load_result.loaded, warehouse)
    results.replace_all(
        {
            "sales_metrics": sales_metrics(
                warehouse["fact_sales"], period, warehouse.per
            ),
            "returns_analysis": returns_analysis(warehouse, period, warehouse.per),
        }
    )
    return load_result, results


def refresh_keyed(
    source: Mapping[str, DataFrame], target: Target, calendar_period: Period = CALENDAR
) -> LoadResult:
    """Validate the operational tables, overwrite the raw layer, and build the keyed warehouse from that layer alone.

    If the source fails validation, both layers are left unchanged.
    """
    load_result = load_tables(source, target.raw)
    if load_result.loaded is not None:
        build_keyed_from_raw(target.raw, target.keyed, calendar_period)
    return load_result


def resumable_refresh(
    source: Mapping[str, DataFrame], target: Target, run_id: str
) -> list[str]:
    """Copy trusted tables to the raw layer, build the warehouse, and return the names of the tables written.

    A table is marked with `run_id` only once it is fully written. To resume an interrupted run, reuse
    the same id: marked tables are skipped, and the rest are overwritten regardless of existing files.
    """
    star = StarSchema(target.warehouse.spark, target.raw)
    copied_tables = _write_pending_tables(
        target.raw, TABLES, lambda name: clean_table(source[name], TABLES[name]), run_id
    )
    return copied_tables + _write_pending_tables(
        target.warehouse, star, lambda name: star[name], run_id
    )


def _write_pending_tables(
    layer: Layer,
    table_names: Iterable[str],
    build_table: Callable[[str], DataFrame],
    run_id: str,
) -> list[str]:
    def write_table(name: str) -> None:
        layer.replace(name, build_table(name))
        layer.table(name).folder.write_note(_RUN_MARKER, run_id)

    pending_tables = [
        name
        for name in table_names
        if layer.table(name).folder.read_note(_RUN_MARKER) != run_id
    ]
    with layer.updating():
        map_concurrently(layer.spark, write_table, pending_tables)
    return pending_tables


def reconcile(source: Mapping[str, DataFrame], target: Target) -> DataFrame:
    """Compare monthly row counts and amounts across the source, the raw layer and the warehouse.

    Covers transactions, line items and returns. Line items with no matching transaction have no month
    and never reach the warehouse; everything else must match.
    """
    measures_by_layer = {
        "source": _operational_monthly_measures(source),
        "raw": _operational_monthly_measures(target.raw),
        "warehouse": _warehouse_monthly_measures(target.warehouse),
    }
    prefixed_dfs = (
        measures_df.withColumnsRenamed(
            {"rows": f"{layer}_rows", "amount": f"{layer}_amount"}
        )
        for layer, measures_df in measures_by_layer.items()
    )
    return sum_partial_totals(prefixed_dfs, ["subject", "month"]).select(
        "subject",
        "month",
        "source_rows",
        "raw_rows",
        "warehouse_rows",
        "source_amount",
        "warehouse_amount",
    )


def _operational_monthly_measures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the reconciliation measures of the operational tables, labelled by month.

    Line items have no date, so they are pre-aggregated by transaction and then joined to get it.
    """
    transactions = tables["sales_transactions"]
    transaction_totals = sum_partial_totals(
        [_select_measures(tables["sales_items"], "transaction_id", "line_total")],
        ["transaction_id"],
    )
    item_measures = transaction_totals.join(
        transactions, "transaction_id", "left"
    ).select(_month("transaction_date"), "rows", "amount")
    return _union_subjects(transactions, item_measures, tables["product_returns"])


def _warehouse_monthly_measures(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    item_measures = _select_measures(
        warehouse["fact_sales_item"], _month("transaction_date"), "line_total"
    )
    return _union_subjects(
        warehouse["fact_sales"], item_measures, warehouse["fact_returns"]
    )


def _union_subjects(
    transactions: DataFrame, item_measures: DataFrame, returns: DataFrame
) -> DataFrame:
    measures_by_subject = {
        "transactions": _select_measures(
            transactions, _month("transaction_date"), "net_amount"
        ),
        "lines": item_measures,
        "returns": _select_measures(returns, _month("return_date"), "refund_amount"),
    }
    return union_with_label(measures_by_subject, "subject")


def _select_measures(
    df: DataFrame, group_column: Column | str, amount_column: str
) -> DataFrame:
    return df.select(
        group_column,
        F.expr("1L AS rows"),
        F.col(amount_column).try_cast(TOTAL_TYPE).alias("amount"),
    )


def _month(date_column: str) -> Column:
    return month_start(date_column).alias("month")
