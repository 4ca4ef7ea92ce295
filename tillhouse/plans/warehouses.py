"""Rebuild the reporting and keyed warehouses and audit the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import TOTAL_TYPE, cast_money_to_decimal, total
from tillhouse.operators.frames import union_with_label
from tillhouse.period import CALENDAR, Period
from tillhouse.sources.layer import Layer, get_single_delivery
from tillhouse.warehouse import customers, keyed
from tillhouse.warehouse.calendar import build_calendar
from tillhouse.warehouse.star import DIMENSIONS, FACT_AMOUNTS, FACTS, StarSchema

# The keyed warehouse is partitioned and clustered by the columns that queries filter on most.
DIMENSION_CLUSTERING = {
    "dim_customer": customers.CLUSTER_COLUMNS,
    "dim_product": ("category_id", "product_id"),
}
# Fact table -> (date partition column, clustering columns).
FACT_LAYOUTS = {
    "fact_sales": ("transaction_date", ("store_key", "customer_key", "payment_method")),
    "fact_sales_item": ("transaction_date", ("product_key", "store_key")),
    "fact_returns": ("return_date", ("product_key", "refund_status")),
}

_DIMENSION_KEYS = ("store_key", "customer_key", "product_key")


def build_star(
    raw: Mapping[str, DataFrame],
    warehouse: Layer,
    calendar_period: Period = CALENDAR,
    partition_by_date: bool = False,
) -> None:
    """Overwrite the seven tables of the reporting warehouse. Other tables in the layer are left unchanged.

    The date dimension covers `calendar_period`; facts dated outside it are still kept. `partition_by_date`
    partitions the fact tables by day, which costs one shuffle per table and enables partition pruning in reports.
    """
    if "delivery" in raw["sales_transactions"].columns and not warehouse.per:
        raise ValueError(
            "ids mean nothing across the deliveries in the raw layer; name those to build for"
        )
    if partition_by_date:
        for name, (date_column, _) in FACT_LAYOUTS.items():
            warehouse.lay_out(name, date_column)
    warehouse.replace_all(
        StarSchema(warehouse.spark, raw, warehouse.per, calendar_period)
    )


def audit_star(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and, for fact tables, an exact control total to reconcile with the source."""

    def audit_table(name: str) -> DataFrame:
        control_total = (
            total(FACT_AMOUNTS[name])
            if name in FACT_AMOUNTS
            else F.lit(None).cast(TOTAL_TYPE)
        )
        return cast_money_to_decimal(warehouse[name]).agg(
            F.count("*").alias("row_count"), control_total.alias("control_total")
        )

    return union_with_label(
        {name: audit_table(name) for name in (*DIMENSIONS, *FACTS)}
    ).orderBy("table_name")


def build_keyed_from_raw(
    raw: Layer, warehouse: Layer, calendar_period: Period = CALENDAR
) -> None:
    """Run `build_keyed` on a raw layer or one of its deliveries. Non-numeric ids fail the build before any write."""
    get_single_delivery(raw, "sales_transactions")
    build_keyed(keyed.load_raw_sources(raw), warehouse, calendar_period)


def build_keyed(
    source: Mapping[str, DataFrame],
    warehouse: Layer,
    calendar_period: Period = CALENDAR,
) -> None:
    """Overwrite the seven tables of the keyed warehouse from source tables with integer ids.

    Facts look up their surrogate keys in the stored dimensions and are partitioned by day. Stale facts
    would reference reassigned keys, so the layer rejects reads until all seven tables are written.
    """
    spark = warehouse.spark
    transactions = source["sales_transactions"]
    items = source["sales_items"]
    dimension_builders = {
        "dim_date": lambda: build_calendar(spark, calendar_period),
        "dim_store": lambda: keyed.dim_store(transactions),
        "dim_customer": lambda: keyed.dim_customer(source["customers"]),
        "dim_product": lambda: keyed.dim_product(
            source["products"], source["categories"]
        ),
    }
    fact_builders = {
        "fact_sales": lambda: keyed.fact_sales(transactions, items, warehouse),
        "fact_sales_item": lambda: keyed.fact_sales_item(
            items, transactions, warehouse
        ),
        "fact_returns": lambda: keyed.fact_returns(
            source["product_returns"], warehouse
        ),
    }
    for name, cluster_by in DIMENSION_CLUSTERING.items():
        warehouse.lay_out(name, cluster_by=cluster_by)
    for name, layout in FACT_LAYOUTS.items():
        warehouse.lay_out(name, *layout)
    with warehouse.updating():
        map_concurrently(
            spark,
            lambda name: warehouse.replace(name, dimension_builders[name]()),
            dimension_builders,
        )
        map_concurrently(
            spark,
            lambda name: warehouse.replace(name, fact_builders[name]()),
            fact_builders,
        )


def audit_keyed(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct date count and sum of dimension keys for each stored table."""

    def audit_table(df: DataFrame) -> DataFrame:
        key_exprs = [
            f"coalesce({name}, 0)" for name in _DIMENSION_KEYS if name in df.columns
        ]
        return df.selectExpr(
            "count(*) AS row_count",
            f"{'count(DISTINCT date_key)' if 'date_key' in df.columns else '0L'} AS day_count",
            f"coalesce(sum({' + '.join(key_exprs) or 0}), 0) AS key_total",
        )

    return union_with_label(
        {name: audit_table(warehouse[name]) for name in (*DIMENSIONS, *FACTS)}
    )


def audit_partitions(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, dimension key sums and total amount for each daily partition of the keyed fact tables."""

    def audit_table(name: str) -> DataFrame:
        fact_df, (date_column, _) = warehouse[name], FACT_LAYOUTS[name]
        key_sum_exprs = (
            f"coalesce(sum({key if key in fact_df.columns else 0}), 0) AS {key}_total"
            for key in _DIMENSION_KEYS
        )
        agg_exprs = (
            F.count("*").alias("row_count"),
            *map(F.expr, key_sum_exprs),
            total(FACT_AMOUNTS[name]).alias("amount"),
        )
        return (
            fact_df.groupBy(date_column)
            .agg(*agg_exprs)
            .selectExpr(
                f"'{date_column}=' || {date_column} AS partition_name",
                f"* EXCEPT ({date_column})",
            )
        )

    return union_with_label({name: audit_table(name) for name in FACTS})
