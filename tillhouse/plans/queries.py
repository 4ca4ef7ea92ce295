"""Batch jobs that read an extract folder and write to a new scratch target. Each returns its audit or result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.period import REPORT_YEAR, Period
from tillhouse.plans import etl, operational, refresh, report, warehouses
from tillhouse.plans.incremental import CurrentWarehouse
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.extract import Extract
from tillhouse.sources.layer import Layer
from tillhouse.warehouse.star import StarSchema, filter_sales_by_period

_RETURNS_BY_DELIVERY_SCHEMA = """delivery string, category_id string, category_name string, sold_quantity bigint,
    returned_quantity bigint, return_rate_pct double, revenue_impact double"""
_PARTITION_AUDIT_SCHEMA = """table_name string, partition_name string, row_count bigint, store_key_total bigint,
    customer_key_total bigint, product_key_total bigint, amount decimal(24,2)"""


def load_operational_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the CSV deliveries under the declared constraints, and count the loaded and rejected records.

    A bad record does not block its delivery: it is quarantined with a reason, as are its child records.
    """
    return operational.load_records(
        Extract(spark, data_dir)["csv_records"], Layer.scratch(spark, "operational")
    )


def etl_csv_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate each CSV delivery, and load those that pass into the raw layer.

    Each delivery is loaded in full or not at all, so reports are never based on a partial export.
    """
    return etl.load_deliveries(
        Extract(spark, data_dir)["csv_records"], Layer.scratch(spark, "raw")
    ).audit


def etl_database_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate the operational tables, and load them into the raw layer if they pass.

    All checks run before the first write, so an invalid extract leaves the last valid raw layer in place.
    """
    return etl.load_tables(Extract(spark, data_dir), Layer.scratch(spark, "raw")).audit


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reporting star schema and audit the stored tables.

    The row counts and exact control totals are read back from storage for reconciliation with the source.
    """
    warehouse = Layer.scratch(spark, "warehouse")
    warehouses.build_star(Extract(spark, data_dir), warehouse)
    return warehouses.audit_star(warehouse)


def build_keyed_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the keyed, partitioned and clustered star schema and audit the stored tables.

    This layout costs more to write, and pays off when many queries filter on a few days, stores or products.
    """
    warehouse = Layer.scratch(spark, "warehouse")
    warehouses.build_keyed(Extract(spark, data_dir), warehouse)
    return warehouses.audit_keyed(warehouse)


def keyed_refresh_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the operational tables, refresh the raw layer and keyed warehouse, and audit each daily partition.

    The partition totals can be reconciled with the source. Returns no rows if the extract fails validation.
    """
    target = refresh.Target.at(spark, create_scratch_folder(spark, "refresh").path)
    if refresh.refresh_keyed(Extract(spark, data_dir), target).issues:
        return spark.createDataFrame([], _PARTITION_AUDIT_SCHEMA)
    return warehouses.audit_partitions(target.keyed)


def analytics_report(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Publish the sales and returns report for a period, formatted for display.

    This is the management summary: one formatted row per month, then one per category.
    """
    star = StarSchema(spark, filter_sales_by_period(Extract(spark, data_dir), period))
    return report.publish_report(
        star, Layer.scratch(spark, "reports"), str(period.start), str(period.end)
    )


def full_refresh_from_csv(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Run the full pipeline for each valid CSV delivery, and return its returns analysis by category.

    This is the nightly run. Each step reads the previous step's stored output; a rejected delivery produces no rows.
    """
    target = refresh.Target.at(spark, create_scratch_folder(spark, "refresh").path)
    _, results = refresh.refresh_deliveries(
        Extract(spark, data_dir)["csv_records"], target, period
    )
    return (
        spark.createDataFrame([], _RETURNS_BY_DELIVERY_SCHEMA)
        if results is None
        else results["returns_analysis"]
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed both fact tables and the customer dimension, merge all three change logs and audit the stored tables.

    This is cheaper than a nightly rebuild once the fact tables are large.
    """
    extract = Extract(spark, data_dir)
    warehouse = CurrentWarehouse(create_scratch_folder(spark, "current"))
    warehouse.seed(extract)
    warehouse.apply(extract)
    return warehouse.audit()
