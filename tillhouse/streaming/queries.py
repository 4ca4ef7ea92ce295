"""Queries that replay full source tables from an extract directory through each streaming job in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.extract import Extract
from tillhouse.streaming.changes import CategoryReturns, ChangeMonitor, RefundSettlement
from tillhouse.streaming.ingest import CsvIngest
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sales import LineFact, MonthlyStoreSales


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV records into typed tables and a quarantine table, and return their record counts.

    Valid records are available as soon as they arrive. Rejected records retain their raw text for repair.
    """
    return replay(
        CsvIngest(create_scratch_folder(spark, "ingest")), Extract(spark, data_dir)
    )


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly totals after streaming all transactions.

    Late transactions count toward the month of the sale, so the totals match those of a batch run.
    """
    return replay(
        MonthlyStoreSales(create_scratch_folder(spark, "monthly_sales")),
        Extract(spark, data_dir),
    )


def stream_fact_sales_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line item fact table by joining streams of line items and transaction headers.

    Each line item is buffered, with no timeout, until its header arrives, and is then written exactly once.
    """
    return replay(
        LineFact(create_scratch_folder(spark, "line_fact")), Extract(spark, data_dir)
    )


def stream_category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product returns by month and category over the full return change stream.

    Each change retracts the return's previous contribution, so totals reflect status updates and cancellations.
    """
    extract = Extract(spark, data_dir)
    return replay(
        CategoryReturns(create_scratch_folder(spark, "category_returns"), extract),
        extract,
    )


def stream_change_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume, duplicates, voids and backdated sales in the transaction change stream.

    A spike in duplicates suggests a feed issue; a spike in voids or backdating suggests a point-of-sale issue.
    """
    return replay(
        ChangeMonitor(create_scratch_folder(spark, "change_monitor")),
        Extract(spark, data_dir),
    )


def stream_refund_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and turnaround time of each refund in the change log.

    This measures how quickly customers are refunded, even when changes arrive out of order.
    """
    return replay(
        RefundSettlement(create_scratch_folder(spark, "refund_settlement")),
        Extract(spark, data_dir),
    )
