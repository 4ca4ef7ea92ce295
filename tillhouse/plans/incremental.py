"""Incremental loads for the sales fact, the returns fact and the customer dimension."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.folders import Folder
from tillhouse.functions.money import total
from tillhouse.operators.changes import diff_snapshots
from tillhouse.operators.frames import union_with_label
from tillhouse.sources.extract import CHANGE_LOGS
from tillhouse.warehouse import star
from tillhouse.warehouse.customers import CustomerDimension
from tillhouse.warehouse.dated import DatedTable, with_merge_metadata

_SEEDED_MARKER = "_SEEDED"


class CurrentWarehouse:
    """The three tables maintained from change logs, stored under one folder with their source data types."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.sales = DatedTable(
            folder / "fact_sales", "transaction_date", "transaction_id"
        )
        self.returns = DatedTable(folder / "fact_returns", "return_date", "return_id")
        self.customers = CustomerDimension(folder / "dim_customer")

    def seed(self, extract: Mapping[str, DataFrame]) -> None:
        """Run the initial load from a full extract, unless a previous run has loaded all three tables."""
        if (self.folder / _SEEDED_MARKER).exists():
            return
        run_concurrently(
            self.folder.spark,
            lambda: self.sales.create(
                with_merge_metadata(star.fact_sales(extract["sales_transactions"]))
            ),
            lambda: self.returns.create(
                with_merge_metadata(star.fact_returns(extract["product_returns"]))
            ),
            lambda: self.customers.create(extract["customers"]),
        )
        self.folder.write_note(_SEEDED_MARKER, "")

    def apply(self, change_logs: Mapping[str, DataFrame]) -> None:
        """Merge the three change logs. They may overlap earlier ones, so an interrupted run is safe to retry."""
        run_concurrently(
            self.folder.spark,
            lambda: self.sales.merge(
                star.with_gross_amount(change_logs["transaction_changes"])
            ),
            lambda: self.returns.merge(change_logs["return_changes"]),
            lambda: self.customers.upsert(change_logs["customer_changes"]),
        )

    def apply_differences(
        self,
        old_snapshot: Mapping[str, DataFrame],
        new_snapshot: Mapping[str, DataFrame],
        version: int | None = None,
    ) -> None:
        """Merge the diff between two full snapshots, for a source without change logs.

        The changes use `version` as their change id, which defaults to the highest stored id plus one. A lower
        version is rejected, because rows already updated by a later change would silently ignore it.
        """
        tables = (self.sales, self.returns, self.customers)
        max_change_id = max(
            change_id or 0
            for change_id in run_concurrently(
                self.folder.spark, *(table.last_change_id for table in tables)
            )
        )
        version = max_change_id + 1 if version is None else version
        if version <= max_change_id:
            raise ValueError(
                f"version {version} is not above change {max_change_id}, which has been merged already"
            )
        self.apply(
            {
                log_name: diff_snapshots(
                    old_snapshot[table.name],
                    new_snapshot[table.name],
                    table.key,
                    version,
                )
                for log_name, table in CHANGE_LOGS.items()
            }
        )

    def audit(self) -> DataFrame:
        """Return each table's row count and, for fact tables, an exact control total to reconcile with the source."""
        row_count = F.count("*").alias("row_count")
        return union_with_label(
            {
                "fact_sales": self.sales.read().agg(
                    row_count, total("net_amount").alias("control_total")
                ),
                "fact_returns": self.returns.read().agg(
                    row_count, total("refund_amount").alias("control_total")
                ),
                "dim_customer": self.customers.read().agg(row_count),
            }
        )
