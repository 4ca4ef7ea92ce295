"""A stored line item fact maintained from the receipt change log, since line items have no log of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.folders import Folder
from tillhouse.operators.changes import get_latest_changes
from tillhouse.operators.joins import broadcast_if_small, filter_by_id_ranges
from tillhouse.warehouse.dated import DatedTable, with_merge_metadata

_RECEIPT_COLUMNS = ("transaction_date", "store_id", "customer_id")
_COLUMNS = (
    "item_id",
    "transaction_id",
    "product_id",
    *_RECEIPT_COLUMNS,
    "quantity",
    "unit_price",
    "line_total",
)


class CurrentLines:
    """Line items with their receipt's date, store and customer, partitioned by transaction date."""

    def __init__(self, folder: Folder):
        self._fact = DatedTable(folder, "transaction_date", "item_id")

    def create(self, items: DataFrame, transactions: DataFrame) -> None:
        """Overwrite the table with the line items that have a matching receipt."""
        self._fact.create(
            with_merge_metadata(
                items.join(transactions, "transaction_id").select(*_COLUMNS)
            )
        )

    def read(self) -> DataFrame:
        return self._fact.read().select(*_COLUMNS, "last_change_id")

    def follow(self, receipt_changes: DataFrame, items: DataFrame) -> None:
        """Cascade each receipt's latest change to its line items.

        A void deletes them, and a correction may move them to another partition. Line items are read
        from `items`, so those of new or reinstated receipts are inserted too. The merge is idempotent
        and rewrites only the affected date partitions.
        """
        header_changes = receipt_changes.select(
            "change_id", "is_deleted", "transaction_id", *_RECEIPT_COLUMNS
        )
        latest_changes = get_latest_changes(header_changes, "transaction_id")
        receipts = broadcast_if_small(
            latest_changes.rows, latest_changes.measured["keys"]
        )
        self._fact.merge(
            filter_by_id_ranges(items, latest_changes.rows, "transaction_id").join(
                receipts, "transaction_id"
            )
        )
