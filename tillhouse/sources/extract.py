"""Read extracts: folders that contain one `<name>.parquet` file or folder per table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import CUSTOMERS, RETURNS, TABLES, TRANSACTIONS, Kind, Table

# Maps each change log to the table it applies to.
CHANGE_LOGS = {
    "transaction_changes": TRANSACTIONS,
    "customer_changes": CUSTOMERS,
    "return_changes": RETURNS,
}


def _table_ddl(table: Table) -> str:
    return ", ".join(
        f"{field.name} {'bigint' if field.kind is Kind.WHOLE else field.domain.sql_type}"
        for field in table.fields
    )


def _change_log_ddl(table: Table) -> str:
    return f"change_id bigint, changed_at timestamp_ntz, is_deleted boolean, {_table_ddl(table)}"


SCHEMAS = {
    **{name: _table_ddl(table) for name, table in TABLES.items()},
    "csv_records": "record_id bigint, delivery string, table_name string, header string, line string",
    "stores": "store_id bigint, store_name string, city string, opened_on date, closed_on date",
    "store_shutdowns": "shutdown_id bigint, store_id bigint, first_day date, last_day date, reason string",
    **{name: _change_log_ddl(table) for name, table in CHANGE_LOGS.items()},
}


class Extract(Mapping[str, DataFrame]):
    """A lazily loaded mapping of the operational tables, change logs, CSV deliveries and store master data."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
