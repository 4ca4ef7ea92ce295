"""Streaming ingestion of CSV records."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.folders import Folder
from tillhouse.operators.frames import union_with_label, union_all
from tillhouse.schema import TABLES, Table
from tillhouse.sources.batches import BatchTable
from tillhouse.sources.csv_records import LINEAGE_COLUMNS, parse_typed_records
from tillhouse.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends each record to its typed table, or quarantines it if parsing fails.

    Records are validated individually, so key constraints and value rules are left to the batch checks.
    """

    sources = ("csv_records",)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.tables = {name: BatchTable(folder / name) for name in TABLES}
        self.quarantine = BatchTable(folder / "quarantine")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup:

            def ingest_table(table: Table) -> DataFrame:
                """Write a table's valid records and return the rejected ones. Caching avoids parsing twice."""
                parsed_df = _validate_records(batch_df, table).persist()
                cleanup.callback(parsed_df.unpersist)
                valid_df = parsed_df.filter("refusal IS NULL").select(
                    "record_id", "delivery", *table.columns
                )
                self.tables[table.name].write(batch_id, valid_df)
                return parsed_df.filter("refusal IS NOT NULL").select(
                    *LINEAGE_COLUMNS, "refusal.*"
                )

            rejected_df = union_all(
                map_concurrently(batch_df.sparkSession, ingest_table, TABLES.values())
            )
            self.quarantine.write(batch_id, rejected_df.hint("rebalance", "record_id"))

    def result(self) -> DataFrame:
        """Return the count and ID range of stored records by delivery, table and outcome."""
        accepted_df = union_with_label(
            {
                name: table.read().select("record_id", "delivery")
                for name, table in self.tables.items()
            }
        )
        rejected_df = self.quarantine.read().select(*LINEAGE_COLUMNS, "outcome")
        return (
            union_all(
                [accepted_df.withColumn("outcome", F.lit("accepted")), rejected_df]
            )
            .groupBy("delivery", "table_name", "outcome")
            .agg(
                F.count("*").alias("record_count"),
                F.min("record_id").alias("first_record_id"),
                F.max("record_id").alias("last_record_id"),
            )
        )


def _validate_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Parse a table's records against its schema. Only invalid records retain their raw text, in `refusal`."""
    rejection_sql = (
        "if(fault IS NULL, NULL, struct(header, line, fault AS outcome)) AS refusal"
    )
    return parse_typed_records(
        records_df, table, keep=[*LINEAGE_COLUMNS, "header", "line"]
    ).selectExpr(*LINEAGE_COLUMNS, *table.columns, rejection_sql)
