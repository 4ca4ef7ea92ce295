"""Date-partitioned fact tables, maintained by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import Folder
from tillhouse.operators.changes import get_latest_changes, compute_change_images
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import KeyedRows
from tillhouse.period import Period
from tillhouse.sources.stored import NULL_PARTITION, StoredTable


class DatedTable:
    """A fact table partitioned by `date_column`, with each daily partition clustered or sorted by key."""

    def __init__(
        self, folder: Folder, date_column: str, key: str, cluster_by: Sequence[str] = ()
    ):
        self.folder = folder
        self.date_column = date_column
        self.key = key
        self._stored = StoredTable(folder, date_column, cluster_by, gather=True)

    def create(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._stored.create(df)

    def append(self, df: DataFrame) -> None:
        """Append new rows. Each call adds files to the affected partitions; see `compact`."""
        self._stored.append(df)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the whole table, or only the given period using partition pruning."""
        # Spark cannot infer the partition column's type if the table has no non-null dates.
        df = self._stored.read().withColumn(
            self.date_column, F.col(self.date_column).cast("date")
        )
        return df.filter(period.holds(self.date_column)) if period else df

    def recover(self) -> None:
        """Complete a merge or compaction that was interrupted while overwriting partitions."""
        self._stored.recover()

    def reload(self, source_df: DataFrame, period: Period) -> None:
        """Overwrite the period's partitions from `source_df`, leaving all other dates unchanged."""
        self.recover()
        partitions = [
            str(period.start + timedelta(offset))
            for offset in range((period.end - period.start).days + 1)
        ]
        self._stored.replace(
            source_df.filter(period.holds(self.date_column)).to(self.read().schema),
            partitions,
        )

    def files(self) -> DataFrame:
        """Return `file_count`, `row_count` and `largest_file` (in rows) for each non-empty partition."""
        files_df = (
            self._stored.read().groupBy(self.date_column, "_metadata.file_name").count()
        )
        aggregations = (
            "count(*) AS file_count",
            "sum(count) AS row_count",
            "max(count) AS largest_file",
        )
        return files_df.groupBy(self.date_column).agg(*map(F.expr, aggregations))

    def compact(self, rows_per_file: int) -> list[str]:
        """Compact partitions into the fewest files of at most `rows_per_file` rows and return the rewritten dates.

        Rewritten rows follow the table's sort order. Partitions that are already compact are skipped, so a
        second run is a no-op. An interrupted compaction is completed by the next run.
        """
        self.recover()
        needs_compaction = f"file_count > ceil(row_count / {rows_per_file}) OR largest_file > {rows_per_file}"
        partition_values = F.collect_set(F.expr(_partition_name_sql(self.date_column)))
        if partitions := sorted(
            self.files().filter(needs_compaction).agg(partition_values).first()[0]
        ):
            self._stored.rewrite(
                self._rows_in(self.read(), partitions), partitions, rows_per_file
            )
        return partitions

    def merge(self, changes: DataFrame | KeyedRows) -> None:
        """Merge a change log, or its latest change per key, into a table with a `last_change_id` column.

        The table tracks each row's last change and stores delete tombstones separately, so logs can be
        merged repeatedly or out of order. An interrupted merge is completed by the next one.
        """
        self.recover()
        if isinstance(changes, DataFrame):
            changes = get_latest_changes(changes, self.key)
        existing_df = self.read()
        data_cols = [name for name in existing_df.columns if name != "last_change_id"]
        old_partitions_sql, new_partitions_sql = (
            f"collect_set(if({image} IS NULL, NULL, {_partition_name_sql(f'{image}.{self.date_column}')}))"
            for image in ("before", "after")
        )
        merge_plan = KeyedRows(
            compute_change_images(self._versions(existing_df), changes, data_cols),
            self.key,
            left=old_partitions_sql,
            entered=new_partitions_sql,
            deletes="count_if(after IS NULL)",
        )
        if partitions := {
            *merge_plan.measured["left"],
            *merge_plan.measured["entered"],
        }:
            upserts_df = merge_plan.rows.filter("after IS NOT NULL").selectExpr(
                "after.*", "change_id AS last_change_id"
            )
            merged_df = merge_plan.excluding(
                self._rows_in(existing_df, partitions)
            ).unionByName(upserts_df)
            self._stored.rewrite(merged_df, partitions)
        # Write tombstones last: a retry would skip any delete that was recorded but not yet applied.
        if merge_plan.measured["deletes"]:
            deletes_df = merge_plan.rows.filter("after IS NULL").select(
                self.key, "change_id"
            )
            deletes_df.write.parquet(self._deletes.path, mode="append")

    def last_change_id(self) -> int | None:
        """Return the highest merged change ID, or None if there is none."""
        self.recover()
        return self._versions(self.read()).agg(F.max("change_id")).first()[0]

    @property
    def _deletes(self) -> Folder:
        return self.folder / "_merged" / "deletes"

    def _versions(self, existing_df: DataFrame) -> DataFrame:
        """Return the key, date and last change ID of every active or deleted row, in change log format."""
        active_df = existing_df.selectExpr(
            self.key,
            self.date_column,
            "last_change_id AS change_id",
            "false AS is_deleted",
        )
        if not self._deletes.exists():
            return active_df
        deletes_df = self.folder.spark.read.schema(
            active_df.select(self.key, "change_id").schema
        ).parquet(self._deletes.path)
        return union_all([active_df, deletes_df.withColumn("is_deleted", F.lit(True))])

    def _rows_in(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        values_sql = ", ".join(f"'{name}'" for name in sorted(partitions))
        return df.filter(f"{_partition_name_sql(self.date_column)} IN ({values_sql})")


def _partition_name_sql(date_column: str) -> str:
    return f"coalesce(string({date_column}), '{NULL_PARTITION}')"


def with_merge_metadata(df: DataFrame) -> DataFrame:
    """Add the `last_change_id` column that `DatedTable.merge` maintains, null until a row changes."""
    return df.withColumn("last_change_id", F.lit(None).cast("bigint"))
