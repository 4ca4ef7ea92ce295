"""A directory-backed Parquet table that supports appends, overwrites and recoverable rewrites."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.folders import Folder
from tillhouse.functions.text import quoted
from tillhouse.operators.ordered import running_sum, scan

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING_FILE = "pending.json"


class StoredTable:
    """A Parquet table, optionally partitioned by one column and clustered by others.

    Partition values must be valid directory names without escaping, such as dates. `gather` rebalances
    rows by the partition column before writing, for input that is not already distributed that way.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        gather: bool = False,
    ):
        self.folder = folder
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self.gather = gather
        parent, _, name = folder.path.rpartition("/")
        self.workspace = Folder(folder.spark, parent or ".") / "_work" / name
        self._schema: StructType | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the other directories."""
        reader = self.folder.spark.read
        reader = reader.schema(self._schema) if self._schema else reader
        if partitions is None:
            df = reader.parquet(self.folder.path)
        elif existing_paths := [
            folder.path
            for folder in map(self._partition, partitions)
            if folder.exists()
        ]:
            df = reader.option("basePath", self.folder.path).parquet(*existing_paths)
        else:
            df = self.read().limit(0)
        # Restore the column order, since Spark puts the partition column last.
        return (
            df.select(*map(quoted, self._schema.names))
            if self._schema and self.partition_by
            else df
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, each in the table's sort order."""
        self.recover()
        self._write(df, "append", partitions=())

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        """Overwrite the whole table or only the given partitions, truncating any that receive no rows.

        With `rows_per_file`, each partition is written to the fewest files that respect that limit.
        If `df` lacks the partition column, all rows go to the single partition given.
        """
        if (
            self.partition_by
            and self.partition_by not in df.columns
            and len(partitions or ()) == 1
        ):
            self._replace_partition(df, *partitions)
        else:
            self._write(df, "overwrite", partitions, rows_per_file)

    def _replace_partition(self, df: DataFrame, partition: str) -> None:
        """Overwrite one partition with `df`. The partition value is a literal, so Spark skips the sort."""
        observation = Observation()
        df = df.withColumn(self.partition_by, F.lit(partition))
        self._schema = df.schema
        # Set the literal again because Spark does not propagate constants through an observation.
        observed_df = df.observe(observation, F.count("*").alias("rows")).withColumn(
            self.partition_by, F.lit(partition)
        )
        writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.folder.path, mode="overwrite", partitionBy=self.partition_by
        )
        self._blank(df, {partition}, {partition} if observation.get["rows"] else set())

    def _write(
        self,
        df: DataFrame,
        mode: str,
        partitions: Collection[str] | None,
        rows_per_file: int | None = None,
    ) -> None:
        self._schema = df.schema
        partition_cols = [self.partition_by] if self.partition_by else []
        # The first column is a key: it lets a skewed date or value span several files and sorts each file.
        sort_cols = list(
            dict.fromkeys([*partition_cols, *self.cluster_by, df.columns[0]])
        )
        output_df, observation = df, Observation()
        if rows_per_file:
            output_df = _repartition_by_file_size(
                df, partition_cols, sort_cols[len(partition_cols) :], rows_per_file
            )
        elif self.cluster_by:
            output_df = output_df.repartitionByRange(*sort_cols)
        elif self.gather:
            output_df = output_df.hint("rebalance", self.partition_by)
        if self.partition_by:
            partition_values = F.expr(
                f"collect_set(coalesce(string({self.partition_by}), '{NULL_PARTITION}')) AS names"
            )
            output_df = output_df.observe(observation, partition_values)
        if rows_per_file or self.cluster_by or self.gather:
            output_df = output_df.sortWithinPartitions(*sort_cols)
        writer = output_df.write.option(
            "partitionOverwriteMode", "static" if partitions is None else "dynamic"
        )
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(self.folder.path, mode=mode, partitionBy=self.partition_by)
        if self.partition_by:
            self._blank(df, set(partitions or ()), set(observation.get["names"]))

    def _blank(
        self, df: DataFrame, target_partitions: set[str], written_partitions: set[str]
    ) -> None:
        """Truncate target partitions that received no rows, since dynamic overwrite leaves them untouched."""
        stale = [
            name
            for name in sorted(target_partitions - written_partitions)
            if self._partition(name).exists()
        ]
        if not written_partitions and not any(
            "=" in name for name in self.folder.names()
        ):
            stale = [NULL_PARTITION]
        for name in stale:
            df.drop(self.partition_by).limit(0).write.parquet(
                self._partition(name).path, mode="overwrite"
            )

    def _partition(self, name: str) -> Folder:
        return self.folder / f"{self.partition_by}={name}"

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        """Overwrite like `replace`, for a DataFrame derived from the table itself.

        The rows are staged outside the table first. If the overwrite is interrupted,
        `recover` completes it from the staged data.
        """
        df.write.parquet((self.workspace / "staged").path, mode="overwrite")
        manifest = {
            "partitions": partitions and sorted(partitions),
            "rows_per_file": rows_per_file,
            "schema": df.schema.jsonValue(),
        }
        self.workspace.write_note(_PENDING_FILE, json.dumps(manifest))
        self.recover()

    def recover(self) -> None:
        """Complete an interrupted `rewrite`. Call this before computing anything from the table."""
        try:
            manifest = json.loads(self.workspace.read_note(_PENDING_FILE) or "")
        except json.JSONDecodeError:
            # Either nothing is pending, or the manifest is incomplete and the overwrite never started.
            return
        reader = self.folder.spark.read.schema(StructType.fromJson(manifest["schema"]))
        staged_df = reader.parquet((self.workspace / "staged").path)
        self.replace(staged_df, manifest["partitions"], manifest.get("rows_per_file"))
        self.workspace.write_note(_PENDING_FILE, "")

    def create(self, df: DataFrame) -> None:
        """Overwrite the whole table, discarding any interrupted rewrite of its previous contents."""
        if self.workspace.read_note(_PENDING_FILE):
            self.workspace.write_note(_PENDING_FILE, "")
        self.replace(df)


def _repartition_by_file_size(
    df: DataFrame,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str],
    rows_per_file: int,
) -> DataFrame:
    """Repartition sorted rows in file-sized chunks so that large table partitions are written in parallel."""
    numbered_df = scan(
        df, by=partition_cols, order=sort_cols, _place=running_sum(F.lit(1))
    )
    return numbered_df.repartition(
        *partition_cols, F.expr(f"(_place - 1) DIV {rows_per_file}")
    ).drop("_place")
