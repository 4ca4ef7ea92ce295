"""Tables that are written in numbered batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.folders import Folder
from tillhouse.sources.stored import StoredTable


class BatchTable:
    """A Parquet table partitioned by `batch`.

    Writes are idempotent: retrying the last batch after a failure overwrites its partition without creating
    duplicates. Intended for output that the job does not read back; for state, see `buckets.BucketTable`.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._schema: StructType | None = None

    def write(self, batch_id: int, df: DataFrame) -> None:
        self._schema = df.schema
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._batch(batch_id).path, mode="overwrite")

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in self.folder.names()
            if name.startswith("batch=")
        )
        if batch_ids and not (self._batch(batch_ids[-1]) / "_SUCCESS").exists():
            batch_ids.pop()
        return batch_ids

    def read(self) -> DataFrame | None:
        """Read all committed batches, or return None if there are none."""
        paths = [self._batch(batch_id).path for batch_id in self.numbers()]
        reader = self.folder.spark.read
        return (
            (reader.schema(self._schema) if self._schema else reader).parquet(*paths)
            if paths
            else None
        )

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"


class SnapshotTable:
    """A Parquet table to which each batch writes a full snapshot. Batch IDs must be consecutive.

    Snapshots alternate between two slots. Each batch overwrites the older snapshot, so the one it is
    computed from survives a failure, and storage does not grow with the number of batches.
    """

    _MARK = "_COMPLETE_BATCH_"

    def __init__(self, folder: Folder):
        self._slots = [StoredTable(folder / name) for name in ("even", "odd")]

    def write(self, batch_id: int, df: DataFrame) -> None:
        slot = self._slots[batch_id % 2]
        slot.replace(df)
        slot.folder.write_note(f"{self._MARK}{batch_id}", "")

    def last_number(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID (less than `before`, if given), or None if there is none."""
        markers = (
            name
            for slot in self._slots
            for name in slot.folder.names()
            if name.startswith(self._MARK)
        )
        batch_ids = [int(marker.removeprefix(self._MARK)) for marker in markers]
        return max(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            default=None,
        )

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the snapshot identified by `last_number`, or return None if there is none."""
        latest_batch_id = self.last_number(before)
        return (
            None if latest_batch_id is None else self._slots[latest_batch_id % 2].read()
        )
