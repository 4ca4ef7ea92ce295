"""Keyed state in Parquet, bucketed so that each batch reads and rewrites only the affected buckets."""

from __future__ import annotations

import json
from collections.abc import Collection
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.folders import Folder


@dataclass(frozen=True)
class IdRangeBucketing:
    """Buckets of `width` consecutive IDs, assigned modulo `count` to cap the number of buckets for sparse IDs."""

    width: int = 1_000_000
    count: int = 4096

    def bucket(self, key: str) -> Column:
        return F.expr(f"int(pmod({key} DIV {self.width}, {self.count}))")

    def buckets_of(self, df: DataFrame, key: str) -> list[int]:
        return sorted(df.agg(F.collect_set(self.bucket(key))).first()[0])


@dataclass(frozen=True)
class _Snapshot:
    """Table metadata after a batch. `parts` lists the active non-empty partitions; `note` is the manifest index."""

    batch: int = -1
    note: int = 0
    parts: list[int] = field(default_factory=list)
    schema: dict | None = None


class BucketTable:
    """A table bucketed by an integer key and updated in numbered batches.

    Each bucket alternates between two partitions, and a small manifest, written last, records which is active.
    The previous snapshot therefore stays intact, and retrying the latest batch is idempotent.
    Storage does not grow with the number of batches, and only the requested buckets' folders are listed.
    """

    def __init__(
        self, folder: Folder, key: str, ranges: IdRangeBucketing = IdRangeBucketing()
    ):
        self.folder = folder
        self.key = key
        self.ranges = ranges

    def buckets_of(self, df: DataFrame) -> list[int]:
        return self.ranges.buckets_of(df, self.key)

    def next_batch(self) -> int:
        return self._version().batch + 1

    def read(
        self, buckets: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame | None:
        """Read `buckets` (default: all) from the latest snapshot, or the latest before a batch; None if absent."""
        snapshot = self._version(before)
        if snapshot.schema is None:
            return None
        requested_buckets = set(
            range(self.ranges.count) if buckets is None else buckets
        )
        paths = (
            f"{self.folder.path}/part={part}"
            for part in snapshot.parts
            if part // 2 in requested_buckets
        )
        return self.folder.spark.read.schema(
            StructType.fromJson(snapshot.schema)
        ).parquet(*paths)

    def write(
        self, batch_id: int, df: DataFrame, buckets: Collection[int] | None = None
    ) -> None:
        """Overwrite `buckets` (default: all) with `df`. Every row must belong to one of those buckets."""
        previous = self._version(before=batch_id)
        observation = Observation()
        even_part = 2 * self.ranges.bucket(self.key)
        target_part = even_part + even_part.isin(previous.parts).cast("int")
        partitioned_df = (
            df.withColumn("part", target_part)
            .hint("rebalance", "part")
            .observe(observation, F.collect_set("part").alias("parts"))
            .sortWithinPartitions("part", self.key)
        )
        writer = partitioned_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder.path, mode="overwrite", partitionBy="part")

        replaced_buckets = set(range(self.ranges.count) if buckets is None else buckets)
        parts = [
            part for part in previous.parts if part // 2 not in replaced_buckets
        ] + list(observation.get["parts"])
        snapshot = _Snapshot(
            batch_id, 1 - previous.note, sorted(parts), df.schema.jsonValue()
        )
        self.folder.write_note(
            f"_VERSION_{snapshot.note}", json.dumps(asdict(snapshot))
        )

    def _version(self, before: int | None = None) -> _Snapshot:
        snapshots = [_Snapshot()]
        for manifest_index in range(2):
            # Treat a missing or truncated manifest as uncommitted.
            with suppress(json.JSONDecodeError):
                snapshots.append(
                    _Snapshot(
                        **json.loads(
                            self.folder.read_note(f"_VERSION_{manifest_index}") or ""
                        )
                    )
                )
        return max(
            (s for s in snapshots if before is None or s.batch < before),
            key=lambda s: s.batch,
        )
