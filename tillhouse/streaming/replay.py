"""Replay of stored tables through a streaming job, for backfills and testing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.scratch import create_scratch_folder
from tillhouse.streaming.job import StreamJob, read_file_stream


class ReplayFeed:
    """Randomly splits a table into `waves` batches of files and publishes them to a file stream one at a time."""

    def __init__(self, rows: DataFrame, waves: int):
        spark = rows.sparkSession
        folder = create_scratch_folder(spark, "feed")
        self._held = folder / "held"
        self._landing = folder / "landing"
        rows.withColumn("wave", F.floor(F.rand(0) * waves)).write.parquet(
            self._held.path, partitionBy="wave"
        )
        self._landing.create()
        if not any(name.startswith("wave=") for name in self._held.names()):
            # Write an empty file to trigger a batch, so the job still creates its tables.
            rows.write.parquet((self._held / "wave=0").path)
        self.stream = read_file_stream(spark, self._landing.path, rows.schema)

    def release(self, batch_index: int) -> None:
        batch_folder = self._held / f"wave={batch_index}"
        if batch_folder.exists():
            batch_folder.move_to(self._landing / str(batch_index))


def replay(
    job: StreamJob, tables: Mapping[str, DataFrame], waves: int = 3
) -> DataFrame:
    """Replay all source rows through the job, out of order, and return its result.

    The job stops after each of the `waves` batches and resumes from its checkpoint for the next.
    """
    feeds = map_concurrently(
        job.folder.spark, lambda name: ReplayFeed(tables[name], waves), job.sources
    )
    for batch_index in range(waves):
        for feed in feeds:
            feed.release(batch_index)
        job.start(*(feed.stream for feed in feeds)).awaitTermination()
    return job.result()
