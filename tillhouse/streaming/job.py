"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.folders import Folder
from tillhouse.sources.extract import SCHEMAS


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one directory.

    No job sets a watermark, because transactions entered weeks late must still be counted.
    Unbounded state is therefore kept in Parquet rather than in the state store.
    """

    sources: tuple[str, ...]
    """Source table names, in the same order as the input streams."""
    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder

    def follow(self, landing_dir: str, every: str | None = None) -> StreamingQuery:
        """Start the job on the Parquet files arriving in `<landing_dir>/<table>` for each source."""
        streams = (
            read_file_stream(
                self.folder.spark, f"{landing_dir}/{table}", SCHEMAS[table]
            )
            for table in self.sources
        )
        return self.start(*streams, every=every)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every`. If unset, process available data and stop."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "_checkpoint").path)
            .foreachBatch(self.store)
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to `store`."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark replays the batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its tables, as of the last stored batch."""
