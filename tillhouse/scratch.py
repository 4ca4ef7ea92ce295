"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import cycle
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Delta encoding stores sequential numbers and nearby ids in a few bits each, and zstd halves the remaining text.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_workspaces: dict[tuple[str, str | None], str] = {}
_workspaces_lock = Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks can access the driver's filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new, unused place under the folder named by `spark.checkpoint.dir`. It lasts until the program ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    workspace_key = (sc.applicationId, checkpoint_dir)
    with _workspaces_lock:
        if workspace_key not in _workspaces:
            _workspaces[workspace_key] = (
                Folder(spark, checkpoint_dir or tempfile.gettempdir())
                .new_temporary("tillhouse")
                .path
            )
    return Folder(spark, f"{_workspaces[workspace_key]}/{prefix}-{uuid4().hex[:12]}")


def alternate_scratch_folders(spark: SparkSession, prefix: str) -> Iterator[Folder]:
    """Alternate between two scratch folders, for loops where each iteration reads and supersedes the previous result."""
    return cycle(
        [create_scratch_folder(spark, prefix), create_scratch_folder(spark, prefix)]
    )


def materialize(
    rows: DataFrame, into: Folder | None = None, *, compact: bool = False
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so later joins can choose
    between a broadcast and a shuffle. Long-running jobs should pass `into` to overwrite the same
    folder instead of accumulating scratch tables. Use `compact` for full copies of an input, where
    disk usage matters more than compression time.
    """
    spark = rows.sparkSession
    path = (into or create_scratch_folder(spark, "rows")).path
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**(_PARQUET_WRITE_OPTIONS if compact else {})).parquet(
        path, mode="overwrite" if into else "error"
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame,
    /,
    *,
    keep: str = "true",
    into: Folder | None = None,
    **measures: str,
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return SQL aggregate metrics observed in the same pass.

    The metrics cover all rows, but only rows matching the `keep` predicate are written.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )
    return materialize(observed_df.filter(keep), into), observation.get
