"""Helpers for running NumPy code in Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.scratch import create_scratch_folder

# Processing a batch uses about 30x its size in memory, so Spark's default of 64 MB is too large.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Per-word and per-byte operations use the most memory, so they process each batch in slices of this size.
SLICE_BYTES = 1 << 20

_PACKAGE = Path(__file__).parents[1]
_prepared_apps: set[str] = set()
_prepared_apps_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per application and limit the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    with _prepared_apps_lock:
        # If the package is not a directory, it was loaded from an archive that the executors already have.
        if sc.applicationId not in _prepared_apps and _PACKAGE.is_dir():
            folder = create_scratch_folder(spark, "code")
            archive_name = f"{folder.name}.zip"
            folder.write_bytes(archive_name, _zip_package())
            sc.addPyFile((folder / archive_name).uri)
            _prepared_apps.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for file in _PACKAGE.rglob("*.py"):
            archive.write(file, file.relative_to(_PACKAGE.parent))
    return buffer.getvalue()


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Wrap a function that takes and returns Arrow arrays as a Spark UDF."""
    prepare_workers(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = function(*columns)
        release_memory()
        return result

    return F.arrow_udf(process_batch, returns)


def in_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `function` to slices of about `SLICE_BYTES` and concatenate the results. Texts are never split."""
    end_offsets = arrays.lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy()
    )[1:]
    slices = [
        texts.slice(start, length)
        for start, length in zip(*arrays.find_runs(end_offsets // SLICE_BYTES))
    ]
    return pa.concat_arrays([function(chunk) for chunk in slices or [texts]])


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
