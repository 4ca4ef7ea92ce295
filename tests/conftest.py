from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import settings, write_extract
from tillhouse.folders import Folder
from tillhouse.session import build_session

# The tests run many short jobs, so fast JIT compilation matters more than fully optimised code.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC -XX:ParallelGCThreads=3 -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
]
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process for every file and directory it creates.
    JVM_OPTIONS.append("-Djdk.lang.Process.launchMechanism=vfork")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def many_slices(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that groups in small inputs span partition boundaries, as at scale."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
