"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.extract import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (12, 14, 24)
    },
}


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema. Pass dates, timestamps and decimals as strings or numbers."""
    rows, columns = list(rows), {}
    for index, (name, dtype) in enumerate(
        column.split() for column in schema.split(", ")
    ):
        string_values = [
            None if row[index] is None else str(row[index]) for row in rows
        ]
        columns[name] = pa.array(string_values, pa.string()).cast(_ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of an extract table."""
    return spark.createDataFrame(arrow_table(SCHEMAS.get(schema, schema), rows))


def write_extract(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write a Parquet extract and return its path. Tables not in `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 4) if isinstance(value, float) else value)
        for value in row
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


class CollectedResult(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list[tuple]


def collect_result(df: DataFrame) -> CollectedResult:
    return CollectedResult(
        df.dtypes, list(zip(*(column.to_pylist() for column in df.toArrow().columns)))
    )


def assert_matches_sql(result: CollectedResult, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the output of `sql` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    duckdb_to_spark = {"varchar": "string", "timestamp": "timestamp_ntz"}
    duckdb_types = (str(dtype).lower() for dtype in expected.types)
    expected_types = [
        (name, duckdb_to_spark.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert result.dtypes == expected_types, f"{result.dtypes} != {expected_types}"
    assert_same_rows(result.rows, expected.fetchall())


def file_mtimes(folder: Path) -> dict[str, int]:
    """Map the relative path of each data file under `folder` to its modification time."""
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns
        for file in folder.rglob("part-*")
    }


def rewritten_folders(folder: Path, previous_mtimes: Mapping[str, int]) -> set[str]:
    """Return the subdirectories with data files added, modified or removed since the given `file_mtimes` snapshot."""
    return {
        str(Path(name).parent)
        for name, _ in file_mtimes(folder).items() ^ previous_mtimes.items()
    }


@contextmanager
def unreadable_but(folder: Path, *spared: str) -> Iterator[None]:
    """Temporarily corrupt the data files in all partitions except `spared`, so that reading them fails."""
    files = [
        file for file in folder.rglob("*=*/part-*") if file.parent.name not in spared
    ]
    originals = [(file, file.read_bytes(), file.stat()) for file in files]
    for file in files:
        file.write_bytes(b"made-up damage")
    try:
        yield
    finally:
        for file, content, file_stat in originals:
            file.write_bytes(content)
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing(
    owner: type, method: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Patch a method to raise `SimulatedCrash` if its arguments satisfy `when`, and assert that the block fails with it."""
    original = getattr(owner, method)

    def maybe_crash(*args):
        if when(*args):
            raise SimulatedCrash("made-up crash")
        return original(*args)

    with mock.patch.object(owner, method, maybe_crash), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
