"""Canonical CSV: UTF-8, a header, ISO dates, TRUE/FALSE booleans, and an empty field for null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.concurrency import map_concurrently

# Cap the file size, because most readers cannot split a file with quoted line breaks.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_canonical_csv(df: DataFrame, path: str) -> None:
    """Overwrite the folder of CSV files at `path`. Empty strings and nulls are both written as empty fields."""
    bool_columns = [name for name, dtype in df.dtypes if dtype == "boolean"]
    formatted = {
        name: F.expr(f"CASE `{name}` WHEN true THEN 'TRUE' WHEN false THEN 'FALSE' END")
        for name in bool_columns
    }
    writer = df.withColumns(formatted).write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite")


def read_canonical_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema, failing on any malformed record."""
    return spark.read.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(
        path, schema=schema
    )


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_path: str
) -> dict[str, DataFrame]:
    """Export each table to its own folder under `output_path` and return DataFrames that read the exports."""
    map_concurrently(
        spark,
        lambda name: write_canonical_csv(tables[name], f"{output_path}/{name}"),
        tables,
    )
    return {
        name: read_canonical_csv(spark, f"{output_path}/{name}", df.schema)
        for name, df in tables.items()
    }
