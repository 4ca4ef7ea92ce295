"""Source and sink queries that run against an extract directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import count_rows
from tillhouse.schema import ITEMS, TABLES
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.csv_export import export_tables
from tillhouse.sources.csv_inference import infer_schemas
from tillhouse.sources.csv_records import read_by_position
from tillhouse.sources.database import Database, get_configured_database
from tillhouse.sources.extract import Extract


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the eight operational tables.

    Use this as the first reconciliation check after a load. An empty table reports 0.
    """
    extract = Extract(spark, data_dir)
    return count_rows({name: extract[name] for name in TABLES})


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and missing values for each column of each delivery.

    Use this to profile a new export: a numeric column inferred as text contains a non-numeric value.
    """
    return infer_schemas(Extract(spark, data_dir)["csv_records"])


def read_typed_sales_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sales items by column position with a fixed schema and count the null fields in each row.

    This shows what a loader that ignores headers would store. Long IDs are parsed without losing precision.
    """
    items_df = read_by_position(Extract(spark, data_dir)["csv_records"], ITEMS).drop(
        "table_name"
    )
    id_columns = {
        name: F.col(name).try_cast("bigint") for name in ("item_id", "transaction_id")
    }
    null_count_sql = " + ".join(f"bigint({name} IS NULL)" for name in ITEMS.columns)
    return items_df.withColumns(id_columns).withColumn(
        "null_fields", F.expr(null_count_sql)
    )
