"""Schema inference for CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import values
from tillhouse.operators.frames import with_columns_no_inline
from tillhouse.sources.csv_records import (
    HEADER_COMMA_ESCAPE,
    field_value_sql,
    split_lines,
)

_COLUMN_KEY = ("delivery", "table_name", "column_name")
_SQL_TYPES = {"integer": "decimal(20,0)", "double": "double", "boolean": "boolean"}

# One bit flag per value type, so the types seen in a column combine into a single bitmask.
_INTEGER, _FRACTION, _BOOLEAN, _OTHER = 1, 2, 4, 8
_VALUE_TYPE_FLAG_SQL = rf"""CASE WHEN value IS NULL THEN 0
    WHEN {values.is_number('value')} THEN if({values.is_integer_literal('value')}, {_INTEGER}, {_FRACTION})
    WHEN value RLIKE r'(?i)^(true|false)\z' THEN {_BOOLEAN} ELSE {_OTHER} END"""
_NARROWEST_TYPE_SQL = f"""CASE WHEN spellings = 0 THEN 'empty' WHEN spellings = {_INTEGER} THEN 'integer'
    WHEN spellings < {_BOOLEAN} THEN 'double' WHEN spellings = {_BOOLEAN} THEN 'boolean' ELSE 'string' END"""


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column, and count its missing values.

    The types are `empty`, `integer`, `double`, `boolean` and `string`. Every well-formed record is
    scanned, so a single nonconforming value widens the type.
    """
    raw_values = (
        split_lines(records)
        .filter("NOT malformed")
        .selectExpr("*", "posexplode(split(header, ',', -1)) AS (place, column_name)")
        .filter("find_in_set(column_name, header) = place + 1")
        .selectExpr(*_COLUMN_KEY, "get(texts, place) AS value")
    )
    aggregations = (
        "count(*) AS record_count",
        "count_if(value IS NULL) AS missing_count",
        f"bit_or({_VALUE_TYPE_FLAG_SQL}) AS spellings",
        "bigint(max(length(value))) AS max_length",
    )
    return (
        with_columns_no_inline(raw_values, {"value": field_value_sql("value")})
        .groupBy(*_COLUMN_KEY)
        .agg(*map(F.expr, aggregations))
        .withColumn("column_name", F.translate("column_name", HEADER_COMMA_ESCAPE, ","))
        .selectExpr(
            *_COLUMN_KEY,
            "record_count",
            "missing_count",
            f"{_NARROWEST_TYPE_SQL} AS inferred_type",
            "max_length",
        )
    )


def read_with_inferred_schemas(
    records: DataFrame, delivery: str
) -> dict[str, DataFrame]:
    """Return one delivery's tables with all columns, declared or not, cast to their inferred types."""
    records = records.filter(F.col("delivery") == delivery)
    schemas: dict[str, dict[str, str]] = {}
    for row in infer_schemas(records).orderBy("column_name").collect():
        schemas.setdefault(row.table_name, {})[row.column_name] = row.inferred_type
    return {
        table: _cast_to_inferred_types(records, table, types)
        for table, types in schemas.items()
    }


def _cast_to_inferred_types(
    records: DataFrame, table: str, types: dict[str, str]
) -> DataFrame:
    # Header names are arbitrary text, so they are never interpolated into SQL.
    field_exprs = (
        F.get(
            "texts",
            F.find_in_set(F.lit(name.replace(",", HEADER_COMMA_ESCAPE)), "header") - 1,
        )
        for name in types
    )
    raw_df = split_lines(records, [table]).filter("NOT malformed").select(*field_exprs)
    raw_df = raw_df.toDF(*(f"text_{position}" for position in range(len(types))))
    cast_exprs = (
        f"cast({field_value_sql(column)} AS {_SQL_TYPES.get(inferred_type, 'string')})"
        for column, inferred_type in zip(raw_df.columns, types.values())
    )
    return raw_df.selectExpr(*cast_exprs).toDF(*types)
