"""Display formatting for query results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

NULL_PLACEHOLDER = "-"


def format_for_display(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Format `columns` (all by default) as strings: `1,234.50` for fractional types and `-` for null."""
    return df.withColumns(
        {name: _format_column(df.schema[name]) for name in columns or df.columns}
    )


def _format_column(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, FractionalType):
        value = F.format_number(value.cast("double"), 2)
    return F.coalesce(value.cast("string"), F.lit(NULL_PLACEHOLDER))
