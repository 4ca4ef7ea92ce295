"""ID normalization.

Exports often format IDs as floats or zero-pad them. The normalization mode is inferred per column:
if it contains numbers and all of them are integral, they become canonical integer strings and any
other values become null. All other columns keep their text. Nulling non-numeric values such as `A7`
is intentional; `audits.id_normalization` reports how many are affected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import values
from tillhouse.functions.text import quoted
from tillhouse.operators.frames import with_columns_no_inline, explode_variants
from tillhouse.schema import FIELDS, Field, Table
from tillhouse.scratch import materialize
from tillhouse.sources.csv_records import LINEAGE_COLUMNS, cells

ID_FIELDS = tuple(field for field in FIELDS if field.is_id)


def infer_id_modes(
    records: DataFrame, fields: Sequence[Field] = ID_FIELDS
) -> DataFrame:
    """Infer the mode (integer or text) of each delivery's ID columns in a single pass over the CSV records."""
    return aggregate_id_modes(cells(records, fields, ["delivery"]), ["delivery"])


def normalized_cells(
    records: DataFrame,
    modes: DataFrame,
    fields: Sequence[Field] = ID_FIELDS,
    keep: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Return one row per CSV ID cell, with the original `value`, the normalized `id` and the `as_integer` mode flag."""
    cells_df = (
        cells(records, fields, keep)
        .join(modes, "delivery", "left")
        .selectExpr(
            *keep, "field_no", "value", f"{is_integer_mode('field_no')} AS as_integer"
        )
    )
    return with_columns_no_inline(
        cells_df, {"id": f"if(as_integer, {values.whole_text('value')}, value)"}
    )


def normalize_ids(
    df: DataFrame,
    table: Table,
    group_cols: Sequence[str] = (),
    modes: DataFrame | None = None,
) -> DataFrame:
    """Normalize a table's string and floating-point ID columns, separately for each `group_cols` group.

    Pass `modes` from `infer_id_modes` to skip the inference pass.
    """
    candidate_cols = {
        name for name, dtype in df.dtypes if dtype in ("string", "double", "float")
    }
    field_numbers = {
        field.name: FIELDS.index(field)
        for field in table.fields
        if field.is_id and field.name in candidate_cols
    }
    if not field_numbers:
        return df
    if modes is None:
        modes = aggregate_id_modes(_unpivot(df, field_numbers, group_cols), group_cols)
    with_modes_df = (
        df.join(modes, list(group_cols), "left")
        if group_cols
        else df.withColumn("integer_fields", modes.scalar())
    )
    id_exprs = {
        name: f"if({is_integer_mode(field_no)}, {values.whole_text(f'string({name})')}, string({name}))"
        for name, field_no in field_numbers.items()
    }
    return with_columns_no_inline(with_modes_df, id_exprs).select(
        *map(quoted, df.columns)
    )


def _unpivot(
    df: DataFrame, field_numbers: Mapping[str, int], group_cols: Sequence[str]
) -> DataFrame:
    return explode_variants(
        df,
        group_cols,
        (
            {"field_no": str(field_no), "value": f"string({name})"}
            for name, field_no in field_numbers.items()
        ),
    )


def aggregate_id_modes(
    id_cells: DataFrame,
    group_cols: Sequence[str],
    is_integer_expr: str = values.is_whole("value"),
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Compute `integer_fields`, a bitmask of the fields to normalize as integers, for each `group_cols` group.

    `extra_aggs` are additional SQL aggregates to compute in the same pass. The result is materialized so
    that Spark knows its size and can join it without shuffling the records.
    """
    flagged_df = id_cells.selectExpr(
        "*", "shiftleft(1L, field_no) AS bit", f"{is_integer_expr} AS is_whole"
    )
    integer_mask = "bit_or(if(is_whole, bit, 0))"
    fractional_mask = "bit_or(if(NOT is_whole, bit, 0))"
    mode_expr = f"{integer_mask} & ~{fractional_mask} AS integer_fields"
    return materialize(
        flagged_df.groupBy(*group_cols).agg(*map(F.expr, [mode_expr, *extra_aggs]))
    )


def is_integer_mode(field_no: int | str) -> str:
    return f"(bit_get(integer_fields, {field_no}) <=> 1)"
