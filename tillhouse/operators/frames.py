"""Small helpers for assembling DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import sql_literal, quoted

# The JVM does not JIT-compile methods over 8,000 bytes, so they run 10x slower. Three value parsers fit that limit.
_READERS_PER_METHOD = 3


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping None entries and filling missing columns with null."""
    present_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        present_dfs,
    )


def sum_partial_totals(
    dfs: Iterable[DataFrame | None], group_cols: Sequence[str]
) -> DataFrame:
    """Group partial totals by `group_cols` and sum the other columns, preserving types and treating nulls as 0."""
    df = union_all(dfs)
    sum_exprs = (
        f"cast(coalesce(sum({name}), 0) AS {dtype}) AS {name}"
        for name, dtype in df.dtypes
        if name not in group_cols
    )
    return df.groupBy(*group_cols).agg(*map(F.expr, sum_exprs))


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"'{name}' AS {label_col}", "*") for name, df in dfs.items()
    )


def count_rows(
    tables: Mapping[str, DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count` by `table_name` and `group_cols`. Without `group_cols`, an empty table reports 0."""
    row_count = F.expr("count(*) AS row_count")
    return union_with_label(
        {name: df.groupBy(*group_cols).agg(row_count) for name, df in tables.items()}
    )


def with_columns_no_inline(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Like `withColumns`, for expensive SQL expressions. No expression may read a column that another replaces.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference, and
    whole-stage codegen compiles adjacent projections into one method. A generator that reads all of its
    input blocks pushdown and gets its own method, so the columns are emitted by a few generators.
    Filter rows and prune columns before calling this.
    """
    column_names = df.columns
    for batch in batched(column_exprs.items(), _READERS_PER_METHOD):
        fields = {name: quoted(name) for name in column_names} | dict(batch)
        df, column_names = explode_variants(df, [], [fields]), list(fields)
    return df


def explode_variants(
    df: DataFrame, keep_cols: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each input row into one row per variant. Each variant maps column names to SQL expressions."""
    struct_args = (
        ", ".join(f"{sql_literal(name)}, {sql}" for name, sql in variant.items())
        for variant in variants
    )
    return df.selectExpr(
        *keep_cols,
        f"inline(array({', '.join(f'named_struct({args})' for args in struct_args)}))",
    )
