"""Clean source columns that the schema does not declare. All of them are loaded into the raw layer.

Columns named `*_id` are normalized like any other ID. Other numeric columns become doubles, and the rest strings.
Their names can be arbitrary text, so the columns are processed under positional aliases.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from tillhouse.functions import values
from tillhouse.operators.frames import with_columns_no_inline
from tillhouse.scratch import materialize_and_measure


def clean_undeclared(
    df: DataFrame,
    known_cols: Collection[str],
    group_cols: Sequence[str] = (),
    infer_numbers: bool = False,
) -> DataFrame:
    """Cast columns not in `known_cols` to raw-layer types. IDs are normalized for each `group_cols` group.

    Set `infer_numbers` for untyped sources to treat a string column as numeric if all its values are numbers.
    """
    aliases = [
        name if name in known_cols else f"_undeclared_{i}"
        for i, name in enumerate(df.columns)
    ]
    target_types, id_cols, string_cols = {}, [], []
    for alias, field in zip(aliases, df.schema):
        if alias not in known_cols:
            is_id = field.name.endswith("_id")
            target_types[alias] = (
                "double"
                if isinstance(field.dataType, NumericType) and not is_id
                else "string"
            )
            if is_id and not isinstance(field.dataType, IntegralType):
                id_cols.append(alias)
            elif infer_numbers and isinstance(field.dataType, StringType):
                string_cols.append(alias)
    if not target_types:
        return df
    typed_df = df.toDF(*aliases).withColumns(
        {alias: F.col(alias).cast(dtype) for alias, dtype in target_types.items()}
    )
    return (
        (
            _read(typed_df, id_cols, string_cols, group_cols)
            if id_cols or string_cols
            else typed_df
        )
        .select(aliases)
        .toDF(*df.columns)
    )


def _read(
    df: DataFrame,
    id_cols: Sequence[str],
    string_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Detect integer ID columns and numeric string columns in a single pass, then parse them."""
    type_checks = {
        name: f"bool_and({values.is_whole(name)}) <=> true" for name in id_cols
    }
    type_checks |= {
        name: f"count_if(NOT {values.is_number(name)}) = 0" for name in string_cols
    }
    flags_col = F.struct(
        *(F.expr(sql).alias(name) for name, sql in type_checks.items())
    ).alias("_qualifies")
    flags_df, global_flags = materialize_and_measure(
        df.groupBy(*group_cols).agg(flags_col),
        **{name: f"bool_and(_qualifies.{name})" for name in type_checks},
    )
    flagged_df = (
        df.join(flags_df, list(group_cols), "left")
        if group_cols
        else df.withColumn("_qualifies", flags_df.scalar())
    )
    id_exprs = {
        name: f"if(_qualifies.{name}, {values.whole_text(name)}, {name})"
        for name in id_cols
    }
    return with_columns_no_inline(
        flagged_df,
        id_exprs
        | {name: values.number(name) for name in string_cols if global_flags[name]},
    )


def deduplicate_column_names(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Add a numeric suffix to empty or conflicting names. Names are compared case-insensitively, as in Spark."""
    seen = {"", *map(str.lower, taken)}
    unique_names = []
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names
