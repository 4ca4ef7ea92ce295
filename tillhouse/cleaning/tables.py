"""Clean extracted tables and cast them to raw-layer types.

The raw layer uses string IDs, dates, booleans, integer quantities and floating-point amounts, all
nullable. Cleaning never fails and never drops a row: unparseable values become null.
Each step skips missing columns and preserves columns that the schema does not declare.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.ids import infer_id_modes, normalize_ids
from tillhouse.cleaning.undeclared import clean_undeclared, deduplicate_column_names
from tillhouse.functions import values
from tillhouse.functions.text import quoted
from tillhouse.operators.frames import with_columns_no_inline
from tillhouse.schema import Field, Kind, Table
from tillhouse.sources.csv_records import select_text_columns

_RAW_TYPES = {
    Kind.WHOLE: "bigint",
    Kind.MONEY: "double",
    Kind.DATE: "date",
    Kind.BOOLEAN: "boolean",
}

# Temporary columns added while normalizing IDs and writing a delivery.
_WORKING_COLUMNS = ("integer_fields", "part")

# For each kind, the Spark types whose values need no validation.
_TRUSTED_TYPES = {
    Kind.WHOLE: re.compile(r"\w*int|decimal\(\d+,0\)"),
    Kind.MONEY: re.compile(r"\w*int|decimal.*"),
    Kind.TEXT: re.compile("string"),
    Kind.DATE: re.compile("date|timestamp.*"),
    Kind.TIME: re.compile("timestamp.*"),
    Kind.BOOLEAN: re.compile("boolean"),
}


def _stringify_untrusted_columns(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns with unexpected types, such as floating-point quantities, to strings for strict parsing."""
    typed_cols = (
        (name, dtype)
        for name, dtype in df.dtypes
        if name in table.columns and dtype != "string"
    )
    untrusted_cols = [
        name
        for name, dtype in typed_cols
        if not _TRUSTED_TYPES[table.field(name).kind].fullmatch(dtype)
    ]
    return (
        df.withColumns({name: F.col(name).cast("string") for name in untrusted_cols})
        if untrusted_cols
        else df
    )


def _parse_string_columns(
    df: DataFrame, columns: Iterable[str], parser: Callable[[str], str]
) -> DataFrame:
    """Apply `parser` to each of `columns` that is still a string column."""
    dtypes = dict(df.dtypes)
    return with_columns_no_inline(
        df, {name: parser(name) for name in columns if dtypes.get(name) == "string"}
    )


def coerce_dates(
    df: DataFrame, columns: Iterable[str], pattern: str | None = None
) -> DataFrame:
    """Parse dates in ISO format or an explicit Spark datetime `pattern`, dropping any time component."""
    return _parse_string_columns(
        df,
        columns,
        lambda name: (
            f'try_to_date({name}, r"{pattern}")' if pattern else values.day(name)
        ),
    )


def parse_booleans(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return _parse_string_columns(df, columns, values.boolean)


def coerce_numerics(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse numbers as doubles without rounding."""
    return _parse_string_columns(df, columns, values.number)


def coerce_quantities(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Read whole numbers. A fraction becomes null rather than being rounded."""
    return _parse_string_columns(
        df, columns, lambda name: f"try_cast({values.whole_text(name)} AS bigint)"
    )


def normalize_phone(df: DataFrame, column: str = "phone") -> DataFrame:
    """Convert phone numbers to integer strings, stripping a leading + or zeros. Punctuated numbers become null."""
    return _parse_string_columns(df, [column], values.whole_text)


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns that have a schema default. Nulls in existing columns are preserved."""
    missing_fields = [
        field
        for field in table.fields
        if field.default is not None and field.name not in df.columns
    ]
    return df.withColumns(
        {
            field.name: F.expr(field.default).cast(field.domain.sql_type)
            for field in missing_fields
        }
    )


def conform_raw(df: DataFrame, table: Table) -> DataFrame:
    """Cast the declared columns to their raw-layer types."""
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                _raw_cast_expr(table.field(name), dtype)
                if name in table.columns
                else quoted(name)
            )
            for name, dtype in dtypes.items()
        )
    )


def _raw_cast_expr(field: Field, current_type: str) -> str:
    if field.kind is Kind.TIME and current_type.startswith("timestamp"):
        # JDBC returns TIME values as timestamps on 1970-01-01.
        return f"date_format({field.name}, 'HH:mm:ss') AS {field.name}"
    raw_type = "string" if field.is_id else _RAW_TYPES.get(field.kind, "string")
    return f"try_cast({field.name} AS {raw_type}) AS {field.name}"


def clean_table(df: DataFrame, table: Table) -> DataFrame:
    """Run all cleaning steps on a table whose columns may be strings or already typed."""
    return conform_raw(clean_values(df, table), table)


def clean_values(df: DataFrame, table: Table) -> DataFrame:
    """Run the potentially lossy cleaning steps. Declared columns with a compatible type keep that type."""
    return _clean_declared(clean_undeclared(df, table.columns), table)


def _clean_declared(
    df: DataFrame,
    table: Table,
    group_cols: Sequence[str] = (),
    modes: DataFrame | None = None,
) -> DataFrame:
    def get_columns_by_kind(kind: Kind) -> list[str]:
        return [
            field.name
            for field in table.fields
            if field.kind is kind and not field.is_id
        ]

    df = normalize_ids(
        _stringify_untrusted_columns(df, table), table, group_cols, modes
    )
    df = coerce_dates(df, get_columns_by_kind(Kind.DATE))
    df = parse_booleans(df, get_columns_by_kind(Kind.BOOLEAN))
    df = coerce_numerics(df, get_columns_by_kind(Kind.MONEY))
    df = coerce_quantities(df, get_columns_by_kind(Kind.WHOLE))
    return normalize_phone(df) if "phone" in table.columns else df


def clean_records(
    records: DataFrame,
    table: Table,
    modes: DataFrame | None = None,
    undeclared_cols: Sequence[str] = (),
) -> DataFrame:
    """Return a table's well-formed CSV records in raw-layer types, with their `record_id` and `delivery`.

    Pass `modes` from `infer_id_modes` to reuse it when cleaning several tables from the same records.
    `undeclared_cols`, from `csv_records.find_undeclared_columns`, are appended after the declared columns.
    """
    if modes is None:
        modes = infer_id_modes(
            records, [field for field in table.fields if field.is_id]
        )
    lineage_cols = ["record_id", "delivery"]
    group_cols = ["delivery"]
    header_by_alias = {name: name for name in table.columns} | {
        f"_extra_{i}": name for i, name in enumerate(undeclared_cols)
    }
    df = select_text_columns(records, [table.name], header_by_alias, lineage_cols)
    if undeclared_cols:
        known_cols = [*lineage_cols, *table.columns]
        df = df.toDF(
            *known_cols,
            *deduplicate_column_names(
                undeclared_cols, taken=[*known_cols, *_WORKING_COLUMNS]
            ),
        )
        df = clean_undeclared(df, known_cols, group_cols, infer_numbers=True)
    df = _parse_string_columns(
        df,
        (field.name for field in table.fields if field.kind is Kind.TIME),
        values.time_of_day,
    )
    return conform_raw(_clean_declared(df, table, group_cols, modes), table)
