"""CSV record parsing.

Records have the columns `record_id` (read order), `delivery`, `table_name`, `header` and `line`.
A delivery is one export of the eight tables; IDs are scoped to their delivery.

A field is either unquoted, with no comma, quote or line break, or enclosed in double quotes with inner
quotes doubled. A record is malformed if its line violates this format or has more fields than its header.
A value is missing if the header lacks its column, the line ends before it, or it is empty or a
null marker. Spark's CSV reader silently repairs malformed lines and supports only one null marker, so
this module splits the lines itself using built-in expressions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from tillhouse.functions import values
from tillhouse.functions.text import sql_literal
from tillhouse.operators.frames import with_columns_no_inline, explode_variants
from tillhouse.schema import FIELDS, TABLES, Field, Kind, Table

# Null markers written by spreadsheets and DataFrame libraries, matched exactly.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

LINEAGE_COLUMNS = ("record_id", "delivery", "table_name")

# `header` holds unquoted, comma-separated names, so a comma inside a name is escaped as this control character.
HEADER_COMMA_ESCAPE = "\x1f"

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^,"\r\n]*+)'
SPLIT_FIELDS_SQL = rf"""CASE
    WHEN NOT (contains(line, '"') OR contains(line, '\r') OR contains(line, '\n')) THEN split(line, ',', -1)
    WHEN line RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
    THEN regexp_extract_all(concat(line, ','), r'"?+((?<="){QUOTED_TEXT_PATTERN}|[^,]*+)"?,', 1) END"""
_HEADER_FIELD_COUNT_SQL = (
    "octet_length(header) - octet_length(replace(header, ',')) + 1"
)


def filter_by_tables(
    records: DataFrame, table_names: Iterable[str] = tuple(TABLES)
) -> DataFrame:
    return records.filter(f"table_name IN ({_to_sql_list(sorted(set(table_names)))})")


def deliveries(records: DataFrame) -> DataFrame:
    return records.select("delivery").distinct()


def split_lines(
    records: DataFrame, table_names: Iterable[str] = tuple(TABLES)
) -> DataFrame:
    """Split the given tables' records into a `texts` array (null if unparseable) and add a `malformed` flag."""
    return _ensure_split_fields(filter_by_tables(records, table_names))


def _ensure_split_fields(records: DataFrame) -> DataFrame:
    """Split records into fields unless they already have a `texts` column."""
    return records if "texts" in records.columns else _split(records)


def _split(records: DataFrame) -> DataFrame:
    # Wrap the split in a generator so it is evaluated once, however many filters reference it.
    split_df = records.selectExpr("*", f"explode(array({SPLIT_FIELDS_SQL})) AS texts")
    return split_df.selectExpr(
        "*", f"texts IS NULL OR size(texts) > {_HEADER_FIELD_COUNT_SQL} AS malformed"
    )


def find_undeclared_columns(records: DataFrame) -> dict[str, list[str]]:
    """Return each table's header columns that are not declared in its schema."""
    headers = filter_by_tables(records).select("table_name", "header").distinct()
    header_columns = defaultdict(set)
    for table, header in headers.collect():
        header_columns[table].update(
            name.replace(HEADER_COMMA_ESCAPE, ",") for name in header.split(",")
        )
    return {
        name: sorted(header_columns[name] - set(table.columns))
        for name, table in TABLES.items()
    }


def header_contains_sql(column: str) -> str:
    """Build a SQL predicate that checks whether a record's header contains `column`."""
    return f"(find_in_set('{column}', header) > 0)"


def field_value_sql(text: str) -> str:
    """Build SQL that unescapes doubled quotes in an element of `texts` and converts missing values to null."""
    return f"""CASE WHEN contains({text}, '"') THEN replace({text}, '""', '"')
        WHEN {text} NOT IN ({_to_sql_list(("", *NULL_MARKERS))}) THEN {text} END"""


def cells(
    records: DataFrame,
    fields: Sequence[Field] = FIELDS,
    keep: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Unpivot each well-formed record into one row for each of `fields` that its table declares.

    Each cell has the `keep` columns, `field_no` (see `case_by_field_sql`), `named` (whether the header
    contains the column) and the string `value`. This long format lets one scan cover all eight tables.
    """
    branches = []
    for table, table_fields in groupby(
        sorted(fields, key=FIELDS.index), lambda field: field.table
    ):
        structs = (
            f"named_struct('field_name', '{f.name}', 'field_no', {FIELDS.index(f)})"
            for f in table_fields
        )
        branches.append(f"WHEN '{table}' THEN array({', '.join(structs)})")
    raw_cells = (
        split_lines(records, (field.table for field in fields))
        .filter("NOT malformed")
        .selectExpr("*", f"inline(CASE table_name {' '.join(branches)} END)")
        .selectExpr(
            *keep, "field_no", "texts", "find_in_set(field_name, header) AS place"
        )
        .selectExpr(
            *keep, "field_no", "place > 0 AS named", "get(texts, place - 1) AS value"
        )
    )
    return with_columns_no_inline(raw_cells, {"value": field_value_sql("value")})


def case_by_field_sql(expressions: Mapping[Field, str]) -> str:
    """Build a SQL CASE that selects a cell's expression by `field_no`. Identical expressions share a branch."""
    indices_by_expr: dict[str, list[str]] = {}
    for field, sql in expressions.items():
        indices_by_expr.setdefault(sql, []).append(str(FIELDS.index(field)))
    branches = (
        f"WHEN field_no IN ({', '.join(indices)}) THEN {sql}"
        for sql, indices in indices_by_expr.items()
    )
    return f"CASE {' '.join(branches)} END"


def field_labels_sql(fields: Sequence[Field]) -> list[str]:
    """Build SQL for a cell's `table_name` and `column_name`. Best applied after aggregating or filtering."""
    return [
        case_by_field_sql({field: f"'{field.table}'" for field in fields})
        + " AS table_name",
        case_by_field_sql({field: f"'{field.name}'" for field in fields})
        + " AS column_name",
    ]


def fill_missing_column_counts(
    counts: DataFrame, records: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Add table and column names to counts keyed by `delivery` and `field_no`. Absent columns get null counts."""
    labels = (
        {
            "table_name": f"'{field.table}'",
            "column_name": f"'{field.name}'",
            "field_no": str(FIELDS.index(field)),
        }
        for field in fields
    )
    delivery_fields = explode_variants(deliveries(records), ["delivery"], labels)
    return delivery_fields.join(counts, ["delivery", "field_no"], "left").drop(
        "field_no"
    )


def select_text_columns(
    records: DataFrame,
    table_names: Iterable[str],
    columns: Sequence[str] | Mapping[str, str],
    keep: Sequence[str],
) -> DataFrame:
    """Select `columns` by header name, as strings, from the given tables' well-formed records.

    If `columns` is a mapping, it maps each output column to its header name, which may be arbitrary text.
    """
    return _select_fields_by_position(
        split_lines(records, table_names).filter("NOT malformed"),
        _header_positions_sql(columns),
        keep,
    )


def lookup_values_by_header(
    records: DataFrame, name_exprs: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Look up values in every record. `name_exprs` maps each output column to SQL that yields its header name.

    A value is null if its header name is null or the record is malformed.
    """
    positions = {
        column: f"if(malformed, NULL, find_in_set({expr}, header) - 1)"
        for column, expr in name_exprs.items()
    }
    return _select_fields_by_position(_ensure_split_fields(records), positions, keep)


def parse_typed_records(
    records: DataFrame, table: Table, keep: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Parse a table's records into their declared types, using defaults for columns missing from the header.

    `fault` is null for a valid record. Otherwise it is the first that applies of `malformed`, `missing_value`
    (in a required column) and `bad_value` (unparseable, out of range or too long).
    """
    passthrough_columns = list(dict.fromkeys([*keep, "header", "malformed"]))
    raw_df = _select_fields_by_position(
        split_lines(records, [table.name]),
        _header_positions_sql(table.columns),
        passthrough_columns,
    )

    cast_exprs = {}
    missing_checks = []
    invalid_checks = []
    for field in table.fields:
        value = values.cast_to_domain(field.name, field.domain)
        is_missing = f"{field.name} IS NULL"
        if field.default is not None:
            value = f"if({header_contains_sql(field.name)}, {value}, cast({field.default} AS {field.domain.sql_type}))"
            is_missing = f"{is_missing} AND {header_contains_sql(field.name)}"
        if field.kind is not Kind.TEXT:
            cast_exprs[_typed_column_name(field)] = value
        if not field.nullable:
            missing_checks.append(is_missing)
        invalid_checks.append(
            f"{field.name} IS NOT NULL AND NOT {values.in_domain(_typed_column_name(field), field.domain)}"
        )

    error_expr = f"""CASE WHEN malformed THEN 'malformed' WHEN {' OR '.join(missing_checks)} THEN 'missing_value'
        WHEN {' OR '.join(invalid_checks)} THEN 'bad_value' END"""
    output_columns = {name: name for name in keep} | {
        field.name: _typed_column_name(field) for field in table.fields
    }
    return explode_variants(
        with_columns_no_inline(raw_df, cast_exprs),
        [],
        [{**output_columns, "fault": error_expr}],
    )


def read_by_position(records: DataFrame, table: Table) -> DataFrame:
    """Parse a table's records into their declared types by position, ignoring the header as a bulk loader does.

    Invalid values become null, as do all values of a line that cannot be split or has too many fields.
    """
    field_count = len(table.fields)
    positions = {
        name: f"if(size(texts) <= {field_count}, {position}, -1)"
        for position, name in enumerate(table.columns)
    }
    raw_df = _select_fields_by_position(
        split_lines(records, [table.name]), positions, LINEAGE_COLUMNS
    )
    typed_df = with_columns_no_inline(
        raw_df,
        {
            field.name: values.cast_to_domain(field.name, field.domain)
            for field in table.fields
        },
    )
    return typed_df.selectExpr(
        *LINEAGE_COLUMNS,
        *(
            f"if({values.in_domain(f.name, f.domain)}, {f.name}, NULL) AS {f.name}"
            for f in table.fields
        ),
    )


def _typed_column_name(field: Field) -> str:
    return field.name if field.kind is Kind.TEXT else f"typed_{field.name}"


def _header_positions_sql(columns: Sequence[str] | Mapping[str, str]) -> dict[str, str]:
    name_pairs = (
        columns.items() if isinstance(columns, Mapping) else zip(columns, columns)
    )
    return {
        column: f"find_in_set({sql_literal(name.replace(',', HEADER_COMMA_ESCAPE))}, header) - 1"
        for column, name in name_pairs
    }


def _select_fields_by_position(
    split_df: DataFrame, positions: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    selected_df = split_df.selectExpr(
        *keep,
        *(f"get(texts, {position}) AS {name}" for name, position in positions.items()),
    )
    return explode_variants(
        selected_df,
        [],
        [
            {name: name for name in keep}
            | {name: field_value_sql(name) for name in positions}
        ],
    )


def _to_sql_list(texts: Iterable[str]) -> str:
    return ", ".join(f"'{text}'" for text in texts)
