"""Pre-load audits of the changes that cleaning would make to CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.ids import ID_FIELDS, infer_id_modes, normalized_cells
from tillhouse.functions import values
from tillhouse.schema import CUSTOMERS, FIELDS, Kind
from tillhouse.sources.csv_records import (
    case_by_field_sql,
    cells,
    field_labels_sql,
    fill_missing_column_counts,
)

_PARSERS = {
    Kind.DATE: values.day,
    Kind.BOOLEAN: values.boolean,
    Kind.MONEY: values.number,
    Kind.WHOLE: values.whole_text,
}


def id_normalization(records: DataFrame) -> DataFrame:
    """Report each ID column's mode and how many IDs normalization rewrites, merges or sets to null.

    An already canonical ID is grouped by `id` alone, to avoid shuffling the same value twice.
    """
    group_cols = ["delivery", "field_no", "as_integer"]
    variants_df = (
        normalized_cells(records, infer_id_modes(records), keep=["delivery"])
        .filter("value IS NOT NULL")
        .groupBy(*group_cols, "id", F.expr("nullif(value, id) AS other_spelling"))
        .count()
    )
    id_aggs = (
        "sum(count) AS uses",
        "sum(if(other_spelling IS NULL, 0, count)) AS changed",
        "count(*) AS spellings",
    )
    column_aggs = (
        "sum(uses) AS value_count",
        "sum(if(id IS NULL, 0, changed)) AS rewritten",
        "sum(if(id IS NULL, uses, 0)) AS lost",
        "sum(spellings) AS distinct_before",
        "count(id) AS distinct_after",
    )
    counts_df = (
        variants_df.groupBy(*group_cols, "id")
        .agg(*map(F.expr, id_aggs))
        .groupBy(*group_cols)
        .agg(*map(F.expr, column_aggs))
    )
    mode_expr = "if(as_integer, 'integer', 'text') AS mode"
    return counts_df.selectExpr(
        "delivery",
        *field_labels_sql(ID_FIELDS),
        mode_expr,
        *counts_df.columns[len(group_cols) :],
    )


def coercion_losses(records: DataFrame) -> DataFrame:
    """Count the values that cleaning coerces to null in each date, boolean, numeric and phone column."""
    parsers = {
        field: _PARSERS[field.kind]
        for field in FIELDS
        if field.kind in _PARSERS and not field.is_id
    }
    parsers[CUSTOMERS.field("phone")] = values.whole_text
    is_lost_expr = case_by_field_sql(
        {field: f"{parser('value')} IS NULL" for field, parser in parsers.items()}
    )
    agg_exprs = (
        "count(*) AS value_count",
        "count_if(is_lost) AS lost",
        "min(if(is_lost, record_id, NULL)) AS first_lost_record",
    )
    counts_df = (
        cells(records, list(parsers), ["record_id", "delivery"])
        .filter("value IS NOT NULL")
        .selectExpr("*", f"{is_lost_expr} AS is_lost")
        .groupBy("delivery", "field_no")
        .agg(*map(F.expr, agg_exprs))
    )
    return fill_missing_column_counts(counts_df, records, list(parsers)).fillna(
        0, ["value_count", "lost"]
    )


def defaulted_values(records: DataFrame) -> DataFrame:
    """Return each record's final value for every column with a default. Booleans are encoded as 1 and 0."""
    fields = [field for field in FIELDS if field.default is not None]
    value_exprs = {}
    for field in fields:
        parser = values.boolean if field.kind is Kind.BOOLEAN else values.number
        value_exprs[field] = f"double(if(named, {parser('value')}, {field.default}))"
    table_name, column_name = field_labels_sql(fields)
    return cells(records, fields, ["record_id", "delivery"]).selectExpr(
        "record_id",
        column_name,
        "delivery",
        table_name,
        "NOT named AS defaulted",
        f"{case_by_field_sql(value_exprs)} AS final_value",
    )
