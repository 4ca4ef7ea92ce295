"""Single-pass projection of CSV records to the columns required by the quality gate."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.ids import is_integer_mode, aggregate_id_modes
from tillhouse.functions import values
from tillhouse.operators.frames import with_columns_no_inline, explode_variants
from tillhouse.quality.totals import IS_LINE_TOTAL_MISMATCH, amount_parse_exprs
from tillhouse.schema import FIELDS, ITEMS, TABLES, Field
from tillhouse.scratch import materialize
from tillhouse.sources.csv_records import lookup_values_by_header

# Slot n holds the n-th id column of whichever table a record belongs to.
_ID_SLOTS = list(
    zip_longest(
        *([field for field in table.fields if field.is_id] for table in TABLES.values())
    )
)
_KNOWN_TABLE = f"if(table_name IN {tuple(TABLES)}, table_name, NULL)"


class ValidationProjection:
    """A narrow stored row for each record: its ids, as delivered and as whole numbers, and its line-total check.

    How an id column is treated depends on all its values, so both forms are kept until that is known.
    A record that is malformed or of no table has a row without values. `deliveries` has a row for each delivery,
    with those `modes` and its number of `wrong_lines`.

    With `keep_records`, the `rows` also hold the split fields. They then stand in for the records, so that further
    checks and the load split nothing again. They are stored unsorted, in reading order; where the records of a table
    arrive together, as from files, Parquet's statistics let a reader skip the other tables.
    """

    def __init__(
        self,
        records: DataFrame,
        *,
        whole_quantities: bool = False,
        keep_records: bool = False,
    ):
        slots = range(len(_ID_SLOTS))
        amount_exprs = amount_parse_exprs(whole_quantities)
        keep_cols = [
            "delivery",
            "table_name",
            "malformed",
            *(["record_id", "header", "texts"] if keep_records else []),
        ]
        source_fields = {f"text_{slot}": _ID_SLOTS[slot] for slot in slots} | {
            name: [ITEMS.field(name)] for name in amount_exprs
        }
        header_exprs = {
            column: _case_by_table(fields, lambda field: f"'{field.name}'")
            for column, fields in source_fields.items()
        }
        integer_exprs = {
            f"whole_{slot}": values.whole_text(f"text_{slot}") for slot in slots
        }
        raw_id_exprs = (
            f"nullif(text_{slot}, whole_{slot}) AS spelling_{slot}" for slot in slots
        )
        parsed_df = with_columns_no_inline(
            lookup_values_by_header(records, header_exprs, keep_cols),
            integer_exprs | amount_exprs,
        )
        parsed_df = parsed_df.selectExpr(
            *keep_cols,
            *integer_exprs,
            *raw_id_exprs,
            f"{IS_LINE_TOTAL_MISMATCH} AS is_wrong_line",
        )
        parsed_df = parsed_df.withColumn("table_name", F.expr(_KNOWN_TABLE))
        self.rows = materialize(parsed_df, compact=keep_records)

        is_integer_sql = f"CASE WHEN whole IS NOT NULL THEN true WHEN {values.is_number('spelling')} THEN false END"
        mismatch_count_sql = f"count_if(is_wrong_line AND field_no = {FIELDS.index(ITEMS.field(ITEMS.key))}) AS wrong_lines"
        ids_df = _unpivot_slots(self.rows, FIELDS, ["delivery", "is_wrong_line"])
        self.deliveries = aggregate_id_modes(
            ids_df, ["delivery"], is_integer_sql, [mismatch_count_sql]
        )
        self.modes = self.deliveries.drop("wrong_lines")

    def ids(self, fields: Sequence[Field]) -> DataFrame:
        """Return `delivery`, `field_no` and the normalised `id` for each record and each of `fields` in its table."""
        with_modes_df = self.rows.filter("NOT malformed").join(
            self.modes, "delivery", "left"
        )
        ids_df = _unpivot_slots(
            with_modes_df, fields, ["delivery", "integer_fields"]
        ).filter("field_no IS NOT NULL")
        normalized_id_sql = (
            f"if({is_integer_mode('field_no')}, whole, coalesce(spelling, whole)) AS id"
        )
        return ids_df.selectExpr("delivery", "field_no", normalized_id_sql)


def _unpivot_slots(
    df: DataFrame, fields: Sequence[Field], keep_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per record and id slot. `field_no` is null when the slot's field is not in `fields`."""
    variants = (
        {
            "field_no": _case_by_table(
                (field for field in fields if field in slot_fields), FIELDS.index
            ),
            "whole": f"whole_{slot}",
            "spelling": f"spelling_{slot}",
        }
        for slot, slot_fields in enumerate(_ID_SLOTS)
    )
    return explode_variants(df, keep_cols, variants)


def _case_by_table(
    fields: Iterable[Field | None], to_sql: Callable[[Field], object]
) -> str:
    branches = (
        f"WHEN '{field.table}' THEN {to_sql(field)}" for field in fields if field
    )
    return f"CASE table_name {' '.join(branches)} END"
