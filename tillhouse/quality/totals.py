"""Reconciliation checks for line item and transaction totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import values
from tillhouse.functions.money import TOTAL_TYPE, cast_money_to_decimal
from tillhouse.operators.frames import with_columns_no_inline
from tillhouse.schema import ITEMS
from tillhouse.sources.csv_records import select_text_columns

_TOTAL_EXPRS = {
    "expected_total": "double(quantity) * double(unit_price)",
    "actual_total": "double(line_total)",
}
_ROUNDED_TOTAL_EXPRS = {
    name: f"rint(coalesce({sql}, 0) * 100) / 100" for name, sql in _TOTAL_EXPRS.items()
}
IS_LINE_TOTAL_MISMATCH = " != ".join(_ROUNDED_TOTAL_EXPRS.values())


def amount_parse_exprs(whole_quantities: bool = False) -> dict[str, str]:
    """Build SQL to parse quantity, price and total. With `whole_quantities`, fractional quantities become null."""
    amount_exprs = {
        name: values.number(name) for name in ("quantity", "unit_price", "line_total")
    }
    if whole_quantities:
        amount_exprs["quantity"] = f"double({values.whole_text('quantity')})"
    return amount_exprs


def parse_line_amounts(records: DataFrame) -> DataFrame:
    """Parse the quantity, price and total of each delivered line item."""
    amount_exprs = amount_parse_exprs()
    return with_columns_no_inline(
        select_text_columns(
            records, [ITEMS.name], list(amount_exprs), ["record_id", "delivery"]
        ),
        amount_exprs,
    )


def find_line_total_mismatches(items: DataFrame) -> DataFrame:
    """Return line items whose total does not equal quantity times price, with `expected_total` and `actual_total`.

    A null on either side is treated as 0. Both are rounded half-even to cents in floating point, matching the
    raw layer's representation: 3 * 0.10 equals 0.30, and 1.015 becomes 1.01.
    """
    return items.filter(IS_LINE_TOTAL_MISMATCH).withColumns(
        {name: F.expr(sql) for name, sql in _ROUNDED_TOTAL_EXPRS.items()}
    )


def find_transaction_total_mismatches(
    transactions: DataFrame, items: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return transactions whose gross amount differs by at least a cent from their line item sum (0 if no items)."""
    join_keys = [*group_cols, "transaction_id"]
    totals_df = (
        cast_money_to_decimal(items)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("summed"))
    )
    return (
        cast_money_to_decimal(transactions)
        .join(totals_df, join_keys, "left")
        .withColumn("gap", F.expr("total_amount - coalesce(summed, 0)"))
        .filter("abs(gap) >= 0.01")
        .selectExpr(
            *join_keys,
            "store_id",
            "transaction_date",
            "total_amount",
            "coalesce(lines, 0) AS line_count",
            f"cast(coalesce(summed, 0) AS {TOTAL_TYPE}) AS lines_total",
            f"cast(gap AS {TOTAL_TYPE}) AS difference",
        )
    )
