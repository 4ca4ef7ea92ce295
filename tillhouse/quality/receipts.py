"""Duplicate and business rule checks for transactions, returns and redemptions that key checks do not cover."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import combine_date_time, seconds_between
from tillhouse.functions.money import is_processed
from tillhouse.functions.text import trimmed
from tillhouse.operators.joins import repeats
from tillhouse.operators.ordered import previous_row, running_sum, scan
from tillhouse.schema import RETURNS
from tillhouse.scratch import materialize

# Problem names mapped to the SQL predicates that detect them.
RETURN_PROBLEMS = {
    "wrong_transaction": "transaction_id != sale_id",
    "wrong_product": "product_id != sold_product_id",
    "wrong_customer": "customer_id != buyer_id",
    "before_sale": "return_date < transaction_date",
    "over_returned": "returned_so_far > quantity",
    "over_refunded": "refund_amount > return_quantity * unit_price",
}
REDEMPTION_PROBLEMS = {
    "outside_validity": "redemption_date < valid_from OR redemption_date > valid_to",
    "below_minimum": "total_amount < min_purchase_amount",
    "above_cap": "discount_applied > max_discount_amount",
    "wrong_customer": "customer_id != buyer_id",
}

_LINE_COLUMNS = ("product_id", "quantity", "unit_price")


def _explode_problems_sql(
    is_matched_sql: str, unmatched_label: str, problems: Mapping[str, str]
) -> str:
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in problems.items()
    )
    return f"explode(if({is_matched_sql}, array({checks_sql}), array('{unmatched_label}'))) AS problem"


def find_inconsistent_returns(
    returns: DataFrame, items: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Validate each return against its line item and transaction, producing one row per violation."""
    returns = scan(
        returns.drop("return_reason", "refund_status"),
        by=["item_id"],
        order=["return_date", "return_id"],
        returned_so_far=running_sum(F.col("return_quantity")),
    )
    lines_df = items.selectExpr(
        "item_id",
        "transaction_id AS sale_id",
        "product_id AS sold_product_id",
        "quantity",
        "unit_price",
    )
    sales_df = transactions.selectExpr(
        "transaction_id AS sale_id",
        "customer_id AS buyer_id",
        "transaction_date",
        "true AS sale_known",
    )
    return (
        returns.join(lines_df, "item_id", "left")
        .join(sales_df, "sale_id", "left")
        .selectExpr(
            "return_id",
            _explode_problems_sql("sale_known", "unknown_sale", RETURN_PROBLEMS),
            "item_id",
            "refund_amount",
        )
        .filter("problem IS NOT NULL")
    )


def find_invalid_redemptions(
    redemptions: DataFrame, vouchers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Validate each redemption against its voucher terms and transaction, producing one row per violation."""
    sales_df = transactions.selectExpr(
        "transaction_id",
        "customer_id AS buyer_id",
        "total_amount",
        "true AS sale_known",
    )
    problems_sql = _explode_problems_sql(
        "voucher_known AND sale_known", "unknown_reference", REDEMPTION_PROBLEMS
    )
    return (
        redemptions.join(sales_df, "transaction_id", "left")
        .join(vouchers.withColumn("voucher_known", F.lit(True)), "voucher_id", "left")
        .selectExpr("redemption_id", problems_sql, "voucher_id", "discount_applied")
        .filter("problem IS NOT NULL")
    )


def find_duplicate_returns(returns: DataFrame) -> DataFrame:
    """Find returns that duplicate one with a lower id: same line item, customer, date, quantity and refund.

    `is_processed` trims the status first, since a refund was paid even if its status has surrounding whitespace.
    """
    dedup_cols = [
        name
        for name in RETURNS.columns
        if name not in ("return_id", "return_reason", "refund_status")
    ]
    processed_flag = is_processed(trimmed("refund_status")).alias("is_processed")
    return repeats(
        returns, dedup_cols, position="return_id", first="first_return_id"
    ).select(
        "return_id",
        "first_return_id",
        "item_id",
        "return_date",
        "refund_amount",
        processed_flag,
    )


def find_duplicate_transactions(
    transactions: DataFrame, items: DataFrame, max_gap_seconds: int = 120
) -> DataFrame:
    """Find transactions within `max_gap_seconds` of the previous one with the same store, customer and line items."""
    sales_df = transactions.select(
        "transaction_id",
        "store_id",
        "customer_id",
        "net_amount",
        combine_date_time("transaction_date", "transaction_time").alias("rung_at"),
    ).filter("rung_at IS NOT NULL")
    with_previous_df = scan(
        sales_df.join(_compute_basket_fingerprints(items), "transaction_id"),
        by=["digest_1", "digest_2", "store_id", "customer_id"],
        order=["rung_at", "transaction_id"],
        previous=previous_row("transaction_id", "rung_at"),
    )
    candidates_df = with_previous_df.select(
        "transaction_id",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        "store_id",
        seconds_between(F.col("previous.rung_at"), F.col("rung_at")).alias(
            "gap_seconds"
        ),
        "net_amount",
    )
    candidates_df = materialize(
        candidates_df.filter(F.col("gap_seconds") <= max_gap_seconds)
    )
    return candidates_df.join(
        _find_line_mismatches(candidates_df, items), "transaction_id", "left_anti"
    )


def _find_line_mismatches(candidates_df: DataFrame, items: DataFrame) -> DataFrame:
    """Return the `transaction_id` of each candidate whose line items differ from its predecessor's (a hash collision)."""
    stack_sql = "stack(2, transaction_id, 1, previous_transaction_id, -1) AS (transaction_id, sign)"
    return (
        items.join(
            candidates_df.selectExpr("transaction_id AS suspect", stack_sql),
            "transaction_id",
        )
        .groupBy("suspect", *_LINE_COLUMNS)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .selectExpr("suspect AS transaction_id")
    )


def _compute_basket_fingerprints(items: DataFrame) -> DataFrame:
    """Compute two independent, order-insensitive 64-bit digests of each transaction's line items.

    Summing the line hashes allows partial aggregation before the shuffle and avoids collecting whole baskets.
    """

    def build_digest(salt: int) -> Column:
        line_hash = F.xxhash64(F.lit(salt), *_LINE_COLUMNS)
        return F.xxhash64(F.sum(line_hash.cast("decimal(19,0)"))).alias(
            f"digest_{salt}"
        )

    return items.groupBy("transaction_id").agg(build_digest(1), build_digest(2))
