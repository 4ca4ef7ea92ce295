"""Erase closed loyalty accounts from stored tables while preserving their sales and refunds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import total
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import KeyedRows, join_dimension
from tillhouse.sources.layer import Layer
from tillhouse.sources.stored import StoredTable

ACCOUNT_LOG = "customer_changes"
# Account tables: rows for closed accounts are deleted.
ACCOUNT_TABLES = ("customers", ACCOUNT_LOG)
# Tables that reference accounts: `customer_id` is set to null. Each maps to the amount column used to audit it.
ACTIVITY_AMOUNTS = {
    "sales_transactions": "net_amount",
    "transaction_changes": "net_amount",
    "voucher_redemptions": "discount_applied",
    "product_returns": "refund_amount",
    "return_changes": "refund_amount",
}
PERSONAL_TABLES = (*ACCOUNT_TABLES, *ACTIVITY_AMOUNTS)


def get_closed_accounts(changes: DataFrame) -> DataFrame:
    """Return the `customer_id` of each account whose latest change is a delete."""
    latest_is_delete = F.expr("max_by(is_deleted, change_id) AS closed")
    return (
        changes.groupBy("customer_id")
        .agg(latest_is_delete)
        .filter("closed")
        .select("customer_id")
    )


def erase_closed_accounts(layer: Layer) -> dict[str, int]:
    """Erase closed accounts from the layer's `PERSONAL_TABLES` and return the affected row count per table.

    The account log identifies the accounts to erase, so it is processed last to let a rerun complete an
    interrupted run. Tables with no matching rows are not rewritten.
    """
    for table_name in PERSONAL_TABLES:
        layer.table(table_name).recover()
    closed_accounts = KeyedRows(get_closed_accounts(layer[ACCOUNT_LOG]), "customer_id")

    def erase_accounts(table_name: str) -> int:
        return _erase_from_table(
            layer.table(table_name),
            closed_accounts,
            keep_rows=table_name in ACTIVITY_AMOUNTS,
        )

    other_tables = [
        table_name for table_name in PERSONAL_TABLES if table_name != ACCOUNT_LOG
    ]
    erased_counts = dict(
        zip(other_tables, map_concurrently(layer.spark, erase_accounts, other_tables))
    )
    return erased_counts | {ACCOUNT_LOG: erase_accounts(ACCOUNT_LOG)}


def _erase_from_table(
    table: StoredTable, closed_accounts: KeyedRows, keep_rows: bool
) -> int:
    df = table.read()
    affected_count = closed_accounts.matching(df).count()
    if affected_count and keep_rows:
        closed_flags = closed_accounts.rows.withColumn("_closed", F.lit(True))
        flagged_df = join_dimension(
            df, closed_flags, "customer_id", "left", spread_by=df.columns[0]
        )
        table.rewrite(
            flagged_df.withColumn(
                "customer_id", F.expr("if(_closed, NULL, customer_id)")
            ).select(df.columns)
        )
    elif affected_count:
        table.rewrite(closed_accounts.excluding(df).select(df.columns))
    return affected_count


def audit_erasure(
    tables: Mapping[str, DataFrame], erased_counts: Mapping[str, int]
) -> DataFrame:
    """Report erased, total and anonymous row counts, distinct customers and the amount total for each table."""

    def audit_table(table_name: str) -> DataFrame:
        return tables[table_name].agg(
            F.lit(erased_counts[table_name]).cast("bigint").alias("rows_erased"),
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_if(F.isnull("customer_id")).alias("anonymous_rows"),
            total(ACTIVITY_AMOUNTS.get(table_name, F.lit(0))).alias("amount_total"),
        )

    return union_with_label(
        {table_name: audit_table(table_name) for table_name in PERSONAL_TABLES}
    )
