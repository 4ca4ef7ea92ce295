"""Voucher cost and revenue metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio, total


def voucher_performance(
    vouchers: DataFrame, redemptions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each voucher's usage, cost and attached revenue. Revenue counts a transaction once per voucher."""
    usage_df = redemptions.groupBy("voucher_id").agg(
        F.count("*").alias("redemption_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        total("discount_applied").alias("discount_given"),
    )
    revenue_df = (
        redemptions.select("voucher_id", "transaction_id")
        .distinct()
        .join(transactions.select("transaction_id", "net_amount"), "transaction_id")
        .groupBy("voucher_id")
        .agg(total("net_amount").alias("attached_revenue"))
    )
    return (
        vouchers.select("voucher_id", "voucher_code")
        .join(usage_df, "voucher_id", "left")
        .join(revenue_df, "voucher_id", "left")
        .fillna(0)
        .withColumn("revenue_per_discount", ratio("attached_revenue", "discount_given"))
    )
