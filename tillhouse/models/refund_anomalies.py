"""Anomaly detection for customer and store refunds, relative to their purchases or sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.models.rates import estimate_relative_rates
from tillhouse.operators.frames import sum_partial_totals, explode_variants, union_all
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import running_sum, scan
from tillhouse.scratch import materialize_and_measure

SUBJECTS = ("customer", "store")


def rank_refund_anomalies(
    returns: DataFrame, items: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Rank customers and stores by how far their refunds exceed the expected amount.

    A line item's expected refund is the member or guest return rate, adjusted for the product, times
    the line's value and the average fraction refunded. Customers are attributed all refunds claimed in
    their name, regardless of status, so claims without a purchase stand out. Stores are attributed the
    refunds on their own sales. `anomaly_score` is the excess in standard deviations.
    """
    claims = returns.groupBy("item_id").agg(
        F.count("*").alias("observed"), F.sum("refund_amount").alias("refunded")
    )
    lines, metrics = materialize_and_measure(
        items.join(transactions, "transaction_id")
        .join(claims, "item_id", "left")
        .select(
            "item_id",
            "customer_id",
            "store_id",
            "product_id",
            "line_total",
            "observed",
            "refunded",
        )
        .fillna(0, ["observed"]),
        member_rate="coalesce(avg(if(customer_id IS NULL, NULL, observed)), 0)",
        guest_rate="coalesce(avg(if(customer_id IS NULL, observed, NULL)), 0)",
        share="coalesce(try_divide(double(sum(refunded)), sum(observed * double(line_total))), 1)",
        squared_refund="coalesce(avg(pow(try_divide(refunded, observed), 2)), 0)",
    )
    base_rate = F.when(F.col("customer_id").isNull(), metrics["guest_rate"]).otherwise(
        metrics["member_rate"]
    )
    lines = lines.withColumn("expected", base_rate)
    refund = F.col("line_total") * metrics["share"]
    return_rate = F.col("expected") * F.col("factor")
    product_factors = estimate_relative_rates(lines, ["product_id"], "factor")
    lines = join_dimension(
        lines, product_factors, "product_id", "inner", spread_by="item_id"
    ).withColumns(
        {
            "expected_refunds": return_rate * refund,
            "variance": return_rate * refund * refund,
        }
    )

    # Add the mean squared refund to the variance so that a single small return does not score as an anomaly.
    z_score = f"try_divide(refund_amount - expected_refunds, sqrt(variance + {metrics['squared_refund']}D))"
    scored = _aggregate_by_subject(lines, returns).withColumn(
        "anomaly_score", F.expr(f"round(coalesce({z_score}, 0), 6)")
    )
    ranked = scan(
        scored.withColumn("descending", -F.col("anomaly_score")),
        by=["subject"],
        order=["descending", "subject_id"],
        anomaly_rank=running_sum(F.lit(1)),
    )
    return ranked.drop("variance", "descending")


def _aggregate_by_subject(lines: DataFrame, returns: DataFrame) -> DataFrame:
    variants = (
        {"subject": f"'{subject}'", "subject_id": f"{subject}_id"}
        for subject in SUBJECTS
    )
    sales = explode_variants(lines, lines.columns, variants).selectExpr(
        "subject",
        "subject_id",
        f"cast(line_total AS {TOTAL_TYPE}) AS gross_sales",
        "if(subject = 'store', observed, 0) AS return_count",
        "if(subject = 'store', refunded, 0) AS refund_amount",
        "expected_refunds",
        "variance",
    )
    claims = returns.selectExpr(
        "'customer' AS subject",
        "customer_id AS subject_id",
        "1L AS return_count",
        "refund_amount",
    )
    return sum_partial_totals(
        [union_all([sales, claims]).filter("subject_id IS NOT NULL")],
        ["subject", "subject_id"],
    )
