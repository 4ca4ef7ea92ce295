"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import TOTAL_TYPE, percent, processed_refund, total
from tillhouse.functions.text import normalize_label
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import explode_variants
from tillhouse.operators.joins import adaptive_skew_join
from tillhouse.operators.ordered import running_sum, scan
from tillhouse.scratch import materialize_and_measure

TOP_SCORE = 5
MIN_PHONE_DIGITS = 7


def purchase_summary(transactions: DataFrame) -> DataFrame:
    """Return each buyer's recency, transaction count and spend. Recency is relative to the latest sale overall."""
    max_date = transactions.agg(F.max("transaction_date")).scalar()
    buyers = (
        transactions.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_visit"),
            F.count("*").alias("transaction_count"),
            total("net_amount").alias("spend"),
        )
    )
    recency = F.datediff(max_date, "last_visit").cast("bigint").alias("recency_days")
    return buyers.select("customer_id", recency, "transaction_count", "spend")


def rfm_scores(
    customers: DataFrame, transactions: DataFrame, returns: DataFrame
) -> DataFrame:
    """Score each buyer in `customers` from 1 to 5 on recency, frequency and spend net of processed refunds."""
    refunds = returns.groupBy("customer_id").agg(
        F.sum(processed_refund()).alias("refunds")
    )
    buyers = (
        purchase_summary(transactions)
        .join(customers, "customer_id", "left_semi")
        .join(refunds, "customer_id", "left")
        .withColumn(
            "net_spend", F.expr(f"cast(spend - coalesce(refunds, 0) AS {TOTAL_TYPE})")
        )
        .drop("spend", "refunds")
    )
    metric_exprs = {
        "recency_score": "-recency_days",
        "frequency_score": "transaction_count",
        "spend_score": "net_spend",
    }
    return _with_quintiles(buyers, metric_exprs)


def _with_quintiles(df: DataFrame, metric_exprs: Mapping[str, str]) -> DataFrame:
    """Add a quintile score per metric from the fraction of rows with a strictly lower value, so ties score the same.

    Only distinct values are ranked, to find the four quintile cutoffs. Rows are then compared with the
    cutoffs, which avoids sorting or joining them on a skewed value.
    """
    df, stats = materialize_and_measure(df, count="count(*)")
    variants = (
        {"merit": f"'{name}'", "value": f"cast({sql} AS {TOTAL_TYPE})"}
        for name, sql in metric_exprs.items()
    )
    metric_values = explode_variants(df, [], variants)
    ranked = scan(
        metric_values.groupBy("merit", "value").count(),
        by=["merit"],
        order=["value"],
        so_far=running_sum(F.col("count")),
    )
    cutoff_keys = [
        (name, quintile) for name in metric_exprs for quintile in range(1, TOP_SCORE)
    ]
    cutoff_exprs = (
        f"min(if(merit = '{name}' AND {TOP_SCORE} * (so_far - count) >= {quintile * stats['count']}, value, NULL))"
        f" AS {name}_{quintile}"
        for name, quintile in cutoff_keys
    )
    cutoffs = ranked.agg(F.struct(*map(F.expr, cutoff_exprs))).scalar()
    scores = {
        name: F.expr(
            " + ".join(
                [
                    "1L",
                    *(
                        f"if({sql} >= cuts.{name}_{quintile}, 1, 0)"
                        for quintile in range(1, TOP_SCORE)
                    ),
                ]
            )
        )
        for name, sql in metric_exprs.items()
    }
    return df.withColumn("cuts", cutoffs).withColumns(scores).drop("cuts")


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort."""
    # Both windows run over monthly aggregates, so partition size is bounded by the number of months.
    monthly_spend = (
        transactions.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(F.sum("net_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = (
        monthly_spend.groupBy(
            "cohort_month",
            F.expr("bigint(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            total("spend").alias("total_revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = percent("active_customers", "cohort_size").alias("retention_pct")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "total_revenue",
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group accounts transitively linked by a shared phone or email, using the lowest customer ID as the group ID.

    Phones match on their digits without leading zeros. Emails ignore case, surrounding whitespace and a +tag.
    Each account is linked only to the lowest ID with the same contact, so a contact shared by n
    accounts produces n edges instead of n^2.
    """
    contacts = customers.select(
        "customer_id",
        F.expr(r"ltrim('0', regexp_replace(phone, r'\D', '')) AS phone"),
        F.regexp_replace(normalize_label("email"), r"^([^@+]*)\+[^@]*@", "$1@").alias(
            "mailbox"
        ),
    )
    valid_contact_exprs = [
        f"if(length(phone) >= {MIN_PHONE_DIGITS}, phone, NULL)",
        "if(contains(mailbox, '@'), mailbox, NULL)",
    ]
    contacts = explode_variants(
        contacts, ["customer_id"], ({"contact": sql} for sql in valid_contact_exprs)
    ).filter("contact IS NOT NULL")
    contact_stats = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("accounts")
    )
    edges = adaptive_skew_join(
        contacts, contact_stats.filter("accounts > 1"), ["contact"]
    )

    components = connected_components(edges, "customer_id", "first_id").toDF(
        "customer_id", "group_id"
    )
    customer_groups = customers.join(components, "customer_id", "left").selectExpr(
        "customer_id", "coalesce(group_id, customer_id) AS group_id"
    )
    return adaptive_skew_join(
        customer_groups, components.groupBy("group_id").count(), ["group_id"], "left"
    ).selectExpr("customer_id", "group_id", "coalesce(count, 0) + 1 AS group_size")
