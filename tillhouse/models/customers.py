"""Customer segmentation and churn prediction with MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import purchase_summary
from tillhouse.operators.frames import explode_variants
from tillhouse.scratch import materialize_and_measure

CHURN_DAYS = 90
# Train on the latest period with known churn labels and on the same season one year earlier.
_TRAINING_LAGS = (CHURN_DAYS, 364)
_CHURN_FEATURES = (
    "recency_days",
    "tenure_days",
    "visits",
    "visits_in_quarter",
    "visits_in_year",
)


def segments(
    transactions: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each buyer a 1-based k-means `segment` using standardised log recency, frequency and spend (RFM)."""
    log_exprs = {
        name: f"log1p(greatest(double({name}), 0))"
        for name in ("recency_days", "transaction_count", "spend")
    }
    buyers, stddevs = materialize_and_measure(
        purchase_summary(transactions),
        **{name: f"stddev_pop({expr})" for name, expr in log_exprs.items()},
    )
    # Mean centring does not change distances, so the features only need scaling.
    scaled_features = [
        F.expr(expr) / stddevs[name]
        for name, expr in log_exprs.items()
        if stddevs[name]
    ]
    if not scaled_features:
        return buyers.withColumn("segment", F.lit(1).cast("bigint"))
    buyer_features = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(buyer_features)
    return model.transform(buyer_features).select(
        *buyers.columns, F.expr("prediction + 1L AS segment")
    )


def predict_churn_risk(
    customers: DataFrame, transactions: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the `risk` of no purchase in the 90 days after `cutoff` for each known customer who bought by then.

    A logistic regression is trained on customer snapshots at earlier cutoffs, so no data after
    `cutoff` leaks into the predictions. `lapsed` is the actual outcome.
    """
    cutoffs = [cutoff - timedelta(lag) for lag in (0, *_TRAINING_LAGS)]
    is_training = f"cutoff < DATE'{cutoff}'"
    snapshots, metrics = materialize_and_measure(
        _build_customer_snapshots(transactions, cutoffs).join(
            customers, "customer_id", "left_semi"
        ),
        examples=f"count_if({is_training})",
        lapses=f"count_if({is_training} AND lapsed)",
    )
    risk = F.lit((metrics["lapses"] + 1) / (metrics["examples"] + 2))
    if 0 < metrics["lapses"] < metrics["examples"]:
        features = [F.log1p(name) for name in _CHURN_FEATURES]
        training_data = snapshots.filter(is_training).select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("lapsed").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1 / metrics["examples"], tol=1e-4).fit(
            training_data
        )
        log_odds = sum(
            (
                float(weight) * value
                for weight, value in zip(model.coefficients, features)
            ),
            model.intercept,
        )
        risk = 1 / (1 + F.exp(-log_odds))
    return snapshots.filter(f"NOT {is_training}").select(
        "customer_id", "recency_days", "lapsed", risk.alias("risk")
    )


def _build_customer_snapshots(
    transactions: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute each buyer's point-in-time features and churn label per cutoff in one pass over the transactions."""
    variants = (
        {"cutoff": f"DATE'{day}'", "age": f"datediff(DATE'{day}', transaction_date)"}
        for day in cutoffs
    )
    agg_exprs = (
        "bigint(min(if(age >= 0, age, NULL))) AS recency_days",
        "max(age) AS tenure_days",
        "count_if(age >= 0) AS visits",
        f"count_if(age >= 0 AND age < {CHURN_DAYS}) AS visits_in_quarter",
        "count_if(age >= 0 AND age < 365) AS visits_in_year",
        "min(age) >= 0 AS lapsed",
    )
    return (
        explode_variants(
            transactions.filter("customer_id IS NOT NULL"), ["customer_id"], variants
        )
        .filter(f"age >= -{CHURN_DAYS}")
        .groupBy("customer_id", "cutoff")
        .agg(*map(F.expr, agg_exprs))
        .filter("visits > 0")
    )
