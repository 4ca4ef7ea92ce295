"""Queries that train the models on an extract folder and return predictions alongside actual outcomes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.returns import QUICK_RETURN_DAYS
from tillhouse.models import customers
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.pricing import estimate_price_elasticity
from tillhouse.models.recommendations import recommend
from tillhouse.models.refund_anomalies import rank_refund_anomalies
from tillhouse.models.return_risk import ReturnRiskModel, label_returned_lines
from tillhouse.period import Period, date_literal
from tillhouse.scratch import materialize
from tillhouse.sources.extract import Extract

# By default, the models are evaluated on Q4 2024 and the forecast on the first four weeks of that quarter.
HOLDOUT_PERIOD = Period(date(2024, 10, 1), date(2024, 12, 31))
FORECAST_PERIOD = Period(date(2024, 10, 1), date(2024, 10, 28))


def return_risk_model(
    spark: SparkSession, data_dir: str, period: Period = HOLDOUT_PERIOD
) -> DataFrame:
    """Predict the 30-day return probability of each line item sold in a period, training on earlier sales.

    Weighting the probabilities by line value gives a provision for future refunds.
    """
    extract = Extract(spark, data_dir)
    tables = (
        extract[name]
        for name in ("sales_items", "sales_transactions", "products", "product_returns")
    )
    lines = materialize(label_returned_lines(*tables))
    has_final_label = F.col("transaction_date") < date_literal(
        period.start - timedelta(QUICK_RETURN_DAYS)
    )
    model = ReturnRiskModel.fit(lines.filter(has_final_label))
    return model.score(lines.filter(period.holds("transaction_date"))).select(
        "item_id", "returned", "risk"
    )


def store_revenue_forecast(
    spark: SparkSession, data_dir: str, period: Period = FORECAST_PERIOD
) -> DataFrame:
    """Return each store's daily forecast and actual revenue for a period, training on earlier days.

    Used for staffing and cash planning. The mean of the preceding eight weeks is included as a baseline.
    """
    return forecast_revenue(Extract(spark, data_dir)["sales_transactions"], period)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend.

    Unlike fixed score bands, k-means segments adapt to the distribution of the customer base.
    """
    return customers.segments(Extract(spark, data_dir)["sales_transactions"])


def customer_lapse_model(
    spark: SparkSession, data_dir: str, period: Period = HOLDOUT_PERIOD
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days from the start of a period.

    Used to target win-back campaigns. Predictions only use earlier transactions; `lapsed` is the actual outcome.
    """
    extract = Extract(spark, data_dir)
    return customers.predict_churn_risk(
        extract["customers"], extract["sales_transactions"], period.start - timedelta(1)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, period: Period = HOLDOUT_PERIOD
) -> DataFrame:
    """Recommend ten products each customer has not bought yet, based on purchases before a period.

    Products are scored by category affinity. `bought_later` flags those the customer went on to buy.
    """
    extract = Extract(spark, data_dir)
    return recommend(
        extract["sales_items"],
        extract["sales_transactions"],
        extract["products"],
        period.start,
    )


def price_response_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each category.

    Elasticity is the slope of log quantity on log(price paid / list price). It shows where markdowns
    increase sales volume.
    """
    extract = Extract(spark, data_dir)
    return estimate_price_elasticity(extract["sales_items"], extract["products"])


def refund_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers and stores by refund anomaly score for loss prevention.

    The score is the number of standard deviations by which refunds exceed the amount expected from their
    purchases or sales.
    """
    extract = Extract(spark, data_dir)
    return rank_refund_anomalies(
        extract["product_returns"],
        extract["sales_items"],
        extract["sales_transactions"],
    )
