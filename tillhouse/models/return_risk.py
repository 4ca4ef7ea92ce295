"""Model of the probability that a line item is returned shortly after purchase.

The model is multiplicative: a member or guest base rate is scaled by a fitted category factor, then
by store, product and customer factors. Fitting takes only a few aggregations, regardless of the
number of customers and products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.returns import QUICK_RETURN_DAYS
from tillhouse.concurrency import map_concurrently
from tillhouse.models.rates import estimate_relative_rates
from tillhouse.operators.joins import join_dimension

# Each stage's factors are fitted to the residual variation from the previous stages.
STAGES = (("category_id",), ("store_id", "product_id", "customer_id"))


def label_returned_lines(
    items: DataFrame, transactions: DataFrame, products: DataFrame, returns: DataFrame
) -> DataFrame:
    """Label each line item that has a matching transaction and product with whether it was `returned` in 30 days."""
    # The set only holds distinct dates, so its size is bounded by the date range.
    return_dates = returns.groupBy("item_id").agg(
        F.collect_set("return_date").alias("return_days")
    )
    is_quick_return = f"exists(return_days, day -> datediff(day, transaction_date) BETWEEN 0 AND {QUICK_RETURN_DAYS})"
    lines = items.select("item_id", "transaction_id", "product_id")
    return (
        join_dimension(
            lines,
            products.select("product_id", "category_id"),
            "product_id",
            "inner",
            spread_by="item_id",
        )
        .join(
            transactions.select(
                "transaction_id", "transaction_date", "store_id", "customer_id"
            ),
            "transaction_id",
        )
        .join(return_dates, "item_id", "left")
        .withColumn("returned", F.expr(f"coalesce({is_quick_return}, false)"))
        .drop("transaction_id", "return_days")
    )


@dataclass(frozen=True)
class ReturnRiskModel:
    member_rate: float
    guest_rate: float
    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, lines: DataFrame) -> ReturnRiskModel:
        """Fit the model on labelled line items, which must be old enough for their labels to be final."""
        rate_exprs = (
            f"(count_if(returned AND {condition}) + 0.5D) / (count_if({condition}) + 1)"
            for condition in ("customer_id IS NOT NULL", "customer_id IS NULL")
        )
        model = cls(*lines.selectExpr(*rate_exprs).first(), factors={})
        for stage in STAGES:
            scored = model._with_expected(lines).withColumn(
                "observed", F.col("returned").cast("int")
            )
            factors = map_concurrently(
                lines.sparkSession,
                lambda key: estimate_relative_rates(scored, [key], "factor"),
                stage,
            )
            model.factors.update(zip(stage, factors))
        return model

    def score(self, lines: DataFrame) -> DataFrame:
        """Add a `risk` column: the Poisson probability of at least one return, given the expected count."""
        return (
            self._with_expected(lines)
            .withColumn("risk", F.expr("-expm1(-expected)"))
            .drop("expected")
        )

    def _with_expected(self, lines: DataFrame) -> DataFrame:
        base_rate = F.when(F.col("customer_id").isNull(), self.guest_rate).otherwise(
            self.member_rate
        )
        scored = lines.withColumn("expected", base_rate)
        for join_key, factors in self.factors.items():
            scored = join_dimension(
                scored, factors, join_key, "left", spread_by="item_id", uses=lines
            )
            scored = scored.withColumn(
                "expected", F.expr("expected * coalesce(factor, 1)")
            ).drop("factor")
        return scored
