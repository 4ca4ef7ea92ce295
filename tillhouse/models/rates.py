"""Empirical Bayes estimates of each group's event rate relative to its expected rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialize_and_measure

# Lower bound on the between-group variance, so that factors are never shrunk all the way to 1.
_MIN_VARIANCE = 1e-3


def estimate_relative_rates(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Estimate each group's ratio of `observed` to `expected` events, shrunk towards 1.

    Events are modelled as Poisson counts with gamma-distributed rates across groups. The prior
    variance is estimated from the overdispersion between groups, so the ratio stays near 1 when
    groups do not differ or a group has little data.
    """
    totals = df.groupBy(*group_cols).agg(
        F.sum("observed").alias("observed"), F.sum("expected").alias("expected")
    )
    # Groups with at least one expected event get similar weight, so a single large group cannot dominate.
    weight = "pow(1 + expected, -2)"
    variance = f"try_divide(sum({weight} * (pow(observed - expected, 2) - observed)), sum({weight} * pow(expected, 2)))"
    totals, metrics = materialize_and_measure(totals.dropna(), variance=variance)
    prior = 1 / max(metrics["variance"] or 0, _MIN_VARIANCE)
    return totals.select(
        *group_cols,
        ((F.col("observed") + prior) / (F.col("expected") + prior)).alias(output_col),
    )
