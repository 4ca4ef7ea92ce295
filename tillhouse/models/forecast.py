"""Daily revenue forecast per store, modelled as a level times a weekday seasonality factor.

Data from small stores is mostly noise. Each store's recent level is therefore shrunk towards its long-term
level, and its weekday seasonality towards the chain's, with weights based on transaction counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.period import Period, date_literal
from tillhouse.scratch import materialize

RECENT_DAYS = 56
# Exponential decay is applied in whole weeks to avoid bias towards any weekday.
HALF_LIFE_WEEKS = 26
_WEEKLY_DECAY = 0.5 ** (1 / HALF_LIFE_WEEKS)

# Prior weights: the transaction counts at which an estimate and its prior are weighted equally.
_LEVEL_PRIOR_RECEIPTS = 100
_CHAIN_SEASONALITY_PRIOR_RECEIPTS = 200
_STORE_SEASONALITY_PRIOR_RECEIPTS = 5_000
# Cap a day's weighted volume at this multiple of the median, so one-off spikes are not mistaken for a pattern.
_SURGE_THRESHOLD = 4


def forecast_revenue(transactions: DataFrame, horizon: Period) -> DataFrame:
    """Return daily actual, baseline and forecast revenue over `horizon` for each store with earlier sales.

    The baseline is the mean of the preceding 56 days. Forecasts only use data from before the horizon.
    """
    daily_sales = materialize(
        transactions.filter(F.col("transaction_date") <= date_literal(horizon.end))
        .groupBy("store_id", F.col("transaction_date").alias("day"))
        .agg(total("net_amount").alias("revenue"), F.count("*").alias("receipts"))
    )
    history = daily_sales.withColumn(
        "age", F.datediff(date_literal(horizon.start), "day")
    ).filter("age > 0")
    daily_counts = history.groupBy("day").agg(F.sum("receipts").alias("all_receipts"))
    median_count = daily_counts.agg(F.median("all_receipts")).scalar()
    weights = daily_counts.select(
        "day",
        F.least(
            F.lit(1.0), _SURGE_THRESHOLD * median_count / F.col("all_receipts")
        ).alias("weight"),
    )
    store_profiles = materialize(_build_store_profiles(history.join(weights, "day")))

    chain_profile = store_profiles.selectExpr(
        f"struct(array({', '.join(f'sum(weekdays[{day}])' for day in range(7))}) AS weekdays,"
        " sum(revenue) AS revenue, sum(receipts) AS receipts)"
    )
    chain_factor = _shrink_to_prior(
        _weekday_factor("chain."),
        "1",
        "chain.receipts",
        _CHAIN_SEASONALITY_PRIOR_RECEIPTS,
    )
    store_factor = _shrink_to_prior(
        _weekday_factor(""), chain_factor, "receipts", _STORE_SEASONALITY_PRIOR_RECEIPTS
    )
    # Floor the sample size at the expected count, so a busy store with no recent sales is treated as closed.
    sample_size = f"greatest(recent_receipts, receipts * {RECENT_DAYS} / span)"
    level = _shrink_to_prior(
        f"recent_revenue / {RECENT_DAYS}",
        "revenue / span",
        sample_size,
        _LEVEL_PRIOR_RECEIPTS,
    )

    actuals = daily_sales.filter(horizon.holds("day")).selectExpr(
        "store_id", "day", "revenue AS actual"
    )
    return (
        store_profiles.select("*", chain_profile.scalar().alias("chain"))
        .select("*", horizon.each_day().alias("day"))
        .join(actuals, ["store_id", "day"], "left")
        .selectExpr(
            "store_id",
            "day AS forecast_date",
            f"cast(coalesce(actual, 0) AS {TOTAL_TYPE}) AS actual_revenue",
            "baseline_revenue",
            f"{level} * {store_factor} AS forecast_revenue",
        )
    )


def _build_store_profiles(daily_sales: DataFrame) -> DataFrame:
    is_recent = f"age <= {RECENT_DAYS}"
    decayed_weight = f"weight * pow({_WEEKLY_DECAY}D, (age - 1) DIV 7)"
    history_weeks = f"greatest(max(age), {RECENT_DAYS}) / 7"
    weekday_totals = ", ".join(
        f"sum(if(weekday(day) = {day}, {decayed_weight} * revenue, 0))"
        for day in range(7)
    )
    agg_exprs = (
        f"double(sum(if({is_recent}, revenue, 0))) / {RECENT_DAYS} AS baseline_revenue",
        f"sum(if({is_recent}, weight * revenue, 0)) AS recent_revenue",
        f"sum(if({is_recent}, weight * receipts, 0)) AS recent_receipts",
        f"array({weekday_totals}) AS weekdays",
        f"7 * (1 - pow({_WEEKLY_DECAY}D, {history_weeks})) / {1 - _WEEKLY_DECAY}D AS span",
        f"sum({decayed_weight} * revenue) AS revenue",
        f"sum({decayed_weight} * receipts) AS receipts",
    )
    return daily_sales.groupBy("store_id").agg(*map(F.expr, agg_exprs))


def _weekday_factor(prefix: str) -> str:
    return (
        f"coalesce(try_divide(7 * {prefix}weekdays[weekday(day)], {prefix}revenue), 1)"
    )


def _shrink_to_prior(
    estimate: str, prior: str, sample_size: str, prior_weight: int
) -> str:
    return f"(({estimate}) * {sample_size} + ({prior}) * {prior_weight}) / ({sample_size} + {prior_weight})"
