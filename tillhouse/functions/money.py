"""Monetary sums and ratios. Sums use decimal arithmetic, so totals do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(24,2)"
# Fits any amount the raw layer accepts: below 10^20 and not rounded to cents.
UNROUNDED_TYPE = "decimal(30,10)"


def cast_money_to_decimal(df: DataFrame) -> DataFrame:
    """Cast the raw layer's double amounts to decimal, leaving decimal columns unchanged."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return (
        df.withColumns({name: _as_decimal(name) for name in double_cols})
        if double_cols
        else df
    )


def _as_decimal(amount: str) -> Column:
    # Spark casts double to decimal via a string, which is slow. Cast whole cents (the common case) via an integer.
    cents = f"rint({amount} * 100)"
    fast_cast = (
        f"cast(cast(bigint({cents}) AS decimal(15,0)) * 0.01 AS {UNROUNDED_TYPE})"
    )
    can_fast_cast = f"abs({amount}) < 1e12 AND {cents} / 100 = {amount}"
    return F.expr(
        f"if({can_fast_cast}, {fast_cast}, try_cast({amount} AS {UNROUNDED_TYPE}))"
    )


def cast_totals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal totals to double, the type used in reports."""
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in df.dtypes
        )
    )


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum rounded to cents, or 0 if there are no non-null amounts."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if `denominator` is null or 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return ratio(numerator, denominator) * 100


def percent_change(current: str, previous: str) -> Column:
    return percent(F.col(current) - F.col(previous), previous)


def is_processed(status: Column | str = "refund_status") -> Column:
    """Check whether a refund was processed. The match is case-insensitive but does not trim whitespace."""
    return F.rlike(status, F.lit(r"(?i)^processed\z"))


def processed_refund(
    amount: str = "refund_amount", status: str = "refund_status"
) -> Column:
    """Return the refund amount if it was processed, otherwise null."""
    return F.when(is_processed(status), F.col(amount))
