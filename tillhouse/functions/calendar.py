"""Date and time functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import values

SUNDAY, SATURDAY = 1, 7


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def date_key(date_col: str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return F.expr(
        f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col})"
    )


def sunday_week(date_col: str) -> Column:
    """Return the week of the year (0-53). Weeks start on Sunday; days before the first Sunday are week 0."""
    return F.expr(f"(dayofyear({date_col}) + 7 - dayofweek({date_col})) DIV 7")


def is_weekend(date_col: str) -> Column:
    return F.dayofweek(date_col).isin(SUNDAY, SATURDAY)


def combine_date_time(date_col: str, time_col: str) -> Column:
    """Combine a date and an HH:mm:ss time into a `timestamp_ntz`, or return null if the time is invalid."""
    valid_time = values.time_of_day(time_col)
    hour, minute, second = (
        f"try_cast(substring({time_col}, {pos}, 2) AS int)" for pos in (1, 4, 7)
    )
    since_midnight = f"make_dt_interval(0, {hour}, {minute}, {second})"
    return F.expr(
        f"CASE WHEN {valid_time} IS NOT NULL THEN cast({date_col} AS timestamp_ntz) + {since_midnight} END"
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    return F.expr(
        f"cast(cast({timestamp_col} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp_col}))"
    )
