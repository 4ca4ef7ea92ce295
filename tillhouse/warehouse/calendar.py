"""The date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import date_key, is_weekend, sunday_week
from tillhouse.period import CALENDAR, Period, date_literal


def build_calendar(spark: SparkSession, period: Period = CALENDAR) -> DataFrame:
    """Build the date dimension with one row per day of the period."""
    return _add_date_attributes(
        spark.range(1, numPartitions=1).select(period.each_day().alias("full_date"))
    )


def build_covering_calendar(
    dates_df: DataFrame, period: Period = CALENDAR
) -> DataFrame:
    """Build the date dimension for the period, extended as needed to cover a single-column DataFrame of dates."""
    date_column = dates_df.columns[0]
    start_date = F.least(F.min(date_column), date_literal(period.start))
    end_date = F.greatest(F.max(date_column), date_literal(period.end))
    bounds_df = dates_df.agg(start_date.alias("first"), end_date.alias("last"))
    return _add_date_attributes(
        bounds_df.selectExpr("explode(sequence(first, last)) AS full_date")
    )


def _add_date_attributes(dates_df: DataFrame) -> DataFrame:
    return dates_df.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.expr("bigint(year(full_date)) AS year"),
        F.expr("bigint(quarter(full_date)) AS quarter"),
        F.expr("bigint(month(full_date)) AS month"),
        F.expr("date_format(full_date, 'MMMM') AS month_name"),
        sunday_week("full_date").alias("week_of_year"),
        F.expr("bigint(day(full_date)) AS day_of_month"),
        F.expr("bigint(dayofweek(full_date)) AS day_of_week"),
        F.expr("date_format(full_date, 'EEEE') AS day_name"),
        is_weekend("full_date").alias("is_weekend"),
    )
