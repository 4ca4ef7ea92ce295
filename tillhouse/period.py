"""Inclusive date ranges."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(day: date) -> Column:
    """Return a Spark date literal, avoiding conversion through the local time zone."""
    return F.expr(f"DATE'{day.isoformat()}'")


def _year_before(day: date) -> date:
    return date(
        day.year - 1, day.month, min(day.day, monthrange(day.year - 1, day.month)[1])
    )


@dataclass(frozen=True)
class Period:
    """A date range from `start` to `end`, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def years(cls, start_year: int, end_year: int) -> Period:
        return cls(date(start_year, 1, 1), date(end_year, 12, 31))

    def year_before(self) -> Period:
        """Return the same period a year earlier. An end date on the last day of February stays at month end."""
        end = max(
            _year_before(self.end), _year_before(self.end + timedelta(1)) - timedelta(1)
        )
        return Period(_year_before(self.start), end)

    def holds(self, column: str) -> Column:
        """Return a predicate that tests whether a date column is in the period. Supports Parquet pushdown."""
        return F.col(column).between(date_literal(self.start), date_literal(self.end))

    def each_day(self) -> Column:
        """Return an expression that explodes the period into one row per day."""
        return F.explode(F.sequence(date_literal(self.start), date_literal(self.end)))


# The years covered by the calendar dimension, and the default reporting year.
CALENDAR = Period.years(2023, 2024)
REPORT_YEAR = Period.years(2024, 2024)
