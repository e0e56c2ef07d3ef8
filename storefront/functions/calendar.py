"""Date formatting and arithmetic on naive timestamps, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_format,
    datediff,
    expr,
    floor,
    lit,
    trunc,
)

from storefront.functions.numbers import as_column

HOUR = 3600
DAY = 24 * HOUR

_THURSDAY = 3


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"A period can't begin on {self.first} and end on {self.last}."
            )

    @classmethod
    def quarter_of(cls, day: date) -> Period:
        start = date(day.year, day.month - (day.month - 1) % 3, 1)
        if start.month == 10:
            return cls(start, date(day.year, 12, 31))
        return cls(start, start.replace(month=start.month + 3) - timedelta(1))

    @property
    def name(self) -> str:
        """The period label, e.g. '2024-Q1' for a calendar quarter, else '2024-01-15_to_end'."""
        if self.first and self == Period.quarter_of(self.first):
            return f"{self.first.year:04d}-Q{self.first.month // 3 + 1}"
        return f"{self.first or 'start'}_to_{self.last or 'end'}"

    def holds(self, day: Column) -> Column:
        """Check whether the date is in the period. Nulls match only if both ends are unbounded."""
        meets_lower_bound = (
            day >= to_date(lit(self.first.isoformat())) if self.first else lit(True)
        )
        return meets_lower_bound & (
            day <= to_date(lit(self.last.isoformat())) if self.last else lit(True)
        )


def to_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate to the start date of the day, week (Monday), month, quarter or year."""
    return to_date(timestamp) if grain == "day" else trunc(to_date(timestamp), grain)


def year_month(day: Column | str) -> Column:
    """Format a date as year and month, e.g. '2024-01'."""
    return date_format(day, "yyyy-MM")


def month_name(day: Column | str) -> Column:
    """Return the full month name, e.g. 'January'."""
    return date_format(day, "MMMM")


def year_quarter(day: Column | str) -> Column:
    """Format a date as year and quarter, e.g. '2024-Q1'."""
    return date_format(day, "yyyy-QQQ")


def week_in_year(day: Column | str) -> Column:
    """Return the week number within the calendar year, from 0 to 53.

    Weeks start on Monday, and week 1 is the first with at least four days in the year. Unlike ISO
    weeks, the number never wraps: it counts the year's Thursdays up to and including this week's.
    """
    thursday = date_add(period_start(day, "week"), _THURSDAY)
    return (floor(datediff(thursday, period_start(day, "year")) / 7) + 1).cast("int")


def weeks_since(day: Column | str, start_date: Column | str) -> Column:
    """Return the number of whole weeks from ``start_date`` to ``day``, by calendar date."""
    return floor(datediff(day, start_date) / 7).cast("int")


def seconds_interval(seconds: Column | int) -> Column:
    """Convert a number of seconds to an interval for timestamp arithmetic."""
    return expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded down even when negative."""
    elapsed = as_column(end) - as_column(start)
    truncated_seconds = elapsed.cast("bigint")
    return truncated_seconds - (elapsed < seconds_interval(truncated_seconds)).cast(
        "bigint"
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the timestamp's bucket index, using fixed-width buckets of ``bucket_seconds``."""
    return call_function(
        "div",
        (as_column(timestamp) - _origin_timestamp()).cast("bigint"),
        lit(bucket_seconds),
    )


def hour_start(timestamp: Column | str) -> Column:
    return _origin_timestamp() + seconds_interval(time_bucket(timestamp, HOUR) * HOUR)


def _origin_timestamp() -> Column:
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
