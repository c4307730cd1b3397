"""Helpers for time periods and durations. Dates are in UTC, and durations are not rounded."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    make_interval,
    make_ym_interval,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

from tallyhouse.functions.columns import all_of, any_of, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=UTC)


# Default ``as_of`` timestamp for reporting. Jobs never read the system clock.
SNAPSHOT = utc(2025, 7, 1)


def midnight(day: date | None) -> datetime | None:
    """Return the start of the day in UTC, or None if ``day`` is None."""
    return day and utc(day.year, day.month, day.day)


def years_before(ts: datetime, years: int) -> Column:
    """Subtract calendar years from a timestamp, preserving the time of day."""
    return lit(ts) - make_ym_interval(lit(years))


def in_time_range(
    ts: Column | str, start: Column | date | None, end: Column | date | None
) -> Column:
    """Check whether a timestamp is in ``[start, end)``. Pass None to leave a side unbounded."""
    ts = as_column(ts)
    return all_of(
        ([] if start is None else [ts >= start]) + ([] if end is None else [ts < end])
    )


def in_months(ts: str, months: Sequence[date]) -> Column:
    """Check whether a timestamp is in one of ``months`` (always true if empty). Uses ranges for predicate pushdown."""
    starts = [midnight(month.replace(day=1)) for month in months]
    return (
        any_of(
            in_time_range(ts, start, (start + 31 * DAY).replace(day=1))
            for start in starts
        )
        if starts
        else lit(True)
    )


def truncate_to_period(ts: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the start date of its day, week (starting Monday), month, quarter or year."""
    day = as_column(ts).cast("date")
    return day if grain == "day" else trunc(day, grain)


def truncate_to_month(ts: Column | str) -> Column:
    """Truncate a timestamp to the start date of its month."""
    return truncate_to_period(ts, "month")


def floor_time(ts: Column | str, width: timedelta) -> Column:
    """Round a timestamp down to the start of its fixed-width time bucket."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, width // MICROSECOND))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Compute the elapsed time from ``start`` to ``end`` in the given unit."""
    return (unix_micros(end) - unix_micros(start)) / (unit // MICROSECOND)


def days(num_days: int) -> Column:
    """Create an interval of calendar days. Adding it to a date preserves the date type."""
    return make_interval(days=lit(num_days))
