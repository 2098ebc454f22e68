"""Time differences and calendar buckets on ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, with microseconds kept; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1e6)


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional days (seconds / 86400); negative when end is earlier."""
    return seconds_between(start, end) / F.lit(86400.0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional hours (seconds / 3600)."""
    return seconds_between(start, end) / F.lit(3600.0)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")
