"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _seconds_between(start: str, end: str) -> Column:
    # Avoid timestamp_diff: it converts to the session time zone and is affected by daylight saving gaps.
    return (F.col(end) - F.col(start)).cast("decimal(18,6)").cast("double")


def hours_between(start: str, end: str) -> Column:
    """Return fractional hours from ``start`` to ``end``; negative if ``end`` is earlier."""
    return _seconds_between(start, end) / 3600


def days_between(start: str, end: str) -> Column:
    """Return fractional 24-hour days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return _seconds_between(start, end) / 86400


def date_of(col_name: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(col_name).cast("date")


def month_of(col_name: str) -> Column:
    """Truncate a timestamp or date column to the first day of the month."""
    return F.trunc(date_of(col_name), "month")
