"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index

from flightops.functions.measures import integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Offsets from this origin are never negative, so truncating them toward zero always rounds down.
_ORIGIN = datetime.min


def get_current_time() -> datetime:
    """Return the current time truncated to seconds. Jobs call this once so all rows and retries share a timestamp."""
    return datetime.now().replace(microsecond=0)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of units from ``start`` to ``end``, truncated toward zero."""
    return integer_divide(end - start, lit(unit))


def slot(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return elapsed(timestamp_literal(_ORIGIN), timestamp, width)


def slot_start(timestamp: Column, width: timedelta) -> Column:
    """Return the start of the fixed-width time bucket containing ``timestamp``."""
    return timestamp_literal(_ORIGIN) + slot(timestamp, width) * lit(width)


def month_label(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date_col.cast("string"), "-", 2)


def within_lookback(date_col: Column, days: int, as_of: date) -> Column:
    """Check whether ``date_col`` is at most ``days`` before ``as_of``. There is no upper bound, so future dates pass."""
    return date_col >= lit(as_of - timedelta(days=days))
