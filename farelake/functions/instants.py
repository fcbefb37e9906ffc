"""Timestamp and duration helpers. Calendar units are always UTC; out-of-range times become null."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    try_subtract,
    unix_micros,
    when,
)

from farelake.functions import as_column

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def utc_datetime(*parts: int) -> datetime:
    """Build a UTC datetime from a year, month, day and optional time of day."""
    return datetime(*parts, tzinfo=timezone.utc)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def duration_millis(duration: timedelta) -> int:
    """Convert a duration to milliseconds."""
    return duration // timedelta(milliseconds=1)


def epoch_millis(timestamp: datetime) -> int:
    """Convert a datetime to epoch milliseconds, the format that cabs report."""
    return duration_millis(timestamp - EPOCH)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the whole bigint range."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def epoch_millis_to_timestamp(value: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating towards zero to whole seconds.

    Returns null outside years 1 to 9999.
    """
    seconds = call_function("div", as_column(value), lit(1000))
    return timestamp_seconds(when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds))


def epoch_millis_to_exact_timestamp(value: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, preserving millisecond precision.

    Returns null outside years 1 to 9999.
    """
    value = as_column(value)
    in_range = value.between(FIRST_SECOND * 1000, LAST_SECOND * 1000 + 999)
    return timestamp_millis(when(in_range, value))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor_div(unix_micros(timestamp), duration_micros(duration))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(duration_micros(duration))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday).

    The offset of 3 accounts for the epoch falling on a Thursday.
    """
    return (pmod(period_index(timestamp, DAY) + 3, lit(7)) + 1).cast("int")


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return try_subtract(unix_micros(end), unix_micros(start))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` for two epoch-millisecond columns, or null on overflow."""
    return try_subtract(end, start)
