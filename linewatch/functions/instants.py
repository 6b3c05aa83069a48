"""Timestamp parsing and arithmetic, independent of the session time zone."""

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    min_by,
    struct,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# 0001-01-01T00:00:00Z, a lower bound for all arrival times.
MIN_INSTANT_MICROS = -62_135_596_800_000_000

# ISO-8601 date and time with optional fractional seconds and a required UTC offset.
ISO_INSTANT = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:[0-5]\d)"

Instant = str | datetime


def to_instant(value: Instant) -> datetime:
    """Convert a datetime or ISO-8601 string to UTC. Raise ValueError if it is naive or invalid."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc)
    if isinstance(value, str) and re.fullmatch(ISO_INSTANT, value, re.ASCII):
        return datetime.fromisoformat(value).astimezone(timezone.utc)
    raise ValueError(
        f"expected an instant with a zone, like 2025-04-10T12:00:00Z, not {value!r}"
    )


def to_micros(value: Instant) -> int:
    """Convert a datetime or ISO-8601 string to microseconds since `EPOCH`."""
    return (to_instant(value) - EPOCH) // timedelta(microseconds=1)


def parse_instant(expr: str) -> Column:
    """Parse ISO-8601 strings as timestamps, returning null for other formats and invalid dates.

    `expr` is a column name or any other SQL expression.
    """
    # Spark's cast also accepts lenient formats such as "2025-4-1 9:5:0Z". The regex that rejects
    # them is as expensive as the cast, so the common format takes a fast path: of all strings the
    # cast accepts, only ISO-8601 in UTC has these bytes at these positions.
    byte_at = {
        pos: f"substr(binary({expr}), {pos}, 1)" for pos in (5, 11, 17, 20, -2, -1)
    }
    length = f"octet_length({expr})"
    is_utc = f"""
        {byte_at[5]} = binary('-') AND {byte_at[11]} = binary('T') AND {byte_at[17]} = binary(':')
        AND ({length} = 20 OR {length} <= 27 AND {byte_at[20]} = binary('.'))
        AND {byte_at[-2]} >= binary('0') AND {byte_at[-2]} <= binary('9') AND {byte_at[-1]} = binary('Z')
    """
    is_iso = rf"{expr} RLIKE r'\A{ISO_INSTANT}\z'"
    return F.expr(
        f"CASE WHEN {is_utc} OR {is_iso} THEN try_cast({expr} AS timestamp_ltz) END"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from `start` to `end`. Both are floored first, so 0.9 to 1.1 gives 1."""
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds`, which may be negative, to a timestamp, preserving fractional seconds."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of a period indexed by `period_number`."""
    return timestamp_seconds(period_index.cast("long") * period_seconds)


def date_of_day(day_number: Column) -> Column:
    """Return the UTC date of a day indexed by `period_number`."""
    return date_from_unix_date(day_number.cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_of_day(period_number(timestamp, DAY))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def earliest_peak_time(value_col: str, time_col: str) -> Column:
    """Return an aggregate for the earliest `time_col` at which `value_col` is at its maximum."""
    return min_by(time_col, struct(-col(value_col), time_col))
