"""Time expressions that do not depend on the session time zone.

Timestamps are UTC instants. Calendar keys are computed from epoch microseconds so that a
job gives the same answer whatever zone its session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# The exchange's market time is UTC+7.
MARKET_OFFSET_HOURS = 7

# ISO date-time as commands write it: date, T or space, time, up to six fraction digits.
ISO_LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# ISO date-time as order events write it: as above, optionally followed by Z or an offset.
ISO_ZONED_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?\z"


def floor_micros(ts: Column, width_seconds: int, offset_seconds: int = 0) -> Column:
    """Epoch microseconds of the start of the ``width_seconds`` bucket holding ``ts``."""
    width = width_seconds * MICROS_PER_SECOND
    shifted = F.unix_micros(ts) + F.lit(offset_seconds * MICROS_PER_SECOND)
    return shifted - F.pmod(shifted, F.lit(width)) - F.lit(offset_seconds * MICROS_PER_SECOND)


def tumble_start(ts: Column, width_seconds: int) -> Column:
    """Start of the UTC-aligned tumbling window of ``width_seconds`` that holds ``ts``."""
    return F.timestamp_micros(floor_micros(ts, width_seconds))


def shift_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * MICROS_PER_SECOND))


def local_micros(ts: Column, offset_hours: int = MARKET_OFFSET_HOURS) -> Column:
    """Wall-clock microseconds since the epoch in a fixed-offset zone."""
    return F.unix_micros(ts) + F.lit(offset_hours * 3600 * MICROS_PER_SECOND)


def local_date(ts: Column, offset_hours: int = MARKET_OFFSET_HOURS) -> Column:
    """Calendar date of ``ts`` in a fixed-offset zone (market time by default)."""
    lm = local_micros(ts, offset_hours)
    return F.date_from_unix_date(((lm - F.pmod(lm, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_minute_of_day(ts: Column, offset_hours: int = MARKET_OFFSET_HOURS) -> Column:
    """Minutes since local midnight in a fixed-offset zone."""
    return (F.pmod(local_micros(ts, offset_hours), F.lit(MICROS_PER_DAY)) / F.lit(60 * MICROS_PER_SECOND)).cast("int")


def utc_date(ts: Column) -> Column:
    return local_date(ts, 0)


def parse_local_time(text: Column) -> Column:
    """UTC timestamp from ``YYYY-MM-DD[T ]HH:MM:SS[.ffffff]``; null for any other form."""
    return F.when(text.rlike(ISO_LOCAL_TIME), F.try_to_timestamp(F.regexp_replace(text, "T", " ")))


def parse_zoned_time(text: Column) -> Column:
    """UTC timestamp from an ISO date-time with an optional offset (none means UTC)."""
    return F.when(text.rlike(ISO_ZONED_TIME), text.try_cast("timestamp"))


def chart_week(d: Column) -> Column:
    """The chart's week number: ceil((day of year + weekday of 1 January) / 7), Sunday = 0.

    Weeks start on Sunday and restart at New Year, so the last days of December and the first
    days of January fall in different weeks.
    """
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return F.ceil((F.dayofyear(d) + (F.dayofweek(jan1) - 1)) / F.lit(7)).cast("int")
