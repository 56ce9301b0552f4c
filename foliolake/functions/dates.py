"""Strict date parsing, and date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    expr,
    floor,
    sequence,
    weekday,
    when,
)

from foliolake.schemas import LOOKBACK_DAYS

# Spark's cast also accepts "2024-3-5", padding and a trailing time, so validate the format first.
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_TIMESTAMP_MS_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
)


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; return null for any other input."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm:ss.SSS`` string as ``timestamp_ntz``; return null for any other input."""
    return when(text.rlike(_ISO_TIMESTAMP_MS_PATTERN), text.try_cast("timestamp_ntz"))


def lookback_start(day: Column, days: int = LOOKBACK_DAYS) -> Column:
    """Return the start date of the lookback window of ``days`` calendar days ending on ``day``, inclusive."""
    return date_sub(day, days - 1)


def date_sequence(day: Column, days: int) -> Column:
    """Return an array of ``days`` consecutive dates starting on ``day``."""
    return sequence(day, date_add(day, days - 1))


def with_lookback(
    days: Iterable[date], lookback_days: int = LOOKBACK_DAYS
) -> list[date]:
    """Return the given dates and all dates in their lookback windows, deduplicated and sorted."""
    ordinals = {
        day.toordinal() - offset for day in days for offset in range(lookback_days)
    }
    return [date.fromordinal(ordinal) for ordinal in sorted(ordinals) if ordinal > 0]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(19, 6)").cast("double")


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window that contains a ``timestamp_ntz`` value."""
    whole_seconds = (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "bigint"
    )
    return floor(whole_seconds / duration.total_seconds())


def week_start(day: Column) -> Column:
    """Return the Monday of the week that contains ``day``."""
    return date_sub(day, weekday(day))
