"""Date and time helpers. Timestamps are interpreted in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
)

from tillhouse.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def _epoch_hour(timestamp: ColumnOrName) -> Column:
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(_epoch_hour(timestamp), lit(24)).cast("int")


def utc_hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(_epoch_hour(timestamp) * SECONDS_PER_HOUR)


def utc_midnight(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def trunc_to_month(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a date-typed null for ``None``."""
    return lit(day and day.isoformat()).cast("date")


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def utc_today() -> date:
    """Return the current UTC date, under which data quality check results are recorded."""
    return datetime.now(UTC).date()
