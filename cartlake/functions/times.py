"""Timestamp parsing, date and duration helpers. All use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)?\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime string as a timestamp; null for other formats or invalid dates.

    A plain cast would also accept partial values such as ``2018`` and ``10:30``.
    """
    utc_suffix = F.when(F.length(text) == 10, " 00:00:00Z").otherwise("Z")
    # Time zone parsing is slow and unnecessary in a UTC session. The optimizer prunes the unused branch.
    utc_text = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        F.concat(text, utc_suffix)
    )
    return F.when(text.rlike(_ISO_TIME_PATTERN), F.try_to_timestamp(utc_text))


def utc_timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return F.lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(utc_day(timestamp), "month")


def month_partition_column(timestamp_column: str) -> str:
    """Return the name of the partition column that stores ``utc_month`` of a timestamp column."""
    return f"{timestamp_column}_month"


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, ignoring each timestamp's fractional seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def duration_in_hundredths(seconds: Column, unit_seconds: int) -> Column:
    """Convert seconds to integer hundredths of a unit, rounding half away from zero."""
    magnitude = F.floor((F.abs(seconds) * 100 + unit_seconds // 2) / unit_seconds)
    return F.signum(seconds).cast("long") * magnitude


def current_timestamp_string() -> str:
    """Return the current UTC time as an ISO string for report timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
