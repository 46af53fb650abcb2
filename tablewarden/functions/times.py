"""Timestamp literals and conversions that are independent of the session time zone.

Naive ``datetime`` values and ``timestamp_ntz`` columns are interpreted as UTC.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_lit(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp`` literal."""
    return F.lit(to_naive_utc(dt).isoformat() + "Z").cast("timestamp")


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to an exact number of microseconds."""
    return duration // timedelta(microseconds=1)


def utc_timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_lit(_EPOCH)
    )


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a ``timestamp``."""
    return F.timestamp_seconds(
        (timestamp_ntz - timestamp_ntz_lit(_EPOCH)).cast("decimal(18,6)")
    )


def start_of_hour(timestamp_ntz: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it using the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp_ntz), timestamp_ntz.cast("date").cast("timestamp_ntz")
    )


def start_of_minute(timestamp_ntz: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the minute."""
    return F.timestamp_add(
        "MINUTE", F.minute(timestamp_ntz), start_of_hour(timestamp_ntz)
    )
