"""Epoch-second and timestamp helpers, independent of the session and system time zones."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    unix_micros,
    weekday,
)

from feedloom.functions.values import floor_to

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would interpret ``dt`` in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def epoch_second(dt: datetime) -> int:
    """Convert a naive UTC datetime to epoch seconds."""
    return int(dt.replace(tzinfo=timezone.utc).timestamp())


def iso_date(seconds: int) -> str:
    """Format epoch seconds as an ISO date string in UTC."""
    return (_EPOCH + timedelta(seconds=seconds)).date().isoformat()


def to_epoch(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to epoch seconds, rounding down."""
    elapsed = timestamp - timestamp_literal(_EPOCH)
    truncated = elapsed.cast("interval second").cast("bigint")
    return truncated - (elapsed < truncated.cast("interval second")).cast("bigint")


def to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC."""
    return timestamp_literal(_EPOCH) + seconds.cast("interval second")


def in_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return to_timestamp(unix_micros(timestamp).cast("decimal(20,0)") / 1_000_000)


def to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / DAY).cast("int"))


def hour_start(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return to_timestamp(floor_to(to_epoch(timestamp), HOUR))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))
