"""UTC date and timestamp expressions.

Spark's built-in date functions use the session time zone. These operate on epoch seconds, so a job
produces the same dates in every session and never has to change the caller's configuration.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(timestamp: datetime | None) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, and ``None`` means now."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_or_now_sql(timestamp: datetime | None) -> str:
    """Return SQL for a fixed timestamp, or ``current_timestamp()`` if it is ``None``."""
    if timestamp is None:
        return "current_timestamp()"
    return f"timestamp_micros({to_micros(as_utc(timestamp) - _EPOCH)})"


def timestamp_or_now(timestamp: datetime | None) -> Column:
    """Return a column for a fixed timestamp, or ``current_timestamp()`` if it is ``None``."""
    return F.expr(timestamp_or_now_sql(timestamp))


def shift_timestamp(time: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration: a day is 24 hours, even across a daylight-saving change."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains a timestamp."""
    return F.floor(F.unix_seconds(time) / width.total_seconds())


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return F.trunc(utc_day(time), "week")


def utc_month(time: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_day(time), "month")


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * to_micros(DAY))


def day_order(day: str) -> tuple[int, ...]:
    """Return a sort key for a Spark date string, where years outside 0 to 9999 have a sign."""
    return tuple(map(int, day.rsplit("-", 2)))
