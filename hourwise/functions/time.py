"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``timestampdiff`` and datetime literals all depend on the session or system time
zone. These functions do not, so results are the same in every time zone and the session time zone
does not need to be changed.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    hour,
    lit,
    month,
    timestamp_seconds,
    trunc,
    unix_micros,
    weekday,
    year,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
SLOT = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

HOURS_PER_DAY = DAY // HOUR
HOURS_PER_WEEK = WEEK // HOUR

EPOCH = datetime(1970, 1, 1)

# Periods are counted from a Monday midnight that precedes all data, so period numbers are never negative.
ORIGIN = datetime.min


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def to_naive_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or a typed null for ``None``."""
    return lit(value and to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (_to_column(end) - _to_column(start)).cast("long")


def periods_between(
    start: Column | str, end: Column | str, duration: timedelta
) -> Column:
    """Return the number of whole periods of ``duration`` from ``start`` to ``end``."""
    return (seconds_between(start, end) / duration.total_seconds()).cast("long")


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``, which is cheaper to group by than its start."""
    return periods_between(timestamp_literal(ORIGIN), timestamp, duration)


def period_start(period_index: Column | str, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_literal(ORIGIN) + _to_column(period_index) * lit(duration)


def floor_to_period(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    return period_start(period_number(timestamp, duration), duration)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return _to_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return trunc(utc_date(timestamp), "week")


def month_key(timestamp: Column | str) -> Column:
    """Return the year and month as a YYYYMM integer, such as 202502."""
    date = utc_date(timestamp)
    return year(date) * 100 + month(date)


def day_of_week(timestamp: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return (weekday(utc_date(timestamp)) + 1).cast("short")


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return hour(timestamp).cast("short")


def local_time(timestamp: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer or decimal epoch seconds to a timestamp."""
    return timestamp_literal(EPOCH) + seconds * lit(SECOND)


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware ``timestamp``, the only type that watermarks accept."""
    return timestamp_seconds(
        (_to_column(timestamp) - timestamp_literal(EPOCH)).cast("decimal(18,6)")
    )


def from_instant(instant: Column | str) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``; the inverse of ``to_instant``."""
    return timestamp_literal(EPOCH) + unix_micros(instant) * lit(MICROSECOND)


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
