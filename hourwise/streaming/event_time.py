"""Event-time and watermark helpers for streams with ``timestamp_ntz`` columns."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hourwise.functions.time import MICROSECOND, from_instant, to_instant

EVENT_TIME = "event_time"
NO_GRACE = timedelta(0)

# Spark's watermark starts at 1970 and drops anything earlier as late, such as rows from a clock that
# was reset. Event time is therefore offset by exactly 2,000 years: progress reports show 2025 as 4025.
_EVENT_TIME_OFFSET = datetime(4000, 1, 1) - datetime(2000, 1, 1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def with_event_time(
    stream: DataFrame,
    time_col: str,
    grace_period: timedelta,
    output_col: str = EVENT_TIME,
) -> DataFrame:
    """Add an event-time column derived from ``time_col``, with a watermark delay of ``grace_period``."""
    return stream.withColumn(
        output_col, to_instant(col(time_col) + _EVENT_TIME_OFFSET)
    ).withWatermark(output_col, format_duration(grace_period))


def from_event_time(event_time_col: str) -> Column:
    """Convert an offset event time, such as a window start, back to its UTC timestamp."""
    return from_instant(event_time_col) - _EVENT_TIME_OFFSET
