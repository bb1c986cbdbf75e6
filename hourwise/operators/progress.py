"""Progress tracking for the source and feature tables, and the backlog between them.

Progress is derived, never stored. The latest source row determines which hours are closed, and the
cursor (the latest complete hour in the feature table) determines which are already processed. Both
are global across services: a stalled source never closes its last hour, and a single future-dated
row closes the current hour early.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, greatest, lit, when

from hourwise.functions.objectives import METRICS
from hourwise.functions.time import (
    HOUR,
    floor_to_period,
    timestamp_literal,
    periods_between,
)
from hourwise.schemas import LONG, TEXT, TIME, schema

# Refresh statuses. Once a pending backlog is processed, the audit table records it as a success.
NO_DATA = "noop"
UP_TO_DATE = "up_to_date"
PENDING = "pending"
SUCCESS = "success"

BACKLOG = schema(
    status=TEXT,
    earliest_source_hour=TIME,
    latest_safe_hour=TIME,
    cursor_hour=TIME,
    start_hour=TIME,
    end_hour=TIME,
    pending_hours=LONG,
)


def source_bounds_aggregates() -> list[Column]:
    """Return aggregates over ``ts`` for ``earliest_source_hour`` and ``latest_safe_hour`` (the last closed hour)."""
    return [
        floor_to_period(F.min("ts"), HOUR).alias("earliest_source_hour"),
        (floor_to_period(F.max("ts"), HOUR) - HOUR).alias("latest_safe_hour"),
    ]


def get_source_bounds(windows: DataFrame) -> DataFrame:
    """Return a single row of ``source_bounds_aggregates``, with null bounds if the input is empty."""
    return windows.agg(*source_bounds_aggregates())


def count_metrics_per_hour(features: DataFrame) -> DataFrame:
    """Count distinct ``metrics`` per stored hour and flag hours with exactly two as ``complete``."""
    metric_counts = features.groupBy("ts_hour").agg(
        count_distinct("metric").cast("int").alias("metrics")
    )
    return metric_counts.withColumn("complete", col("metrics") == len(METRICS))


def get_complete_hours(features: DataFrame) -> DataFrame:
    """Return the complete hours in the feature table."""
    return count_metrics_per_hour(features).filter("complete").select("ts_hour")


def get_cursor(features: DataFrame) -> DataFrame:
    """Return a single row with ``cursor_hour``: the latest complete hour, or null if there is none."""
    return get_complete_hours(features).agg(F.max("ts_hour").alias("cursor_hour"))


def with_backlog(bounds: DataFrame, not_before: datetime | None = None) -> DataFrame:
    """Compute the refresh backlog for rows with the columns of ``get_source_bounds`` and ``get_cursor``.

    Adds ``status``, the inclusive ``start_hour`` and ``end_hour``, and ``pending_hours``.
    """
    start = greatest(
        col("cursor_hour") + HOUR, "earliest_source_hour", timestamp_literal(not_before)
    )
    end = col("latest_safe_hour")
    has_backlog = start <= end
    return bounds.withColumns(
        {
            "status": when(end.isNull(), NO_DATA)
            .when(has_backlog, PENDING)
            .otherwise(UP_TO_DATE),
            "start_hour": when(has_backlog, start),
            "end_hour": when(has_backlog, end),
            "pending_hours": when(
                has_backlog, periods_between(start, end, HOUR) + 1
            ).otherwise(0),
        }
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return floor_to_period(timestamp, HOUR)


def open_period_start(
    windows: DataFrame, truncate: Callable[[Column], Column] = hour_start
) -> Column:
    """Return the start of the period containing the latest window, as a scalar subquery."""
    return windows.agg(truncate(F.max("ts"))).scalar()


def filter_closed_windows(
    windows: DataFrame, truncate: Callable[[Column], Column] = hour_start
) -> DataFrame:
    """Drop windows in the open period and keep all earlier periods, even incomplete ones."""
    return windows.filter(col("ts") < open_period_start(windows, truncate))


def filter_windows_after_cursor(windows: DataFrame, features: DataFrame) -> DataFrame:
    """Drop windows in hours at or before the cursor, which a refresh never reprocesses."""
    return windows.filter(
        coalesce(col("ts") >= get_cursor(features).scalar() + HOUR, lit(True))
    )
