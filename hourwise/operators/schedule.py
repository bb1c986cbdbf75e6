"""Simulation of what scheduled hourly refreshes read and publish, based on ingestion times.

The unpartitioned window functions here run over one row per calendar hour (under 9,000 a year),
never over source rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, greatest, when

from hourwise.functions.frames import before, cumulative_frame
from hourwise.functions.time import HOUR, MICROSECOND, MINUTE, floor_to_period
from hourwise.operators.progress import with_backlog
from hourwise.operators.timeline import build_time_spine

# Refreshes run at this minute of every UTC hour, leaving a grace period for the previous hour's late data.
REFRESH_MINUTE = 25


def compute_publication_times(
    windows: DataFrame, minute: int = REFRESH_MINUTE
) -> DataFrame:
    """Return, per source hour, the refresh times at which its first and last rows appear and it is published.

    A refresh advances the cursor to the second-latest visible hour, so an hour is finalized once at
    least two hours at or after it are visible. ``published_at`` is null if the hour is still open
    or its first row arrived after it was finalized.
    """
    hours = windows.groupBy(floor_to_period("ts", HOUR).alias("ts_hour")).agg(
        next_refresh_time(F.min("ingested_at"), minute).alias("first_seen"),
        next_refresh_time(F.max("ingested_at"), minute).alias("last_seen"),
    )
    window_spec = Window.orderBy(desc("ts_hour"))
    later_hour_seen_at = col("later_seen")
    both_seen_at = when(
        later_hour_seen_at.isNotNull(), greatest("first_seen", later_hour_seen_at)
    )
    finalized_at = F.min(both_seen_at).over(cumulative_frame(window_spec))
    return (
        hours.withColumn("later_seen", F.min("first_seen").over(before(window_spec)))
        .withColumn(
            "published_at", when(col("first_seen") <= finalized_at, finalized_at)
        )
        .drop("later_seen")
    )


def compute_scheduled_backlogs(
    hours: DataFrame, minute: int = REFRESH_MINUTE
) -> DataFrame:
    """Compute the backlog at each scheduled refresh (``due_at``) from the output of ``compute_publication_times``."""
    seen_times = hours.select(explode(array("first_seen", "last_seen")).alias("seen"))
    refresh_times = build_time_spine(seen_times, "seen", HOUR, "hour").select(
        (col("hour") + minute * MINUTE).alias("due_at")
    )
    arrival_bounds = hours.groupBy(col("first_seen").alias("due_at")).agg(
        F.min("ts_hour").alias("oldest"), F.max("ts_hour").alias("newest")
    )
    latest_published = hours.groupBy(col("published_at").alias("due_at")).agg(
        F.max("ts_hour").alias("published")
    )
    window_spec = Window.orderBy("due_at")
    return with_backlog(
        refresh_times.join(arrival_bounds, "due_at", "left")
        .join(latest_published, "due_at", "left")
        .select(
            "due_at",
            F.min("oldest")
            .over(cumulative_frame(window_spec))
            .alias("earliest_source_hour"),
            (F.max("newest").over(cumulative_frame(window_spec)) - HOUR).alias(
                "latest_safe_hour"
            ),
            F.max("published").over(before(window_spec)).alias("cursor_hour"),
        )
    )


def next_refresh_time(timestamp: Column, minute: int = REFRESH_MINUTE) -> Column:
    """Return the first scheduled refresh time at or after ``timestamp``."""
    offset = minute * MINUTE
    return floor_to_period(timestamp - (offset + MICROSECOND), HOUR) + (HOUR + offset)
