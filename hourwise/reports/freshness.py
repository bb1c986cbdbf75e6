"""Data freshness reports: refresh backlog, completeness and run health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    max_by,
    when,
)

from hourwise.functions.aggregates import sum_or_zero, sums
from hourwise.functions.objectives import METRICS
from hourwise.functions.time import (
    DAY,
    HOUR,
    HOURS_PER_DAY,
    utc_date,
    period_number,
    period_start,
)
from hourwise.operators import progress
from hourwise.operators.timeline import build_time_spine
from hourwise.schemas import NAMED_SERVICE_KEY, REPLACEMENT_KEY, SERVICE_KEY
from hourwise.sources.folders import reliable_checkpoint


def pending_range(windows: DataFrame, features: DataFrame) -> DataFrame:
    """Return a single row with the current refresh backlog and the number of source rows a refresh would read."""
    hourly_counts = (
        windows.groupBy(period_number("ts", HOUR).alias("hour_number"))
        .agg(count("*").alias("source_rows"))
        .select(period_start("hour_number", HOUR).alias("ts"), "source_rows")
    )
    cursor = progress.get_cursor(features).scalar()
    unprocessed_rows = when(col("ts") <= col("cursor_hour"), 0).otherwise(
        col("source_rows")
    )
    bounds = hourly_counts.withColumn("cursor_hour", cursor).agg(
        *progress.source_bounds_aggregates(),
        coalesce(
            F.sum(unprocessed_rows) - max_by(unprocessed_rows, "ts"), lit(0)
        ).alias("pending_rows"),
    )
    backlog = progress.with_backlog(bounds.withColumn("cursor_hour", cursor))
    return backlog.select(*progress.BACKLOG.names, "pending_rows")


def hour_completeness(features: DataFrame) -> DataFrame:
    """Report whether each calendar hour of the feature table is complete, is the cursor, or is a gap before the cursor."""
    metric_flags = {f"has_{metric.name}": metric.is_row() for metric in METRICS}
    is_service_row = col("metric").isNull()
    hourly_status = reliable_checkpoint(
        features.withColumns(metric_flags)
        .groupingSets(
            [("ts_hour", *NAMED_SERVICE_KEY), ("ts_hour", "metric")],
            "ts_hour",
            *NAMED_SERVICE_KEY,
            "metric",
        )
        .agg(least(*map(bool_or, metric_flags)).alias("is_whole"))
        .groupBy("ts_hour")
        .agg(
            count("metric").cast("int").alias("metrics"),
            count_if(is_service_row).alias("services"),
            count_if(is_service_row & ~col("is_whole")).alias("partial_services"),
        )
        .withColumn("complete", col("metrics") == len(METRICS))
    )
    hour = col("ts_hour")
    cursor = col("cursor_hour")
    return (
        build_time_spine(hourly_status, "ts_hour", HOUR, "ts_hour")
        .join(hourly_status, "ts_hour", "left")
        .fillna({"metrics": 0, "complete": False, "services": 0, "partial_services": 0})
        .withColumn(
            "cursor_hour",
            hourly_status.filter("complete").agg(F.max("ts_hour")).scalar(),
        )
        .select(
            "ts_hour",
            "metrics",
            "complete",
            hour.eqNullSafe(cursor).alias("is_cursor"),
            coalesce(~col("complete") & (hour < cursor), lit(False)).alias("is_hole"),
            "services",
            "partial_services",
        )
    )


def source_row_disposition(windows: DataFrame, features: DataFrame) -> DataFrame:
    """Count each service's source rows by status for the next refresh: ``in_flight``, ``behind_cursor`` or ``pending``."""
    hourly_counts = windows.groupBy(
        *SERVICE_KEY, period_number("ts", HOUR).alias("hour_number")
    ).agg(
        count("*").alias("source_rows"),
        sum_or_zero("total_count").alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    hour = period_start("hour_number", HOUR)
    disposition = (
        when(hour == progress.open_period_start(windows), "in_flight")
        .when(hour <= progress.get_cursor(features).scalar(), "behind_cursor")
        .otherwise(progress.PENDING)
    )
    return (
        hourly_counts.withColumn("disposition", disposition)
        .groupBy(*SERVICE_KEY, "disposition")
        .agg(
            *sums("source_rows"),
            count("*").alias("hours"),
            *sums("requests"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def refresh_health(runs: DataFrame, features: DataFrame) -> DataFrame:
    """Compute run statistics and feature timeliness for each day of the audit table.

    A feature is on time if it was first written within an hour of the end of its ``ts_hour``.
    """
    run_stats = runs.groupBy(utc_date("started_at").alias("day")).agg(
        count("*").alias("runs"),
        count_if(col("status") == progress.SUCCESS).alias("successes"),
        count_if(col("batch_mode") == 1).alias("catch_ups"),
        F.sum("total_hours_processed").alias("hours_processed"),
        F.max("duration_seconds").alias("longest_seconds"),
        (HOURS_PER_DAY - count_distinct(F.hour("started_at")))
        .cast("int")
        .alias("hours_without_run"),
    )
    timeliness = (
        features.groupBy(*REPLACEMENT_KEY)
        .agg(F.min("updated_at").alias("first_written"))
        .groupBy(utc_date("ts_hour").alias("day"))
        .agg(
            count("*").alias("features"),
            count_if(col("first_written") < col("ts_hour") + 2 * HOUR).alias(
                "features_on_time"
            ),
        )
    )
    count_cols = (
        "runs",
        "successes",
        "catch_ups",
        "hours_processed",
        "features",
        "features_on_time",
    )
    return (
        build_time_spine(runs, "started_at", DAY, "midnight")
        .select(utc_date("midnight").alias("day"))
        .join(run_stats, "day", "left")
        .join(timeliness, "day", "left")
        .fillna({**dict.fromkeys(count_cols, 0), "hours_without_run": HOURS_PER_DAY})
    )
