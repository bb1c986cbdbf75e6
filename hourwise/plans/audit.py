"""Audit records for refresh runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hourwise.operators.progress import PENDING, SUCCESS
from hourwise.plans.publish import CHUNK_HOURS


def build_audit_rows(
    backlogs: DataFrame,
    run_id: Column,
    started_at: Column,
    finished_at: Column,
    seconds: Column,
) -> DataFrame:
    """Build an audit row for each completed refresh from the ``progress.with_backlog`` row it processed.

    The counters measure the backlog in calendar hours and full days, including empty ones,
    regardless of how the work was actually chunked.
    """
    pending_hours = col("pending_hours")
    return backlogs.select(
        run_id.alias("run_id"),
        started_at.alias("started_at"),
        finished_at.alias("finished_at"),
        when(col("status") == PENDING, SUCCESS)
        .otherwise(col("status"))
        .alias("status"),
        col("latest_safe_hour").alias("source_latest_safe_hour"),
        col("cursor_hour").alias("last_processed_hour_before_run"),
        col("start_hour").alias("first_hour_processed"),
        col("end_hour").alias("last_hour_processed"),
        pending_hours.alias("total_hours_processed"),
        (pending_hours >= CHUNK_HOURS).cast("short").alias("batch_mode"),
        (pending_hours / CHUNK_HOURS).cast("int").alias("batch_count"),
        F.round(seconds, 2).cast("float").alias("duration_seconds"),
    )
