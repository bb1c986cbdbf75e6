"""Replay the hourly refresh schedule from ingestion times to reproduce the resulting table state.

Features recomputed today include late-arriving rows that were not visible at the time. This job
publishes each hour as of its scheduled refresh. All due refreshes are computed together, so the
source is rolled up once rather than once per refresh.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from hourwise.functions.time import HOUR, floor_to_period, timestamp_literal
from hourwise.operators.joins import broadcast_if_small
from hourwise.operators.rollup import hourly_rollup, find_large_hours
from hourwise.operators.schedule import (
    REFRESH_MINUTE,
    compute_publication_times,
    compute_scheduled_backlogs,
)
from hourwise.plans import bounds, commits
from hourwise.plans.audit import build_audit_rows
from hourwise.schemas import FEATURE_KEY, SchemaMismatch
from hourwise.sources.folders import reliable_checkpoint
from hourwise.sources.warehouse import Warehouse


def catch_up(tables: Warehouse, until: datetime, minute: int = REFRESH_MINUTE) -> None:
    """Publish and audit every refresh scheduled from the first arrival through ``until``.

    Later calls resume from the cursor and the last audit row, reading the source only from that
    day onward. The schedule ends with the refresh that picks up the last arrival in the days read.
    The audit rows assume that no other job has published to these tables. Raises ``SchemaMismatch``
    if the source has no ingestion times.
    """
    tables.ensure()
    last_audited = bounds.get_max_timestamp(tables.audit.read(), "started_at")
    audited_cursor = last_audited and bounds.cursor_hour(
        tables.features, col("updated_at") <= timestamp_literal(last_audited)
    )
    if audited_cursor is None:
        windows = tables.source.read()
    else:
        windows = tables.source.between(audited_cursor.replace(hour=0), datetime.max)

    publication_times = reliable_checkpoint(compute_publication_times(windows, minute))
    if not publication_times.filter(col("first_seen").isNull()).isEmpty():
        raise SchemaMismatch("the schedule follows ingested_at, which the source lacks")
    _publish_pending_hours(
        tables,
        publication_times.filter(
            col("published_at") <= timestamp_literal(until)
        ).select("ts_hour", "published_at"),
    )

    due_at = col("due_at")
    refreshes = compute_scheduled_backlogs(publication_times, minute).filter(
        (due_at <= timestamp_literal(until))
        & coalesce(due_at > timestamp_literal(last_audited), lit(True))
    )
    tables.audit.append(
        build_audit_rows(refreshes, expr("uuid()"), due_at, due_at, lit(0.0))
    )


def _publish_pending_hours(tables: Warehouse, publication_times: DataFrame) -> None:
    """Append features for the unpublished hours in ``publication_times``, each as of its ``published_at``."""
    features = tables.features
    incomplete_range = commits.get_incomplete_commit_range(tables.features)
    cursor = (
        incomplete_range.start - HOUR
        if incomplete_range
        else bounds.cursor_hour(features)
    )
    pending_hours = publication_times.filter(
        coalesce(col("ts_hour") > timestamp_literal(cursor), lit(True))
    )
    first_hour, last_hour, latest_version = pending_hours.agg(
        F.min("ts_hour"), F.max("ts_hour"), F.max("published_at")
    ).first()
    if first_hour is None:
        return

    windows = tables.source.between(first_hour, last_hour + HOUR)
    visible_windows = (
        windows.withColumn("ts_hour", floor_to_period("ts", HOUR))
        .join(broadcast_if_small(pending_hours), "ts_hour")
        .filter(col("ingested_at") <= col("published_at"))
    )
    feature_rows = hourly_rollup(
        visible_windows,
        large=find_large_hours(windows),
        updated_at=F.max("published_at"),
    )
    version = max(
        latest_version,
        bounds.get_max_version(features, first_hour, last_hour + HOUR)
        or latest_version,
    )
    with commits.committing(
        features, version, commits.HourRange(first_hour, last_hour + HOUR)
    ):
        if incomplete_range:
            features.append_new(feature_rows, [*FEATURE_KEY, "updated_at"])
        else:
            features.append(feature_rows)
