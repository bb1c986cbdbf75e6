"""Repair stale service-hours up to the cursor, which incremental refreshes never revisit."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, exists, isnull, when

from hourwise.functions.literals import create_empty_df
from hourwise.functions.objectives import METRICS
from hourwise.functions.time import (
    HOUR,
    ORIGIN,
    floor_to_period,
    timestamp_literal,
    utc_now,
)
from hourwise.operators.joins import broadcast_if_small
from hourwise.operators.rollup import hourly_rollup, find_large_hours
from hourwise.plans import bounds, commits
from hourwise.plans.publish import recover_incomplete_commit
from hourwise.schemas import FEATURES, NAMED_SERVICE_KEY, TEXT, schema
from hourwise.sources.folders import reliable_checkpoint
from hourwise.sources.source import Source
from hourwise.sources.table import Table

log = logging.getLogger(__name__)

SERVICE_HOUR = [*NAMED_SERVICE_KEY, "ts_hour"]
STALE_HOURS = schema(*(FEATURES[name] for name in SERVICE_HOUR), reason=TEXT)

# Tracks the versions of repairs that started writing since the last completed repair.
_PENDING_REPAIRS_METADATA_KEY = "unfinished_repairs"


def find_stale_hours(windows: DataFrame, features: DataFrame) -> DataFrame:
    """Return the service-hours in ``windows`` whose features need recomputing, grouped across projects.

    The ``reason`` is ``missing`` if a metric has no row, or ``late`` if a window arrived after a
    metric was last written.
    """
    arrivals = windows.groupBy(
        *NAMED_SERVICE_KEY, floor_to_period("ts", HOUR).alias("ts_hour")
    ).agg(F.max("ingested_at").alias("last_arrival"))
    writes = features.groupBy(*SERVICE_HOUR).agg(
        array(
            *(F.max(when(metric.is_row(), col("updated_at"))) for metric in METRICS)
        ).alias("written")
    )
    is_missing = col("written").isNull() | exists("written", isnull)
    reason = when(is_missing, "missing").when(
        col("last_arrival") > array_min("written"), "late"
    )
    return (
        arrivals.join(writes, SERVICE_HOUR, "left")
        .select(*SERVICE_HOUR, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def repair(
    source: Source,
    features: Table,
    clock: bounds.Clock = utc_now,
    lookback_hours: int | None = None,
) -> DataFrame:
    """Write a new version of both metrics for every stale service-hour up to the cursor and return those hours.

    For frequent runs, ``lookback_hours`` limits the scan to that many hours ending at the cursor.
    Archived days are skipped. The new version is later than every ingestion time, so the repair is
    idempotent; rows from an interrupted repair are ignored and recomputed. Late rows cannot be
    detected in a source without ingestion times, in which case a warning is logged.
    """
    recover_incomplete_commit(source, features.require_writable(), clock)
    cursor = bounds.cursor_hour(features)
    if cursor is None:
        return create_empty_df(features.spark, STALE_HOURS)
    end = cursor + HOUR
    start = max(
        commits.get_retention_cutoff(features),
        ORIGIN if lookback_hours is None else end - lookback_hours * HOUR,
    )
    windows = source.between(start, end)
    last_arrival = bounds.get_max_timestamp(
        source.read() if start == ORIGIN else windows, "ingested_at"
    )
    if last_arrival is None and not windows.isEmpty():
        log.warning(
            "the source has no ingested_at, so only missing hours are repaired, not those with late rows"
        )

    # Checkpoint the stale hours first: re-evaluating them after the write would find nothing.
    pending_versions = features.notes.read(_PENDING_REPAIRS_METADATA_KEY) or []
    is_from_incomplete_repair = col("updated_at").isin(
        [
            timestamp_literal(datetime.fromisoformat(version))
            for version in pending_versions
        ]
    )
    stale_hours = reliable_checkpoint(
        find_stale_hours(
            windows, features.between(start, end).filter(~is_from_incomplete_repair)
        )
    )
    if stale_hours.isEmpty():
        return stale_hours

    stale_keys = broadcast_if_small(stale_hours.select(*SERVICE_HOUR))
    affected = windows.withColumn("ts_hour", floor_to_period("ts", HOUR)).join(
        stale_keys, SERVICE_HOUR, "left_semi"
    )
    version = bounds.get_next_version(features, clock, start, end, after=last_arrival)
    commits.record_version(features, version)
    features.notes.write(
        _PENDING_REPAIRS_METADATA_KEY, [*pending_versions, version.isoformat()]
    )
    features.append(
        hourly_rollup(affected, large=find_large_hours(windows)).withColumn(
            "updated_at", timestamp_literal(version)
        )
    )
    features.notes.write(_PENDING_REPAIRS_METADATA_KEY, [])
    return stale_hours
