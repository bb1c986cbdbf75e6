"""Streaming hourly features, either finalised when an hour closes or updated live as late rows arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, least, lit, sequence, window
from pyspark.sql.streaming import DataStreamWriter

from hourwise.functions.time import (
    HOUR,
    floor_to_period,
    timestamp_literal,
    period_number,
    period_start,
    utc_now,
)
from hourwise.operators.joins import broadcast_if_small
from hourwise.operators.rollup import hourly_rollup, find_large_hours
from hourwise.operators.versions import first_per_key
from hourwise.plans.bounds import read_clock
from hourwise.schemas import (
    FEATURE_KEY,
    IDENTITY_KEY,
    INGESTED_WINDOWS,
    LONG,
    MEASURES,
    TIME,
    UNVERSIONED_FEATURES,
    schema,
)
from hourwise.sources.layouts import ByDay, Layout
from hourwise.sources.table import Table
from hourwise.streaming.batches import cached
from hourwise.streaming.event_time import (
    EVENT_TIME,
    NO_GRACE,
    format_duration,
    from_event_time,
    with_event_time,
)

LIVE_FEATURES = Layout(
    schema(*UNVERSIONED_FEATURES, last_ingested_at=TIME),
    ByDay("ts_hour"),
    order=FEATURE_KEY,
    by_hour=True,
)

# Every window received by the live job. Each hour is subpartitioned by micro-batch id.
WINDOW_LOG = Layout(
    schema(*INGESTED_WINDOWS, batch_id=LONG),
    ByDay("ts"),
    by_hour=True,
    subfolders=("batch_id",),
)

# A window with more duplicates than this is exploded back into rows across several tasks.
COPIES_PER_TASK = 100_000

_LAST_BATCH_METADATA_KEY = "last_batch"


def closed_hours(
    windows: DataFrame, features: Table, grace_period: timedelta = NO_GRACE
) -> DataStreamWriter:
    """Append each hour once, when event time is ``grace_period`` past its end. Later rows for it are dropped.

    The state is a count per distinct window in the open hours, so state rows have a small, fixed size
    and a skewed service-hour is spread across all partitions. Closed hours use the batch rollup.
    """
    stream_table = features.for_stream()
    counts_df = (
        with_event_time(windows, "ts", grace_period)
        .groupBy(
            *IDENTITY_KEY, *MEASURES.names, window(EVENT_TIME, format_duration(HOUR))
        )
        .agg(count("*").alias("copies"))
        .select(
            *IDENTITY_KEY,
            *MEASURES.names,
            "copies",
            from_event_time("window.start").alias("ts"),
        )
    )
    return counts_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: publish_closed_hours(
            batch_df, batch_id, stream_table
        )
    )


def publish_closed_hours(counts_df: DataFrame, batch_id: int, features: Table) -> None:
    """Expand each window into ``copies`` rows and append their rollup. A retried batch adds only missing rows."""
    with cached(counts_df) as closed_df:
        max_copies = closed_df.agg(F.max("copies")).first()[0]
        if max_copies is None:
            return
        if max_copies > COPIES_PER_TASK:
            remaining_copies = explode(
                sequence("copies", lit(1), lit(-COPIES_PER_TASK))
            )
            closed_df = closed_df.withColumn("copies", remaining_copies).withColumn(
                "copies", least("copies", lit(COPIES_PER_TASK))
            )
            closed_df = closed_df.repartition(
                int(counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            )
        windows = closed_df.withColumn("copy", explode(sequence(lit(1), "copies")))
        rollup_df = hourly_rollup(windows).withColumn(
            "updated_at", timestamp_literal(read_clock(utc_now))
        )

        last_started_batch_id = features.notes.read(_LAST_BATCH_METADATA_KEY)
        if last_started_batch_id is not None and batch_id <= last_started_batch_id:
            features.append_new(rollup_df, FEATURE_KEY)
        else:
            features.notes.write(_LAST_BATCH_METADATA_KEY, batch_id)
            features.append(rollup_df)


def live_features(
    windows: DataFrame, window_log: Table, live_table: Table
) -> DataStreamWriter:
    """Maintain ``live_table`` as the rollup of all windows received so far, including the incomplete hour."""
    return windows.writeStream.foreachBatch(
        lambda batch_df, batch_id: update_live_features(
            batch_df, batch_id, window_log, live_table
        )
    )


def update_live_features(
    batch_df: DataFrame, batch_id: int, window_log: Table, live_table: Table
) -> None:
    """Write a micro-batch to the log and recompute only the affected service-hours from the log.

    Lateness is unbounded, so a streaming aggregation could never evict its state. The log keeps that
    history on disk, where only the affected hours are read. Retries are idempotent because each batch
    overwrites its own subpartitions.
    """
    window_log.ensure().replace_partitions(
        window_log.gathered(batch_df.withColumn("batch_id", lit(batch_id)))
    )
    history_df = window_log.read_partitions(window_log.parts_of(batch_df))
    hours_df = batch_df.select(
        *IDENTITY_KEY, period_number("ts", HOUR).alias("hour_number")
    ).distinct()
    with cached(
        hours_df.select(
            *IDENTITY_KEY, period_start("hour_number", HOUR).alias("ts_hour")
        )
    ) as affected_keys_df:
        affected_df = history_df.withColumn(
            "ts_hour", floor_to_period("ts", HOUR)
        ).join(
            broadcast_if_small(affected_keys_df), affected_keys_df.columns, "left_semi"
        )
        with cached(
            hourly_rollup(
                affected_df,
                large=find_large_hours(history_df),
                last_ingested_at=F.max("ingested_at"),
            )
        ) as rollup_df:
            live_table.ensure().merge(rollup_df, FEATURE_KEY, _get_latest_rollups)


def _get_latest_rollups(features: DataFrame) -> DataFrame:
    """Return the latest rollup per service-hour. The log only grows, so the latest has the most windows."""
    return first_per_key(features, FEATURE_KEY, desc("total_windows"))
