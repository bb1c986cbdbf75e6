"""Detect when a service stops reporting and when it resumes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit
from pyspark.sql.streaming import DataStreamWriter

from hourwise.functions.frames import cumulative_frame
from hourwise.functions.time import (
    MINUTE,
    timestamp_literal,
    period_number,
    seconds_between,
)
from hourwise.plans.bounds import get_max_timestamp
from hourwise.schemas import BOOLEAN, LONG, SERVICE_KEY, TIME, schema
from hourwise.sources.layouts import ByDay, Layout
from hourwise.sources.table import Table
from hourwise.streaming.batches import MicroBatchState, cached, state_layout

SILENCE_TIMEOUT = 30 * MINUTE

_SILENCE_KEY = (*SERVICE_KEY, "last_seen_at")

SILENCES = Layout(
    schema(
        application_id=LONG,
        service_id=LONG,
        last_seen_at=TIME,
        resumed_at=TIME,
        silent_seconds=LONG,
    ),
    ByDay("last_seen_at", "last_seen_day"),
    order=_SILENCE_KEY,
)

LAST_SEEN_STATE = state_layout(
    schema(application_id=LONG, service_id=LONG, last_seen_at=TIME, is_recorded=BOOLEAN)
)


def detect_silent_services(
    windows: DataFrame,
    state: MicroBatchState,
    target_table: Table,
    timeout: timedelta = SILENCE_TIMEOUT,
) -> DataStreamWriter:
    """Record a silence once it exceeds ``timeout``, and update that record when the service resumes.

    The latest ``ingested_at`` is used as the current time. Rows that arrive after a newer row
    for the same service have no effect.
    """
    return windows.select(*SERVICE_KEY, "ingested_at").writeStream.foreachBatch(
        lambda batch_df, batch_id: track_silences(
            batch_df, batch_id, state, target_table, timeout
        )
    )


def track_silences(
    batch_df: DataFrame,
    batch_id: int,
    state: MicroBatchState,
    target_table: Table,
    timeout: timedelta = SILENCE_TIMEOUT,
) -> None:
    """Upsert the silences that start or end in a micro-batch, and save each service's last-seen time to state."""
    # A silence cannot fit inside a timeout-sized bucket, so only each bucket's first and last arrival are needed.
    buckets_df = batch_df.groupBy(
        *SERVICE_KEY, period_number("ingested_at", timeout).alias("stretch")
    ).agg(
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
    )
    window_spec = Window.partitionBy(*SERVICE_KEY).orderBy("stretch")
    activity_df = (
        buckets_df.withColumn("is_recorded", lit(False))
        .unionByName(state.before(batch_id), allowMissingColumns=True)
        .withColumn("resumed_at", lead("first_seen_at").over(window_spec))
        .withColumn(
            "last_seen_at", F.max("last_seen_at").over(cumulative_frame(window_spec))
        )
    )
    with cached(activity_df):
        current_time = timestamp_literal(get_max_timestamp(activity_df, "last_seen_at"))
        is_silence = (
            coalesce("resumed_at", current_time) - col("last_seen_at") > timeout
        )
        is_latest = col("resumed_at").isNull()
        changed_df = activity_df.filter(is_silence & ~(is_latest & col("is_recorded")))
        updates_df = changed_df.withColumn(
            "silent_seconds", seconds_between("last_seen_at", "resumed_at")
        )
        target_table.ensure().merge(updates_df, _SILENCE_KEY, _merge_silence_records)
        state.hand_on(
            batch_id,
            activity_df.filter(is_latest).withColumn("is_recorded", is_silence),
        )


def _merge_silence_records(df: DataFrame) -> DataFrame:
    return df.groupBy(*_SILENCE_KEY).agg(
        *(F.max(name).alias(name) for name in ("resumed_at", "silent_seconds"))
    )
