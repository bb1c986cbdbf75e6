"""Recompute an explicit range of hours, for example after a source correction."""

from dataclasses import asdict
from datetime import datetime
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from hourwise.functions.literals import create_single_row_df
from hourwise.functions.time import (
    HOUR,
    timestamp_literal,
    period_number,
    period_start,
    utc_now,
)
from hourwise.operators.progress import get_source_bounds
from hourwise.operators.timeline import integer_range
from hourwise.plans import bounds
from hourwise.plans.publish import (
    CHUNK_HOURS,
    Chunk,
    publish_chunks,
    split_range,
    require_hour_boundary,
)
from hourwise.schemas import INT, TIME, schema
from hourwise.sources.layouts import Layout
from hourwise.sources.source import Source
from hourwise.sources.table import Table

# One row per committed chunk, tagged with the requested range.
LEDGER = Layout(
    schema(
        range_start=TIME, range_end=TIME, number=INT, start=TIME, end=TIME, version=TIME
    )
)


def backfill(
    source: Source,
    features: Table,
    ledger: Table,
    start: datetime,
    end: datetime,
    chunk_hours: int = CHUNK_HOURS,
    clock: bounds.Clock = utc_now,
    max_chunks: int | None = None,
) -> list[Chunk]:
    """Write new feature versions for the hours ``[start, end)``, excluding the in-progress hour.

    The feature table cannot distinguish recomputed hours from old ones or represent an empty chunk,
    so each commit is recorded in ``ledger``. A call for the same range resumes after the last
    recorded chunk; use a new ledger to reprocess a range. Returns the chunks committed by this call.
    """
    start, end = require_hour_boundary(start), require_hour_boundary(end)
    features.require_writable()
    ledger.ensure()
    safe_hour = (
        get_source_bounds(source.ends(since=datetime.max)).first().latest_safe_hour
    )
    if safe_hour is None:
        return []

    ledger_entries = ledger.read().filter(
        (col("range_start") == timestamp_literal(start))
        & (col("range_end") == timestamp_literal(end))
    )
    resume_from = bounds.get_max_timestamp(ledger_entries, "end") or start
    chunks = split_range(start, min(end, safe_hour + HOUR), chunk_hours)
    pending_chunks = list(dropwhile(lambda chunk: chunk.end <= resume_from, chunks))[
        :max_chunks
    ]

    def record_commit(chunk: Chunk, version: datetime) -> None:
        entry = {
            "range_start": start,
            "range_end": end,
            "version": version,
            **asdict(chunk),
        }
        ledger.append(create_single_row_df(ledger.spark, LEDGER.schema, entry))

    publish_chunks(source, features, pending_chunks, clock, on_commit=record_commit)
    return pending_chunks


def with_chunk(features: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``chunk`` column with the number of the ledger chunk that wrote each feature row, or null."""
    hour_numbers = integer_range(
        period_number("start", HOUR), period_number("end", HOUR)
    )
    committed_hours = ledger.select(
        "number", "version", explode(hour_numbers).alias("hour_number")
    ).select(
        period_start("hour_number", HOUR).alias("ts_hour"),
        col("version").alias("updated_at"),
        col("number").alias("chunk"),
    )
    return features.join(committed_hours, ["ts_hour", "updated_at"], "left").select(
        *features.columns, "chunk"
    )
