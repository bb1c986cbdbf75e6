"""Roll up hour ranges and append them to the feature table."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from hourwise.functions.objectives import METRICS, Metric
from hourwise.functions.time import (
    HOUR,
    timestamp_literal,
    to_naive_utc,
    periods_between,
    utc_now,
)
from hourwise.operators.rollup import hourly_rollup, find_large_hours
from hourwise.plans.bounds import Clock, get_max_timestamp, get_next_version
from hourwise.plans.commits import (
    HourRange,
    committing,
    record_version,
    get_recorded_version,
    get_incomplete_commit_range,
)
from hourwise.schemas import FEATURES, require_schema, service_id_type, with_service_ids
from hourwise.sources.layouts import MAX_FILES_PER_TASK
from hourwise.sources.loads import staged_loads
from hourwise.sources.source import Source
from hourwise.sources.table import Table

log = logging.getLogger(__name__)

CHUNK_HOURS = 24


@dataclass(frozen=True)
class Chunk:
    """The hours ``[start, end)``, written in a single commit."""

    number: int
    start: datetime
    end: datetime


class PublishRangeError(RuntimeError):
    """Publishing the hours ``[start, end)`` failed. Earlier chunks stay committed, and a rerun resumes here."""

    def __init__(self, start: datetime, end: datetime):
        super().__init__(f"could not publish the hours from {start} up to {end}")
        self.start, self.end = start, end


def require_hour_boundary(timestamp: datetime) -> datetime:
    """Return ``timestamp`` in UTC, raising if it is mid-hour, which would replace complete rows with partial ones."""
    utc = to_naive_utc(timestamp)
    if utc != utc.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"{timestamp} is not a whole UTC hour")
    return utc


def split_range(start: datetime, end: datetime, chunk_hours: int | None) -> list[Chunk]:
    """Split ``[start, end)`` into chunks numbered from 1, remainder last; ``chunk_hours=None`` gives one chunk."""
    if chunk_hours is not None and chunk_hours < 1:
        raise ValueError("a chunk must hold at least one hour")
    start, end = require_hour_boundary(start), require_hour_boundary(end)
    total_hours = (end - start) // HOUR
    step = chunk_hours or max(total_hours, 1)
    return [
        Chunk(
            number,
            start + offset * HOUR,
            start + min(offset + step, total_hours) * HOUR,
        )
        for number, offset in enumerate(range(0, total_hours, step), start=1)
    ]


def publish_chunks(
    source: Source,
    features: Table,
    chunks: Sequence[Chunk],
    clock: Clock,
    metrics: Sequence[Metric] = METRICS,
    on_commit: Callable[[Chunk, datetime], None] = lambda chunk, version: None,
) -> None:
    """Append features for consecutive chunks from ``split_range``, oldest first, with one commit per chunk.

    Any incomplete commit is recovered first. Chunks covered by the recovery are not written again.
    """
    incomplete_range = get_incomplete_commit_range(features)
    ranges = [*chunks[:1], *chunks[-1:], *filter(None, [incomplete_range])]
    if not ranges:
        return
    version = get_next_version(
        features, clock, min(r.start for r in ranges), max(r.end for r in ranges)
    )
    source = source.listed()

    def commit(df: DataFrame, hour_range: HourRange) -> None:
        with committing(features, version, hour_range), _wrap_range_errors(
            hour_range.start, hour_range.end
        ):
            features.append(df.withColumn("updated_at", timestamp_literal(version)))
        log.info(
            "published the hours from %s up to %s", hour_range.start, hour_range.end
        )

    def is_recovered(chunk: Chunk) -> bool:
        return (
            bool(incomplete_range)
            and incomplete_range.start <= chunk.start
            and chunk.end <= incomplete_range.end
            and set(metrics) <= set(incomplete_range.metrics)
        )

    if incomplete_range:
        commit(
            hourly_rollup(
                source.between(incomplete_range.start, incomplete_range.end),
                incomplete_range.metrics,
            ),
            incomplete_range,
        )
    if not chunks:
        return
    with _chunk_rollups(source, chunks, metrics) as get_rollup:
        for chunk in chunks:
            rollup = None if is_recovered(chunk) else get_rollup(chunk)
            if rollup is not None:
                commit(rollup, HourRange(chunk.start, chunk.end, metrics))
            on_commit(chunk, version)


def recover_incomplete_commit(source: Source, features: Table, clock: Clock) -> None:
    """Republish the hours of an incomplete commit, if there is one."""
    publish_chunks(source, features, [], clock)


def publish_range(
    source: Source,
    features: Table,
    start: datetime,
    end: datetime,
    metrics: Sequence[Metric] = METRICS,
    clock: Clock = utc_now,
) -> None:
    """Append the given metrics for exactly the hours ``[start, end)``, including any in-progress hour."""
    publish_chunks(source, features, split_range(start, end, None), clock, metrics)


def import_features(df: DataFrame, features: Table) -> None:
    """Append external feature rows with their original versions. Later jobs will write higher versions."""
    validated = require_schema(
        df, with_service_ids(FEATURES, service_id_type(df.schema))
    )
    recorded_version = get_recorded_version(features)
    if recorded_version:
        record_version(
            features,
            max(
                recorded_version,
                get_max_timestamp(validated, "updated_at") or recorded_version,
            ),
        )
    features.load(validated)


@contextmanager
def _chunk_rollups(
    source: Source, chunks: Sequence[Chunk], metrics: Sequence[Metric]
) -> Iterator[Callable[[Chunk], DataFrame | None]]:
    """Yield a function that returns a chunk's features, or None if the chunk is known to be empty.

    A day-partitioned source is read chunk by chunk. An unpartitioned source would need a full scan
    per chunk, so it is rolled up once into a staging area and the chunks are read from there.
    """
    first, last = chunks[0], chunks[-1]
    windows = source.between(first.start, last.end)
    large_hours = find_large_hours(windows)

    def get_rollup(chunk: Chunk) -> DataFrame | None:
        if source.has_partitions_for(chunk.start, chunk.end) is False:
            return None
        return hourly_rollup(
            source.between(chunk.start, chunk.end), metrics, large_hours
        )

    if len(chunks) < 2 or source.has_partitions_for(first.start, last.end) is not None:
        yield get_rollup
        return

    chunk_number = (
        periods_between(
            timestamp_literal(first.start), "ts_hour", first.end - first.start
        )
        + first.number
    )
    with ExitStack() as stack:
        with _wrap_range_errors(first.start, last.end):
            rollup = hourly_rollup(windows, metrics, large_hours)
            if len(chunks) > MAX_FILES_PER_TASK:
                rollup = (
                    rollup.withColumn("chunk", chunk_number)
                    .hint("rebalance", "chunk")
                    .drop("chunk")
                )
            staged = stack.enter_context(staged_loads(rollup, chunk_number))
        yield lambda chunk: staged.get(chunk.number)


@contextmanager
def _wrap_range_errors(start: datetime, end: datetime) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise PublishRangeError(start, end) from error
