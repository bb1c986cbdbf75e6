"""Cursor, backlog and version lookups that scan as few partitions as possible."""

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hourwise.functions.time import SECOND, timestamp_literal, to_naive_utc
from hourwise.operators import progress
from hourwise.plans import commits
from hourwise.sources.source import Source
from hourwise.sources.table import Table

Clock = Callable[[], datetime]


def cursor_hour(features: Table, predicate: Column | None = None) -> datetime | None:
    """Return the latest complete hour, considering only rows that match ``predicate`` if given.

    Monthly partitions are scanned newest first, since the newest almost always contains it.
    """
    month_dfs = (
        df if predicate is None else df.filter(predicate)
        for df in _iter_partitions_desc(features)
    )
    return next(
        filter(None, (progress.get_cursor(df).first().cursor_hour for df in month_dfs)),
        None,
    )


def get_backlog(source: Source, features: Table) -> Row:
    """Return the ``progress.with_backlog`` row for the current state of the source and feature tables.

    Rows from an incomplete commit do not advance the cursor, and archived days are never pending. If the
    source starts before the cursor, ``earliest_source_hour`` is only guaranteed to precede the cursor.
    """
    cursor = cursor_hour(features, ~commits.is_from_incomplete_commit(features))
    source_bounds = progress.get_source_bounds(source.ends(since=cursor)).withColumn(
        "cursor_hour", timestamp_literal(cursor)
    )
    return progress.with_backlog(
        source_bounds, not_before=commits.get_retention_cutoff(features)
    ).first()


def get_max_timestamp(df: DataFrame, time_column: str) -> datetime | None:
    """Return the maximum value of a timestamp column."""
    return df.agg(F.max(time_column)).first()[0]


def read_clock(clock: Clock) -> datetime:
    """Return the clock's time in UTC, truncated to seconds to match stored timestamps."""
    return to_naive_utc(clock()).replace(microsecond=0)


def get_max_version(features: Table, start: datetime, end: datetime) -> datetime | None:
    """Return the table's highest version, using a full scan only if no job has recorded one.

    The hours ``[start, end)`` are always scanned, because another writer may have written to them.
    """
    recorded_version = commits.get_recorded_version(features.ensure())
    if not features.partitions():
        return recorded_version
    scanned_version = get_max_timestamp(
        features.between(start, end) if recorded_version else features.read(),
        "updated_at",
    )
    return max(filter(None, [recorded_version, scanned_version]), default=None)


def get_next_version(
    features: Table,
    clock: Clock,
    start: datetime,
    end: datetime,
    after: datetime | None = None,
) -> datetime:
    """Return a version for ``[start, end)``: the clock's time, advanced past the highest version and ``after`` if needed.

    New rows then take precedence even if the clock is behind or two runs fall in the same second.
    """
    prior_versions = filter(None, [get_max_version(features, start, end), after])
    return max(
        [
            read_clock(clock),
            *(version.replace(microsecond=0) + SECOND for version in prior_versions),
        ]
    )


def _iter_partitions_desc(table: Table) -> Iterator[DataFrame]:
    labels = table.partitions()
    if not labels and table.stored_schema():
        yield table.read()
    for label in reversed(labels):
        yield table.read_partitions([label])
