"""Commit and retention metadata for the feature table.

Spark appends are not atomic: files are moved into place one by one, so a killed job can leave hours
that look complete but are missing services. The hour range is therefore recorded before each append
and cleared afterwards, and a job that finds an uncleared range reprocesses it. The metadata also
stores the highest version, so the next job can avoid a full table scan.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from hourwise.functions.objectives import METRICS, Metric
from hourwise.functions.time import ORIGIN, timestamp_literal
from hourwise.sources.table import Table

_COMMIT_METADATA_KEY = "commit"
_RETENTION_MARKER = "retained_from"


@dataclass(frozen=True)
class HourRange:
    """The hours ``[start, end)`` for the given ``metrics``, across all services."""

    start: datetime
    end: datetime
    metrics: Sequence[Metric] = METRICS


@contextmanager
def committing(
    features: Table, version: datetime, hour_range: HourRange
) -> Iterator[None]:
    """Mark ``hour_range`` as incomplete until the block succeeds. ``version`` must be the table's highest."""
    _write_commit_metadata(features.require_writable(), version, hour_range)
    yield
    _write_commit_metadata(features, version, None)


def record_version(features: Table, version: datetime) -> None:
    """Record a new highest version before a write that handles its own failure recovery."""
    _write_commit_metadata(
        features.require_writable(), version, get_incomplete_commit_range(features)
    )


def get_recorded_version(features: Table) -> datetime | None:
    """Return the highest version that any job has started writing."""
    metadata = features.notes.read(_COMMIT_METADATA_KEY)
    return metadata and datetime.fromisoformat(metadata["version"])


def get_incomplete_commit_range(features: Table) -> HourRange | None:
    """Return the hour range of a commit that started but did not finish, if any."""
    metadata = features.notes.read(_COMMIT_METADATA_KEY) or {}
    if "start" not in metadata:
        return None
    metrics = [metric for metric in METRICS if metric.name in metadata["metrics"]]
    return HourRange(
        datetime.fromisoformat(metadata["start"]),
        datetime.fromisoformat(metadata["end"]),
        metrics,
    )


def is_from_incomplete_commit(features: Table) -> Column:
    """Return a predicate for rows written by an incomplete commit."""
    incomplete_range = get_incomplete_commit_range(features)
    if incomplete_range is None:
        return lit(False)
    return (col("ts_hour") >= timestamp_literal(incomplete_range.start)) & (
        col("updated_at") == timestamp_literal(get_recorded_version(features))
    )


def record_retention_cutoff(features: Table, cutoff: datetime) -> None:
    """Record that the days before ``cutoff`` are archived, so they are not treated as missing."""
    features.notes.raise_mark(_RETENTION_MARKER, cutoff.date().isoformat())


def get_retention_cutoff(features: Table) -> datetime:
    """Return the start of the first day that has not been archived."""
    day = features.notes.mark(_RETENTION_MARKER)
    return datetime.fromisoformat(day) if day else ORIGIN


def _write_commit_metadata(
    features: Table, version: datetime, hour_range: HourRange | None
) -> None:
    metadata = {"version": version.isoformat()}
    if hour_range:
        metric_names = [metric.name for metric in hour_range.metrics]
        metadata |= {
            "start": hour_range.start.isoformat(),
            "end": hour_range.end.isoformat(),
            "metrics": metric_names,
        }
    features.notes.write(_COMMIT_METADATA_KEY, metadata)
