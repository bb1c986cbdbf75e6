"""Ingest the raw JSON feed into typed tables."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from hourwise.functions.time import utc_now
from hourwise.operators.feed import is_accepted, parse_feed, reject_implausible_times
from hourwise.operators.versions import first_per_key
from hourwise.plans.bounds import Clock
from hourwise.plans.publish import CHUNK_HOURS
from hourwise.plans.refresh import refresh
from hourwise.schemas import FEED, LONG, TEXT, TIME, WINDOW_KEY, WINDOWS, schema
from hourwise.sources.folders import reliable_checkpoint
from hourwise.sources.layouts import ByDay, Layout
from hourwise.sources.table import Table
from hourwise.sources.warehouse import Warehouse

# A source table with lineage columns that identify the feed line each window came from.
FEED_WINDOWS = Layout(
    schema(*WINDOWS, line_id=LONG, received_at=TIME),
    ByDay("ts"),
    order=WINDOW_KEY,
    by_hour=True,
)

REJECTED_LINES = Layout(
    schema(*FEED, verdict=TEXT),
    ByDay("received_at", "received_day"),
    order=("line_id",),
    by_hour=True,
)


def ingest_feed(lines: DataFrame, windows: Table, quarantine: Table) -> None:
    """Append lines that match the source schema to ``windows``, and the rest unchanged to ``quarantine``.

    Lines that are already stored are skipped, so loads are idempotent.
    """
    parsed = reliable_checkpoint(parse_feed(lines))
    windows.ensure().append_new(parsed.filter(is_accepted()), ["line_id"])
    quarantine_rejected(parsed, quarantine)


def feed_to_features(
    lines: DataFrame,
    warehouse: Warehouse,
    quarantine: Table,
    clock: Clock = utc_now,
    chunk_hours: int | None = CHUNK_HOURS,
) -> Row:
    """Upsert the lines into a ``FEED_WINDOWS`` source, refresh the features and return the audit row.

    The source keeps only the latest delivery of each window. Windows with implausible timestamps are rejected.
    """
    parsed = reliable_checkpoint(reject_implausible_times(parse_feed(lines)))
    quarantine_rejected(parsed, quarantine)
    warehouse.source.ensure().merge(
        parsed.filter(is_accepted()), WINDOW_KEY, _deduplicate_lines
    )
    return refresh(warehouse, clock, chunk_hours)


def quarantine_rejected(parsed: DataFrame, quarantine: Table) -> None:
    """Append rejected lines to the quarantine table, skipping those already in it."""
    quarantine.ensure().append_new(parsed.filter(~is_accepted()), ["line_id"])


def _deduplicate_lines(windows: DataFrame) -> DataFrame:
    return first_per_key(windows, WINDOW_KEY, desc("received_at"), desc("line_id"))
