"""Feature table maintenance: refresh, repair, archival and compaction."""

import logging
from collections.abc import Container, Sequence

from pyspark.sql import Row

from hourwise.functions.time import utc_now
from hourwise.operators.versions import current_features
from hourwise.plans.archive import RETENTION_DAYS, archive_old_days
from hourwise.plans.bounds import Clock
from hourwise.plans.publish import CHUNK_HOURS
from hourwise.plans.refresh import refresh
from hourwise.plans.repair import repair
from hourwise.schemas import REPLACEMENT_KEY
from hourwise.sources.table import Table
from hourwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_maintenance(
    tables: Warehouse,
    archive: Table,
    retention_days: int = RETENTION_DAYS,
    clock: Clock = utc_now,
    chunk_hours: int | None = CHUNK_HOURS,
) -> Row:
    """Refresh, repair, archive and compact the feature table, then return the refresh's audit row.

    Each step recovers from its own partial failure, so the next cycle completes an interrupted one.
    """
    audit_row = refresh(tables, clock, chunk_hours)
    repair(tables.source, tables.features, clock)
    archive_old_days(tables.features, archive, retention_days)
    compact(tables.features)
    return audit_row


def compact(
    features: Table,
    months: Container[str] | None = None,
    key: Sequence[str] = REPLACEMENT_KEY,
) -> list[str]:
    """Rewrite the given months (e.g. ``"202502"``; all by default), keeping only the current row per key.

    Output files are range-partitioned by key, so a query for one application can skip most of them.
    Each month is committed separately, and months unchanged since their last compaction are skipped.
    Returns the rewritten months.
    """
    compaction_marker = f"one row per {', '.join(key)}"
    selected_months = (
        month
        for month in features.require_writable().partitions()
        if months is None or month in months
    )
    months_to_compact = [
        month
        for month in selected_months
        if not features.is_stamped(month, compaction_marker)
    ]
    for month in months_to_compact:
        current = current_features(features.read_partitions([month]), key)
        features.replace_partitions(current.repartitionByRange(*features.layout.order))
        features.stamp(month, compaction_marker)
        log.info("compacted month %s", month)
    return months_to_compact
