"""Incremental refresh: roll up the hours that have closed since the previous run."""

import logging
import time
import uuid

from pyspark.sql import Row
from pyspark.sql.functions import lit

from hourwise.functions.literals import create_single_row_df
from hourwise.functions.time import HOUR, timestamp_literal, utc_now
from hourwise.operators.progress import BACKLOG, PENDING
from hourwise.plans import bounds
from hourwise.plans.audit import build_audit_rows
from hourwise.plans.publish import (
    CHUNK_HOURS,
    publish_chunks,
    recover_incomplete_commit,
    split_range,
)
from hourwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(
    tables: Warehouse,
    clock: bounds.Clock = utc_now,
    chunk_hours: int | None = CHUNK_HOURS,
    max_chunks: int | None = None,
) -> Row | None:
    """Publish the closed hours after the cursor, oldest first, then append and return an audit row.

    The cursor is derived only from the feature table, so a failed or interrupted run needs no
    cleanup: the next run resumes after the last complete hour, supersedes any later rows and
    retries any incomplete commit. ``chunk_hours=None`` writes the whole backlog in one commit.
    A run that reaches ``max_chunks`` commits stops immediately and returns None; like a failed
    run, it writes no audit row.
    """
    started_at = bounds.read_clock(clock)
    timer_start = time.monotonic()
    tables.ensure()
    backlog = bounds.get_backlog(tables.source, tables.features)
    log.info(
        "refresh found status %s with %d hours pending",
        backlog.status,
        backlog.pending_hours,
    )

    if backlog.status == PENDING:
        chunks = split_range(backlog.start_hour, backlog.end_hour + HOUR, chunk_hours)
        publish_chunks(tables.source, tables.features, chunks[:max_chunks], clock)
        if max_chunks is not None and max_chunks <= len(chunks):
            return None
    else:
        recover_incomplete_commit(tables.source, tables.features, clock)

    audit_df = build_audit_rows(
        create_single_row_df(tables.audit.spark, BACKLOG, backlog.asDict()),
        run_id=lit(str(uuid.uuid4())),
        started_at=timestamp_literal(started_at),
        finished_at=timestamp_literal(bounds.read_clock(clock)),
        seconds=lit(time.monotonic() - timer_start),
    )
    tables.audit.append(audit_df)
    return audit_df.first()
