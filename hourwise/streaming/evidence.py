"""Stream-stream join of tickets with the bad windows around the time they were opened."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from hourwise.functions.objectives import misses_any_objective
from hourwise.functions.time import HOUR, MINUTE, SLOT, period_number, seconds_between
from hourwise.schemas import LONG, MAINTENANCE, SERVICE_KEY, TIME, schema
from hourwise.sources.layouts import ByMonth, Layout
from hourwise.sources.table import Table
from hourwise.streaming.event_time import EVENT_TIME, NO_GRACE, with_event_time

LOOK_BACK = HOUR
LOOK_AHEAD = 15 * MINUTE

# An application's windows are salted across this many buckets; application-wide tickets are replicated to each.
APPLICATION_SALT_BUCKETS = 32

EVIDENCE = Layout(
    schema(
        incident_id=LONG,
        application_id=LONG,
        service_id=LONG,
        ts=TIME,
        lead_seconds=LONG,
    ),
    ByMonth("ts"),
)


def write_ticket_evidence(
    windows: DataFrame,
    tickets: DataFrame,
    evidence: Table,
    grace_period: timedelta = SLOT,
) -> DataStreamWriter:
    """Append each distinct bad window from one hour before to 15 minutes after an unplanned ticket was opened.

    A match is emitted as soon as both sides arrive, whichever stream is ahead. ``grace_period`` only
    bounds how far out of order each stream may be; it must be positive, because rows with the same
    timestamp can span two batches. The join key includes the hour to limit candidate windows per ticket.
    """
    if grace_period <= NO_GRACE:
        raise ValueError("grace must be positive")
    service_salt = _build_salt_key(lit(False), col("service_id"))
    application_salt = _build_salt_key(
        lit(True), pmod(xxhash64("service_id"), lit(APPLICATION_SALT_BUCKETS))
    )
    bad_windows_df = (
        with_event_time(
            _deduplicate_arrow_batches(
                windows.filter(misses_any_objective()).select(*SERVICE_KEY, "ts")
            ),
            "ts",
            grace_period,
        )
        .dropDuplicates([*SERVICE_KEY, EVENT_TIME])
        .withColumns(
            {
                "lane": explode(array(service_salt, application_salt)),
                "hour_number": period_number("ts", HOUR),
            }
        )
    )

    opened_at = col("opened_at")
    all_salts = transform(
        sequence(lit(0), lit(APPLICATION_SALT_BUCKETS - 1)),
        lambda bucket: _build_salt_key(lit(True), bucket),
    )
    hour_numbers = sequence(
        period_number(opened_at - LOOK_BACK, HOUR),
        period_number(opened_at + LOOK_AHEAD, HOUR),
    )
    salted_tickets_df = (
        with_event_time(
            tickets.filter(col("kind") != MAINTENANCE),
            "opened_at",
            grace_period,
            "ticket_time",
        )
        .withColumn(
            "lane",
            explode(
                when(col("service_id").isNull(), all_salts).otherwise(
                    array(service_salt)
                )
            ),
        )
        .select("incident_id", "application_id", "opened_at", "ticket_time", "lane")
        .withColumn("hour_number", explode(hour_numbers))
    )

    join_conditions = [
        *(
            bad_windows_df[key] == salted_tickets_df[key]
            for key in ("application_id", "lane", "hour_number")
        ),
        col(EVENT_TIME) >= col("ticket_time") - LOOK_BACK,
        col(EVENT_TIME) <= col("ticket_time") + LOOK_AHEAD,
    ]
    matched_df = bad_windows_df.join(salted_tickets_df, join_conditions).drop(
        salted_tickets_df["application_id"]
    )
    return evidence.sink(
        matched_df.withColumn("lead_seconds", seconds_between("ts", "opened_at"))
    )


def _deduplicate_arrow_batches(stream: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, since streaming ``dropDuplicates`` shuffles every duplicate."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)


def _build_salt_key(is_shared: Column, bucket: Column) -> Column:
    return struct(is_shared.alias("is_shared"), bucket.cast("long").alias("number"))
