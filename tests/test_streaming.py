from datetime import datetime

import pytest

from hourwise import schemas
from hourwise.functions.time import MINUTE
from hourwise.plans.ingest import FEED_WINDOWS, REJECTED_LINES
from hourwise.sources import layouts
from hourwise.sources.layouts import Layout
from hourwise.streaming import alerts, evidence, features, feed, health, silence
from hourwise.streaming.batches import MicroBatchState
from hourwise.streaming.delivery import (
    run_available_now,
    read_parquet_stream,
    create_stream_session,
)
from tests.comparison import assert_same_rows
from tests.rows import (
    CHECKOUT_SERVICE,
    EXAMPLE_FEATURES,
    EXAMPLE_WINDOWS,
    at,
    make_df,
    make_feed_line,
    make_request,
    make_ticket,
    values,
    window,
)


@pytest.fixture
def start(spark, table, tmp_path):
    """Set up a streaming job on input tables. The returned function appends rows to each and runs the job once."""

    def create_runner(job, *input_schemas):
        sources = [table(Layout(schema)).ensure() for schema in input_schemas]

        def append_and_run(*batches):
            for source, rows in zip(sources, batches, strict=True):
                if rows:
                    source.append(make_df(spark, source.layout.schema, rows))
            streams = (
                read_parquet_stream(spark, source.path, source.layout.schema)
                for source in sources
            )
            run_available_now(job(*streams), str(tmp_path / "checkpoint"))

        return append_and_run

    return create_runner


def test_hour_is_emitted_once_when_next_hour_starts(start, table):
    sink = table(layouts.FEATURES)
    append_and_run = start(
        lambda stream: features.closed_hours(stream, sink), schemas.WINDOWS
    )
    append_and_run(EXAMPLE_WINDOWS[:5])
    assert values(sink.read(), "ts_hour") == [(at(0),)] * 2
    append_and_run([window(at(0, 30)), *EXAMPLE_WINDOWS[5:]])
    assert_same_rows(sink.read().drop("updated_at").collect(), EXAMPLE_FEATURES)


def test_pre_epoch_rows_are_not_dropped_as_late(start, table):
    sink = table(layouts.FEATURES)
    append_and_run = start(
        lambda stream: features.closed_hours(stream, sink), schemas.WINDOWS
    )
    append_and_run([window(datetime(1969, 12, 31, 16, 5)), window(at())])
    assert values(sink.read(), "ts_hour") == [(datetime(1969, 12, 31, 16),)] * 2


def test_grace_period_keeps_hour_open_for_late_rows(start, table):
    sink = table(layouts.FEATURES)
    append_and_run = start(
        lambda stream: features.closed_hours(stream, sink, 25 * MINUTE), schemas.WINDOWS
    )
    append_and_run([window(at(0), 90), window(at(1, 20))])
    append_and_run([window(at(0, 55), 100), window(at(1, 25))])
    assert values(sink.read(), "total_windows", "success_rate_p50") == [
        (2, 95),
        (2, 100),
    ]


def test_hot_key_state_is_distributed_across_all_partitions(
    spark, start, table, tmp_path
):
    sink = table(layouts.FEATURES)
    append_and_run = start(
        lambda stream: features.closed_hours(stream, sink), schemas.WINDOWS
    )
    append_and_run([window(at(0), rate) for rate in range(101)] * 2)
    state_df = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    assert (state_df.count(), state_df.select("partition_id").distinct().count()) == (
        101,
        4,
    )
    append_and_run([window(at(1))])
    assert values(sink.read(), "total_windows", "success_rate_p25")[0] == (202, 25)


def test_replayed_batch_writes_missing_hours_and_counts_all_duplicate_windows(
    spark, table, monkeypatch
):
    monkeypatch.setattr(features, "COPIES_PER_TASK", 3)
    sink = table(layouts.FEATURES).for_stream()
    counted_windows = [
        window(at(0), 90, copies=7),
        window(at(0), 100, copies=3),
        window(at(1), copies=1),
    ]
    for rows in (counted_windows[:2], counted_windows):
        batch_df = make_df(
            spark, schemas.schema(*schemas.WINDOWS, copies=schemas.LONG), rows
        )
        features.publish_closed_hours(batch_df, 0, sink)
    result_df = sink.read().filter("metric = 'success_rate'")
    assert values(result_df, "ts_hour", "total_windows", "success_rate_avg") == [
        (at(0), 10, 93),
        (at(1), 1, 100),
    ]


def test_state_partitions_are_configured_in_isolated_session(spark):
    stream_session = create_stream_session(spark, state_partitions=2)
    assert create_stream_session(spark) is spark
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, stream_session)
    ] == ["4", "2"]
    assert stream_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )


def test_live_features_include_late_rows_and_count_replayed_batch_once(spark, table):
    window_log = table(features.WINDOW_LOG)
    live_features = table(features.LIVE_FEATURES)
    batches = [
        [window(at(0), 90), window(at(1)), window(at(50))],
        [window(at(0), 100, ingested_at=at(70))],
    ]
    for batch_id in (0, 1, 1):
        features.update_live_features(
            make_df(spark, schemas.INGESTED_WINDOWS, batches[batch_id]),
            batch_id,
            window_log,
            live_features,
        )
    result_df = live_features.read().filter("metric = 'success_rate'")
    assert values(
        result_df, "ts_hour", "total_windows", "success_rate_p50", "last_ingested_at"
    ) == [
        (at(0), 2, 95, at(70)),
        (at(1), 1, 100, at(1, 6)),
        (at(50), 1, 100, at(50, 6)),
    ]


def test_feed_deduplication_keeps_first_valid_line_regardless_of_key_format(
    start, table
):
    sink = table(FEED_WINDOWS)
    quarantine = table(REJECTED_LINES)
    append_and_run = start(
        lambda stream: feed.ingest_feed(stream, sink, quarantine), schemas.FEED
    )
    append_and_run(
        [
            make_feed_line(1, at(), total_count=1.5),
            make_feed_line(3, at()),
            make_feed_line(2, at()),
            make_feed_line(4, at(900)),
        ]
    )
    append_and_run(
        [
            make_feed_line(5, at(), ts=1706738400, service_id="10"),
            make_feed_line(6, at(-900)),
        ]
    )
    assert values(sink.read(), "line_id") == [(2,), (4,), (6,)]
    assert values(quarantine.read(), "line_id", "verdict") == [(1, "bad_measure")]


def test_requests_with_same_timestamp_are_each_counted_once_across_batches(
    start, table
):
    sink = table(health.REQUEST_HOURS)
    append_and_run = start(
        lambda stream: health.write_hourly_request_metrics(stream, sink),
        schemas.REQUESTS,
    )
    append_and_run([make_request(1, at(0)), make_request(2, at(0, 7))])
    append_and_run(
        [
            make_request(2, at(0, 7)),
            make_request(3, at(0, 7), status_code=None),
            make_request(4, at(1)),
        ]
    )
    assert values(sink.read(), *health.REQUEST_HOURS.schema.names[2:]) == [
        (at(0), 2, 3, 1, 75, 50, 2)
    ]


def test_alert_state_preserves_streaks_and_open_slots_across_batches_and_replays(
    spark, table
):
    state = MicroBatchState(table(alerts.ALERT_STATE))
    alert_log = table(alerts.ALERT_LOG)
    batches = [
        {0: True, 1: True, 4: False},
        {4: True, 2: False, 5: False, 6: False, 7: True, 8: False, 9: False},
        {10: False, 11: True, 12: True, 13: True, 14: False},
    ]
    for batch_id in (0, 1, 1, 2):
        rows = (
            {**CHECKOUT_SERVICE, "slot": at(0, 5 * slot), "is_bad": is_bad}
            for slot, is_bad in batches[batch_id].items()
        )
        slot_status_df = make_df(spark, alerts.ALERT_STATE.schema, rows).select(
            *schemas.SERVICE_KEY, "slot", "is_bad"
        )
        alerts.update_alert_state(slot_status_df, batch_id, state, alert_log)
    assert values(alert_log.read(), "slot", "state", "alert_number") == [
        (at(0, 20), "firing", 1),
        (at(0, 50), "resolved", 1),
        (at(0, 65), "firing", 2),
    ]


def test_silence_is_recorded_while_ongoing_and_closed_when_service_resumes(
    start, table
):
    state = MicroBatchState(table(silence.LAST_SEEN_STATE))
    silences = table(silence.SILENCES)
    append_and_run = start(
        lambda stream: silence.detect_silent_services(stream, state, silences),
        schemas.INGESTED_WINDOWS,
    )
    columns = ("service_id", "last_seen_at", "resumed_at", "silent_seconds")

    append_and_run(
        [
            window(at(), ingested_at=at(0)),
            window(at(), service_id=11, ingested_at=at(0, 30)),
        ]
    )
    assert values(silences.read(), *columns) == []
    append_and_run(
        [
            window(at(), service_id=11, ingested_at=at(0, 30, 1)),
            window(at(), ingested_at=at(-5)),
        ]
    )
    assert values(silences.read(), *columns) == [(10, at(0), None, None)]
    append_and_run([window(at(), ingested_at=at(1))])
    assert values(silences.read(), *columns) == [(10, at(0), at(1), 3600)]


@pytest.mark.parametrize("tickets_first", [True, False])
def test_evidence_join_is_independent_of_stream_arrival_order(
    start, table, tickets_first
):
    sink = table(evidence.EVIDENCE)
    append_and_run = start(
        lambda *streams: evidence.write_ticket_evidence(*streams, sink),
        schemas.WINDOWS,
        schemas.INCIDENTS,
    )
    windows = [
        window(ts, 0)
        for ts in (at(0, 0, -1), at(0), at(0), at(1, 15), at(1, 15, 1), at(99))
    ]
    windows += [window(at(1), 0, service_id=11), window(at(1))]
    tickets = [make_ticket(1, at(1)), make_ticket(2, at(1), service_id=None)]
    tickets += [make_ticket(3, at(1), kind="maintenance"), make_ticket(4, at(50))]
    batches = [([], tickets), (windows, [])]
    for batch in batches if tickets_first else reversed(batches):
        append_and_run(*batch)
    assert values(sink.read(), "incident_id", "service_id", "lead_seconds") == [
        (1, 10, -900),
        (1, 10, 3600),
        (2, 10, -900),
        (2, 10, 3600),
        (2, 11, 0),
    ]
