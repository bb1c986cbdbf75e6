"""Edge-case tests for registered queries, using small inputs and hand-calculated expected results."""

from datetime import date

import pytest

from hourwise.catalog import get_query_registry
from hourwise.operators.queries import AS_OF
from hourwise.plans import queries as jobs
from tests.awkward_fleet import write_tables
from tests.comparison import assert_same_rows
from tests.rows import (
    at,
    make_complete_hour,
    feature,
    make_request,
    make_ticket,
    window,
)

JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
FEB_2 = date(2024, 2, 2)
SECOND = at(seconds=1) - at()


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares selected columns with the expected rows."""

    def assert_query_result(query_name, columns, expected_rows, **tables):
        result_df = get_query_registry()[query_name](
            spark, write_tables(tmp_path, tables)
        )
        assert_same_rows(result_df.select(*columns.split()).collect(), expected_rows)

    return assert_query_result


def run(run_id, started_at, finished_at, status="success", **overrides):
    counters = {
        "total_hours_processed": 1,
        "batch_mode": 0,
        "batch_count": 0,
        "duration_seconds": 2.0,
    }
    timestamps = {"started_at": started_at, "finished_at": finished_at}
    return {"run_id": run_id, "status": status, **timestamps, **counters, **overrides}


def test_hour_with_three_metrics_is_gap_and_metrics_split_across_services_advance_cursor(
    expect,
):
    stored_rows = [
        *make_complete_hour(at(0)),
        feature(at(0), "other"),
        feature(at(2)),
        feature(at(2), "latency", service="b"),
    ]
    expect(
        "hour_completeness",
        "ts_hour metrics complete is_cursor is_hole services partial_services",
        [
            (at(0), 3, False, False, True, 1, 0),
            (at(1), 0, False, False, True, 0, 0),
            (at(2), 2, True, True, False, 2, 2),
            (at(3), 1, False, False, False, 1, 1),
        ],
        stored_features=[*stored_rows, feature(at(3)), feature(at(3), project_id=0)],
    )


def test_row_in_last_second_of_cursor_hour_is_behind_cursor(expect):
    expect(
        "source_row_disposition",
        "disposition source_rows hours requests",
        [("behind_cursor", 1, 1, 10), ("pending", 3, 2, 20), ("in_flight", 1, 1, 10)],
        metrics_5m=[
            *map(window, (at(1) - SECOND, at(1), at(1), at(3))),
            window(at(2), total_count=None),
        ],
        stored_features=make_complete_hour(at(0)),
    )


def test_refresh_health_counts_two_hour_delay_as_late_and_includes_idle_days(expect):
    runs = [
        run("a", at(0), at(0)),
        run(
            "b", at(0, 59), at(1), "noop", total_hours_processed=0, duration_seconds=9.0
        ),
    ]
    expect(
        "refresh_health_daily",
        "day runs successes catch_ups hours_processed longest_seconds hours_without_run features features_on_time",
        [
            (JAN_31, 2, 1, 0, 1, 9, 23, 2, 1),
            (FEB_1, 0, 0, 0, 0, None, 24, 0, 0),
            (FEB_2, 1, 1, 1, 1, 2, 23, 0, 0),
        ],
        rollup_runs=[*runs, run("c", at(26), at(26), batch_mode=1)],
        stored_features=[
            feature(at(hour), updated_at=ts)
            for hour, ts in ((0, at(2) - SECOND), (0, at(9)), (1, at(3)))
        ],
    )


def test_reconciliation_returns_first_matching_status(expect):
    counts_by_hour = {-1: (1, 10), 1: (1, 10), 2: (2, 99), 3: (1, 99), 4: (1, 10)}
    statuses = ["missing", "orphan", "windows_differ", "requests_differ", "match"]
    expect(
        "feature_reconciliation",
        "ts_hour status",
        [(at(hour), status) for hour, status in enumerate(statuses)] * 2,
        metrics_5m=[window(at(hour, 30)) for hour in (0, 2, 3, 4, 5)],
        stored_features=[
            row
            for hour, (windows, requests) in counts_by_hour.items()
            for row in make_complete_hour(
                at(hour), total_windows=windows, total_requests=requests
            )
        ],
    )


def test_key_collisions_include_project_id_zero(expect):
    colliding_rows = [
        window(at(0)),
        window(at(0, 59), project_id=0),
        window(at(0), project_id=7, total_count=None),
    ]
    expect(
        "project_key_collisions",
        "ts_hour projects kept_project_id kept_windows kept_requests lost_windows lost_requests",
        [(at(0), 3, 100, 1, 10, 2, 10)],
        metrics_5m=[
            *colliding_rows,
            window(at(1)),
            window(at(1), project_id=0, service="Checkout"),
        ],
    )


def test_revisions_ignore_duplicates_and_detect_null_to_value_change(expect):
    versions = [
        (2, {}),
        (2, {}),
        (3, {}),
        (4, {"avg_latency": 1.0}),
        (5, {"avg_latency": 1.0, "total_windows": 9}),
    ]
    expect(
        "feature_revisions",
        "version previous_updated_at windows_change changed",
        [(2, at(2), 0, False), (3, at(3), 0, True), (4, at(4), -3, True)],
        stored_features=[
            feature(at(0), updated_at=at(hour), **overrides)
            for hour, overrides in versions
        ],
    )


def test_lineage_attributes_write_to_latest_overlapping_successful_run(expect):
    expect(
        "feature_run_lineage",
        "updated_at run_id feature_rows longest_delay_seconds",
        [(at(3), "b", 2, 7200), (at(3) + SECOND, None, 1, 7201)],
        stored_features=[
            *(feature(at(hour), updated_at=at(3)) for hour in (0, 0, 1)),
            feature(at(), updated_at=at(3, 0, 1)),
        ],
        rollup_runs=[
            run("a", at(1), at(3)),
            run("c", at(2), at(3)),
            run("b", at(2), at(3)),
            run("d", at(3), at(4), "noop"),
        ],
    )


def test_as_of_timestamp_is_inclusive(expect):
    writes = [
        (0, AS_OF - SECOND, 1),
        (0, AS_OF, 2),
        (0, AS_OF + SECOND, 3),
        (1, AS_OF, 4),
        (2, AS_OF + SECOND, 5),
    ]
    expect(
        "features_as_of",
        "project_id total_windows revised_later",
        [(0, 2, True), (1, 4, False)],
        stored_features=[
            feature(at(), project_id=project_id, updated_at=ts, total_windows=count)
            for project_id, ts, count in writes
        ],
    )


def test_empty_hours_counts_only_hours_fully_within_gap(expect):
    expect(
        "missing_window_gaps",
        "gap_start gap_end missing_slots empty_hours",
        [(at(1), at(2), 12, 1), (at(2, 5), at(3, 55), 22, 0)],
        metrics_5m=[window(ts) for ts in (at(0, 59), at(2, 4), at(3, 55), at(4))],
    )


def test_row_ingested_at_end_of_grace_period_is_not_missed(expect):
    expect(
        "ingest_lag_profile",
        "source_rows lag_p50 lag_p95 lag_max early_rows missed_after_25m missed_after_85m",
        [(3, 1500, 1500.9, 1501, 1, 1, 0)],
        metrics_5m=[
            window(at(0, 55), ingested_at=ts)
            for ts in (at(0, 59), at(1, 25), at(1, 25, 1))
        ],
    )


def test_future_dated_window_affects_every_refresh_until_its_hour(expect):
    events = [
        (10, at(5), at(0, 10)),
        (11, at(3), at(0, 10)),
        (11, at(4), at(1, 26)),
        (11, at(9), at(8, 25)),
    ]
    expect(
        "fast_clock_senders",
        "service_id future_rows refreshes_misled",
        [(10, 1, 5), (11, 3, 5), (12, 1, 0)],
        metrics_5m=[
            window(ts, service_id=service, ingested_at=ingested_at)
            for service, ts, ingested_at in [*events, (12, at(1), at(0, 26))]
        ],
    )


def test_breaches_on_half_of_days_are_recurring_and_missing_day_resets_streak(expect):
    ratios = {0: 0.5, 1: 0.5, 3: 0.5, 4: 0.49, 5: 0.5, 6: 0.0, 7: 0.0, 8: 0.0}
    below_threshold_rows = [
        feature(at(24 * day + 1), breach_ratio=float(day < 3)) for day in range(6)
    ]
    expect(
        "recurring_breach_hours",
        "hour days_seen poor_days longest_streak other_hours_poor_share",
        [(22, 8, 4, 2, 0.5)],
        stored_features=[
            feature(at(24 * day), breach_ratio=ratio) for day, ratio in ratios.items()
        ]
        + below_threshold_rows,
    )


def test_monthly_slo_is_met_at_exact_target_and_null_without_requests(expect):
    breached_row = feature(
        at(0), success_rate_avg=96.0, total_requests=40, bad_windows=6
    )
    expect(
        "monthly_slo_compliance",
        "ts_month hours breached_hours good_window_share attained_rate met",
        [(202401, 1, 1, 0.75, 99, True), (202402, 1, 0, 1, None, None)],
        stored_features=[
            breached_row,
            feature(at(0), service="renamed"),
            feature(at(2), total_requests=0),
        ],
    )


def test_target_valid_from_is_inclusive_and_highest_change_id_breaks_ties(expect):
    target_changes = [
        {
            "change_id": change_id,
            "service_id": 10,
            "valid_from": at(1),
            "success_target": target,
        }
        for change_id, target in enumerate([99.9, 98.0])
    ]
    expect(
        "rejudge_with_configured_targets",
        "metric unconfigured_windows mismatched_windows bad_as_reported bad_as_configured verdicts_changed",
        [("success_rate", 1, 1, 2, 1, 1), ("latency", 2, 0, 0, 0, 0)],
        metrics_5m=[window(at(1) - SECOND, 98), window(at(1), 98)],
        slo_targets=target_changes,
    )


def test_row_24h_earlier_is_used_for_lag_but_excluded_from_24h_window(expect):
    expect(
        "rolling_features",
        "ts_hour hours_24h requests_7d breach_ratio_24h lowest_rate_24h rate_lag_1h rate_lag_24h hours_since_breach",
        [
            (at(0), 1, 120, 0.5, 80, None, None, 0),
            (at(23), 2, 240, 0.25, 80, None, None, 23),
            (at(24), 2, 360, 0, 100, 100, 80, 24),
            (at(168), 1, 360, 0, 100, None, None, 168),
        ],
        stored_features=[
            feature(at(0), success_rate_avg=80.0, bad_windows=6),
            *map(feature, map(at, (23, 24, 168))),
        ],
    )


def test_week_over_week_compares_only_hours_present_in_both_weeks(expect):
    next_week_row = feature(at(168), total_requests=60, total_windows=6, bad_windows=3)
    expect(
        "week_over_week_change",
        "week_start hours_compared request_ratio breach_ratio previous_breach_ratio worse",
        [(date(2024, 2, 5), 1, 0.5, 0.5, 0.5, False)],
        stored_features=[
            feature(at(0), bad_windows=6),
            feature(at(1)),
            next_week_row,
            feature(at(170), bad_windows=12),
        ],
    )


def test_baseline_interpolates_median_and_skips_missing_weeks(expect):
    first_week_row = feature(
        at(0), success_rate_p25=90.0, total_requests=21, avg_latency=8.0, bad_windows=6
    )
    expect(
        "seasonal_baselines",
        "day_of_week hour samples rate_low median_requests median_latency breach_ratio",
        [(3, 22, 2, 95, 70.5, 8, 0.25), (4, 22, 1, 100, 120, None, 0)],
        stored_features=[first_week_row, feature(at(336)), feature(at(24))],
    )


def test_anomaly_detection_requires_seven_days_of_history(expect):
    latencies_by_service = {
        10: [1, 2, 3, 4, 5, 6, 7, 15],
        11: [1, 2, 3, 4, 5, 6, 7, 14],
        12: [1, 2, 3, 4, 5, 6, 999],
    }
    expect(
        "baseline_anomalies",
        "service_id signal samples baseline spread score",
        [(10, "avg_latency", 7, 4, 2, 11 / (1.4826 * 2))],
        stored_features=[
            feature(
                at(24 * day), "latency", service_id=service, avg_latency=float(latency)
            )
            for service, latencies in latencies_by_service.items()
            for day, latency in enumerate(latencies)
        ],
    )


def test_drift_compares_last_week_with_earlier_data_and_is_zero_for_ties(expect):
    earlier_rows = [
        feature(at(-offset), "latency", total_requests=offset) for offset in range(10)
    ]
    recent_rows = [
        feature(at(168 - offset), "latency", total_requests=offset + 3)
        for offset in range(10)
    ]
    expect(
        "feature_distribution_drift",
        "feature earlier_values recent_values earlier_median recent_median distance",
        [
            ("total_requests", 10, 10, 4.5, 7.5, 0.3),
            ("success_rate_avg", 10, 10, 100, 100, 0),
        ],
        stored_features=earlier_rows + recent_rows,
    )


def test_weighted_mean_of_window_percentiles_differs_from_exact_hourly_percentile(
    expect,
):
    requests = [(1, 0, 10.0), (2, 4, 20.0), (3, 5, 120.0), (3, 5, 120.0), (4, 6, None)]
    expect(
        "true_hourly_latency",
        "requests p50 p90 weighted_p90 p90_ratio",
        [(3, 20, 100, (2 * 19 + 120) / 3, (2 * 19 + 120) / 300)],
        request_log=[
            make_request(request_id, at(0, minute), response_time=latency)
            for request_id, minute, latency in requests
        ],
    )


def test_daily_features_compute_quantiles_over_windows_and_close_at_midnight(expect):
    expect(
        "daily_features",
        "metric day day_of_week total_windows bad_windows success_rate_p50 success_rate_p25 avg_latency",
        [
            ("success_rate", JAN_31, 3, 3, 2, 90, 70, None),
            ("latency", JAN_31, 3, 3, 0, 100, 100, 100),
        ],
        metrics_5m=[
            window(at(-22), 50),
            window(at(0), 90),
            window(at(2) - SECOND, 99),
            window(at(2), 0),
        ],
    )


def test_short_refresh_crashes_before_audit_write_and_resume_counts_each_key_once(
    expect, monkeypatch
):
    runs, original_refresh = [], jobs.refresh
    monkeypatch.setattr(
        jobs,
        "refresh",
        lambda *args, **kwargs: runs.append(original_refresh(*args, **kwargs))
        or runs[-1],
    )
    expect(
        "resume_after_crash",
        "ts_hour metric keys_replaced keys_added keys_left total_windows total_requests",
        [(at(1), "success_rate", 1, 1, 1, 14, 140), (at(1), "latency", 0, 2, 0, 2, 20)],
        metrics_5m=[window(at(1)), window(at(1), service_id=11), window(at(2))],
        stored_features=[
            *make_complete_hour(at(0)),
            feature(at(1)),
            feature(at(1)),
            feature(at(1), service_id=12),
        ],
    )
    assert [result and result.status for result in runs] == [None, "up_to_date"]


def test_sliding_window_is_emitted_once_eligible_event_reaches_window_end(expect):
    expect(
        "stream_sliding_burn_rate",
        "span_start windows bad_windows burn_rate",
        [
            (at(0, -45), 1, 1, 4),
            *((at(0, minute), 2, 1, 2) for minute in (-30, -15, 0)),
        ],
        metrics_5m=[
            window(at(0), 96),
            window(at(0, 15)),
            window(at(1)),
            window(at(5), total_count=0),
        ],
    )


def test_deviation_requires_more_than_twice_baseline_and_at_least_five_samples(expect):
    history = [(10, day) for day in range(5)] + [(11, day) for day in range(4)]
    expect(
        "stream_baseline_deviations",
        "service_id baseline ratio",
        [(10, 20, 2.05)] * 2,
        stored_features=[
            feature(
                at(-24 * day), "latency", service_id=service, p90_latency=10.0 * day
            )
            for service, day in history
        ],
        metrics_5m=[
            *(window(at(0, 59), p90_latency=latency) for latency in (40.0, 41.0, 41.0)),
            window(at(1)),
            window(at(0), service_id=11),
        ],
    )


def test_compliance_excludes_windows_once_for_overlapping_and_open_ended_maintenance(
    expect,
):
    maintenance_periods = [
        (at(1), at(1, 30), 10),
        (at(1, 10), at(1, 20), 10),
        (at(1), at(1, 5), None),
        (at(40), None, None),
    ]
    timestamps = [at(0, 55), at(0, 55, 1), at(1, 25), at(1, 30), at(30), at(300)]
    expect(
        "compliance_outside_maintenance",
        "ts_month total_windows excused_windows",
        [(202401, 4, 2), (202402, 2, 1)] * 2,
        metrics_5m=list(map(window, timestamps)),
        incidents=[
            make_ticket(
                ticket_id, opened_at, closed_at, service_id=service, kind="maintenance"
            )
            for ticket_id, (opened_at, closed_at, service) in enumerate(
                [*maintenance_periods, (at(30), at(30), 10)]
            )
        ],
    )


def test_alert_matches_outage_from_one_hour_before_open_through_close(expect):
    paging_windows = [window(at(hour), 0) for hour in (0, 10, 20)]
    outages = [
        make_ticket(1, at(1, 5), at(2)),
        make_ticket(2, at(10), at(10, 5), service_id=None),
        make_ticket(3, at(21, 5, 1)),
    ]
    expect(
        "alert_backtest",
        "policy alerts confirmed_alerts outages caught_outages median_lead_seconds",
        [("page", 3, 2, 3, 2, (3600 - 300) / 2), ("all", 4, 3, 3, 3, -300)],
        metrics_5m=[*paging_windows, window(at(30), 90)],
        incidents=[
            *outages,
            make_ticket(4, at(20), kind="slowdown"),
            make_ticket(5, at(20, 5), at(20, 5)),
            make_ticket(6, at(-1)),
        ],
    )


def test_new_service_has_only_mix_effect(expect):
    hourly_stats = [
        (0, 10, 100.0, 30),
        (2, 10, 120.0, 30),
        (3, 11, 200.0, 10),
        (60, 10, 1.0, 1),
    ]
    expect(
        "latency_change_attribution",
        "service_id day share previous_share previous_latency speed_effect mix_effect",
        [(10, FEB_1, 0.75, 1, 100, 17.5, -27.5), (11, FEB_1, 0.25, 0, None, 0, 50)],
        stored_features=[
            feature(
                at(hour),
                "latency",
                service_id=service,
                avg_latency=latency,
                total_requests=requests,
            )
            for hour, service, latency, requests in hourly_stats
        ],
    )


def test_export_null_check_takes_precedence_over_range_check(expect):
    expect(
        "export_feature_lines",
        "application_id metric verdict fault_column",
        [
            *(
                (2**32 - 1, metric, "exported", None)
                for metric in ("success_rate", "latency")
            ),
            (2**32, "success_rate", "null_value", "success_rate_avg"),
            (2**32, "latency", "out_of_range", "application_id"),
        ],
        metrics_5m=[
            window(at(0), application_id=2**32 - 1),
            window(at(0), None, application_id=2**32, service_id=-1),
            window(at(1)),
        ],
    )
