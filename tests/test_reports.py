"""Boundary-condition tests for the reports, using hand-calculated expected values."""

from hourwise.operators.requests import aggregate_requests_to_windows
from hourwise.reports import (
    arrivals,
    baselines,
    breaches,
    budgets,
    compliance,
    fleet,
    provenance,
    series,
    traffic,
)
from hourwise.schemas import (
    FEATURES,
    INGESTED_WINDOWS,
    MEASURES,
    REQUESTS,
    TARGETS,
    WINDOWS,
)
from tests.comparison import assert_same_rows
from tests.rows import at, feature, make_df, make_request, values, window


def test_target_missed_in_exactly_five_percent_of_windows_is_attainable(spark):
    windows = [
        window(at(), 50, total_count=11),
        *(window(at(0, 5), 90 + step / 2) for step in range(19)),
    ]
    result_df = compliance.attainable_targets(make_df(spark, WINDOWS, windows)).filter(
        "metric = 'success_rate'"
    )
    assert values(
        result_df, "windows", "window_target", "request_target", "too_strict"
    ) == [(20, 90, 50, True)]


def test_burn_alerts_use_exclusive_thresholds_and_time_based_lookbacks(spark):
    rates_by_slot = {0: 85.6, 72: 85.5, 143: 100, 144: 90, 300: 94}
    windows_df = make_df(
        spark,
        WINDOWS,
        (window(at(0, 5 * slot), rate) for slot, rate in rates_by_slot.items()),
    )
    assert values(budgets.burn_alerts(windows_df), "slot", "severity") == [
        (at(0), "ticket"),
        (at(6), "page"),
    ]


def test_error_budget_resets_each_month(spark):
    windows = [
        window(at(hour), rate, total_count=1000)
        for hour, rate in enumerate([99, 98, 99.5, 101])
    ]
    result_df = budgets.compute_burndown(make_df(spark, WINDOWS, windows)).filter(
        "metric = 'success_rate'"
    )
    assert values(result_df, "ts_hour", "budget_used", "exhausted") == [
        (at(0), 1, False),
        (at(1), 1.5, True),
        (at(2), 0.5, False),
    ]


def test_breach_episode_spans_midnight_but_ends_at_missing_slot(spark):
    windows = [
        window(at(1, 55), 90),
        window(at(2, 0, 7), 80),
        window(at(2)),
        window(at(2, 10), 70),
    ]
    result_df = breaches.find_breach_episodes(make_df(spark, WINDOWS, windows))
    assert values(
        result_df, "started_at", "minutes", "worst_rate", "minutes_since_previous"
    ) == [
        (at(1, 55), 10, 80, None),
        (at(2, 10), 5, 70, 5),
    ]


def test_worst_services_share_denominator_includes_services_outside_top_n(spark):
    rows = [
        feature(at(), service_id=service_id, bad_windows=bad_count)
        for service_id, bad_count in enumerate([2, 4, 2, 2, 0])
    ]
    result_df = breaches.worst_services(make_df(spark, FEATURES, rows))
    assert values(result_df, "place", "service_id", "share_of_bad") == [
        (1, 1, 0.4),
        (2, 0, 0.2),
        (3, 2, 0.2),
    ]


def test_fleet_totals_count_service_in_two_projects_once(spark):
    windows = [window(at(), 90, total_count=30), window(at(), project_id=0)]
    result_df = fleet.hourly_totals(make_df(spark, WINDOWS, windows)).filter(
        "level != 'application'"
    )
    assert values(
        result_df,
        "project_id",
        "services",
        "breaching_services",
        "mean_rate",
        "weighted_rate",
    ) == [
        (None, 1, 1, 95, 92.5),
        (0, 1, 0, 100, 100),
        (100, 1, 1, 90, 90),
    ]


def test_wide_series_forward_fills_target_and_interpolates_latency(spark):
    latency_rows = [
        feature(at(0), "latency", avg_latency=10.0),
        feature(at(3), "latency", avg_latency=40.0),
    ]
    result_df = series.wide_series(
        make_df(
            spark,
            FEATURES,
            [*latency_rows, feature(at(1)), feature(at(4), slo_target=95.0)],
        )
    )
    assert_same_rows(
        result_df.select(
            "ts_hour", "observed", "total_requests", "success_target", "latency_filled"
        ).collect(),
        [
            (at(0), True, 120, None, 10),
            (at(1), True, 120, 99, 20),
            (at(2), False, 0, 99, 30),
            (at(3), True, 120, 99, 40),
            (at(4), True, 120, 95, None),
        ],
    )


def test_correlation_is_null_for_constant_load(spark):
    rows = [
        feature(at(hour), "latency", avg_latency=100.0 + hour) for hour in range(24)
    ]
    result_df = baselines.latency_trend(make_df(spark, FEATURES, rows))
    assert_same_rows(
        values(result_df, "slope_per_day", "load_correlation", "load_rank_correlation"),
        [(24, None, None)],
    )


def test_request_aggregation_uses_targets_as_of_window_start(spark):
    responses = [(200, 100.0), (499, 200.0), (500, None), (None, 300.0)]
    requests = [
        make_request(
            request_id, at(0, 4), status_code=status, response_time=response_time
        )
        for request_id, (status, response_time) in enumerate(responses)
    ]
    targets = [
        {
            "change_id": 1,
            "service_id": 10,
            "valid_from": at(0),
            "success_target": 99.0,
            "response_threshold": 200.0,
        },
        {
            "change_id": 2,
            "service_id": 10,
            "valid_from": at(0, 1),
            "response_threshold": 1.0,
        },
    ]
    result_df = aggregate_requests_to_windows(
        make_df(spark, REQUESTS, requests * 2), make_df(spark, TARGETS, targets)
    )
    assert_same_rows(
        values(result_df, "ts", *MEASURES.names),
        [(at(0), 50, 99, 75, None, 4, 1, 600, 280)],
    )


def test_heavy_failing_callers_includes_callers_at_exactly_five_percent(spark):
    failures = [make_request(i, at(), caller_id=i, status_code=None) for i in range(20)]
    assert (
        traffic.heavy_failing_callers(make_df(spark, REQUESTS, failures)).count() == 20
    )
    assert traffic.heavy_failing_callers(
        make_df(spark, REQUESTS, failures[1:] * 2)
    ).isEmpty()


def test_clock_skew_causes_missed_rows_for_other_applications(spark):
    future_window = window(at(1), application_id=2, ingested_at=at(0, 20))
    windows_df = make_df(
        spark,
        INGESTED_WINDOWS,
        [window(at(0)), future_window, window(at(0, 30), 50), window(at(1))],
    )
    assert values(
        arrivals.detect_clock_skew(windows_df),
        "application_id",
        "most_seconds_ahead",
        "refreshes_misled",
    ) == [(2, 2400, 1)]
    missed_df = arrivals.count_rows_missed_by_schedule(windows_df)
    assert values(
        missed_df, "application_id", "source_rows", "lost_rows", "lost_bad_rows"
    ) == [(1, 2, 1, 1)]


def test_integrity_check_counts_each_violation(spark):
    violations = {
        "part_filled": {"total_windows": 11},
        "overfilled": {"total_windows": 13},
        "wrong_ratio": {"bad_windows": 1},
        "rate_out_of_range": {"success_rate_p95": 100.4},
        "unordered_quantiles": {"success_rate_p75": 99.0},
        "wrong_calendar": {"day_of_week": 4},
        "stray_latency": {"avg_latency": 1.0},
    }
    rows = [
        feature(at()),
        *(
            feature(at(), service=name, **overrides)
            for name, overrides in violations.items()
        ),
    ]
    assert values(
        provenance.check_integrity(make_df(spark, FEATURES, rows)),
        "feature_rows",
        *violations
    ) == [(8, *[1] * 7)]
