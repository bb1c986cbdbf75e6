"""Tests that compare the sketch-based approximate reports with exact results."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np

from hourwise.reports import fleet, traffic
from hourwise.schemas import REQUESTS, WINDOWS
from tests.rows import at, make_df, make_request, window


def assert_quantile_ranks_within_tolerance(row, quantiles, observed):
    observed = np.array(observed)
    tolerance = 0.01 + 1 / len(observed)
    estimates = [row[name] for name in quantiles]
    assert (
        observed.min() <= estimates[0]
        and estimates == sorted(estimates)
        and estimates[-1] <= observed.max()
    )
    for name, quantile in quantiles.items():
        assert np.mean(observed < row[name]) <= quantile + tolerance
        assert np.mean(observed <= row[name]) >= quantile - tolerance


def test_rate_quantiles_stay_within_rank_error_with_ties_and_single_values(spark):
    rng = random.Random(6)
    rates_by_app = {
        1: [rng.uniform(0, 100) for _ in range(30_000)],
        2: [100.0] * 9_000 + [rng.uniform(0, 100) for _ in range(3_000)],
        3: [-1.0],
    }
    rows = (
        window(at(), rate, 99, None, application_id=app)
        for app, rates in rates_by_app.items()
        for rate in [*rates, None]
    )
    result_rows = fleet.rate_quantiles(
        make_df(spark, WINDOWS, rows).repartition(5)
    ).collect()
    assert {(row.application_id, row.metric) for row in result_rows} == {
        (app, "success_rate") for app in rates_by_app
    }
    for row in result_rows:
        observed = rates_by_app[row.application_id]
        assert (row.windows, row.lowest, row.highest) == (
            len(observed),
            min(observed),
            max(observed),
        )
        assert_quantile_ranks_within_tolerance(row, fleet.RATE_QUANTILES, observed)


def test_stored_latency_sketches_are_small_and_merge_within_rank_error(spark, table):
    rng = random.Random(7)
    hours = [rng.choice([0, 0, 0, 1, 2, 30]) for _ in range(40_000)] + [800]
    rows = [
        make_request(
            request_id, at(hour, 9), response_time=rng.lognormvariate(hour % 5, 1)
        )
        for request_id, hour in enumerate(hours)
    ]
    latencies_by_period = defaultdict(list)
    for row in rows:
        hour = row["ts"].replace(minute=0)
        for period in (
            ("hour", hour),
            ("day", hour.replace(hour=0)),
            ("month", hour.replace(day=1, hour=0)),
        ):
            latencies_by_period[period].append(row["response_time"])

    requests_df = make_df(
        spark,
        REQUESTS,
        [*rows, *rows[:5000], make_request(-1, at(5), response_time=None)],
    )
    summaries = table(traffic.LATENCY_SUMMARIES)
    summaries.append(traffic.latency_summaries(requests_df))
    assert max(len(row.sketch) for row in summaries.read().collect()) < 32_000

    result_rows = traffic.latency_percentiles(summaries.read()).collect()
    expected_counts = {
        period: len(latencies) for period, latencies in latencies_by_period.items()
    }
    assert {
        (row.grain, row.period_start): row.requests for row in result_rows
    } == expected_counts
    for row in result_rows:
        assert_quantile_ranks_within_tolerance(
            row,
            traffic.SKETCHED_QUANTILES,
            latencies_by_period[row.grain, row.period_start],
        )


def test_approximate_distinct_caller_counts_are_within_tolerance(spark, table):
    rng = random.Random(8)
    rows = [
        make_request(
            0,
            at(24 * day),
            caller_id=rng.randrange(num_callers),
            status_code=rng.choice(statuses),
        )
        for day, num_callers, statuses in [
            (0, 30_000, [200, 500]),
            (1, 3, [499]),
            (6, 20_000, [200, None]),
            (7, 40, [200]),
        ]
        for _ in range(num_callers)
    ]
    summaries = table(traffic.CALLER_SUMMARIES)
    summaries.append(
        traffic.caller_summaries(
            make_df(spark, REQUESTS, [*rows, make_request(0, at(72), caller_id=None)])
        )
    )

    result_rows = traffic.caller_counts(summaries.read()).collect()
    assert {row.day for row in result_rows} == {row["ts"].date() for row in rows}
    for row in result_rows:
        for suffix, days in (("", 1), ("_7d", 7)):
            period_requests = [
                request
                for request in rows
                if row.day - timedelta(days) < request["ts"].date() <= row.day
            ]
            failed_requests = [
                request
                for request in period_requests
                if request["status_code"] in (None, 500)
            ]
            for name, requests in (
                ("callers", period_requests),
                ("affected_callers", failed_requests),
            ):
                exact_count = len({request["caller_id"] for request in requests})
                assert abs(row[name + suffix] - exact_count) <= 0.05 * exact_count
