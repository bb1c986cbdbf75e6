from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hourwise.operators import quantiles, queries
from hourwise.operators.progress import filter_closed_windows
from hourwise.operators.rollup import hourly_rollup, local_hourly_rollup
from hourwise.operators.versions import current_features
from hourwise.reports.compliance import attainable_targets
from hourwise.schemas import FEATURE_KEY, WINDOWS
from hourwise.sources.dataset import Dataset
from tests.awkward_fleet import generate_edge_case_tables
from tests.comparison import assert_same_rows
from tests.rows import EXAMPLE_FEATURES, EXAMPLE_WINDOWS, at, make_df, values, window


def test_features_match_worked_example(spark):
    features_df = hourly_rollup(
        filter_closed_windows(make_df(spark, WINDOWS, EXAMPLE_WINDOWS))
    )
    assert_same_rows(features_df.collect(), EXAMPLE_FEATURES)


def test_rollup_does_not_deduplicate_windows(spark):
    features_df = hourly_rollup(
        make_df(spark, WINDOWS, [*EXAMPLE_WINDOWS[:4], EXAMPLE_WINDOWS[3]])
    )
    assert values(features_df, "metric", "total_windows", "bad_windows") == [
        ("latency", 5, 3),
        ("success_rate", 5, 2),
    ]


def test_all_null_hour_has_window_counts_and_null_statistics(spark):
    features_df = hourly_rollup(make_df(spark, WINDOWS, [window(at(), *[None] * 8)]))
    columns = (
        "total_windows",
        "bad_windows",
        "breach_ratio",
        "success_rate_p50",
        "slo_target",
        "total_requests",
    )
    assert values(features_df, *columns) == [(1, 0, 0.0, None, None, None)] * 2


def test_deduplicates_across_projects_unless_key_includes_project_id(spark):
    windows_df = make_df(spark, WINDOWS, [window(at()), window(at(), project_id=101)])
    features_df = hourly_rollup(windows_df).withColumn("updated_at", col("ts_hour"))
    assert values(current_features(features_df), "project_id") == [(101,), (101,)]
    assert current_features(features_df, FEATURE_KEY).count() == 4


def test_dst_fall_back_hours_stay_in_separate_buckets(spark):
    timestamps = [datetime(2024, 10, 27, hour, 30) for hour in (0, 1)]
    features_df = local_hourly_rollup(
        make_df(spark, WINDOWS, map(window, timestamps)), "Europe/Berlin"
    )
    assert values(
        features_df.filter("metric = 'latency'"), "ts_hour", "local_hour", "hour"
    ) == [
        (datetime(2024, 10, 27, hour), datetime(2024, 10, 27, 2), 2) for hour in (0, 1)
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.floats(-5, 105), min_size=1, max_size=15), min_size=4, max_size=12
    )
)
def test_quantiles_interpolate_linearly(spark, hourly_rates):
    windows = [
        window(at(hour), rate)
        for hour, rates in enumerate(hourly_rates)
        for rate in [*rates, None]
    ]
    features_df = hourly_rollup(make_df(spark, WINDOWS, windows)).filter(
        "metric = 'success_rate'"
    )
    result_rows = features_df.select(
        "ts_hour", *(f"success_rate_p{percentile}" for percentile in (25, 50, 75, 95))
    ).collect()
    assert_same_rows(
        result_rows,
        [
            (at(hour), *np.percentile(rates, [25, 50, 75, 95]))
            for hour, rates in enumerate(hourly_rates)
        ],
    )


@pytest.mark.parametrize("job", [hourly_rollup, attainable_targets])
@pytest.mark.parametrize("most_named_groups", [0, 1000])
def test_skew_handling_does_not_change_results(
    spark, configure, monkeypatch, job, most_named_groups
):
    hot_key_rows = [
        window(at(), i / 7 % 100, response_success_rate=None) for i in range(1500)
    ]
    windows_df = make_df(
        spark, WINDOWS, generate_edge_case_tables(seed=2)["metrics_5m"] + hot_key_rows
    ).repartition(3)
    assert quantiles.find_large_groups(windows_df, ["service"]).predicate is None
    expected = job(windows_df).collect()

    monkeypatch.setattr(quantiles, "LARGE_GROUP_ROWS", 30)
    monkeypatch.setattr(quantiles, "MOST_NAMED_GROUPS", most_named_groups)
    assert quantiles.find_large_groups(windows_df, ["service"]).predicate is not None
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(job(windows_df).collect(), expected)


def test_rollup_plan_has_one_scan_one_shuffle_and_no_python_udfs(
    spark, sample_dir, capsys
):
    hourly_rollup(
        Dataset(spark, sample_dir).source_table().between(at(0), at(24))
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        1,
        0,
    )
    assert "GreaterThanOrEqual(ts," in plan
    assert "ingested_at" not in plan


@pytest.mark.parametrize(
    ("query", "searches"),
    [(queries.hourly_window_count, False), (queries.hourly_rate_quantiles, True)],
)
def test_only_quantile_queries_trigger_spark_job_during_planning(
    spark, sample_dir, capsys, query, searches
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", query.__name__)
    query(spark, sample_dir).explain()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert bool(sc.statusTracker().getJobIdsForGroup(query.__name__)) == searches
    assert ("collect_list" in capsys.readouterr().out) == searches
