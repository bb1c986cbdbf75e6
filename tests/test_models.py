"""Test the models against reference implementations or by their accuracy on the holdout week."""

import math
import random
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from hourwise.definitions import expand_includes
from hourwise.models import examples, profiles, queries, root_cause, seasonal, series
from hourwise.models.classifier import train_and_score
from hourwise.schemas import FEATURES, INCIDENTS, NAMED_SERVICE_KEY, WINDOWS
from tests.comparison import assert_same_rows, connect
from tests.rows import (
    at,
    make_complete_hour,
    feature,
    make_df,
    make_ticket,
    values,
    window,
)

HOLDOUT_FILTER = (
    "ts_hour > (SELECT max(ts_hour) - INTERVAL 168 HOUR FROM stored_features)"
)
POSITIVE_LATENCY_FILTER = "metric = 'latency' AND avg_latency > 0"


def make_latency_rows(latencies, **overrides):
    return [
        feature(at(3 * step), "latency", avg_latency=value, **overrides)
        for step, value in enumerate(latencies)
    ]


def generate_noisy_history(seed, hours=500):
    rng = random.Random(seed)
    rows = []
    for hour in rng.sample(range(hours - 1), hours // 2) + [hours - 1]:
        measures = {
            "total_requests": rng.randrange(1, 500),
            "avg_latency": rng.lognormvariate(5, 0.5),
        }
        rows += make_complete_hour(at(hour), bad_windows=rng.randrange(2), **measures)
    return rows


def query_to_pandas(data_dir, sql, *columns):
    return pd.DataFrame(
        connect(data_dir).execute(expand_includes(sql)).fetchall(), columns=columns
    )


def compute_roc_auc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_smoothing_updates_once_per_deduplicated_row(spark):
    rows = make_latency_rows([100.0, None, 200.0, 0.0]) + make_latency_rows(
        [7.0], service=""
    )
    superseded_row = feature(at(3), "latency", avg_latency=9.0, updated_at=at(0))
    smoothed_df = series.smooth_latency(
        make_df(spark, FEATURES, [*rows, *rows, superseded_row])
    )
    assert_same_rows(
        smoothed_df.select("service", "ts_hour", "forecast", "level").collect(),
        [
            ("", at(0), None, 7),
            ("checkout", at(0), None, 100),
            ("checkout", at(6), 100, 130),
            ("checkout", at(9), 133, 93.1),
        ],
    )


def test_change_points_match_brute_force_binary_segmentation(spark):
    rng = random.Random(9)
    segments = [(4, 30), (6, 12), (5, 40), (3, 11), (5, 50)]
    log_latencies = [
        rng.gauss(level, 0.2) for level, length in segments for _ in range(length)
    ]

    def find_change_points(start, end, depth):
        def mean_shift(split):
            return fmean(log_latencies[split:end]) - fmean(log_latencies[start:split])

        candidate_splits = range(start + 12, end - 11)
        gains = {
            split: (split - start)
            * (end - split)
            / (end - start)
            * mean_shift(split) ** 2
            for split in candidate_splits
        }
        best_split = max(gains, key=lambda split: round(gains[split], 6), default=None)
        if best_split is None or round(gains[best_split], 6) <= 1:
            return []
        change_point = (
            at(3 * best_split),
            depth,
            gains[best_split],
            math.exp(mean_shift(best_split)),
        )
        return [
            change_point,
            *find_change_points(start, best_split, depth + 1),
            *find_change_points(best_split, end, depth + 1),
        ]

    steady_rows = make_latency_rows([5.0] * 40 + [0.0] * 20, service="steady")
    short_series_rows = make_latency_rows([1.0] * 12 + [99.0] * 11, service="")
    actual_df = series.detect_latency_change_points(
        make_df(
            spark,
            FEATURES,
            make_latency_rows(map(math.exp, log_latencies))
            + steady_rows
            + short_series_rows,
        )
    )
    assert len(find_change_points(0, len(log_latencies), 1)) >= 4
    assert_same_rows(
        actual_df.drop(*NAMED_SERVICE_KEY).collect(),
        find_change_points(0, len(log_latencies), 1),
    )


def test_seasonal_effects_match_pandas_median_polish(spark):
    rows = generate_noisy_history(10)
    traffic_pdf = pd.DataFrame(rows).query("metric == 'success_rate'")
    overall_median = np.log1p(traffic_pdf.total_requests).median()
    residual = np.log1p(traffic_pdf.total_requests) - overall_median
    effects = {"day_of_week": 0, "hour": 0}
    for dimension in list(effects) * 5:
        group_medians = residual.groupby(traffic_pdf[dimension]).median()
        effects[dimension] += group_medians
        residual -= traffic_pdf[dimension].map(group_medians)
    assert_same_rows(
        seasonal.seasonal_effects(make_df(spark, FEATURES, rows))
        .drop(*NAMED_SERVICE_KEY)
        .collect(),
        [
            (name, level, math.exp(overall_median), math.exp(effect))
            for name in effects
            for level, effect in effects[name].items()
        ],
    )


def test_anomaly_scores_match_regularized_mahalanobis_distance(spark):
    rows = [
        {**row, "breach_ratio": row["total_requests"] % 5 / 4}
        for row in generate_noisy_history(11)
    ]
    points = {
        row["ts_hour"]: np.array(
            [
                math.log(row["total_requests"]),
                math.log(row["avg_latency"]),
                row["breach_ratio"],
            ]
        )
        for row in rows
    }
    train_points = np.array(
        [point for hour, point in points.items() if hour <= at(499 - 168)]
    )
    inverse_cov = np.linalg.inv(np.cov(train_points.T) + 0.01 * np.eye(3))
    offsets = {
        hour: point - train_points.mean(axis=0)
        for hour, point in points.items()
        if hour > at(499 - 168)
    }
    short_history_rows = [
        feature(at(hour), "latency", service="new", avg_latency=1.0)
        for hour in range(309, 400)
    ]
    assert_same_rows(
        profiles.compute_anomaly_scores(
            make_df(spark, FEATURES, rows + short_history_rows)
        )
        .drop(*NAMED_SERVICE_KEY)
        .collect(),
        [
            (hour, len(train_points), math.sqrt(offset @ inverse_cov @ offset))
            for hour, offset in offsets.items()
        ],
    )


@pytest.mark.parametrize(
    ("query", "usable", "actual", "predicted", "offset", "most"),
    [
        (
            queries.traffic_forecast,
            "metric = 'success_rate'",
            "total_requests",
            "forecast",
            1,
            0.8,
        ),
        (
            queries.expected_latency_model,
            POSITIVE_LATENCY_FILTER,
            "avg_latency",
            "expected_latency",
            0,
            0.9,
        ),
    ],
    ids=["traffic", "latency"],
)
def test_predictions_outperform_training_mean_baseline(
    spark, sample_dir, query, usable, actual, predicted, offset, most
):
    sql = f"""
        SELECT application_id, service_id, service, ts_hour, avg(ln({offset} + {actual})) FILTER (NOT is_test) OVER own
        FROM (SELECT *, {HOLDOUT_FILTER} AS is_test FROM ${{latest_version_rows}} WHERE {usable})
        WINDOW own AS (PARTITION BY application_id, service_id, service)
        QUALIFY is_test AND count(*) FILTER (NOT is_test) OVER own >= 24
    """
    baseline_pdf = query_to_pandas(
        sample_dir, sql, *NAMED_SERVICE_KEY, "ts_hour", "mean"
    )
    merged_pdf = query(spark, sample_dir).toPandas().merge(baseline_pdf, how="outer")
    assert len(merged_pdf) == len(baseline_pdf) > 1000 and merged_pdf.notna().all(
        axis=None
    )
    log_actual = np.log(offset + merged_pdf[actual])
    assert (
        np.log(offset + merged_pdf[predicted]) - log_actual
    ).abs().mean() <= most * (merged_pdf["mean"] - log_actual).abs().mean()


@pytest.mark.parametrize(
    ("model", "measure", "predicted"),
    [
        (seasonal.traffic_forecast, "total_requests", "forecast"),
        (seasonal.expected_latency, "avg_latency", "expected_latency"),
    ],
    ids=["traffic", "latency"],
)
def test_holdout_values_do_not_leak_into_predictions(spark, model, measure, predicted):
    rows = generate_noisy_history(12)
    altered_rows = [
        {**row, measure: 10**6} if row["ts_hour"] > at(499 - 168) else row
        for row in rows
    ]
    before, after = (
        values(model(make_df(spark, FEATURES, dataset)), "ts_hour", predicted)
        for dataset in (rows, altered_rows)
    )
    assert before
    assert_same_rows(before, after)


def test_next_week_forecast_matches_holdout_forecast(spark):
    rows = generate_noisy_history(14) + make_complete_hour(
        at(499 - 168), updated_at=at(999)
    )
    train_rows = [row for row in rows if row["ts_hour"] <= at(499 - 168)]
    retired_rows = [feature(at(hour), service="retired") for hour in range(30)]
    forecast_by_hour = dict(
        values(
            seasonal.forecast_next_week_traffic(
                make_df(spark, FEATURES, train_rows + retired_rows)
            ),
            "ts_hour",
            "forecast",
        )
    )
    holdout_forecast = values(
        seasonal.traffic_forecast(make_df(spark, FEATURES, rows)), "ts_hour", "forecast"
    )
    assert list(forecast_by_hour) == [at(hour) for hour in range(500 - 168, 500)]
    assert_same_rows(
        [(hour, forecast_by_hour[hour]) for hour, _ in holdout_forecast],
        holdout_forecast,
    )


def test_next_hour_predictors_match_between_inference_and_training(spark):
    rows = [
        feature(at(hour), bad_windows=hour % 3, breach_ratio=hour % 3 / 12)
        for hour in range(30)
    ]
    sparse_rows = [
        feature(at(hour), "latency", service="silent") for hour in (20, 25, 29)
    ]
    retired_row = feature(at(28 - 168), service="retired")
    inference_df = examples.coming_hour_examples(
        make_df(spark, FEATURES, [*rows[:-1], *sparse_rows[:-1], retired_row])
    )
    train_df = examples.any_age_examples(make_df(spark, FEATURES, rows + sparse_rows))
    columns = "ts_hour", "hours_since_last", "predictors"
    assert values(inference_df, *columns) == values(train_df, *columns)[-2:]
    assert values(inference_df, "hours_since_last") == [(1,), (4,)]


def test_forecasts_cover_all_series_active_in_last_week(spark, sample_dir):
    series_key = "application_id", "service_id", "service", "metric"
    recent_rows_sql = f"stored_features WHERE {HOLDOUT_FILTER} AND metric IN ('success_rate', 'latency')"
    active_series = sorted(
        connect(sample_dir)
        .execute(f"SELECT DISTINCT {', '.join(series_key)} FROM {recent_rows_sql}")
        .fetchall()
    )
    probabilities_df = queries.next_hour_breach_outlook(spark, sample_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert values(probabilities_df, *series_key) == active_series
    forecast_counts_df = (
        queries.traffic_outlook(spark, sample_dir)
        .where("forecast >= 0")
        .groupBy(*NAMED_SERVICE_KEY)
        .count()
    )
    assert values(forecast_counts_df, *NAMED_SERVICE_KEY, "count") == [
        (*row[:3], 168) for row in active_series if row[3] == "success_rate"
    ]


def test_forecasts_next_week_from_single_training_hour(spark):
    forecast_df = seasonal.forecast_next_week_traffic(
        make_df(spark, FEATURES, [feature(at(0))])
    )
    assert_same_rows(
        forecast_df.select("forecast", "training_hours").collect(), [(120, 1)] * 168
    )


def test_every_root_cause_candidate_is_ranked(spark):
    windows_df = make_df(
        spark, WINDOWS, [window(at(0, 5 * i), 0, service_id=i) for i in range(9)]
    )
    ranked_df = root_cause.rank_root_cause_candidates(
        windows_df,
        make_df(spark, INCIDENTS, [make_ticket(1, at(0, 30), service_id=None)]),
    )
    assert values(ranked_df, "place", "service_id") == [(i + 1, i) for i in range(9)]


def test_next_hour_predictors_use_only_earlier_hours(spark):
    rows = [feature(at(hour), bad_windows=hour % 2) for hour in (0, 1, 2, 4, 5, 6)]
    overrides = {
        "bad_windows": 0,
        "breach_ratio": 0.7,
        "success_rate_avg": 3.0,
        "total_requests": 1,
        "slo_target": 50.0,
    }
    altered_rows = rows[:4] + [{**row, **overrides} for row in rows[4:]]
    before, after = (
        values(
            examples.build_next_hour_examples(make_df(spark, FEATURES, dataset)),
            "ts_hour",
            "predictors",
        )
        for dataset in (rows, altered_rows)
    )
    assert [hour for hour, _ in before] == [at(1), at(2), at(5), at(6)]
    assert before[:3] == after[:3] and before[3] != after[3]


def test_next_hour_model_meets_auc_and_brier_score_thresholds(spark, sample_dir):
    sql = f"""
        SELECT {HOLDOUT_FILTER}, bad_windows > 0 FROM ${{latest_version_rows}} WHERE metric IN ('success_rate', 'latency')
        QUALIFY lag(ts_hour) OVER (PARTITION BY application_id, service_id, service, metric ORDER BY ts_hour)
                = ts_hour - INTERVAL 1 HOUR
    """
    labels_pdf = query_to_pandas(sample_dir, sql, "is_test", "breached")
    scored_pdf = queries.next_hour_breach_model(spark, sample_dir).toPandas()
    assert sorted(scored_pdf.breached) == sorted(
        labels_pdf.breached[labels_pdf.is_test]
    )
    assert compute_roc_auc(scored_pdf.breached, scored_pdf.probability) >= 0.8
    base_rate = labels_pdf.breached[~labels_pdf.is_test].mean()
    assert ((scored_pdf.probability - scored_pdf.breached) ** 2).mean() <= 0.85 * (
        (base_rate - scored_pdf.breached) ** 2
    ).mean()


def test_incident_model_meets_auc_threshold(spark, sample_dir):
    scored_pdf = queries.incident_hour_classifier(spark, sample_dir).toPandas()
    assert scored_pdf.probability.between(0, 1).all()
    assert compute_roc_auc(scored_pdf.ticketed, scored_pdf.probability) >= 0.72


def test_incident_labels_use_only_closed_tickets_for_same_service(spark, tmp_path):
    rows = [row for hour in range(6) for row in make_complete_hour(at(hour))] + [
        feature(at(6))
    ]
    tickets = [
        make_ticket(1, at(0, 59, 59), at(2)),
        make_ticket(2, at(4), at(4, 0, 1), kind="slowdown"),
        make_ticket(3, at(2)),
        make_ticket(4, at(3, 30), at(3, 30)),
        make_ticket(5, at(0), at(9), service_id=None),
        make_ticket(6, at(0), at(9), kind="maintenance"),
    ]
    labelled_df = examples.build_incident_examples(
        make_df(spark, FEATURES, rows), make_df(spark, INCIDENTS, tickets)
    )
    untrained_scores_df = train_and_score(
        labelled_df, "ticketed", str(tmp_path / "model")
    )
    expected = [(at(hour), hour in (0, 1, 4), 0.5) for hour in range(6)]
    assert values(untrained_scores_df, "ts_hour", "ticketed", "probability") == expected


def test_clusters_are_compact_and_services_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    clusters_pdf = queries.service_profile_clusters(spark, sample_dir).toPandas()
    points = np.array(clusters_pdf.profile.to_list())
    assert (
        points.shape[1] == 24
        and np.allclose(points.sum(axis=1), 1)
        and set(clusters_pdf.cluster) == set(range(6))
    )
    centroids = np.array(
        [points[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == clusters_pdf.cluster) >= 0.95
    assert (
        squared_distances[clusters_pdf.index, clusters_pdf.cluster].sum()
        <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    rows = [
        feature(at(0), service_id=1),
        feature(at(24), service_id=2, total_requests=5),
        feature(at(1), service_id=3),
    ]
    clusters_df = profiles.cluster_traffic_profiles(make_df(spark, FEATURES, rows))
    (_, first_cluster), (_, second_cluster), (_, third_cluster) = values(
        clusters_df, "service_id", "cluster"
    )
    assert first_cluster == second_cluster != third_cluster


def test_root_cause_service_is_ranked_first(spark):
    """Incidents start at service 5 or 6. The last has simultaneous failures, so only incident history identifies its cause."""
    rng = random.Random(13)
    causes = [rng.choice([5, 5, 5, 6]) for _ in range(20)]
    degraded_rates = {}
    for incident_id, cause in enumerate([*causes, None]):
        for service_id in range(8):
            onset = 100 * incident_id + (
                0 if cause in (service_id, None) else rng.randrange(1, 4)
            )
            degraded_rates |= {
                (service_id, slot): rng.uniform(20, 70)
                for slot in range(onset, 100 * incident_id + 12)
            }
    windows = [
        window(
            at(0, 5 * slot),
            degraded_rates.get((service_id, slot), rng.choice([98.9] + [100] * 30)),
            service_id=service_id,
        )
        for service_id in range(10)
        for slot in range(2100)
    ]
    tickets = [
        make_ticket(incident_id, at(0, 500 * incident_id + 17), service_id=None)
        for incident_id in range(21)
    ]
    tickets += [
        make_ticket(30, at(0, 17)),
        make_ticket(31, at(0, 17), service_id=None, kind="maintenance"),
    ]

    ranked_df = root_cause.rank_root_cause_candidates(
        make_df(spark, WINDOWS, windows), make_df(spark, INCIDENTS, tickets)
    )
    predicted_causes = dict(
        values(ranked_df.where("place = 1"), "incident_id", "service_id")
    )
    assert set(predicted_causes) == set(range(21))
    assert (
        fmean(
            predicted_causes[incident_id] == cause
            for incident_id, cause in enumerate(causes)
        )
        >= 0.8
    )
    assert predicted_causes[20] == 5
