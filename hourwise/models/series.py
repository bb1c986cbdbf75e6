"""Sequential time series models of per-service latency.

Spark collects each series, which has at most one value per calendar hour, into an array. Only the
recurrence itself runs in Python, on Arrow batches of these arrays.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    exp,
    get,
    inline,
    inline_outer,
    pandas_udf,
    struct,
)

from hourwise.functions.aggregates import collect_sorted
from hourwise.functions.objectives import LATENCY
from hourwise.operators.versions import get_current_metric_features
from hourwise.schemas import NAMED_SERVICE_KEY

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def smooth_latency(
    features: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing, returning each hour's ``level`` and the ``forecast`` made one row earlier."""

    @pandas_udf("array<double>")
    def forecast_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: _holt_forecasts(values, level_weight, trend_weight)
        )

    latency = col("avg_latency")
    forecast = col("forecast")
    return (
        _collect_latency_series(features, latency.isNotNull())
        .withColumn("forecast", forecast_udf("avg_latency"))
        .select(
            *NAMED_SERVICE_KEY, inline(arrays_zip("ts_hour", "avg_latency", "forecast"))
        )
        .withColumn(
            "level",
            coalesce(level_weight * latency + (1 - level_weight) * forecast, latency),
        )
    )


def detect_latency_change_points(
    features: DataFrame, min_segment_size: int = 12, min_gain: float = 1.0
) -> DataFrame:
    """Detect the hours of sustained level shifts using binary segmentation of log latency."""

    @pandas_udf("array<struct<position: int, depth: int, gain: double, shift: double>>")
    def change_points_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: _find_change_points(
                np.log(values), min_segment_size, min_gain
            )
        )

    return (
        _collect_latency_series(features, col("avg_latency") > 0)
        .withColumn("cuts", change_points_udf("avg_latency"))
        .select(*NAMED_SERVICE_KEY, "ts_hour", inline_outer("cuts"))
        .where(col("position").isNotNull())
        .select(
            *NAMED_SERVICE_KEY,
            get("ts_hour", "position").alias("ts_hour"),
            "depth",
            "gain",
            exp("shift").alias("latency_factor"),
        )
    )


def _collect_latency_series(features: DataFrame, is_valid: Column) -> DataFrame:
    return (
        get_current_metric_features(features, LATENCY)
        .where(is_valid)
        .groupBy(*NAMED_SERVICE_KEY)
        .agg(collect_sorted(struct("ts_hour", "avg_latency")).alias("points"))
        .select(*NAMED_SERVICE_KEY, "points.ts_hour", "points.avg_latency")
    )


def _holt_forecasts(
    values: np.ndarray, level_weight: float, trend_weight: float
) -> list[float | None]:
    level = float(values[0])
    trend = 0.0
    forecasts = [None]
    for value in values[1:].tolist():
        forecasts.append(level + trend)
        previous_level = level
        level = level_weight * value + (1 - level_weight) * forecasts[-1]
        trend = trend_weight * (level - previous_level) + (1 - trend_weight) * trend
    return forecasts


def _find_change_points(
    values: np.ndarray, min_segment_size: int, min_gain: float
) -> list[dict]:
    """Repeatedly split each segment where squared error is reduced most, while the reduction exceeds ``min_gain``."""
    change_points = []
    segments = [(0, len(values), 1)]
    while segments:
        start, end, depth = segments.pop()
        size = end - start
        if size < 2 * min_segment_size:
            continue
        prefix_sums = np.cumsum(values[start:end] - values[start])
        left_sizes = np.arange(min_segment_size, size - min_segment_size + 1)
        shifts = (prefix_sums[-1] - prefix_sums[left_sizes - 1]) / (
            size - left_sizes
        ) - prefix_sums[left_sizes - 1] / left_sizes
        gains = left_sizes * (size - left_sizes) / size * shifts**2
        best = int(np.argmax(gains.round(6)))
        if gains[best].round(6) > min_gain:
            position = start + int(left_sizes[best])
            change_points.append(
                {
                    "position": position,
                    "depth": depth,
                    "gain": gains[best],
                    "shift": shifts[best],
                }
            )
            segments += [(start, position, depth + 1), (position, end, depth + 1)]
    return change_points
