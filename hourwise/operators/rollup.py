"""Rollup of five-minute windows into one feature row per service, period and metric.

The input is not cleaned: duplicate windows are all counted, aggregates skip nulls, and periods
without windows produce no rows. Both metrics are computed with one scan and one shuffle.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from hourwise.functions.aggregates import ratio_of_sums
from hourwise.functions.objectives import LATENCY, METRICS, Metric, explode_metrics
from hourwise.functions.time import (
    DAY,
    HOUR,
    utc_date,
    day_of_week,
    floor_to_period,
    hour_of_day,
    local_time,
    period_number,
    period_start,
)
from hourwise.operators.quantiles import (
    LargeGroups,
    aggregate_with_quantiles,
    find_large_groups,
)
from hourwise.schemas import DATE, IDENTITY_KEY, UNVERSIONED_FEATURES, schema

RATE_QUANTILES = {
    "success_rate_p25": 0.25,
    "success_rate_p50": 0.5,
    "success_rate_p75": 0.75,
    "success_rate_p95": 0.95,
}
LATENCY_ONLY_COLUMNS = ("response_breach_count", "avg_latency", "p90_latency")

_KEY_COLUMNS = [*IDENTITY_KEY, "metric"]
_MEASURES = [
    name
    for name in UNVERSIONED_FEATURES.names
    if name not in (*_KEY_COLUMNS, "ts_hour")
]

DAILY_FEATURES = schema(
    *(UNVERSIONED_FEATURES[name] for name in _KEY_COLUMNS),
    *schema(day=DATE),
    *(UNVERSIONED_FEATURES[name] for name in _MEASURES if name != "hour"),
)


def hourly_rollup(
    windows: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    large: LargeGroups | None = None,
    **extra: Column,
) -> DataFrame:
    """Compute unversioned feature rows for every UTC hour in ``windows``.

    ``extra`` adds named aggregates. If ``windows`` is an expensive subset of a table, or one of many,
    pass the table's ``find_large_hours`` result as ``large`` to avoid evaluating ``windows`` a second
    time to detect large groups.
    """
    features = _rollup_periods(windows, HOUR, metrics, large, extra)
    return with_calendar(
        features.withColumn("ts_hour", period_start("period", HOUR))
    ).select(*UNVERSIONED_FEATURES.names, *extra)


def hourly_totals(windows: DataFrame) -> DataFrame:
    """Compute hourly feature rows without quantiles, using constant memory per group."""
    null_quantiles = (
        lit(None).cast("array<double>").alias(name) for name in quantile_columns()
    )
    groups = windows.groupBy(
        *IDENTITY_KEY, floor_to_period("ts", HOUR).alias("ts_hour")
    ).agg(*constant_memory_aggregates(), *null_quantiles)
    return with_calendar(unpivot_metrics(groups, [*IDENTITY_KEY, "ts_hour"])).drop(
        *RATE_QUANTILES
    )


def find_large_hours(windows: DataFrame) -> LargeGroups:
    """Detect service-hours with too many windows to sort in a single task."""
    return find_large_groups(
        windows.withColumn("period", period_number("ts", HOUR)),
        [*IDENTITY_KEY, "period"],
    )


def daily_rollup(windows: DataFrame) -> DataFrame:
    """Compute feature rows per UTC day from source windows, since hourly quantiles cannot be merged."""
    features = _rollup_periods(windows, DAY, METRICS, None, {}).withColumn(
        "day", utc_date(period_start("period", DAY))
    )
    return features.withColumn("day_of_week", day_of_week("day")).select(
        *DAILY_FEATURES.names
    )


def local_hourly_rollup(windows: DataFrame, zone: str) -> DataFrame:
    """Compute feature rows per local hour in ``zone``, with calendar columns in local time.

    ``ts_hour`` stays in UTC to disambiguate the repeated local hour when daylight saving time ends.
    """
    keys = [*IDENTITY_KEY, "period", "utc_offset"]
    bucketed = windows.withColumn("local", local_time("ts", zone)).withColumns(
        {"period": period_number("local", HOUR), "utc_offset": col("local") - col("ts")}
    )
    local_hour = period_start("period", HOUR)
    features = unpivot_metrics(_aggregate(bucketed, keys, METRICS), keys).withColumns(
        {"local_hour": local_hour, "ts_hour": local_hour - col("utc_offset")}
    )
    return with_calendar(features, "local_hour").select(
        *_KEY_COLUMNS, "ts_hour", "local_hour", *_MEASURES
    )


def local_hour_start(timestamp: Column, zone: str) -> Column:
    """Truncate ``timestamp`` to its local hour in ``zone`` and return the result in UTC."""
    local_timestamp = local_time(timestamp, zone)
    return timestamp - (local_timestamp - floor_to_period(local_timestamp, HOUR))


def with_calendar(df: DataFrame, time_col: str = "ts_hour") -> DataFrame:
    """Add the day of week and hour of day derived from ``time_col``."""
    return df.withColumns(
        {"day_of_week": day_of_week(time_col), "hour": hour_of_day(time_col)}
    )


def constant_memory_aggregates(metrics: Sequence[Metric] = METRICS) -> list[Column]:
    """Return the rollup aggregates that use constant memory (all except the quantiles)."""
    measures = [
        count("*").alias("windows_seen"),
        F.sum("total_count").alias("total_requests"),
        F.sum("response_breach_count").alias("response_breach_count"),
        ratio_of_sums("sum_response_time", "total_count").alias("avg_latency"),
        ratio_of_sums(col("p90_latency") * col("total_count"), "total_count").alias(
            "p90_latency"
        ),
    ]
    for metric in metrics:
        measures += [
            avg(metric.rate).alias(f"{metric.name}_mean"),
            count_if(metric.is_bad()).alias(f"{metric.name}_bad"),
            F.max(metric.target).alias(f"{metric.name}_target"),
        ]
    return measures


def quantile_columns(metrics: Sequence[Metric] = METRICS) -> dict[str, str]:
    """Map each ``RATE_QUANTILES`` array column expected by ``unpivot_metrics`` to its source rate column."""
    return {f"{metric.name}_quantiles": metric.rate for metric in metrics}


def unpivot_metrics(
    groups: DataFrame,
    passthrough_cols: Sequence[str],
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Unpivot each aggregated group into one row per metric, retaining ``passthrough_cols``.

    In latency rows, the ``success_rate_*`` columns describe the share of requests within the latency threshold.
    """

    def build_measures(metric: Metric) -> list[Column]:
        quantiles = col(f"{metric.name}_quantiles")
        bad_windows = col(f"{metric.name}_bad")
        return [
            col(f"{metric.name}_mean").alias("success_rate_avg"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RATE_QUANTILES)
            ),
            bad_windows.cast("int").alias("bad_windows"),
            (bad_windows / col("windows_seen")).alias("breach_ratio"),
            col(f"{metric.name}_target").alias("slo_target"),
            *(
                (col(name) if metric == LATENCY else lit(None)).alias(name)
                for name in LATENCY_ONLY_COLUMNS
            ),
        ]

    total_windows = col("windows_seen").cast("int").alias("total_windows")
    return groups.select(
        *passthrough_cols,
        total_windows,
        "total_requests",
        explode_metrics(build_measures, metrics),
    )


def _rollup_periods(
    windows: DataFrame,
    interval: timedelta,
    metrics: Sequence[Metric],
    large: LargeGroups | None,
    extra: dict[str, Column],
) -> DataFrame:
    keys = [*IDENTITY_KEY, "period"]
    extra_aggs = [aggregate.alias(name) for name, aggregate in extra.items()]
    groups = _aggregate(
        windows.withColumn("period", period_number("ts", interval)),
        keys,
        metrics,
        extra_aggs,
        large,
    )
    return unpivot_metrics(groups, [*keys, *extra], metrics)


def _aggregate(
    windows: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric],
    extra: Sequence[Column] = (),
    large: LargeGroups | None = None,
) -> DataFrame:
    aggregates = [*constant_memory_aggregates(metrics), *extra]
    levels = list(RATE_QUANTILES.values())
    return aggregate_with_quantiles(
        windows, keys, aggregates, quantile_columns(metrics), levels, large
    )
