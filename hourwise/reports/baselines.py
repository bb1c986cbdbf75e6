"""Per-service baselines, anomaly detection, latency trends and distribution drift.

Each group contains at most one current row per hour of a single series, so its values can be
sorted in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    hour,
    inline,
    least,
    rank,
    regr_slope,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from hourwise.functions.aggregates import (
    exceeds,
    median_of_sorted,
    ratio_of_sums,
    collect_sorted,
)
from hourwise.functions.frames import full_partition_frame
from hourwise.functions.objectives import LATENCY
from hourwise.functions.time import DAY, HOUR, HOURS_PER_DAY, WEEK, period_number
from hourwise.operators.versions import current_features, get_current_metric_features
from hourwise.schemas import (
    DOUBLE,
    FEATURES,
    LONG,
    NAMED_SERVICE_KEY,
    SERIES_KEY,
    schema,
)
from hourwise.sources.layouts import Layout, SinglePartition

# Scales the median absolute deviation of normally distributed values to their standard deviation.
MAD_TO_SIGMA = 1.4826

_SEASONAL_KEY = (*SERIES_KEY, "day_of_week", "hour")
_SEASONAL_MEDIANS = {
    "rate_low": "success_rate_p25",
    "rate_mid": "success_rate_p50",
    "rate_high": "success_rate_p75",
    "median_requests": "total_requests",
    "median_latency": "avg_latency",
}

SEASONAL_BASELINES = Layout(
    schema(
        *(FEATURES[name] for name in _SEASONAL_KEY),
        samples=LONG,
        **dict.fromkeys(_SEASONAL_MEDIANS, DOUBLE),
        breach_ratio=DOUBLE,
    ),
    SinglePartition(),
    order=_SEASONAL_KEY,
)


def seasonal_baselines(features: DataFrame) -> DataFrame:
    """Compute baseline rate quartiles, traffic and latency per series, day of week and hour of day."""
    return (
        current_features(features)
        .groupBy(*_SEASONAL_KEY)
        .agg(
            count("*").alias("samples"),
            *(
                collect_sorted(source_col).alias(name)
                for name, source_col in _SEASONAL_MEDIANS.items()
            ),
            ratio_of_sums("bad_windows", "total_windows").alias("breach_ratio"),
        )
        .withColumns({name: median_of_sorted(name) for name in _SEASONAL_MEDIANS})
    )


def detect_anomalies(
    features: DataFrame,
    history_days: int = 14,
    min_samples: int = 7,
    threshold: float = 3.5,
) -> DataFrame:
    """Return hours whose latency or traffic has an absolute robust z-score above ``threshold``.

    Each value is scored against the same hour of day over the previous ``history_days`` days.
    """
    values = _unpivot_features(
        get_current_metric_features(features, LATENCY),
        ["avg_latency", "total_requests"],
        "signal",
    )
    history_spec = (
        Window.partitionBy(*NAMED_SERVICE_KEY, "signal", hour("ts_hour"))
        .orderBy(period_number("ts_hour", DAY))
        .rangeBetween(-history_days, -1)
    )
    baseline = col("baseline")
    return (
        values.withColumn("history", collect_list("value").over(history_spec))
        .filter(size("history") >= min_samples)
        .withColumns({"samples": size("history"), "history": sort_array("history")})
        .withColumn("baseline", median_of_sorted("history"))
        .withColumn(
            "deviations",
            sort_array(transform("history", lambda x: F.abs(x - baseline))),
        )
        .withColumn("spread", median_of_sorted("deviations"))
        .withColumn(
            "score", try_divide(col("value") - baseline, MAD_TO_SIGMA * col("spread"))
        )
        .select(
            *NAMED_SERVICE_KEY,
            "ts_hour",
            "signal",
            "value",
            "samples",
            _explode_if_outlier(threshold),
        )
    )


def latency_trend(features: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute each service's latency slope over time and the Pearson and Spearman correlations of latency with load."""
    latency, load = "avg_latency", "total_requests"

    def mean_rank(column: str) -> Column:
        rank_spec = Window.partitionBy(*NAMED_SERVICE_KEY).orderBy(column)
        return (rank().over(rank_spec) + count("*").over(rank_spec)) / 2

    def correlation(x: str, y: str) -> Column:
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return when(
            both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )

    return (
        get_current_metric_features(features, LATENCY)
        .filter(col(latency).isNotNull())
        .withColumns({"latency_rank": mean_rank(latency), "load_rank": mean_rank(load)})
        .withColumn("age", period_number("ts_hour", HOUR))
        .withColumn(
            "age",
            col("age") - F.min("age").over(Window.partitionBy(*NAMED_SERVICE_KEY)),
        )
        .groupBy(*NAMED_SERVICE_KEY)
        .agg(
            count("*").alias("hours"),
            avg(latency).alias("mean_latency"),
            (regr_slope(latency, "age") * HOURS_PER_DAY).alias("slope_per_day"),
            correlation(latency, load).alias("load_correlation"),
            correlation("latency_rank", "load_rank").alias("load_rank_correlation"),
        )
        .filter(col("hours") >= min_hours)
    )


def distribution_drift(features: DataFrame, min_values: int = 10) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each latency feature's last week and its earlier values."""
    group_key = [*NAMED_SERVICE_KEY, "feature"]
    recent_cutoff = (
        features.filter(LATENCY.is_row()).agg(F.max("ts_hour") - WEEK).scalar()
    )
    columns = ["success_rate_avg", "total_requests", "avg_latency"]
    values = _unpivot_features(
        get_current_metric_features(features, LATENCY), columns, "feature"
    )
    value_spec = Window.partitionBy(*group_key).orderBy("value")
    periods = {"earlier": ~col("is_recent"), "recent": col("is_recent")}

    def empirical_cdf(in_period: Column) -> Column:
        return try_divide(
            count_if(in_period).over(value_spec),
            count_if(in_period).over(full_partition_frame(value_spec)),
        )

    return (
        values.withColumn("is_recent", col("ts_hour") > recent_cutoff)
        .withColumn(
            "gap",
            F.abs(empirical_cdf(periods["earlier"]) - empirical_cdf(periods["recent"])),
        )
        .groupBy(*group_key)
        .agg(
            *(
                count_if(in_period).alias(f"{name}_values")
                for name, in_period in periods.items()
            ),
            *(
                collect_sorted(when(in_period, col("value"))).alias(f"{name}_median")
                for name, in_period in periods.items()
            ),
            F.max("gap").alias("distance"),
        )
        .filter(least("earlier_values", "recent_values") >= min_values)
        .withColumns(
            {f"{name}_median": median_of_sorted(f"{name}_median") for name in periods}
        )
    )


def _unpivot_features(
    features: DataFrame, columns: list[str], variable_col: str
) -> DataFrame:
    value_cols = [col(column).cast("double").alias(column) for column in columns]
    return features.unpivot(
        [*NAMED_SERVICE_KEY, "ts_hour"], value_cols, variable_col, "value"
    ).filter(col("value").isNotNull())


def _explode_if_outlier(threshold: float) -> Column:
    """Emit a row only when the absolute score exceeds ``threshold``.

    Uses a generator because predicate pushdown would inline every median in the score into a filter.
    """
    return inline(
        when(
            exceeds(F.abs("score"), threshold),
            array(struct("baseline", "spread", "score")),
        )
    )
