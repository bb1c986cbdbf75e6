"""Per-service models of seasonality and load effects in traffic and latency.

Each model is fitted for all services at once with window aggregates. Every window is partitioned by
service first, so the whole fit runs in the same bounded-size tasks that select the current rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    median,
    row_number,
    sequence,
    struct,
    when,
)

from hourwise.functions.objectives import LATENCY, SUCCESS_RATE
from hourwise.functions.time import (
    HOUR,
    HOURS_PER_WEEK,
    utc_date,
    day_of_week,
    hour_of_day,
)
from hourwise.models.holdout import (
    mask_test_values,
    latest_hour,
    filter_min_training_hours,
    with_split,
    with_training_hours,
)
from hourwise.operators.versions import get_current_metric_features
from hourwise.schemas import NAMED_SERVICE_KEY

_SATURDAY = 6

# Grouping columns for the traffic forecast in fitting order, each with its damping pseudo-count in rows.
_CALENDAR_GROUPS = (
    (["is_weekend"], 1.0),
    (["hour"], 0.5),
    (["is_weekend", "hour"], 4.0),
    (["weekday"], 24.0),
)

# Number of most recent training rows used to estimate a service's current latency level.
RECENT_HOURS = 24

# Ridge penalty that shrinks the load slope towards zero for services with nearly constant load.
LOAD_RIDGE = 1.0


def seasonal_effects(features: DataFrame, num_iterations: int = 5) -> DataFrame:
    """Decompose each service's traffic into a level and weekday and hour factors using median polish."""
    dimensions = ["day_of_week", "hour"]
    log_requests = log1p("total_requests")
    residuals_df = (
        get_current_metric_features(features, SUCCESS_RATE)
        .select(
            *NAMED_SERVICE_KEY,
            *dimensions,
            log_requests.alias("value"),
            median(log_requests).over(_service_window()).alias("centre"),
        )
        .withColumn("residual", col("value") - col("centre"))
        .withColumns({f"{name}_effect": lit(0.0) for name in dimensions})
    )
    for name in dimensions * num_iterations:
        residuals_df = residuals_df.withColumn(
            "step", median("residual").over(_service_window(name))
        ).withColumns(
            {
                "residual": col("residual") - col("step"),
                f"{name}_effect": col(f"{name}_effect") + col("step"),
            }
        )
    effects = (
        struct(
            lit(name).alias("dimension"),
            col(name).cast("int").alias("position"),
            col(f"{name}_effect").alias("effect"),
        )
        for name in dimensions
    )
    return (
        residuals_df.select(*NAMED_SERVICE_KEY, "centre", inline(array(*effects)))
        .groupBy(*NAMED_SERVICE_KEY, "dimension", "position")
        .agg(exp(F.max("centre")).alias("level"), exp(F.max("effect")).alias("factor"))
    )


def traffic_forecast(features: DataFrame) -> DataFrame:
    """Return actual and forecast hourly requests for the held-out week, for backtesting."""
    forecast_df = _with_forecast(
        filter_min_training_hours(with_split(_get_hourly_traffic(features), features))
    )
    return forecast_df.select(
        *NAMED_SERVICE_KEY, "ts_hour", "total_requests", "forecast"
    )


def forecast_next_week_traffic(features: DataFrame) -> DataFrame:
    """Forecast next week's hourly requests from the full history, for every service active in the last week.

    Missing hours are excluded from training, so each forecast assumes the service reports in that hour.
    ``training_hours`` is the training sample size; a single hour is enough to produce a forecast.
    """
    history_df = with_split(
        _get_hourly_traffic(features, added_rows=HOURS_PER_WEEK), features
    )
    is_latest = row_number().over(_service_window().orderBy(desc("ts_hour"))) == 1
    hour_offsets = sequence(
        lit(0), when(col("is_test") & col("is_latest"), HOURS_PER_WEEK).otherwise(0)
    )
    is_future = col("hours_ahead") > 0
    hour = when(
        is_future, latest_hour(features) + col("hours_ahead") * lit(HOUR)
    ).otherwise(col("ts_hour"))
    extended_df = (
        history_df.withColumn("is_latest", is_latest)
        .withColumn("hours_ahead", explode(hour_offsets))
        .withColumns({"ts_hour": hour, "is_test": is_future})
    )
    return _with_forecast(with_training_hours(extended_df)).select(
        *NAMED_SERVICE_KEY, "ts_hour", "forecast", "training_hours"
    )


def expected_latency(features: DataFrame) -> DataFrame:
    """Predict latency in the held-out week from each service's current level, its load and the hour of day.

    Latency levels drift and shift, so the load and hour effects are fitted only on within-day
    deviations, and the level is the median over the most recent training hours.
    """
    valid_df = get_current_metric_features(features, LATENCY).filter(
        col("avg_latency") > 0
    )
    log_latency = log("avg_latency")
    log_load = log1p(greatest("total_requests", lit(0)))
    day_window = _service_window(utc_date("ts_hour"))

    # Clip deviations so that incident hours are not mistaken for a load or hour effect.
    clipped_deviation = greatest(
        least(
            log_latency - median(mask_test_values(log_latency)).over(day_window),
            lit(0.5),
        ),
        lit(-0.5),
    )
    load_deviation = col("load_swing")
    latency_deviation = col("latency_swing")
    slope = F.sum(load_deviation * latency_deviation).over(_service_window()) / (
        F.sum(load_deviation * load_deviation).over(_service_window()) + LOAD_RIDGE
    )
    hour_effect = _damped_mean(
        latency_deviation - col("slope") * load_deviation, [hour_of_day("ts_hour")], 8.0
    )
    recent_level = when(
        col("recency") <= RECENT_HOURS, mask_test_values(log_latency - col("effects"))
    )
    return (
        filter_min_training_hours(with_split(valid_df, features))
        .withColumns(
            {
                "latency_swing": mask_test_values(clipped_deviation),
                "load_swing": mask_test_values(
                    log_load - avg(mask_test_values(log_load)).over(day_window)
                ),
            }
        )
        .withColumn("slope", slope)
        .withColumn("effects", col("slope") * log_load + hour_effect)
        .withColumn(
            "recency",
            row_number().over(_service_window().orderBy("is_test", desc("ts_hour"))),
        )
        .withColumn(
            "expected_latency",
            exp(median(recent_level).over(_service_window()) + col("effects")),
        )
        .filter("is_test")
        .select(
            *NAMED_SERVICE_KEY,
            "ts_hour",
            "total_requests",
            "avg_latency",
            "expected_latency",
        )
    )


def _get_hourly_traffic(features: DataFrame, added_rows: int = 0) -> DataFrame:
    return get_current_metric_features(features, SUCCESS_RATE, added_rows).filter(
        col("total_requests") >= 0
    )


def _with_forecast(hourly_df: DataFrame) -> DataFrame:
    """Return the test rows with a request ``forecast`` from calendar effects fitted on the training rows.

    Calendar groups are fitted on a log scale from coarse to fine, each on the residuals of the previous
    ones. A pseudo-count shrinks each group mean towards zero, so sparse or unseen groups fall back on
    the coarser ones.
    """
    weekday = day_of_week("ts_hour")
    hour = hour_of_day("ts_hour")
    df = hourly_df.withColumns(
        {
            "value": log1p("total_requests"),
            "weekday": weekday,
            "is_weekend": weekday >= _SATURDAY,
            "hour": hour,
        }
    )
    df = df.withColumn("fit", avg(mask_test_values("value")).over(_service_window()))
    for group_cols, damping in _CALENDAR_GROUPS:
        df = df.withColumn(
            "fit",
            col("fit") + _damped_mean(col("value") - col("fit"), group_cols, damping),
        )
    return df.filter("is_test").withColumn("forecast", greatest(expm1("fit"), lit(0.0)))


def _service_window(*group_cols: Column | str) -> WindowSpec:
    return Window.partitionBy(*NAMED_SERVICE_KEY, *group_cols)


def _damped_mean(
    value: Column, group_cols: list[Column | str], damping: float
) -> Column:
    train_value = mask_test_values(value)
    return coalesce(F.sum(train_value).over(_service_window(*group_cols)), lit(0.0)) / (
        count(train_value).over(_service_window(*group_cols)) + damping
    )
