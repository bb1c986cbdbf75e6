"""Labelled examples for the two classifiers. Predictors never use data from after the prediction time."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    hour,
    lag,
    least,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    transform,
    when,
)

from hourwise.functions.frames import before, lag_by_periods
from hourwise.functions.objectives import (
    LATENCY,
    METRICS,
    Metric,
    is_objective_row,
    log_burn_rate,
)
from hourwise.functions.time import HOUR, HOURS_PER_DAY, MICROSECOND, period_number
from hourwise.models.classifier import assemble_predictors
from hourwise.models.holdout import latest_hour, with_split
from hourwise.operators.timeline import join_as_of, build_timeline
from hourwise.operators.versions import current_features, get_current_with_hour_number
from hourwise.schemas import NAMED_SERVICE_KEY, SERIES_KEY, SERVICE_KEY, UNPLANNED_KINDS


def build_next_hour_examples(features: DataFrame) -> DataFrame:
    """Build ``breached`` labels and lagged predictors for hours whose series has a row in the previous hour."""
    hourly_df = _with_breach_history(
        get_current_with_hour_number(features.filter(is_objective_row()))
    )
    return with_split(
        hourly_df.filter(col("hours_since_last") == 1).drop("hours_since_last"),
        features,
    )


def any_age_examples(features: DataFrame) -> DataFrame:
    """Build breach examples for every hour except a series' first, with the previous row's staleness as a predictor."""
    return _with_staleness_predictors(
        _with_breach_history(
            get_current_with_hour_number(features.filter(is_objective_row()))
        )
    )


def coming_hour_examples(features: DataFrame) -> DataFrame:
    """Build the ``any_age_examples`` predictors for the hour after the table's latest, per series active in its last week."""
    is_latest = (
        row_number().over(Window.partitionBy(*SERIES_KEY).orderBy(desc("ts_hour"))) == 1
    )
    extended_df = (
        with_split(current_features(features.filter(is_objective_row())), features)
        .withColumn("is_latest", is_latest)
        .withColumn(
            "ahead",
            explode(sequence(lit(0), (col("is_test") & col("is_latest")).cast("int"))),
        )
        .withColumn(
            "ts_hour",
            when(col("ahead") == 1, latest_hour(features) + HOUR).otherwise(
                col("ts_hour")
            ),
        )
        .withColumn("hour_number", period_number("ts_hour", HOUR))
    )
    next_hour_df = _with_breach_history(extended_df).filter(
        col("ts_hour") > latest_hour(features)
    )
    return _with_staleness_predictors(next_hour_df).drop("breached")


def build_incident_examples(features: DataFrame, incidents: DataFrame) -> DataFrame:
    """Label whether each service-hour was ``ticketed`` as an outage or slowdown, with current and lagged predictors.

    Incidents are distinguished from routine breaches by how far they exceed the service's rolling baseline.
    """

    def max_for_metric(metric: Metric, value: Column) -> Column:
        return F.max(when(metric.is_row(), value))

    signals = {
        "slowness": max_for_metric(
            LATENCY, when(col("avg_latency") > 0, log("avg_latency"))
        )
    }
    for metric in METRICS:
        signals[f"{metric.name}_ratio"] = max_for_metric(metric, col("breach_ratio"))
        signals[f"{metric.name}_burn"] = max_for_metric(
            metric, log_burn_rate("success_rate_avg", "slo_target")
        )
    objectives_df = features.filter(is_objective_row())
    hourly_df = (
        get_current_with_hour_number(objectives_df)
        .groupBy(*NAMED_SERVICE_KEY, "ts_hour", "hour_number")
        .agg(
            count("*").alias("metrics"),
            *(signal.alias(name) for name, signal in signals.items()),
        )
        .filter(col("metrics") == len(METRICS))
    )

    service_window = Window.partitionBy(*NAMED_SERVICE_KEY).orderBy("hour_number")
    baseline_window = service_window.rowsBetween(-2 * HOURS_PER_DAY, -1)
    excess = {
        f"{name}_excess": greatest(
            col(name) - avg(name).over(baseline_window), lit(0.0)
        )
        for name in signals
    }
    max_burn_excess = greatest(*(f"{metric.name}_burn_excess" for metric in METRICS))
    predictors = [
        *(col(name) for name in signals if name != "slowness"),
        *map(col, excess),
        *(lag_by_periods(name, service_window, 1) for name in excess),
        max_burn_excess,
        least(max_burn_excess, lit(1.0)),
    ]
    examples_df = hourly_df.withColumns(excess).select(
        *NAMED_SERVICE_KEY, "ts_hour", assemble_predictors(predictors)
    )
    return with_split(
        _with_ticketed_label(examples_df, objectives_df, incidents), features
    )


def _with_breach_history(hourly_df: DataFrame) -> DataFrame:
    """Return the label, ``hours_since_last`` and predictors for every row except the first of each series.

    The predictors cover the previous row's metrics, rolling breach odds, and the series' breach history
    both overall and at the same hour of day.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour_number")
    same_hour_window = Window.partitionBy(*SERIES_KEY, hour("ts_hour")).orderBy(
        "hour_number"
    )
    breached = col("breached").cast("int")
    ratio = col("breach_ratio")
    history_cols = {
        "hours_since_last": col("hour_number") - lag("hour_number").over(series_window),
        "last_breached": lag(breached).over(series_window),
        "last_ratio": lag(ratio).over(series_window),
        "last_burn": lag(log_burn_rate("success_rate_avg", "slo_target")).over(
            series_window
        ),
        "last_typical_burn": lag(log_burn_rate("success_rate_p50", "slo_target")).over(
            series_window
        ),
        "last_load": lag(log1p("total_requests")).over(series_window),
        "second_last_ratio": lag(ratio, 2).over(series_window),
        "recent_odds": _log_odds(breached, series_window.rowsBetween(-6, -1)),
        "day_odds": _log_odds(breached, series_window.rowsBetween(-HOURS_PER_DAY, -1)),
        "overall_odds": _log_odds(breached, before(series_window)),
        "same_hour_odds": _log_odds(breached, before(same_hour_window)),
        "same_hour_ratio": avg(ratio).over(before(same_hour_window)),
    }
    base_predictors = [col(name) for name in history_cols if name != "hours_since_last"]
    interaction_terms = [
        col("last_breached") * col(name) for name in ("day_odds", "overall_odds")
    ]
    predictors = assemble_predictors(
        [*base_predictors, *interaction_terms, LATENCY.is_row()]
    )
    return (
        hourly_df.withColumn("breached", col("bad_windows") > 0)
        .withColumns(history_cols)
        .filter(col("hours_since_last").isNotNull())
        .select(*SERIES_KEY, "ts_hour", "breached", "hours_since_last", predictors)
    )


def _with_staleness_predictors(examples_df: DataFrame) -> DataFrame:
    """Append the previous row's staleness and its interaction with each predictor, so stale data can be down-weighted."""
    staleness = 1 - 1 / col("hours_since_last")
    interaction_terms = transform("predictors", lambda value: value * staleness)
    return examples_df.withColumn(
        "predictors", concat("predictors", interaction_terms, array(staleness))
    )


def _with_ticketed_label(
    hourly_df: DataFrame, probe_df: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Add ``ticketed``: whether any unplanned ticket for the service opened by the hour's end and closed after its start."""
    hour_end = col("ts_hour") + (HOUR - MICROSECOND)
    tickets_df = incidents.filter(
        col("kind").isin(*UNPLANNED_KINDS)
        & col("service_id").isNotNull()
        & (col("closed_at") > col("opened_at"))
    ).withColumnsRenamed({"opened_at": "since", "closed_at": "value"})
    timeline_df = build_timeline(
        tickets_df,
        probe_df.withColumn("last_instant", hour_end),
        SERVICE_KEY,
        "last_instant",
    )
    open_segments_df = timeline_df.filter(col("value") > col("since") - HOUR)
    return (
        join_as_of(
            hourly_df.withColumn("last_instant", hour_end),
            open_segments_df,
            SERVICE_KEY,
            "last_instant",
            "open_until",
        )
        .withColumn(
            "ticketed", coalesce(col("open_until") > col("ts_hour"), lit(False))
        )
        .drop("last_instant", "open_until")
    )


def _log_odds(outcome: Column, frame: WindowSpec) -> Column:
    """Return the smoothed log odds of a binary outcome over a window frame."""
    positives = F.sum(outcome).over(frame)
    total = count(outcome).over(frame)
    return log((positives + 0.5) / (total - positives + 0.5))
