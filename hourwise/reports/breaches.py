"""SLO breach reports: individual windows, episodes, daily patterns and worst-performing services."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, lag, try_divide, when

from hourwise.functions.aggregates import sums
from hourwise.functions.frames import cumulative_frame
from hourwise.functions.objectives import misses_any_objective, explode_metric_rates
from hourwise.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SLOT,
    floor_to_period,
    hour_of_day,
    period_number,
    period_start,
    week_start,
)
from hourwise.operators.leaders import top_n_per_group
from hourwise.operators.slots import group_by_service_slot
from hourwise.operators.versions import current_features
from hourwise.schemas import IDENTITY_KEY, SERIES_KEY, SERVICE_KEY

_SLOT_MINUTES = SLOT // MINUTE


def breached_windows(windows: DataFrame) -> DataFrame:
    """Return one row per window and metric that missed its target, as counted by ``bad_windows``."""
    rate, target = col("rate"), col("target")
    return (
        windows.filter(misses_any_objective())
        .select(*IDENTITY_KEY, "ts", "total_count", explode_metric_rates())
        .filter(rate < target)
        .withColumns(
            {"ts_hour": floor_to_period("ts", HOUR), "shortfall": target - rate}
        )
        .select(
            *IDENTITY_KEY,
            "metric",
            "ts",
            "ts_hour",
            "rate",
            "target",
            "shortfall",
            "total_count",
        )
    )


def find_breach_episodes(windows: DataFrame) -> DataFrame:
    """Group consecutive bad slots into episodes per service and metric. A good or missing slot ends an episode."""
    series_key = [*SERVICE_KEY, "metric"]
    bad_slots = group_by_service_slot(breached_windows(windows), "metric").agg(
        F.min("rate").alias("worst_rate")
    )

    # Gaps and islands: slot number minus row number is constant within a run of consecutive slots.
    row_number = F.row_number().over(
        Window.partitionBy(*series_key).orderBy("slot_number")
    )
    episodes = (
        bad_slots.withColumn("run", col("slot_number") - row_number)
        .groupBy(*series_key, "run")
        .agg(
            F.min("slot_number").alias("start"),
            (F.max("slot_number") + 1).alias("end"),
            F.min("worst_rate").alias("worst_rate"),
        )
    )
    start, end = col("start"), col("end")
    previous_end = lag(end).over(Window.partitionBy(*series_key).orderBy(start))
    return episodes.select(
        *series_key,
        period_start(start, SLOT).alias("started_at"),
        period_start(end, SLOT).alias("ended_at"),
        ((end - start) * _SLOT_MINUTES).alias("minutes"),
        "worst_rate",
        ((start - previous_end) * _SLOT_MINUTES).alias("minutes_since_previous"),
    )


def worst_services(features: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` services by bad windows per application, metric and week, with their share of the total."""
    group_key = ["application_id", "metric", "week_start"]
    sum_cols = ["bad_windows", "total_windows", "total_requests"]
    breaching_services = (
        current_features(features)
        .withColumn("week_start", week_start("ts_hour"))
        .groupBy(*group_key, "service_id")
        .agg(*sums(*sum_cols))
        .filter(col("bad_windows") > 0)
    )
    sort_order = [desc("bad_windows"), desc("total_requests"), asc("service_id")]
    share = col("bad_windows") / col("group_bad_windows")
    return top_n_per_group(
        breaching_services, group_key, "service_id", sum_cols, sort_order, top_n
    ).select(*group_key, "place", "service_id", *sum_cols, share.alias("share_of_bad"))


def find_recurring_breach_hours(
    features: DataFrame, poor_ratio: float = 0.5, min_days: int = 7
) -> DataFrame:
    """Find the hours of day in which a series' breach ratio reaches ``poor_ratio`` on at least half of observed days.

    ``other_hours_poor_share`` distinguishes a daily pattern from a service that breaches at all hours.
    """
    is_poor, day = col("is_poor"), col("day")
    flagged_hours = current_features(features).select(
        *SERIES_KEY,
        hour_of_day("ts_hour").alias("hour"),
        period_number("ts_hour", DAY).alias("day"),
        (col("breach_ratio") >= poor_ratio).alias("is_poor"),
    )
    same_hour_spec = Window.partitionBy(*SERIES_KEY, "hour").orderBy("day")
    continues_streak = lag(when(is_poor, day)).over(same_hour_spec).eqNullSafe(day - 1)
    streak_start = F.max(when(~col("continues"), day)).over(
        cumulative_frame(same_hour_spec)
    )
    hour_stats = (
        flagged_hours.withColumn("continues", continues_streak)
        .withColumn("streak", when(is_poor, day - streak_start + 1))
        .groupBy(*SERIES_KEY, "hour")
        .agg(
            count("*").alias("days_seen"),
            count_if(is_poor).alias("poor_days"),
            F.max("streak").alias("longest_streak"),
        )
    )
    series_spec = Window.partitionBy(*SERIES_KEY)
    days_seen = col("days_seen")
    poor_days = col("poor_days")
    other_hours_share = try_divide(
        F.sum(poor_days).over(series_spec) - poor_days,
        F.sum(days_seen).over(series_spec) - days_seen,
    )
    return hour_stats.withColumn("other_hours_poor_share", other_hours_share).filter(
        (days_seen >= min_days) & (poor_days * 2 >= days_seen)
    )
