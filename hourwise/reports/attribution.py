"""Attribute day-over-day changes in an application's mean latency to its services."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, explode, lit, when

from hourwise.functions.aggregates import sum_or_zero, weighted_mean
from hourwise.functions.objectives import LATENCY
from hourwise.functions.time import utc_date
from hourwise.operators.versions import get_current_metric_features
from hourwise.schemas import SERVICE_KEY
from hourwise.sources.folders import reliable_checkpoint

# Smaller effects are treated as floating-point summation error.
MIN_EFFECT = 0.000001


def latency_attribution(features: DataFrame) -> DataFrame:
    """Decompose the daily change into per-service ``speed_effect`` (latency) and ``mix_effect`` (traffic share).

    The effects for an application and day sum to the change in its request-weighted mean latency.
    A service that is absent on one of the two days has only a mix effect.
    """
    daily_stats = (
        get_current_metric_features(features, LATENCY)
        .filter((col("total_requests") > 0) & (col("avg_latency") > 0))
        .groupBy(*SERVICE_KEY, utc_date("ts_hour").alias("own_day"))
        .agg(
            F.sum("total_requests").alias("requests"),
            weighted_mean("avg_latency", "total_requests").alias("mean"),
        )
    )

    def build_day_aggregates(prefix: str, days_back: int) -> list[Column]:
        is_target_day = col("days_back") == days_back
        return [
            sum_or_zero(when(is_target_day, col("requests"))).alias(
                f"{prefix}requests"
            ),
            F.max(when(is_target_day, col("mean"))).alias(f"{prefix}latency"),
        ]

    day_over_day = reliable_checkpoint(
        daily_stats.withColumn("days_back", explode(lit([0, 1])))
        .groupBy(*SERVICE_KEY, date_add("own_day", "days_back").alias("day"))
        .agg(*build_day_aggregates("", 0), *build_day_aggregates("previous_", 1))
    )
    totals = day_over_day.groupBy("application_id", "day").agg(
        F.sum("requests").alias("total"),
        F.sum("previous_requests").alias("previous_total"),
    )
    share, previous_share = (
        col(f"{prefix}requests") / col(f"{prefix}total") for prefix in ("", "previous_")
    )
    latency = coalesce("latency", "previous_latency")
    previous_latency = coalesce("previous_latency", "latency")
    return day_over_day.join(
        totals.filter("total > 0 AND previous_total > 0"), ["application_id", "day"]
    ).select(
        *SERVICE_KEY,
        "day",
        share.alias("share"),
        previous_share.alias("previous_share"),
        "latency",
        "previous_latency",
        _zero_if_negligible(
            (latency - previous_latency) * (share + previous_share) / 2
        ).alias("speed_effect"),
        _zero_if_negligible(
            (share - previous_share) * (latency + previous_latency) / 2
        ).alias("mix_effect"),
    )


def _zero_if_negligible(effect: Column) -> Column:
    return when(F.abs(effect) < MIN_EFFECT, 0.0).otherwise(effect)
