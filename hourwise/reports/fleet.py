"""Health metrics rolled up to the application, project and fleet levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    percentile_approx,
    when,
)

from hourwise.functions.aggregates import ratio_of_sums, sum_or_zero, sums
from hourwise.functions.objectives import SUCCESS_RATE, explode_metric_rates
from hourwise.functions.time import HOUR, period_number, period_start
from hourwise.schemas import SERVICE_KEY

RATE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def hourly_totals(windows: DataFrame) -> DataFrame:
    """Compute hourly totals at each ``level``: ``application``, ``project`` and ``fleet``.

    Windows are pre-aggregated per service and hour before the levels are exploded. A service that
    reports under two projects is counted in both, but only once in the fleet.
    """
    request_count = when(col("total_count") > 0, col("total_count"))
    rate = col("success_rate")
    response_time = col("sum_response_time")
    partial_aggregates = {
        "total_windows": count("*"),
        "bad_windows": count_if(SUCCESS_RATE.is_bad()),
        "total_requests": sum_or_zero("total_count"),
        "rate_sum": F.sum(rate),
        "rated_windows": count(rate),
        "weighted_rate_sum": F.sum(rate * request_count),
        "rated_requests": F.sum(when(rate.isNotNull(), request_count)),
        "time_sum": F.sum(when(request_count.isNotNull(), response_time)),
        "timed_requests": F.sum(when(response_time.isNotNull(), request_count)),
    }
    service_hour_key = [*SERVICE_KEY, "hour_number"]
    service_totals = (
        windows.groupBy(
            "project_id", *SERVICE_KEY, period_number("ts", HOUR).alias("hour_number")
        )
        .agg(*(expr.alias(name) for name, expr in partial_aggregates.items()))
        .groupingSets(
            [["project_id", *service_hour_key], service_hour_key],
            "project_id",
            *service_hour_key,
        )
        .agg(grouping("project_id").alias("all_projects"), *sums(*partial_aggregates))
    )
    levels = when(col("all_projects") == 1, lit(["fleet"])).otherwise(
        lit(["project", "application"])
    )
    return (
        service_totals.withColumn("level", explode(levels))
        .groupBy(
            "level",
            "project_id",
            when(col("level") == "application", col("application_id")).alias(
                "application_id"
            ),
            period_start("hour_number", HOUR).alias("ts_hour"),
        )
        .agg(
            count("*").alias("services"),
            count_if(col("bad_windows") > 0).alias("breaching_services"),
            *sums("total_windows", "bad_windows", "total_requests"),
            ratio_of_sums("rate_sum", "rated_windows").alias("mean_rate"),
            ratio_of_sums("weighted_rate_sum", "rated_requests").alias("weighted_rate"),
            ratio_of_sums("time_sum", "timed_requests").alias("avg_latency"),
        )
    )


def rate_quantiles(windows: DataFrame) -> DataFrame:
    """Compute approximate all-time rate quantiles per application and metric, using sketches merged across tasks."""
    rate_stats = (
        windows.select("application_id", explode_metric_rates())
        .filter(col("rate").isNotNull())
        .groupBy("application_id", "metric")
        .agg(
            count("*").alias("windows"),
            F.min("rate").alias("lowest"),
            F.max("rate").alias("highest"),
            percentile_approx(
                "rate", list(RATE_QUANTILES.values()), SKETCH_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantiles = {
        name: col("quantiles")[index] for index, name in enumerate(RATE_QUANTILES)
    }
    return rate_stats.withColumns(quantiles).drop("quantiles")
