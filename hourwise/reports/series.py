"""Time series reports over the stored features.

Each series has one current row per hour, so the size of a window partition is bounded by the time
range, regardless of how many versions or duplicates the table contains.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lead,
    struct,
    try_divide,
    when,
)

from hourwise.functions.aggregates import ratio_of_sums
from hourwise.functions.frames import (
    before,
    lag_by_periods,
    cumulative_frame,
    trailing_frame,
    trailing_count,
)
from hourwise.functions.objectives import (
    LATENCY,
    SUCCESS_RATE,
    Metric,
    is_objective_row,
)
from hourwise.functions.time import (
    HOUR,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    period_start,
    week_start,
)
from hourwise.operators.timeline import integer_range
from hourwise.operators.versions import get_current_with_hour_number
from hourwise.schemas import NAMED_SERVICE_KEY, SERIES_KEY


def rolling_features(features: DataFrame) -> DataFrame:
    """Compute rolling 24-hour and 7-day aggregates and lagged rates for each current row, without lookahead."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour_number")
    window_24h = trailing_frame(series_window, HOURS_PER_DAY)

    def breach_ratio(hours: int) -> Column:
        bad_count, total_count = (
            trailing_count(name, series_window, hours)
            for name in ("bad_windows", "total_windows")
        )
        return try_divide(bad_count, total_count)

    last_breach_hour = F.max(when(col("bad_windows") > 0, col("hour_number"))).over(
        cumulative_frame(series_window)
    )
    return get_current_with_hour_number(features).select(
        *SERIES_KEY,
        "ts_hour",
        count("*").over(window_24h).cast("int").alias("hours_24h"),
        trailing_count("total_requests", series_window, HOURS_PER_DAY).alias(
            "requests_24h"
        ),
        trailing_count("total_requests", series_window, HOURS_PER_WEEK).alias(
            "requests_7d"
        ),
        breach_ratio(HOURS_PER_DAY).alias("breach_ratio_24h"),
        breach_ratio(HOURS_PER_WEEK).alias("breach_ratio_7d"),
        F.min("success_rate_avg").over(window_24h).alias("lowest_rate_24h"),
        *(
            lag_by_periods("success_rate_avg", series_window, hours).alias(
                f"rate_lag_{hours}h"
            )
            for hours in (1, HOURS_PER_DAY, HOURS_PER_WEEK)
        ),
        (col("hour_number") - last_breach_hour).alias("hours_since_breach"),
    )


def week_over_week(features: DataFrame) -> DataFrame:
    """Compare each week with the previous one, using only hours present in both so partial weeks are comparable."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour_number")
    counts = struct("total_requests", "bad_windows", "total_windows")
    return (
        get_current_with_hour_number(features)
        .withColumn("previous", lag_by_periods(counts, series_window, HOURS_PER_WEEK))
        .filter(col("previous").isNotNull())
        .groupBy(*SERIES_KEY, week_start("ts_hour").alias("week_start"))
        .agg(
            count("*").alias("hours_compared"),
            F.sum("total_requests").alias("requests"),
            F.sum("previous.total_requests").alias("previous_requests"),
            ratio_of_sums("total_requests", "previous.total_requests").alias(
                "request_ratio"
            ),
            ratio_of_sums("bad_windows", "total_windows").alias("breach_ratio"),
            ratio_of_sums("previous.bad_windows", "previous.total_windows").alias(
                "previous_breach_ratio"
            ),
        )
        .withColumn("worse", col("breach_ratio") > col("previous_breach_ratio"))
    )


def wide_series(features: DataFrame) -> DataFrame:
    """Pivot both metrics into a gap-filled series with one row per service and hour.

    The target is forward-filled and ``latency_filled`` is linearly interpolated. The window functions
    for both run on observed hours only, before each row is exploded to fill the gap that follows it.
    """

    def metric_value(metric: Metric, name: str) -> Column:
        return F.max(when(metric.is_row(), col(name)))

    metric_columns = {
        "success_rate": metric_value(SUCCESS_RATE, "success_rate_avg"),
        "success_breach_ratio": metric_value(SUCCESS_RATE, "breach_ratio"),
        "response_rate": metric_value(LATENCY, "success_rate_avg"),
        "latency_breach_ratio": metric_value(LATENCY, "breach_ratio"),
        "avg_latency": metric_value(LATENCY, "avg_latency"),
        "total_requests": coalesce(
            metric_value(SUCCESS_RATE, "total_requests"),
            metric_value(LATENCY, "total_requests"),
        ),
    }
    observed_df = (
        get_current_with_hour_number(features.filter(is_objective_row()))
        .groupBy(*NAMED_SERVICE_KEY, "hour_number")
        .agg(
            *(expr.alias(name) for name, expr in metric_columns.items()),
            metric_value(SUCCESS_RATE, "slo_target").alias("target"),
        )
    )

    asc_window = Window.partitionBy(*NAMED_SERVICE_KEY).orderBy("hour_number")
    desc_window = Window.partitionBy(*NAMED_SERVICE_KEY).orderBy(desc("hour_number"))
    latency_point = when(
        col("avg_latency").isNotNull(), struct("hour_number", "avg_latency")
    )
    exploded_df = observed_df.withColumns(
        {
            "gap_end": coalesce(
                lead("hour_number").over(asc_window), col("hour_number") + 1
            ),
            "success_target": last("target", ignorenulls=True).over(
                cumulative_frame(asc_window)
            ),
            "earlier": last(latency_point, ignorenulls=True).over(
                cumulative_frame(asc_window)
            ),
            "later": last(latency_point, ignorenulls=True).over(before(desc_window)),
        }
    ).withColumn("at", explode(integer_range(col("hour_number"), col("gap_end"))))

    output_hour = col("at")
    prev_point = col("earlier")
    next_point = col("later")
    is_observed = output_hour == col("hour_number")
    weight = (output_hour - prev_point["hour_number"]) / (
        next_point["hour_number"] - prev_point["hour_number"]
    )
    interpolated = (
        prev_point["avg_latency"]
        + (next_point["avg_latency"] - prev_point["avg_latency"]) * weight
    )
    return exploded_df.select(
        *NAMED_SERVICE_KEY,
        period_start(output_hour, HOUR).alias("ts_hour"),
        is_observed.alias("observed"),
        *(when(is_observed, col(name)).alias(name) for name in metric_columns),
        "success_target",
        when(output_hour == prev_point["hour_number"], prev_point["avg_latency"])
        .otherwise(interpolated)
        .alias("latency_filled"),
    ).fillna({"total_requests": 0})
