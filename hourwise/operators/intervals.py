"""Point-in-interval lookups against service-level and application-wide tickets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    lit,
    struct,
)

from hourwise.functions.frames import before, cumulative_frame
from hourwise.functions.time import DAY, floor_to_period
from hourwise.operators.joins import broadcast_if_small
from hourwise.schemas import SERVICE_KEY
from hourwise.sources.folders import reliable_checkpoint


def with_interval_flag(
    df: DataFrame, time_col: str, intervals: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: whether ``time_col`` falls in an interval ``[since, until)`` of the row's service.

    An interval with a null ``service_id`` applies to its whole application. Overlapping intervals are
    merged and then collected into per-day arrays, so the joins never fan out, and ``df`` is not
    shuffled as long as those arrays are small enough to broadcast.
    """
    day = floor_to_period(time_col, DAY)
    days = df.select(day.alias("day")).distinct().agg(collect_list("day")).scalar()
    overlapping_days = F.filter(
        "days", lambda start: (start < col("until")) & (col("since") - DAY < start)
    )
    daily_intervals_df = reliable_checkpoint(
        _merge_overlapping_intervals(intervals)
        .withColumn("days", days)
        .withColumn("covered_day", explode(overlapping_days))
        .groupBy(*SERVICE_KEY, "covered_day")
        .agg(collect_list(struct("since", "until")).alias("own"))
    )
    service_intervals_df = daily_intervals_df.filter(col("service_id").isNotNull())
    app_intervals_df = (
        daily_intervals_df.filter(col("service_id").isNull())
        .drop("service_id")
        .withColumnRenamed("own", "shared")
    )

    def contains_timestamp(interval: Column) -> Column:
        return (interval["since"] <= col(time_col)) & (
            col(time_col) < interval["until"]
        )

    is_covered = exists("own", contains_timestamp) | exists(
        "shared", contains_timestamp
    )
    return (
        df.withColumn("covered_day", day)
        .join(
            broadcast_if_small(service_intervals_df),
            [*SERVICE_KEY, "covered_day"],
            "left",
        )
        .join(
            broadcast_if_small(app_intervals_df),
            ["application_id", "covered_day"],
            "left",
        )
        .select(*df.columns, coalesce(is_covered, lit(False)).alias(output_col))
    )


def _merge_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    service_window = Window.partitionBy(*SERVICE_KEY).orderBy("since")
    follows_gap = col("since") > F.max("until").over(before(service_window))
    return (
        intervals.groupBy(*SERVICE_KEY, "since")
        .agg(F.max("until").alias("until"))
        .withColumn("follows_gap", follows_gap)
        .withColumn(
            "gaps", count_if("follows_gap").over(cumulative_frame(service_window))
        )
        .groupBy(*SERVICE_KEY, "gaps")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
