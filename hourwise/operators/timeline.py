"""As-of joins and gap-free time spines."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from hourwise.functions.frames import before, cumulative_frame
from hourwise.functions.time import HOUR, floor_to_period, period_number, period_start

_PERIODS_PER_PAGE = 1024


def build_timeline(
    changes: DataFrame, probes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Build segments with the running maximum ``value`` per key, covering every hour present in ``probes``.

    ``changes`` must have the keys, ``since`` and an orderable ``value``. To get the latest change, make
    its timestamp the first field of the value. A segment is ``(keys, since, until, value)`` and never
    crosses an hour boundary, so ``join_as_of`` is an equi-join that compares each row only with changes
    in the same hour. The window function over a key's full history processes only hourly aggregates.
    """
    hour_keys = [*keys, "hour"]
    change_points = changes.groupBy(
        *keys, "since", floor_to_period("since", HOUR).alias("hour")
    ).agg(F.max("value").alias("value"))
    probe_hours = (
        probes.select(*keys, period_number(time_col, HOUR).alias("hour_number"))
        .distinct()
        .select(
            *keys,
            period_start("hour_number", HOUR).alias("hour"),
            lit(True).alias("is_asked"),
        )
    )
    history_window = Window.partitionBy(*keys).orderBy("hour", desc("is_asked"))
    hour_start_values = (
        change_points.groupBy(*hour_keys)
        .agg(F.max("value").alias("value"), lit(False).alias("is_asked"))
        .unionByName(probe_hours, allowMissingColumns=True)
        .withColumn("value", F.max("value").over(before(history_window)))
        .filter("is_asked")
        .select(*hour_keys, col("hour").alias("since"), "value")
    )
    hour_window = Window.partitionBy(*hour_keys).orderBy("since")
    return (
        hour_start_values.unionByName(change_points)
        .filter(col("value").isNotNull())
        .select(
            *keys,
            "since",
            coalesce(lead("since").over(hour_window), col("hour") + HOUR).alias(
                "until"
            ),
            F.max("value").over(cumulative_frame(hour_window)).alias("value"),
        )
    )


def join_as_of(
    df: DataFrame,
    segments: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``build_timeline`` value in effect at each row's ``time_col``, or null.

    Both sides are shuffled specifically for this join, which lets adaptive query execution (AQE)
    split a skewed hour across several tasks.
    """
    timestamp = col(time_col)
    join_conditions = [
        *(col(key) == col(f"segment.{key}") for key in keys),
        period_number(timestamp, HOUR) == period_number("segment.since", HOUR),
        timestamp >= col("segment.since"),
        timestamp < col("segment.until"),
    ]
    lookup = segments.select(struct(*segments.columns).alias("segment"))
    return df.join(lookup, join_conditions, "left").select(
        *df.columns, col("segment.value").alias(output_col)
    )


def build_time_spine(
    df: DataFrame, time_col: str, interval: timedelta, output_col: str
) -> DataFrame:
    """Generate one row per period from the earliest to the latest ``time_col``, with its start as ``output_col``."""
    bounds = df.agg(
        period_number(F.min(time_col), interval).alias("first"),
        period_number(F.max(time_col), interval).alias("last"),
    )
    pages = bounds.select(
        explode(sequence("first", "last", lit(_PERIODS_PER_PAGE))).alias("page"), "last"
    )
    periods = sequence("page", least(col("page") + (_PERIODS_PER_PAGE - 1), "last"))
    return pages.select(explode(periods).alias("number")).select(
        period_start("number", interval).alias(output_col)
    )


def integer_range(start: Column, end: Column) -> Column:
    """Return the integers in ``[start, end)``, or an empty array (not a descending one) if ``end <= start``."""
    return when(start < end, sequence(start, end - 1)).otherwise(array())
