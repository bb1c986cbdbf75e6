"""Completeness and ingestion lag reports for five-minute windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lead,
    lit,
    when,
)

from hourwise.functions.aggregates import sum_or_zero
from hourwise.functions.frames import before
from hourwise.functions.objectives import misses_any_objective
from hourwise.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SLOT,
    utc_date,
    floor_to_period,
    period_number,
    period_start,
    seconds_between,
)
from hourwise.operators.joins import broadcast_if_small
from hourwise.operators.quantiles import aggregate_with_quantiles
from hourwise.operators.schedule import (
    REFRESH_MINUTE,
    next_refresh_time,
    compute_publication_times,
)
from hourwise.operators.slots import SLOTS_PER_HOUR, slot_number
from hourwise.schemas import SERVICE_KEY
from hourwise.sources.folders import reliable_checkpoint

LAG_QUANTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}

# Possible delays from the end of an hour to its refresh: the regular run, the next run, or a day later.
LATENESS_THRESHOLDS = {
    "missed_after_25m": 25 * MINUTE,
    "missed_after_85m": 85 * MINUTE,
    "missed_after_24h": DAY,
}


def find_window_gaps(windows: DataFrame) -> DataFrame:
    """Return each range of consecutive missing slots between two windows of the same service."""
    slots = windows.select(*SERVICE_KEY, slot_number()).distinct()
    start = col("slot_number") + 1
    end = col("next_slot")
    full_hours = floor(end / SLOTS_PER_HOUR) - ceil(start / SLOTS_PER_HOUR)
    return (
        slots.withColumn(
            "next_slot",
            lead("slot_number").over(
                Window.partitionBy(*SERVICE_KEY).orderBy("slot_number")
            ),
        )
        .filter(end > start)
        .select(
            *SERVICE_KEY,
            period_start(start, SLOT).alias("gap_start"),
            period_start(end, SLOT).alias("gap_end"),
            (end - start).alias("missing_slots"),
            greatest(full_hours, lit(0)).alias("empty_hours"),
        )
    )


def lag_profile(windows: DataFrame) -> DataFrame:
    """Summarize ingestion lag (seconds after window end) and late rows per threshold, by application and day."""
    keys = ["application_id", "day"]
    arrivals = windows.select(
        "application_id",
        utc_date("ts").alias("day"),
        seconds_between(col("ts") + SLOT, "ingested_at").cast("double").alias("lag"),
        (col("ingested_at") - (floor_to_period("ts", HOUR) + HOUR)).alias("after_hour"),
    )
    aggregates = [
        count("*").alias("source_rows"),
        F.max("lag").alias("lag_max"),
        count_if(col("lag") < 0).alias("early_rows"),
        *(
            count_if(col("after_hour") > threshold).alias(name)
            for name, threshold in LATENESS_THRESHOLDS.items()
        ),
    ]
    daily_stats = aggregate_with_quantiles(
        arrivals, keys, aggregates, {"lags": "lag"}, list(LAG_QUANTILES.values())
    )
    quantiles = (
        col("lags")[index].alias(name) for index, name in enumerate(LAG_QUANTILES)
    )
    return daily_stats.select(
        *keys, "source_rows", *quantiles, "lag_max", "early_rows", *LATENESS_THRESHOLDS
    )


def count_rows_missed_by_schedule(
    windows: DataFrame, minute: int = REFRESH_MINUTE
) -> DataFrame:
    """Count the rows in closed hours that hourly refreshes never publish, per application and day.

    Unlike the fixed thresholds in ``lag_profile``, this follows the cursor, so it also counts rows
    missed when another service's clock skew closes an hour early. Missed rows require a repair.
    """
    publication_times = reliable_checkpoint(
        compute_publication_times(windows, minute).select("ts_hour", "published_at")
    )
    closed_hours = publication_times.filter(
        col("ts_hour") < publication_times.agg(F.max("ts_hour")).scalar()
    )
    is_missed = coalesce(col("ingested_at") > col("published_at"), lit(True))
    return (
        windows.withColumn("ts_hour", floor_to_period("ts", HOUR))
        .join(broadcast_if_small(closed_hours), "ts_hour")
        .groupBy("application_id", utc_date("ts").alias("day"))
        .agg(
            count("*").alias("source_rows"),
            count_if(is_missed).alias("lost_rows"),
            count_if(is_missed & misses_any_objective()).alias("lost_bad_rows"),
            sum_or_zero(when(is_missed, col("total_count"))).alias("lost_requests"),
        )
    )


def detect_clock_skew(windows: DataFrame, minute: int = REFRESH_MINUTE) -> DataFrame:
    """Find services that send windows with an event time later than their ingestion time.

    ``refreshes_misled`` counts the refreshes that read such a window before its hour had begun and
    therefore closed the in-progress hour prematurely for all services.
    """
    refresh_ranges = (
        windows.filter(col("ts") > col("ingested_at"))
        .groupBy(
            *SERVICE_KEY,
            period_number(next_refresh_time(col("ingested_at"), minute), HOUR).alias(
                "first_refresh"
            ),
        )
        .agg(
            count("*").alias("future_rows"),
            F.max(seconds_between("ingested_at", "ts")).alias("most_seconds_ahead"),
            F.max("ingested_at").alias("last_sent_at"),
            F.max(period_number("ts", HOUR)).alias("end_refresh"),
        )
    )
    # Refreshes are numbered by hour. Ranges can overlap, so count only refreshes no earlier range covers.
    counted_until = F.max("end_refresh").over(
        before(Window.partitionBy(*SERVICE_KEY).orderBy("first_refresh"))
    )
    additional_refreshes = greatest(
        col("end_refresh") - greatest("first_refresh", counted_until), lit(0)
    )
    return (
        refresh_ranges.withColumn("added", additional_refreshes)
        .groupBy(*SERVICE_KEY)
        .agg(
            F.sum("future_rows").alias("future_rows"),
            *(
                F.max(name).alias(name)
                for name in ("most_seconds_ahead", "last_sent_at")
            ),
            F.sum("added").alias("refreshes_misled"),
        )
    )
