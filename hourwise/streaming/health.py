"""Streaming health metrics: error budget burn rates, latency deviations from baseline, and hourly request rollups."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, try_divide, window
from pyspark.sql.streaming import DataStreamWriter

from hourwise.functions.aggregates import exceeds, ratio_of_sums
from hourwise.functions.objectives import LATENCY, SUCCESS_RATE, request_failed
from hourwise.functions.time import HOUR, MINUTE, SLOT, hour_of_day
from hourwise.operators.quantiles import aggregate_with_quantiles, find_large_groups
from hourwise.operators.versions import current_features
from hourwise.schemas import DOUBLE, INT, LONG, SERVICE_KEY, SHORT, TIME, schema
from hourwise.sources.layouts import ByMonth, Layout
from hourwise.sources.table import Table
from hourwise.streaming.event_time import (
    EVENT_TIME,
    NO_GRACE,
    format_duration,
    from_event_time,
    with_event_time,
)

BURN_WINDOW_DURATION = HOUR
BURN_SLIDE_DURATION = 15 * MINUTE

BURN_RATES = Layout(
    schema(
        application_id=LONG,
        span_start=TIME,
        span_end=TIME,
        windows=LONG,
        bad_windows=LONG,
        requests=LONG,
        burn_rate=DOUBLE,
    ),
    ByMonth("span_start"),
)

LATENCY_BASELINES = Layout(
    schema(application_id=LONG, service_id=LONG, hour=SHORT, baseline=DOUBLE)
)

DEVIATIONS = Layout(
    schema(
        application_id=LONG,
        service_id=LONG,
        ts=TIME,
        p90_latency=DOUBLE,
        baseline=DOUBLE,
        ratio=DOUBLE,
    ),
    ByMonth("ts"),
)

REQUEST_HOURS = Layout(
    schema(
        application_id=LONG,
        service_id=LONG,
        ts_hour=TIME,
        total_windows=INT,
        total_requests=LONG,
        failed_requests=LONG,
        success_rate_avg=DOUBLE,
        success_rate_min=DOUBLE,
        peak_window_requests=LONG,
    ),
    ByMonth("ts_hour"),
)


def write_sliding_burn_rates(
    windows: DataFrame, target_table: Table, grace_period: timedelta = NO_GRACE
) -> DataStreamWriter:
    """Append each application's burn rate over one-hour windows sliding every 15 minutes, as each window closes."""
    burn_rates_df = (
        with_event_time(windows.filter(SUCCESS_RATE.has_budget()), "ts", grace_period)
        .groupBy(
            "application_id",
            window(
                EVENT_TIME,
                format_duration(BURN_WINDOW_DURATION),
                format_duration(BURN_SLIDE_DURATION),
            ),
        )
        .agg(
            count("*").alias("windows"),
            count_if(SUCCESS_RATE.is_bad()).alias("bad_windows"),
            F.sum("total_count").alias("requests"),
            ratio_of_sums(SUCCESS_RATE.missed(), SUCCESS_RATE.allowed()).alias(
                "burn_rate"
            ),
        )
        .withColumns(
            {
                "span_start": from_event_time("window.start"),
                "span_end": from_event_time("window.end"),
            }
        )
    )
    return target_table.sink(burn_rates_df)


def compute_latency_baselines(features: DataFrame, min_samples: int = 5) -> DataFrame:
    """Compute the median p90 latency per service and hour of day, across all of the service's names.

    Only positive baselines computed from at least ``min_samples`` values are returned.
    """
    group_keys = [*SERVICE_KEY, "hour"]
    versions_df = features.filter(LATENCY.is_row()).withColumn(
        "hour", hour_of_day("ts_hour")
    )
    agg_exprs = [count("p90_latency").alias("values")]
    medians_df = aggregate_with_quantiles(
        current_features(versions_df),
        group_keys,
        agg_exprs,
        {"median": "p90_latency"},
        [0.5],
        find_large_groups(versions_df, group_keys),
    )
    return (
        medians_df.filter(col("values") >= min_samples)
        .select(*group_keys, col("median")[0].alias("baseline"))
        .filter(col("baseline") > 0)
    )


def write_baseline_deviations(
    windows: DataFrame,
    baselines: DataFrame,
    target_table: Table,
    max_ratio: float = 2.0,
) -> DataStreamWriter:
    """Append every window whose p90 latency exceeds ``max_ratio`` times its baseline, however late it arrives.

    ``baselines`` is re-read for each micro-batch, so it should be a materialized table.
    """
    ratios_df = (
        windows.withColumn("hour", hour_of_day("ts"))
        .join(baselines, [*SERVICE_KEY, "hour"])
        .withColumn("ratio", try_divide("p90_latency", "baseline"))
    )
    return target_table.sink(ratios_df.filter(exceeds("ratio", max_ratio)))


def write_hourly_request_metrics(
    requests: DataFrame, target_table: Table, grace_period: timedelta = NO_GRACE
) -> DataStreamWriter:
    """Aggregate requests into five-minute windows, then append hourly success metrics for each service.

    Requests are deduplicated with an aggregation, which unlike ``dropDuplicates`` combines duplicates
    before the shuffle and accepts a request for as long as its window is open.
    """
    deduplicated_df = (
        with_event_time(requests, "ts", grace_period)
        .groupBy(*SERVICE_KEY, "request_id", window(EVENT_TIME, format_duration(SLOT)))
        .agg(bool_or(request_failed()).alias("failed"))
    )
    window_counts_df = deduplicated_df.groupBy(*SERVICE_KEY, "window").agg(
        count("*").alias("requests"), count_if("failed").alias("failures")
    )
    success_rate = (col("requests") - col("failures")) * 100.0 / col("requests")
    hourly_df = window_counts_df.groupBy(
        *SERVICE_KEY, window("window", format_duration(HOUR))
    ).agg(
        count("*").alias("total_windows"),
        F.sum("requests").alias("total_requests"),
        F.sum("failures").alias("failed_requests"),
        avg(success_rate).alias("success_rate_avg"),
        F.min(success_rate).alias("success_rate_min"),
        F.max("requests").alias("peak_window_requests"),
    )
    return target_table.sink(
        hourly_df.withColumn("ts_hour", from_event_time("window.start"))
    )
