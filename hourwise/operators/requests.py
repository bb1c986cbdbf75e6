"""Aggregation of individual requests into five-minute windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from hourwise.functions.objectives import request_failed
from hourwise.functions.time import SLOT, floor_to_period
from hourwise.operators.quantiles import aggregate_with_quantiles, find_large_groups
from hourwise.operators.targets import with_effective_targets
from hourwise.schemas import IDENTITY_KEY, WINDOW_KEY, WINDOWS


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests and return the given columns. Redeliveries are identical, so any copy can be kept."""
    return requests.select("request_id", *columns).distinct().drop("request_id")


def aggregate_requests_to_windows(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Aggregate requests into source windows, using the SLO targets in effect at each window's start."""
    bucketed = requests.withColumn("ts", floor_to_period("ts", SLOT))
    deduplicated = deduplicate_requests(
        bucketed, *IDENTITY_KEY, "ts", "status_code", "response_time"
    )
    threshold = col("setting.response_threshold")
    total_count = count("*")
    slow_count = when(
        F.max(threshold).isNotNull(), count_if(col("response_time") > threshold)
    )
    measures = [
        (count_if(~request_failed()) * 100.0 / total_count).alias("success_rate"),
        F.max("setting.success_target").alias("success_target"),
        ((total_count - slow_count) * 100.0 / total_count).alias(
            "response_success_rate"
        ),
        F.max("setting.response_target_percent").alias("response_target_percent"),
        total_count.alias("total_count"),
        slow_count.alias("response_breach_count"),
        F.sum("response_time").alias("sum_response_time"),
    ]
    windows = aggregate_with_quantiles(
        with_effective_targets(deduplicated, targets, probes=bucketed),
        WINDOW_KEY,
        measures,
        {"latencies": "response_time"},
        [0.9],
        find_large_groups(bucketed, WINDOW_KEY),
    )
    return windows.withColumn("p90_latency", col("latencies")[0]).select(*WINDOWS.names)
