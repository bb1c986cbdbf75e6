"""Request-level reports that five-minute windows cannot provide: latency percentiles and failures by caller."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count,
    date_add,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.types import BinaryType

from hourwise.functions.aggregates import ratio_of_sums, sums
from hourwise.functions.objectives import request_failed
from hourwise.functions.time import (
    DAY,
    HOUR,
    WEEK,
    utc_date,
    floor_to_period,
    period_start,
)
from hourwise.operators.leaders import top_n_per_group
from hourwise.operators.quantiles import aggregate_with_quantiles, find_large_groups
from hourwise.operators.requests import deduplicate_requests
from hourwise.operators.slots import SLOTS_PER_HOUR, slot_number
from hourwise.schemas import DATE, LONG, SERVICE_KEY, TIME, schema
from hourwise.sources.layouts import ByMonth, Layout

EXACT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCHED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}

# A KLL sketch of this size retains about 2,400 values and has a worst-case rank error of about 0.35%.
LATENCY_SKETCH_SIZE = 800

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
CALLER_SKETCH_BITS = 14

LATENCY_SUMMARIES = Layout(
    schema(application_id=LONG, ts_hour=TIME, requests=LONG, sketch=BinaryType()),
    ByMonth("ts_hour"),
    order=("application_id", "ts_hour"),
)
CALLER_SUMMARIES = Layout(
    schema(
        application_id=LONG,
        day=DATE,
        callers=BinaryType(),
        affected_callers=BinaryType(),
    ),
    ByMonth("day"),
    order=("application_id", "day"),
)


def true_hourly_latency(requests: DataFrame) -> DataFrame:
    """Compute exact percentiles per service and hour, and compare p90 with the rollup's weighted mean of window p90s."""
    hour_keys = [*SERVICE_KEY, "hour_number"]
    timed_requests = (
        requests.filter(col("response_time").isNotNull())
        .select("request_id", *SERVICE_KEY, slot_number(), "response_time")
        .withColumn("hour_number", floor(col("slot_number") / SLOTS_PER_HOUR))
    )
    deduplicated_df = deduplicate_requests(
        timed_requests, *hour_keys, "slot_number", "response_time"
    )

    def compute_percentiles(keys: list[str], probabilities: list[float]) -> DataFrame:
        aggregates = [count("*").alias("requests")]
        large_groups = find_large_groups(timed_requests, keys)
        return aggregate_with_quantiles(
            deduplicated_df,
            keys,
            aggregates,
            {"found": "response_time"},
            probabilities,
            large_groups,
        )

    weighted_p90_df = (
        compute_percentiles([*hour_keys, "slot_number"], [EXACT_QUANTILES["p90"]])
        .groupBy(*hour_keys)
        .agg(
            ratio_of_sums(col("found")[0] * col("requests"), "requests").alias(
                "weighted_p90"
            )
        )
    )
    return (
        compute_percentiles(hour_keys, list(EXACT_QUANTILES.values()))
        .join(weighted_p90_df, hour_keys)
        .select(
            *SERVICE_KEY,
            period_start("hour_number", HOUR).alias("ts_hour"),
            "requests",
            *(
                col("found")[index].alias(name)
                for index, name in enumerate(EXACT_QUANTILES)
            ),
            "weighted_p90",
        )
        .withColumn("p90_ratio", try_divide("weighted_p90", "p90"))
    )


def latency_summaries(requests: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size KLL sketch of response times per application and hour."""
    timed_requests = requests.filter(col("response_time").isNotNull()).withColumn(
        "ts_hour", floor_to_period("ts", HOUR)
    )
    return (
        deduplicate_requests(
            timed_requests, "application_id", "ts_hour", "response_time"
        )
        .groupBy("application_id", "ts_hour")
        .agg(
            count("*").alias("requests"),
            kll_sketch_agg_double("response_time", LATENCY_SKETCH_SIZE).alias("sketch"),
        )
    )


def latency_percentiles(summaries: DataFrame) -> DataFrame:
    """Estimate percentiles per application at ``hour``, ``day`` and ``month`` grain using only ``latency_summaries``."""
    start_by_grain = {
        "hour": col("ts_hour"),
        "day": utc_date("ts_hour"),
        "month": trunc(utc_date("ts_hour"), "month"),
    }
    periods = [
        struct(
            lit(grain).alias("grain"), start.cast("timestamp_ntz").alias("period_start")
        )
        for grain, start in start_by_grain.items()
    ]
    merged_sketches = (
        summaries.select("*", inline(array(*periods)))
        .groupBy("application_id", "grain", "period_start")
        .agg(
            *sums("requests"),
            kll_merge_agg_double("sketch", LATENCY_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn(
            "found",
            kll_sketch_get_quantile_double(
                "sketch", lit(list(SKETCHED_QUANTILES.values()))
            ),
        )
    )
    quantiles = {
        name: col("found")[index] for index, name in enumerate(SKETCHED_QUANTILES)
    }
    return merged_sketches.withColumns(quantiles).drop("sketch", "found")


def caller_summaries(requests: DataFrame) -> DataFrame:
    """Build mergeable, bounded-size HLL sketches of all callers and callers with failures, per application and day."""
    caller_id = col("caller_id")
    return (
        requests.filter(caller_id.isNotNull())
        .groupBy("application_id", utc_date("ts").alias("day"))
        .agg(
            hll_sketch_agg(caller_id, CALLER_SKETCH_BITS).alias("callers"),
            hll_sketch_agg(when(request_failed(), caller_id), CALLER_SKETCH_BITS).alias(
                "affected_callers"
            ),
        )
    )


def caller_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct callers for each day and the 7 days ending on it, using only ``caller_summaries``."""
    is_same_day = col("days_later") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))

    sketch_columns = ("callers", "affected_callers")
    return (
        summaries.withColumn("days_later", explode(lit(list(range(WEEK // DAY)))))
        .groupBy("application_id", date_add("day", "days_later").alias("day"))
        .agg(
            bool_or(is_same_day).alias("has_requests"),
            *(
                estimate_distinct(when(is_same_day, col(name))).alias(name)
                for name in sketch_columns
            ),
            *(
                estimate_distinct(col(name)).alias(f"{name}_7d")
                for name in sketch_columns
            ),
        )
        .filter("has_requests")
        .drop("has_requests")
    )


def heavy_failing_callers(
    requests: DataFrame, min_percent: int = 5, min_failures: int = 20
) -> DataFrame:
    """Find callers with at least ``min_percent`` of an application's failed requests, using exact counts.

    At most ``100 / min_percent`` callers can reach that share, so a top-N of that size includes them all.
    """
    failed_requests = requests.filter(col("caller_id").isNotNull() & request_failed())
    failures = deduplicate_requests(
        failed_requests, "application_id", "caller_id"
    ).withColumn("failures", lit(1))
    sort_order = [desc("failures"), asc("caller_id")]
    total_failures = col("group_failures")
    return (
        top_n_per_group(
            failures,
            ["application_id"],
            "caller_id",
            ["failures"],
            sort_order,
            places=100 // min_percent,
        )
        .filter(
            (total_failures >= min_failures)
            & (col("failures") * 100 >= total_failures * min_percent)
        )
        .select(
            "application_id",
            "caller_id",
            "failures",
            total_failures.alias("application_failures"),
        )
    )
