"""Named queries that expose each rollup step over a directory of input tables.

Each query returns one intermediate result of a refresh, for tracing the lineage of a published value.
The hourly measures cover all hours, including the open one.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourwise.functions.objectives import LATENCY, explode_metrics
from hourwise.functions.time import HOUR, floor_to_period, month_key
from hourwise.operators import feed, progress, rollup, versions
from hourwise.schemas import FEATURE_KEY, FEATURES, WINDOW_KEY, WINDOWS
from hourwise.sources.dataset import Dataset

RANGE_START = datetime(2025, 2, 24, 6)
RANGE_END = datetime(2025, 3, 3, 12)
AS_OF = datetime(2025, 2, 20, 12)
BUSINESS_ZONE = "Asia/Kolkata"


def scan_metrics_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source columns used by the rollup."""
    return Dataset(spark, data_dir).windows().select(*WINDOWS.names)


def scan_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table, including all row versions."""
    return Dataset(spark, data_dir).features()


def latest_version_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table deduplicated to the current row per key."""
    return versions.current_features(Dataset(spark, data_dir).features())


def features_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the feature table, keeping projects separate."""
    return versions.features_as_of(Dataset(spark, data_dir).features(), as_of).select(
        *FEATURES.names, "revised_later"
    )


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Return the windows in ``[start, end)``."""
    return Dataset(spark, data_dir).source_table().between(start, end)


def flag_slo_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each window breached its own SLO target, per metric."""
    breach_flags = explode_metrics(lambda metric: [metric.is_bad().alias("is_bad")])
    return Dataset(spark, data_dir).windows().select(*WINDOW_KEY, breach_flags)


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each window to its hourly bucket."""
    return (
        Dataset(spark, data_dir)
        .windows()
        .select(*WINDOW_KEY, floor_to_period("ts", HOUR).alias("ts_hour"))
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's hourly bucket with its day of week and hour of day."""
    return rollup.with_calendar(hour_bucket(spark, data_dir))


def month_partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month partition key of each stored feature row."""
    return (
        Dataset(spark, data_dir)
        .features()
        .select(*FEATURE_KEY, month_key("ts_hour").alias("ts_month"))
    )


def project_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature rows for both metrics without persisting them."""
    return rollup.hourly_rollup(Dataset(spark, data_dir).windows())


def hourly_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows per hour, including duplicates."""
    return _load_hourly_totals(spark, data_dir).select(*FEATURE_KEY, "total_windows")


def hourly_rate_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted hourly mean of each metric's rate."""
    return _load_hourly_totals(spark, data_dir).select(*FEATURE_KEY, "success_rate_avg")


def hourly_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact hourly quartiles and 95th percentile of each metric's rate."""
    return project_metric_rows(spark, data_dir).select(
        *FEATURE_KEY, *rollup.RATE_QUANTILES
    )


def hourly_bad_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows per hour that fell below their own SLO target."""
    return _load_hourly_totals(spark, data_dir).select(*FEATURE_KEY, "bad_windows")


def hourly_breach_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of observed windows per hour that breached their SLO target."""
    return _load_hourly_totals(spark, data_dir).select(*FEATURE_KEY, "breach_ratio")


def hourly_slo_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strictest SLO target reported in each hour."""
    return _load_hourly_totals(spark, data_dir).select(*FEATURE_KEY, "slo_target")


def hourly_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly request count and, for latency rows, the slow request count."""
    return _load_hourly_totals(spark, data_dir).select(
        *FEATURE_KEY, "total_requests", "response_breach_count"
    )


def hourly_avg_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean request latency per hour."""
    return (
        _load_hourly_totals(spark, data_dir)
        .filter(LATENCY.is_row())
        .select(*FEATURE_KEY, "avg_latency")
    )


def hourly_weighted_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request-weighted hourly mean of the per-window p90 latencies."""
    return (
        _load_hourly_totals(spark, data_dir)
        .filter(LATENCY.is_row())
        .select(*FEATURE_KEY, "p90_latency")
    )


def local_time_features(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Compute features for every closed local hour in the given time zone."""
    windows = Dataset(spark, data_dir).windows()
    closed_windows = progress.filter_closed_windows(
        windows, lambda timestamp: rollup.local_hour_start(timestamp, zone)
    )
    return rollup.local_hourly_rollup(closed_windows, zone)


def earliest_source_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest hour with source data."""
    return progress.get_source_bounds(Dataset(spark, data_dir).windows()).select(
        "earliest_source_hour"
    )


def latest_safe_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last closed hour, which immediately precedes the latest window's hour."""
    return progress.get_source_bounds(Dataset(spark, data_dir).windows()).select(
        "latest_safe_hour"
    )


def complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hours with exactly two distinct metrics."""
    return progress.get_complete_hours(Dataset(spark, data_dir).features())


def last_complete_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor from which the next refresh resumes."""
    return progress.get_cursor(Dataset(spark, data_dir).features())


def closed_hours_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows before the open hour."""
    return progress.filter_closed_windows(Dataset(spark, data_dir).windows())


def late_data_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows after the cursor hour."""
    dataset = Dataset(spark, data_dir)
    return progress.filter_windows_after_cursor(dataset.windows(), dataset.features())


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each feed line's timestamp to UTC, regardless of its input format."""
    return feed.parse_feed_timestamps(Dataset(spark, data_dir).feed())


def _load_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.hourly_totals(Dataset(spark, data_dir).windows())
