"""Lineage, source reconciliation and integrity checks for stored features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    hour,
    lag,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from hourwise.functions.aggregates import sum_or_zero, sums
from hourwise.functions.objectives import LATENCY, is_objective_row, explode_metrics
from hourwise.functions.time import (
    DAY,
    HOUR,
    utc_date,
    day_of_week,
    floor_to_period,
    period_number,
    seconds_between,
)
from hourwise.operators.progress import SUCCESS
from hourwise.operators.rollup import LATENCY_ONLY_COLUMNS, RATE_QUANTILES
from hourwise.operators.slots import SLOTS_PER_HOUR
from hourwise.operators.timeline import integer_range
from hourwise.operators.versions import current_features, first_per_key
from hourwise.schemas import (
    FEATURE_KEY,
    IDENTITY_KEY,
    NAMED_SERVICE_KEY,
    SERVICE_KEY,
    UNVERSIONED_FEATURES,
)

_WRITE_KEY = ["updated_at", "metric"]


def reconcile(windows: DataFrame, features: DataFrame) -> DataFrame:
    """Compare each project's latest stored counts with the source counts, over the hours that both cover."""
    first_hour = windows.agg(floor_to_period(F.min("ts"), HOUR)).scalar()
    end = features.agg(F.max("ts_hour") + HOUR).scalar()
    source = (
        windows.filter(col("ts") < end)
        .groupBy(*IDENTITY_KEY, floor_to_period("ts", HOUR).alias("ts_hour"))
        .agg(
            count("*").alias("source_windows"),
            sum_or_zero("total_count").alias("source_requests"),
        )
        .select("*", explode_metrics(lambda metric: []))
    )
    features_in_range = features.filter(
        is_objective_row() & (col("ts_hour") >= first_hour)
    )
    stored = current_features(features_in_range, FEATURE_KEY).select(
        *FEATURE_KEY,
        col("total_windows").cast("long").alias("stored_windows"),
        col("total_requests").alias("stored_requests"),
    )
    status = (
        when(col("stored_windows").isNull(), "missing")
        .when(col("source_windows").isNull(), "orphan")
        .when(col("stored_windows") != col("source_windows"), "windows_differ")
        .when(
            coalesce("stored_requests", lit(0)) != col("source_requests"),
            "requests_differ",
        )
        .otherwise("match")
    )
    return stored.join(source, list(FEATURE_KEY), "full").select(
        *FEATURE_KEY,
        "stored_windows",
        "source_windows",
        "stored_requests",
        "source_requests",
        status.alias("status"),
    )


def find_project_collisions(windows: DataFrame) -> DataFrame:
    """Find service-hours reported under multiple projects, where deduplication keeps only the highest ``project_id``."""
    project_totals = windows.groupBy(
        *IDENTITY_KEY, floor_to_period("ts", HOUR).alias("ts_hour")
    ).agg(count("*").alias("windows"), sum_or_zero("total_count").alias("requests"))
    kept_windows = max_by("windows", "project_id")
    kept_requests = max_by("requests", "project_id")
    return (
        project_totals.groupBy(*NAMED_SERVICE_KEY, "ts_hour")
        .agg(
            count("*").cast("int").alias("projects"),
            F.max("project_id").alias("kept_project_id"),
            kept_windows.alias("kept_windows"),
            kept_requests.alias("kept_requests"),
            (F.sum("windows") - kept_windows).alias("lost_windows"),
            (F.sum("requests") - kept_requests).alias("lost_requests"),
        )
        .filter(col("projects") > 1)
    )


def build_change_feed(features: DataFrame) -> DataFrame:
    """Build a change feed comparing each row version with the previous one. Initial versions are omitted."""
    values = struct(
        *(name for name in UNVERSIONED_FEATURES.names if name not in FEATURE_KEY)
    )
    versions = features.distinct().select(
        *FEATURE_KEY, "updated_at", values.alias("now")
    )
    version_spec = Window.partitionBy(*FEATURE_KEY).orderBy("updated_at")
    change_cols = {
        "windows_change": "total_windows",
        "bad_windows_change": "bad_windows",
        "requests_change": "total_requests",
    }
    return (
        versions.withColumns(
            {
                "version": row_number().over(version_spec),
                "previous_updated_at": lag("updated_at").over(version_spec),
                "before": lag("now").over(version_spec),
            }
        )
        .filter(col("version") > 1)
        .withColumns(
            {
                name: col(f"now.{field}").cast("long") - col(f"before.{field}")
                for name, field in change_cols.items()
            }
        )
        .withColumn("changed", ~col("now").eqNullSafe(col("before")))
        .drop("now", "before")
    )


def run_lineage(features: DataFrame, runs: DataFrame) -> DataFrame:
    """Match each feature table write to the audited run that produced it. Unmatched writes have a null ``run_id``."""
    writes = (
        features.select(*FEATURE_KEY, "updated_at")
        .distinct()
        .groupBy(*_WRITE_KEY, *SERVICE_KEY)
        .agg(
            count("*").alias("feature_rows"),
            F.min("ts_hour").alias("first"),
            F.max("ts_hour").alias("last"),
        )
        .groupBy(*_WRITE_KEY)
        .agg(
            *sums("feature_rows"),
            count("*").alias("services"),
            F.min("first").alias("first_hour"),
            F.max("last").alias("last_hour"),
        )
    )
    run_days = integer_range(
        period_number("started_at", DAY), period_number("finished_at", DAY) + 1
    )
    successful_runs = runs.filter(col("status") == SUCCESS).select(
        "run_id", "started_at", "finished_at", explode(run_days).alias("run_day")
    )
    join_condition = (period_number("updated_at", DAY) == col("run_day")) & col(
        "updated_at"
    ).between(col("started_at"), col("finished_at"))
    lineage = first_per_key(
        writes.join(successful_runs, join_condition, "left"),
        _WRITE_KEY,
        desc("started_at"),
        asc("run_id"),
    )
    delay = seconds_between(col("first_hour") + HOUR, "updated_at")
    return lineage.select(
        *_WRITE_KEY,
        "run_id",
        "feature_rows",
        "services",
        "first_hour",
        "last_hour",
        delay.alias("longest_delay_seconds"),
    )


def check_integrity(features: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Count current rows that are internally inconsistent or have too few or too many windows, per day and metric.

    The checks do not read the source, so they also work on hours whose source windows have expired
    and on rows from other writers. ``tolerance`` allows for rounding in the stored breach ratio.
    """
    total_windows = col("total_windows")
    bad_windows = col("bad_windows")
    quantiles = array(*RATE_QUANTILES)
    rate_cols = ["success_rate_avg", *RATE_QUANTILES]
    ratio_error = F.abs(try_divide(bad_windows, total_windows) - col("breach_ratio"))
    violations = {
        "part_filled": total_windows < SLOTS_PER_HOUR,
        "overfilled": total_windows > SLOTS_PER_HOUR,
        "wrong_ratio": ~bad_windows.between(0, total_windows)
        | (ratio_error > tolerance),
        "rate_out_of_range": (least(*rate_cols) < 0) | (greatest(*rate_cols) > 100),
        "unordered_quantiles": quantiles != sort_array(quantiles),
        "wrong_calendar": (col("day_of_week") != day_of_week("ts_hour"))
        | (col("hour") != hour("ts_hour")),
        "stray_latency": ~LATENCY.is_row()
        & coalesce(*LATENCY_ONLY_COLUMNS).isNotNull(),
    }
    return (
        current_features(features)
        .groupBy(utc_date("ts_hour").alias("day"), "metric")
        .agg(
            count("*").alias("feature_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )
