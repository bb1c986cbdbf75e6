"""Reads of an append-only table, where later versions supersede earlier rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from hourwise.functions.objectives import Metric
from hourwise.functions.partitions import get_min_partitions, repartition_by_row_count
from hourwise.functions.time import HOUR, timestamp_literal, period_number
from hourwise.schemas import FEATURE_KEY, NAMED_SERVICE_KEY, REPLACEMENT_KEY


def first_per_key(df: DataFrame, key: Sequence[str], *order_by: Column) -> DataFrame:
    """Return the first row per key in the given order, with all its columns.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most one row
    per key, even for skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("place_in_key", row_number)
        .filter(col("place_in_key") == 1)
        .drop("place_in_key")
    )


def current_features(
    features: DataFrame, key: Sequence[str] = REPLACEMENT_KEY, added_rows: int = 0
) -> DataFrame:
    """Return the latest version of each key, breaking ties by highest project ID.

    The default key excludes the project, so a service that reports under two projects keeps only
    one. Pass ``FEATURE_KEY`` to keep both.

    Rows are counted eagerly to choose the number of partitions. The result is partitioned by
    service, so per-service windows and aggregations need no further shuffle.
    ``added_rows`` is the number of rows the caller will add per service, included in the sizing.
    """
    order_by = desc("updated_at"), desc("project_id")
    service_counts = features.groupBy(*NAMED_SERVICE_KEY).count()
    total_rows, max_service_rows = (
        count or 0
        for count in service_counts.agg(
            F.sum(col("count") + added_rows), F.max("count")
        ).first()
    )
    if get_min_partitions(max_service_rows) > 1:
        # A skewed service has too many versions or duplicates for one task, so deduplicate on a salted key first.
        salted = features.withColumn(
            "share",
            monotonically_increasing_id() % get_min_partitions(max_service_rows),
        )
        features = first_per_key(
            repartition_by_row_count(salted, total_rows, *key, "share"),
            [*key, "share"],
            *order_by
        ).drop("share")
    return first_per_key(
        repartition_by_row_count(features, total_rows, *NAMED_SERVICE_KEY),
        key,
        *order_by
    )


def get_current_metric_features(
    features: DataFrame, metric: Metric, added_rows: int = 0
) -> DataFrame:
    """Return the current rows for one metric."""
    return current_features(features.filter(metric.is_row()), added_rows=added_rows)


def get_current_with_hour_number(features: DataFrame) -> DataFrame:
    """Return the current rows with an ``hour_number`` column for time-based window frames."""
    return current_features(features).withColumn(
        "hour_number", period_number("ts_hour", HOUR)
    )


def is_newer_than(features: DataFrame) -> Column:
    """Return a predicate for rows whose version is later than every version in ``features``."""
    return coalesce(
        col("updated_at") > features.agg(F.max("updated_at")).scalar(), lit(True)
    )


def features_as_of(features: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of each project's rows at ``as_of``; ``revised_later`` flags those superseded since."""
    value_columns = [name for name in features.columns if name not in FEATURE_KEY]
    visible_version = when(
        col("updated_at") <= timestamp_literal(as_of), col("updated_at")
    )
    return (
        features.groupBy(*FEATURE_KEY)
        .agg(
            max_by(struct(*value_columns), visible_version).alias("stood"),
            (F.max("updated_at") > timestamp_literal(as_of)).alias("revised_later"),
        )
        .filter(col("stood").isNotNull())
        .select(*FEATURE_KEY, "stood.*", "revised_later")
    )
