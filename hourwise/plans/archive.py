"""Retention: move expired days from the feature table to a daily archive.

Each archive row stores the hours it covers and the weights of its means. Late-arriving hours can
therefore be merged exactly, and no hour is double-counted or deleted before it is archived.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from hourwise.functions.aggregates import ratio_of_sums, sums, weighted_mean
from hourwise.functions.time import DAY, ORIGIN, utc_date, timestamp_literal
from hourwise.operators.versions import current_features
from hourwise.plans.bounds import get_max_timestamp
from hourwise.plans.commits import record_retention_cutoff, get_retention_cutoff
from hourwise.schemas import DATE, DOUBLE, FEATURES, INT, LONG, SERIES_KEY, TIME, schema
from hourwise.sources.folders import reliable_checkpoint
from hourwise.sources.layouts import ByMonth, Layout
from hourwise.sources.table import Table

log = logging.getLogger(__name__)

RETENTION_DAYS = 14

ARCHIVE_KEY = (*SERIES_KEY, "day")
DAY_MEASURES = schema(
    hours=INT,
    total_windows=LONG,
    bad_windows=LONG,
    breach_ratio=DOUBLE,
    slo_target=DOUBLE,
    success_rate_avg=DOUBLE,
    total_requests=LONG,
    response_breach_count=LONG,
    avg_latency=DOUBLE,
    p90_latency=DOUBLE,
)

# The weight column for each mean. Only hours with a non-null mean contribute weight.
_WEIGHT_COLUMNS = {
    "success_rate_avg": "total_windows",
    "avg_latency": "total_requests",
    "p90_latency": "total_requests",
}

# ``hour_bits`` is a bitmask of the day's covered hours, and ``updated_at`` is their latest version.
ARCHIVE = Layout(
    schema(
        *(FEATURES[name] for name in SERIES_KEY),
        *schema(day=DATE),
        *DAY_MEASURES,
        hour_bits=INT,
        updated_at=TIME,
        **{f"{mean}_weight": LONG for mean in _WEIGHT_COLUMNS},
    ),
    ByMonth("day"),
    order=ARCHIVE_KEY,
)


def aggregate_to_daily(features: DataFrame) -> DataFrame:
    """Aggregate the current hourly rows to one archive row per series and day. Quantiles are not preserved."""
    weights = {
        f"{mean}_weight": when(isnotnull(mean), col(weight))
        for mean, weight in _WEIGHT_COLUMNS.items()
    }
    daily_columns = {
        "day": utc_date("ts_hour"),
        "hour_bits": expr("shiftleft(1, hour(ts_hour))"),
        **weights,
    }
    return _merge_partial_days(current_features(features).withColumns(daily_columns))


def build_daily_history(features: Table, archive: Table) -> DataFrame:
    """Return daily rows for every series, labeled with their source ``tier``: ``archive`` or ``hourly``."""
    cutoff = get_retention_cutoff(features)
    archived = (
        archive.read()
        .filter(col("day") < utc_date(timestamp_literal(cutoff)))
        .withColumn("tier", lit("archive"))
    )
    hourly = aggregate_to_daily(features.between(cutoff, datetime.max)).withColumn(
        "tier", lit("hourly")
    )
    return archived.unionByName(hourly).select(
        *ARCHIVE_KEY, "tier", *DAY_MEASURES.names
    )


def archive_old_days(
    features: Table, archive: Table, retention_days: int = RETENTION_DAYS
) -> None:
    """Move days more than ``retention_days`` before the table's latest day to the daily archive.

    The archive is committed before any hourly row is deleted, so an interrupted job is safe to
    rerun. Archived days stay archived even if the retention period is later increased.
    """
    archive.ensure()
    latest_hour = get_max_timestamp(features.require_writable().ends(), "ts_hour")
    if latest_hour is not None:
        latest_day = datetime.combine(latest_hour.date(), datetime.min.time())
        cutoff = max(latest_day - retention_days * DAY, get_retention_cutoff(features))
        write_archive(features, archive, cutoff)
        record_retention_cutoff(features, cutoff)
        drop_hours_before(features, cutoff)


def write_archive(features: Table, archive: Table, cutoff: datetime) -> None:
    """Merge every hour before ``cutoff`` into the archive.

    For an already archived day, missing hours are added. Its row is replaced if all its hours are
    present again and at least one has a later version. A single hour cannot be subtracted from the
    aggregates, so to correct an archived day, backfill the whole day.
    """
    expired = features.between(ORIGIN, cutoff)
    daily = reliable_checkpoint(aggregate_to_daily(expired))
    existing = archive.read_partitions(archive.parts_of(daily))

    key = list(ARCHIVE_KEY)
    old_coverage = col("was")
    new_coverage = col("now")
    is_recomputed = (
        old_coverage["hour_bits"].bitwiseAND(new_coverage["hour_bits"])
        == old_coverage["hour_bits"]
    ) & (new_coverage["updated_at"] > old_coverage["updated_at"])
    matched_days = reliable_checkpoint(
        existing.select(*key, _coverage().alias("was"))
        .join(daily.select(*key, _coverage().alias("now")), key)
        .select(
            *key,
            old_coverage["hour_bits"].alias("covered"),
            is_recomputed.alias("is_redone"),
        )
    )
    if matched_days.isEmpty():
        archive.replace_partitions(existing.unionByName(daily))
        return

    days_to_extend = matched_days.filter(~col("is_redone"))
    unarchived_hours = (
        expired.withColumn("day", utc_date("ts_hour"))
        .join(days_to_extend, key)
        .filter("getbit(covered, hour(ts_hour)) = 0")
    )
    partial_days = (
        existing.join(matched_days.filter("is_redone"), key, "left_anti")
        .unionByName(daily.join(days_to_extend, key, "left_anti"))
        .unionByName(aggregate_to_daily(unarchived_hours))
    )
    archive.replace_partitions(_merge_partial_days(partial_days))


def drop_hours_before(features: Table, cutoff: datetime) -> None:
    """Delete all versions of the hours before ``cutoff`` by rewriting the affected monthly partitions."""
    is_expired = col("ts_hour") < timestamp_literal(cutoff)
    cutoff_month = features.layout.partitioning.label(cutoff)
    for month in (label for label in features.partitions() if label <= cutoff_month):
        month_df = features.read_partitions([month])
        if month_df.filter(is_expired).isEmpty():
            continue
        retained = month_df.filter(~is_expired)
        if retained.isEmpty():
            features.clear_partition(month)
        else:
            features.replace_partitions(retained)
        log.info("dropped the hours before %s from month %s", cutoff, month)


def _coverage() -> Column:
    return struct("hour_bits", "updated_at")


def _merge_partial_days(partial_days: DataFrame) -> DataFrame:
    """Merge partial aggregates that cover disjoint hours of the same day."""
    return partial_days.groupBy(*ARCHIVE_KEY).agg(
        bit_count(bit_or("hour_bits")).alias("hours"),
        bit_or("hour_bits").alias("hour_bits"),
        *sums(
            "total_windows", "bad_windows", "total_requests", "response_breach_count"
        ),
        ratio_of_sums("bad_windows", "total_windows").alias("breach_ratio"),
        *(F.max(name).alias(name) for name in ("slo_target", "updated_at")),
        *(
            weighted_mean(mean, f"{mean}_weight").alias(mean)
            for mean in _WEIGHT_COLUMNS
        ),
        *sums(*(f"{mean}_weight" for mean in _WEIGHT_COLUMNS)),
    )
