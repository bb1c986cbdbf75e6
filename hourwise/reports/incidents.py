"""Incident impact and maintenance-adjusted compliance reports.

An incident covers the windows of its service, or of its whole application, that overlap the period
in which it was open. Incidents may overlap and may never close, so a direct range join to the
windows would cause row explosion. Both reports avoid that join.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    try_divide,
    when,
)

from hourwise.functions.aggregates import sums
from hourwise.functions.objectives import Metric, misses_any_objective
from hourwise.functions.time import (
    HOUR,
    MICROSECOND,
    ORIGIN,
    SLOT,
    timestamp_literal,
    month_key,
    period_number,
)
from hourwise.operators.intervals import with_interval_flag
from hourwise.operators.per_metric import aggregate_per_metric
from hourwise.operators.ranges import (
    ROW_LEVEL,
    block_start,
    with_covering_blocks,
    with_enclosing_blocks,
)
from hourwise.schemas import MAINTENANCE, SERVICE_KEY
from hourwise.sources.folders import reliable_checkpoint

_COUNT_COLUMNS = ("windows", "services", "bad_windows", "requests", "slow_requests")
_BLOCK_KEY = ("block_hours", "block")
_CELL_KEY = (*_BLOCK_KEY, "at", "previous_ts")


def get_incident_intervals(incidents: DataFrame) -> DataFrame:
    """Return incidents of positive duration with the range of window starts they cover, ``[covers_from, covers_until)``."""
    return incidents.withColumns(
        {
            "covers_from": col("opened_at") - (SLOT - MICROSECOND),
            "covers_until": coalesce("closed_at", timestamp_literal(datetime.max)),
        }
    ).filter(col("covers_until") > col("opened_at"))


def compliance_outside_maintenance(
    windows: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Compute monthly breach ratios per service and metric, excluding windows under planned maintenance."""
    maintenance_intervals = get_incident_intervals(
        incidents.filter(col("kind") == MAINTENANCE)
    ).withColumnsRenamed({"covers_from": "since", "covers_until": "until"})
    flagged_windows = with_interval_flag(
        windows, "ts", maintenance_intervals, "is_excused"
    )
    in_maintenance = col("is_excused")

    def breach_aggregates(metric: Metric) -> dict[str, Column]:
        bad_window_count = count_if(metric.is_bad() & ~in_maintenance)
        return {
            "total_windows": count("*"),
            "excused_windows": count_if(in_maintenance),
            "excused_bad_windows": count_if(metric.is_bad() & in_maintenance),
            "bad_windows": bad_window_count,
            "breach_ratio": try_divide(bad_window_count, count_if(~in_maintenance)),
        }

    return aggregate_per_metric(
        flagged_windows.withColumn("ts_month", month_key("ts")),
        "ts_month",
        breach_aggregates,
    )


def compute_incident_impact(incidents: DataFrame, windows: DataFrame) -> DataFrame:
    """Count the services, windows and requests covered by each incident.

    Each incident sums cells (totals pre-aggregated per time block), so its cost is independent of
    its duration and the size of its application. The distinct service count is also additive: each
    service is counted in its first covered cell, the only one whose ``previous_ts`` precedes the incident.
    """
    intervals = get_incident_intervals(incidents).select(
        "incident_id", *SERVICE_KEY, "covers_from", "covers_until"
    )
    incident_blocks = with_covering_blocks(intervals, "covers_from", "covers_until")
    hourly_totals = reliable_checkpoint(_aggregate_by_service_hour(windows))
    service_cells = reliable_checkpoint(
        _aggregate_by_block(hourly_totals).unionByName(
            _aggregate_boundary_timestamps(windows, hourly_totals, incident_blocks)
        )
    )
    application_cells = service_cells.groupBy("application_id", *_CELL_KEY).agg(
        *_merge_aggregates()
    )
    application_blocks = incident_blocks.filter(col("service_id").isNull())
    impact = (
        incident_blocks.join(service_cells, [*SERVICE_KEY, *_BLOCK_KEY])
        .unionByName(
            application_blocks.join(application_cells, ["application_id", *_BLOCK_KEY])
        )
        .filter((col("at") >= col("covers_from")) & (col("at") < col("covers_until")))
        .withColumn(
            "services", when(col("previous_ts") < col("covers_from"), col("services"))
        )
        .groupBy("incident_id")
        .agg(*_merge_aggregates())
    )
    return (
        incidents.select("incident_id")
        .join(impact, "incident_id", "left")
        .fillna(0, list(_COUNT_COLUMNS))
    )


def _aggregate_by_service_hour(windows: DataFrame) -> DataFrame:
    """Aggregate windows per service and hour, adding the service's last timestamp before that hour as ``previous_ts``."""
    previous_ts = lag("last_ts").over(
        Window.partitionBy(*SERVICE_KEY).orderBy("hour_number")
    )
    return (
        windows.groupBy(*SERVICE_KEY, period_number("ts", HOUR).alias("hour_number"))
        .agg(*_window_aggregates(), F.max("ts").alias("last_ts"))
        .withColumn("previous_ts", coalesce(previous_ts, timestamp_literal(ORIGIN)))
    )


def _aggregate_by_block(hourly_totals: DataFrame) -> DataFrame:
    """Roll up hourly totals to one row per service and time block."""
    return (
        with_enclosing_blocks(hourly_totals, "hour_number")
        .groupBy(*SERVICE_KEY, *_BLOCK_KEY)
        .agg(*_merge_aggregates(), F.min("previous_ts").alias("previous_ts"))
        .withColumns({"services": lit(1), "at": block_start()})
    )


def _aggregate_boundary_timestamps(
    windows: DataFrame, hourly_totals: DataFrame, incident_blocks: DataFrame
) -> DataFrame:
    """Aggregate per service and timestamp for the hours in which an incident in the same application starts or ends."""
    service_hour_key = [*SERVICE_KEY, "hour_number"]
    boundary_hours = incident_blocks.filter(
        col("block_hours") == ROW_LEVEL
    ).withColumnRenamed("block", "hour_number")
    previous_in_hour = lag("ts").over(
        Window.partitionBy(*service_hour_key).orderBy("ts")
    )
    return (
        windows.withColumn("hour_number", period_number("ts", HOUR))
        .join(boundary_hours, ["application_id", "hour_number"], "left_semi")
        .groupBy(*service_hour_key, "ts")
        .agg(*_window_aggregates())
        .join(hourly_totals.select(*service_hour_key, "previous_ts"), service_hour_key)
        .withColumns(
            {
                "previous_ts": coalesce(previous_in_hour, "previous_ts"),
                "block_hours": lit(ROW_LEVEL),
            }
        )
        .withColumnsRenamed({"hour_number": "block", "ts": "at"})
    )


def _window_aggregates() -> list[Column]:
    """Return the aggregate expressions for a group of windows from a single service."""
    is_bad = misses_any_objective()
    return [
        count("*").alias("windows"),
        lit(1).alias("services"),
        count_if(is_bad).alias("bad_windows"),
        F.sum("total_count").alias("requests"),
        F.sum("response_breach_count").alias("slow_requests"),
        F.min("success_rate").alias("lowest_success_rate"),
        F.min(when(is_bad, col("ts"))).alias("first_bad_ts"),
    ]


def _merge_aggregates() -> list[Column]:
    return [
        *sums(*_COUNT_COLUMNS),
        *(F.min(name).alias(name) for name in ("lowest_success_rate", "first_bad_ts")),
    ]
