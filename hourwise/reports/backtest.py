"""Backtest burn-rate alerts against reported outages.

An alert matches an outage of its service or application if it is raised between one hour before the
outage opens and its close, inclusive. To avoid a pairwise join, each alert is looked up in merged
outage intervals, and each outage is as-of joined to the first alert after its interval starts.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from hourwise.functions.time import HOUR, MICROSECOND, ORIGIN, SLOT, timestamp_literal
from hourwise.operators.intervals import with_interval_flag
from hourwise.operators.quantiles import aggregate_with_quantiles
from hourwise.operators.timeline import join_as_of, build_timeline
from hourwise.reports.budgets import burn_alerts
from hourwise.schemas import SERVICE_KEY
from hourwise.sources.folders import reliable_checkpoint

POLICIES = ("page", "all")
MAX_ALERT_LEAD_SECONDS = HOUR


def backtest_alerts(windows: DataFrame, incidents: DataFrame) -> DataFrame:
    """Report true-positive alerts, detected outages and median lead time per application and policy."""
    alerts = reliable_checkpoint(
        burn_alerts(windows).select(
            *SERVICE_KEY, "severity", (col("slot") + SLOT).alias("raised_at")
        )
    )
    outages = reliable_checkpoint(_get_outage_intervals(incidents, windows))
    matches_policy = (col("policy") == "all") | (col("policy") == col("severity"))
    labeled_alerts = _explode_policies(
        with_interval_flag(alerts, "raised_at", outages, "is_real")
    ).withColumn("is_alert", matches_policy)
    outage_lead_times = _with_lead_time(
        _explode_policies(outages), _explode_policies(alerts).filter(matches_policy)
    )

    keys = ["application_id", "policy"]
    events = labeled_alerts.select(*keys, "is_alert", "is_real").unionByName(
        outage_lead_times.select(*keys, "opened_at", "lead"), allowMissingColumns=True
    )
    counts = [
        count_if("is_alert").alias("alerts"),
        count_if(col("is_alert") & col("is_real")).alias("confirmed_alerts"),
        count("opened_at").alias("outages"),
        count("lead").alias("caught_outages"),
    ]
    scores = aggregate_with_quantiles(
        reliable_checkpoint(events),
        keys,
        counts,
        {"median_lead_seconds": "lead"},
        [0.5],
    )
    return scores.withColumn("median_lead_seconds", col("median_lead_seconds")[0])


def _get_outage_intervals(incidents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return outages opened within the windows' time range, each with its alert-matching interval ``[since, until)``."""
    time_range = windows.agg(array(F.min("ts"), F.max("ts"))).scalar()
    opened_at = col("opened_at")
    closed_at = coalesce("closed_at", timestamp_literal(datetime.max - MICROSECOND))
    return incidents.filter(
        (col("kind") == "outage")
        & opened_at.between(time_range[0], time_range[1])
        & (closed_at > opened_at)
    ).select(
        *SERVICE_KEY,
        opened_at,
        (opened_at - MAX_ALERT_LEAD_SECONDS).alias("since"),
        (closed_at + MICROSECOND).alias("until")
    )


def _explode_policies(df: DataFrame) -> DataFrame:
    return df.withColumn("policy", explode(lit(list(POLICIES))))


def _with_lead_time(outages: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the seconds from the first matching alert to ``opened_at``. Time is reversed so the as-of join looks forward."""
    keys = ["application_id", "policy", "scope"]
    service_id = col("service_id").cast("string")
    probes = outages.withColumns(
        {"scope": coalesce(service_id, lit("all")), "asked_at": _reverse_time("since")}
    )
    alert_events = alerts.withColumns(
        {"since": _reverse_time("raised_at"), "value": _reverse_time("raised_at")}
    )
    alert_events = alert_events.withColumn(
        "scope", explode(array(service_id, lit("all")))
    )
    joined = join_as_of(
        probes,
        build_timeline(alert_events, probes, keys, "asked_at"),
        keys,
        "asked_at",
        "found",
    )
    lead_seconds = (
        (col("opened_at") - _reverse_time("found")).cast("decimal(18,6)").cast("double")
    )
    return joined.withColumn(
        "lead", when(_reverse_time("found") < col("until"), lead_seconds)
    )


def _reverse_time(time_column: str) -> Column:
    return timestamp_literal(ORIGIN) + (
        timestamp_literal(datetime.max) - col(time_column)
    )
