"""Named report queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hourwise.operators.progress import filter_closed_windows
from hourwise.reports import (
    arrivals,
    attribution,
    backtest,
    baselines,
    breaches,
    budgets,
    compliance,
    dependencies,
    fleet,
    freshness,
    incidents,
    provenance,
    series,
    traffic,
)
from hourwise.sources.dataset import Dataset, create_scratch_table


def pending_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refresh backlog as a dry run, without writing anything."""
    dataset = Dataset(spark, data_dir)
    return freshness.pending_range(dataset.windows(), dataset.features())


def hour_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of stored hours, the cursor position and any gaps before the cursor."""
    return freshness.hour_completeness(Dataset(spark, data_dir).features())


def source_row_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all source rows as deferred, skipped or due for processing."""
    dataset = Dataset(spark, data_dir)
    return freshness.source_row_disposition(dataset.windows(), dataset.features())


def refresh_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refresh runs, missed hours, catch-up runs and timeliness per day."""
    dataset = Dataset(spark, data_dir)
    return freshness.refresh_health(dataset.runs(), dataset.features())


def feature_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored features with the current source to find missing, orphaned or stale rows."""
    dataset = Dataset(spark, data_dir)
    return provenance.reconcile(dataset.windows(), dataset.features())


def project_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service-hours where features from different projects overwrite each other."""
    return provenance.find_project_collisions(Dataset(spark, data_dir).windows())


def feature_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between successive versions of each feature row."""
    return provenance.build_change_feed(Dataset(spark, data_dir).features())


def feature_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each feature table write to its run in the audit table."""
    dataset = Dataset(spark, data_dir)
    return provenance.run_lineage(dataset.features(), dataset.runs())


def feature_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored features with inconsistent values or unusual window counts, per day."""
    return provenance.check_integrity(Dataset(spark, data_dir).features())


def missing_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges in which a service sent no windows."""
    return arrivals.find_window_gaps(Dataset(spark, data_dir).windows())


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag and report how many windows each lateness threshold would miss."""
    return arrivals.lag_profile(Dataset(spark, data_dir).windows())


def rows_lost_to_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that hourly refreshes never publish, per application and day."""
    return arrivals.count_rows_missed_by_schedule(Dataset(spark, data_dir).windows())


def fast_clock_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services with clock skew, whose future-dated windows can close hours early for all services."""
    return arrivals.detect_clock_skew(Dataset(spark, data_dir).windows())


def breached_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breached windows that make up the ``bad_windows`` counts."""
    return breaches.breached_windows(Dataset(spark, data_dir).windows())


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive breached windows into episodes, with time to recovery and time between episodes."""
    return breaches.find_breach_episodes(Dataset(spark, data_dir).windows())


def worst_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three worst services per week, application and metric."""
    return breaches.worst_services(Dataset(spark, data_dir).features())


def recurring_breach_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours of day in which a service repeatedly breaches its SLO."""
    return breaches.find_recurring_breach_hours(Dataset(spark, data_dir).features())


def error_budget_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date error budget consumption per service and hour."""
    return budgets.compute_burndown(Dataset(spark, data_dir).windows())


def burn_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the times at which a service's burn rate triggers a page or a ticket."""
    return budgets.burn_alerts(Dataset(spark, data_dir).windows())


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest burn-rate alerts against incidents for precision, recall and detection time."""
    dataset = Dataset(spark, data_dir)
    return backtest.backtest_alerts(dataset.windows(), dataset.incidents())


def monthly_slo_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SLO compliance per service and month."""
    return compliance.monthly_compliance(Dataset(spark, data_dir).features())


def attainable_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strictest targets each service would have met for 95% of its windows and of its traffic."""
    return compliance.attainable_targets(Dataset(spark, data_dir).windows())


def rejudge_with_configured_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between reported and configured targets, and whether they change the breach status."""
    dataset = Dataset(spark, data_dir)
    return compliance.reevaluate_breaches(dataset.windows(), dataset.targets())


def fleet_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate health metrics per closed hour at the application, project and fleet levels."""
    return fleet.hourly_totals(
        filter_closed_windows(Dataset(spark, data_dir).windows())
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rate quantiles per application over the full period."""
    return fleet.rate_quantiles(Dataset(spark, data_dir).windows())


def co_breach_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of services in the same application with co-occurring breaches."""
    return dependencies.co_breach_pairs(Dataset(spark, data_dir).windows())


def failure_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services linked directly or transitively by co-occurring breaches."""
    return dependencies.failure_domains(Dataset(spark, data_dir).windows())


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling and lag features for each hourly feature row."""
    return series.rolling_features(Dataset(spark, data_dir).features())


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's week-over-week change, using the hours present in both weeks."""
    return series.week_over_week(Dataset(spark, data_dir).features())


def wide_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot both metrics into a gap-filled hourly series for charts and models."""
    return series.wide_series(Dataset(spark, data_dir).features())


def seasonal_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the table of baselines per service, weekday and hour."""
    baselines_table = create_scratch_table(
        spark, "seasonal-baselines", baselines.SEASONAL_BASELINES
    )
    baselines_table.replace(
        baselines.seasonal_baselines(Dataset(spark, data_dir).features())
    )
    return baselines_table.read()


def baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly latency or traffic anomalies relative to the same hour on recent days."""
    return baselines.detect_anomalies(Dataset(spark, data_dir).features())


def latency_trend_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's latency trend over time and its sensitivity to load."""
    return baselines.latency_trend(Dataset(spark, data_dir).features())


def latency_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute an application's day-over-day latency change to its services' latency and traffic share."""
    return attribution.latency_attribution(Dataset(spark, data_dir).features())


def feature_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in the last week's rates, traffic and latency against earlier data."""
    return baselines.distribution_drift(Dataset(spark, data_dir).features())


def true_hourly_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly latency percentiles and the error in the rollup's approximate p90."""
    return traffic.true_hourly_latency(Dataset(spark, data_dir).requests())


def approx_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per hour, day and month from stored hourly sketches."""
    summaries = traffic.latency_summaries(Dataset(spark, data_dir).requests())
    return traffic.latency_percentiles(
        create_scratch_table(
            spark, "latencies", traffic.LATENCY_SUMMARIES, summaries
        ).read()
    )


def approx_affected_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct callers, overall and with failures, per day and trailing week from stored daily sketches."""
    summaries = traffic.caller_summaries(Dataset(spark, data_dir).requests())
    return traffic.caller_counts(
        create_scratch_table(
            spark, "callers", traffic.CALLER_SUMMARIES, summaries
        ).read()
    )


def heavy_failing_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the callers that account for a large share of an application's failed requests."""
    return traffic.heavy_failing_callers(Dataset(spark, data_dir).requests())


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the services, windows and requests affected by each incident."""
    dataset = Dataset(spark, data_dir)
    return incidents.compute_incident_impact(dataset.incidents(), dataset.windows())


def compliance_outside_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly breach ratios, excluding planned maintenance."""
    dataset = Dataset(spark, data_dir)
    return incidents.compliance_outside_maintenance(
        dataset.windows(), dataset.incidents()
    )
