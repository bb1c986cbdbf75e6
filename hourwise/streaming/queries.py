"""Named queries that run the streaming jobs over a directory of input tables.

Each query replays the stored rows unchanged through its job, restarting the stream between
input batches, and returns the job's output from a new table in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from hourwise.plans.ingest import FEED_WINDOWS, REJECTED_LINES
from hourwise.schemas import SERVICE_KEY
from hourwise.sources import layouts
from hourwise.sources.dataset import Dataset, create_scratch_table
from hourwise.streaming import alerts, evidence, features, feed, health, silence
from hourwise.streaming.batches import MicroBatchState
from hourwise.streaming.delivery import ReplaySource, replay, create_stream_session

_SUCCESS_COLUMNS = ("success_rate", "success_target")
_RESPONSE_COLUMNS = ("response_success_rate", "response_target_percent")


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly features, emitted once when each hour closes."""
    features_table = create_scratch_table(spark, "features", layouts.FEATURES)
    replay(
        lambda windows: features.closed_hours(windows, features_table),
        ReplaySource(Dataset(spark, data_dir).windows(), "ts"),
    )
    return features_table.read()


def stream_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feature table after replaying all windows, including late ones, in arrival order."""
    log_table = create_scratch_table(spark, "window-log", features.WINDOW_LOG)
    features_table = create_scratch_table(
        spark, "live-features", features.LIVE_FEATURES
    )
    source = ReplaySource(Dataset(spark, data_dir).windows(), "ingested_at")
    replay(
        lambda windows: features.live_features(windows, log_table, features_table),
        source,
    )
    return features_table.read()


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid record for each window in the raw feed."""
    windows_table = create_scratch_table(spark, "windows", FEED_WINDOWS)
    quarantine_table = create_scratch_table(spark, "quarantine", REJECTED_LINES)
    source = ReplaySource(Dataset(spark, data_dir).feed(), "line_id")
    replay(
        lambda lines: feed.ingest_feed(lines, windows_table, quarantine_table), source
    )
    return windows_table.read()


def stream_sliding_burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's error budget burn rate over one-hour windows sliding every 15 minutes."""
    burn_rates_table = create_scratch_table(spark, "burn-rates", health.BURN_RATES)
    rates_df = (
        Dataset(spark, data_dir)
        .windows()
        .select("application_id", "ts", "total_count", *_SUCCESS_COLUMNS)
    )
    replay(
        lambda windows: health.write_sliding_burn_rates(windows, burn_rates_table),
        ReplaySource(rates_df, "ts"),
    )
    return burn_rates_table.read()


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert state transition (raised or cleared) for each service."""
    state = MicroBatchState(
        create_scratch_table(spark, "alert-state", alerts.ALERT_STATE)
    )
    alert_log_table = create_scratch_table(spark, "alert-log", alerts.ALERT_LOG)
    rates_df = (
        Dataset(spark, data_dir).windows().select(*SERVICE_KEY, "ts", *_SUCCESS_COLUMNS)
    )
    replay(
        lambda windows: alerts.write_alert_transitions(windows, state, alert_log_table),
        ReplaySource(rates_df, "ts"),
    )
    return alert_log_table.read()


def stream_silent_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period in which a service reported no data for more than 30 minutes."""
    state = MicroBatchState(
        create_scratch_table(spark, "last-seen", silence.LAST_SEEN_STATE)
    )
    silences_table = create_scratch_table(spark, "silences", silence.SILENCES)
    arrivals_df = Dataset(spark, data_dir).windows().select(*SERVICE_KEY, "ingested_at")
    replay(
        lambda windows: silence.detect_silent_services(windows, state, silences_table),
        ReplaySource(arrivals_df, "ingested_at"),
    )
    return silences_table.read()


def stream_baseline_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows whose p90 latency is more than twice the service's baseline for that hour of day."""
    dataset = Dataset(spark, data_dir)
    baselines_table = create_scratch_table(
        spark,
        "baselines",
        health.LATENCY_BASELINES,
        health.compute_latency_baselines(dataset.features()),
    )
    deviations_table = create_scratch_table(spark, "deviations", health.DEVIATIONS)
    source = ReplaySource(
        dataset.windows().select(*SERVICE_KEY, "ts", "p90_latency"), "ts"
    )
    replay(
        lambda windows: health.write_baseline_deviations(
            windows, baselines_table.read(), deviations_table
        ),
        source,
    )
    return deviations_table.read()


def stream_requests_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly success metrics aggregated directly from the request stream."""
    hourly_table = create_scratch_table(spark, "request-hours", health.REQUEST_HOURS)
    requests_df = (
        Dataset(spark, data_dir)
        .requests()
        .select("request_id", *SERVICE_KEY, "ts", "status_code")
    )
    replay(
        lambda requests: health.write_hourly_request_metrics(requests, hourly_table),
        ReplaySource(requests_df, "ts"),
    )
    return hourly_table.read()


def stream_ticket_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bad windows around the time each ticket was opened, with their lead times."""
    dataset = Dataset(spark, data_dir)
    evidence_table = create_scratch_table(spark, "evidence", evidence.EVIDENCE)
    replay(
        lambda windows, tickets: evidence.write_ticket_evidence(
            windows, tickets, evidence_table
        ),
        ReplaySource(
            dataset.windows().select(
                *SERVICE_KEY, "ts", *_SUCCESS_COLUMNS, *_RESPONSE_COLUMNS
            ),
            "ts",
        ),
        ReplaySource(dataset.incidents().drop("summary", "closed_at"), "opened_at"),
    )
    return evidence_table.read()
