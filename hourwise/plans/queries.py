"""Batch jobs exposed as named queries over a directory of input tables.

Each query runs its job against new tables in the shared scratch space and reads back the result.
Jobs that modify an existing table work on a copy, so the inputs are never modified.
"""

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from hourwise import schemas
from hourwise.functions.aggregates import sum_or_zero
from hourwise.functions.objectives import LATENCY, SUCCESS_RATE, Metric
from hourwise.functions.time import DAY, WEEK, floor_to_period, month_key, period_number
from hourwise.operators import requests
from hourwise.operators.feed import ACCEPTED
from hourwise.operators.progress import filter_closed_windows
from hourwise.operators.queries import RANGE_END, RANGE_START
from hourwise.operators.rollup import DAILY_FEATURES, daily_rollup
from hourwise.operators.versions import current_features, is_newer_than
from hourwise.plans import (
    deliveries,
    export,
    identity,
    ingest,
    status,
    upkeep,
    validation,
)
from hourwise.plans.archive import (
    ARCHIVE,
    ARCHIVE_KEY,
    DAY_MEASURES,
    archive_old_days,
    build_daily_history,
)
from hourwise.plans.backfill import LEDGER, backfill, with_chunk
from hourwise.plans.publish import CHUNK_HOURS, publish_range
from hourwise.plans.refresh import refresh
from hourwise.plans.repair import SERVICE_HOUR, repair
from hourwise.plans.schedule import catch_up
from hourwise.reports.recovery import filter_partially_written_hours, recovery_summary
from hourwise.sources import layouts
from hourwise.sources.dataset import Dataset, create_scratch_table
from hourwise.sources.folders import reliable_checkpoint, create_scratch_folder
from hourwise.sources.layouts import ByMonth, Layout
from hourwise.sources.loads import staged_loads
from hourwise.sources.warehouse import (
    ALL_VERSIONS,
    CURRENT_ROWS,
    Warehouse,
    register_tables,
)

BACKFILL_END = datetime(2025, 3, 1, 11)

DAILY = Layout(DAILY_FEATURES, ByMonth("day"), order=(*schemas.SERIES_KEY, "day"))

_RUN_METADATA_COLUMNS = ("run_id", "started_at", "finished_at", "duration_seconds")


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial refresh in a single commit and return both metrics for every service and closed hour."""
    tables = Warehouse.in_scratch(Dataset(spark, data_dir).source_table())
    refresh(tables, chunk_hours=None)
    return tables.features.read()


def incremental_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current features after one incremental refresh; ``written_now`` flags the rows it wrote."""
    data = Dataset(spark, data_dir)
    tables = Warehouse.copied_from(data)
    refresh(tables)
    return current_features(tables.features.read()).withColumn(
        "written_now", is_newer_than(data.features())
    )


def chunked_backfill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = BACKFILL_END,
    chunk_hours: int = CHUNK_HOURS,
) -> DataFrame:
    """Pause a backfill after two chunks, resume it, and return the current features with the ``chunk`` that wrote each."""
    data = Dataset(spark, data_dir)
    features = data.copy_of_features()
    ledger = create_scratch_table(spark, "ledger", LEDGER)
    backfill(
        data.source_table(), features, ledger, start, end, chunk_hours, max_chunks=2
    )
    backfill(data.source_table(), features, ledger, start, end, chunk_hours)
    return with_chunk(current_features(features.read()), ledger.read())


def resume_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the recovery of partially written hours when the restart is itself interrupted after one commit."""
    data = Dataset(spark, data_dir)
    tables = Warehouse.copied_from(data)
    if refresh(tables, max_chunks=1) is None:
        refresh(tables)
    return recovery_summary(data.features(), tables.features.read())


def resume_partial_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows for partially written hours after a refresh completes them."""
    data = Dataset(spark, data_dir)
    tables = Warehouse.copied_from(data)
    refresh(tables, chunk_hours=None)
    recovered = filter_partially_written_hours(tables.features.read(), data.features())
    return current_features(recovered).select(*schemas.UNVERSIONED_FEATURES.names)


def scheduled_refreshes(
    spark: SparkSession, data_dir: str, until: datetime = datetime.max
) -> DataFrame:
    """Return the features that hourly refreshes would have published as the source rows arrived."""
    tables = Warehouse.in_scratch(Dataset(spark, data_dir).source_table())
    catch_up(tables, until)
    return tables.features.read()


def rollup_success_rate(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Roll up only the success-rate metric for a range of hours."""
    return _publish_metric(Dataset(spark, data_dir), SUCCESS_RATE, start, end)


def rollup_latency(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Roll up only the latency metric for a range of hours."""
    return _publish_metric(Dataset(spark, data_dir), LATENCY, start, end)


def compact_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feature table and return each remaining row with its partition."""
    features = Dataset(spark, data_dir).copy_of_features()
    upkeep.compact(features)
    return features.read().withColumn("ts_month", month_key("ts_hour"))


def archive_old_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move expired days out of the hourly table and return the daily archive."""
    archive = create_scratch_table(spark, "archive", ARCHIVE)
    archive_old_days(Dataset(spark, data_dir).copy_of_features(), archive)
    return archive.read().select(*ARCHIVE_KEY, *DAY_MEASURES.names)


def feature_table_upkeep(
    spark: SparkSession, data_dir: str, retention_days: int = 6
) -> DataFrame:
    """Return each series' daily history across the archive and hourly table after two full maintenance cycles."""
    tables = Warehouse.copied_from(Dataset(spark, data_dir))
    archive = create_scratch_table(spark, "archive", ARCHIVE)
    for _ in range(2):
        upkeep.run_maintenance(tables, archive, retention_days)
    return build_daily_history(tables.features, archive)


def named_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals from the catalog tables at three stages: initially, after a refresh and after a backfill."""
    tables = Warehouse.copied_from(Dataset(spark, data_dir))
    database = f"hourwise_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{folder}}",
        folder=create_scratch_folder(spark, "database"),
    )
    try:
        register_tables(tables.features, tables.audit, database)
        snapshots = [_snapshot_catalog_totals(spark, database, 1)]
        refresh(tables)
        snapshots.append(_snapshot_catalog_totals(spark, database, 2))
        backfill(
            tables.source,
            tables.features,
            create_scratch_table(spark, "ledger", LEDGER),
            RANGE_START,
            BACKFILL_END,
        )
        snapshots.append(_snapshot_catalog_totals(spark, database, 3))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return reduce(DataFrame.unionByName, snapshots)


def export_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's JSON line for a serving database, or the reason it was quarantined."""
    folder = create_scratch_folder(spark, "export")
    quarantine = create_scratch_table(spark, "quarantine", export.REJECTED_FEATURES)
    export.export_json_lines(hourly_features(spark, data_dir), folder, quarantine)
    return (
        export.read_json_lines(spark, folder)
        .withColumn("verdict", lit(export.EXPORTED))
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .select(*schemas.FEATURE_KEY, "verdict", "fault_column", "line")
    )


def repair_stale_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stale hours up to the cursor and return the rows written, each with its ``reason``."""
    data = Dataset(spark, data_dir)
    features = data.copy_of_features()
    stale_hours = repair(data.source_table(), features)
    repaired = current_features(features.read().filter(is_newer_than(data.features())))
    return repaired.join(stale_hours, SERVICE_HOUR).select(
        *schemas.FEATURES.names, "reason"
    )


def ingest_metrics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the verdict and typed values of every line, accepted or quarantined."""
    windows = create_scratch_table(spark, "windows", ingest.FEED_WINDOWS)
    quarantine = create_scratch_table(spark, "quarantine", ingest.REJECTED_LINES)
    ingest.ingest_feed(Dataset(spark, data_dir).feed(), windows, quarantine)
    return (
        windows.read()
        .withColumn("verdict", lit(ACCEPTED))
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .select("line_id", "verdict", *schemas.WINDOWS.names)
    )


def feed_to_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly features from the raw feed."""
    tables = Warehouse.in_scratch(
        create_scratch_table(spark, "windows", ingest.FEED_WINDOWS)
    )
    quarantine = create_scratch_table(spark, "quarantine", ingest.REJECTED_LINES)
    ingest.feed_to_features(
        Dataset(spark, data_dir).feed(), tables, quarantine, chunk_hours=None
    )
    return tables.features.read()


def validate_source_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split windows into valid and quarantined rows and return violation counts per application and day."""
    raw_windows = spark.read.parquet(Dataset(spark, data_dir).path("metrics_5m"))
    validated = create_scratch_table(spark, "validated", layouts.INGESTED_SOURCE)
    return validation.validate(
        raw_windows,
        validated,
        create_scratch_table(spark, "quarantine", validation.INVALID_WINDOWS),
    )


def upsert_source_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert windows in one batch per ingestion day and return the latest delivery of each."""
    latest = create_scratch_table(spark, "latest-windows", deliveries.LATEST_WINDOWS)
    with staged_loads(
        Dataset(spark, data_dir).windows(), period_number("ingested_at", DAY)
    ) as batches:
        for batch in batches.values():
            deliveries.upsert_windows(batch, latest)
    return latest.read()


def service_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's latest features, upserted into the serving table in weekly batches by ``updated_at``."""
    serving_table = create_scratch_table(spark, "status", status.STATUS)
    with staged_loads(
        Dataset(spark, data_dir).features(), period_number("updated_at", WEEK)
    ) as batches:
        for batch in batches.values():
            status.update_status(batch, serving_table)
    return serving_table.read()


def service_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the history of each service's name and project."""
    history = create_scratch_table(spark, "identity-history", identity.IDENTITY_HISTORY)
    identity.publish_identity_history(Dataset(spark, data_dir).windows(), history)
    return history.read()


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the features for every closed UTC day."""
    closed_windows = filter_closed_windows(
        Dataset(spark, data_dir).windows(), lambda ts: floor_to_period(ts, DAY)
    )
    return create_scratch_table(
        spark, "daily-features", DAILY, daily_rollup(closed_windows)
    ).read()


def windows_from_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a source table by aggregating individual requests into windows."""
    data = Dataset(spark, data_dir)
    source = create_scratch_table(spark, "windows", layouts.SOURCE)
    source.append(
        source.gathered(
            requests.aggregate_requests_to_windows(data.requests(), data.targets())
        )
    )
    return source.read()


def ensure_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``ensure`` on a populated feature table, as every job does at startup, and return its rows."""
    return Dataset(spark, data_dir).copy_of_features().ensure().read()


def ensure_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``ensure`` on the audit table after an initial refresh and return its rows without run IDs or timings."""
    tables = Warehouse.in_scratch(Dataset(spark, data_dir).source_table())
    refresh(tables, chunk_hours=None)
    return tables.audit.ensure().read().drop(*_RUN_METADATA_COLUMNS)


def append_hourly_features(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Append a range to the stored feature versions and return row counts and hour bounds per month and metric."""
    data = Dataset(spark, data_dir)
    features = data.copy_of_features()
    publish_range(data.source_table(), features, start, end)
    return (
        features.read()
        .groupBy(month_key("ts_hour").alias("ts_month"), "metric")
        .agg(
            count("*").alias("feature_rows"),
            F.min("ts_hour").alias("first_hour"),
            F.max("ts_hour").alias("last_hour"),
        )
    )


def append_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored features and return the status, bounds and counters from the run's audit row."""
    tables = Warehouse.copied_from(Dataset(spark, data_dir))
    audit_row = refresh(tables, chunk_hours=None)
    return (
        tables.audit.read()
        .filter(col("run_id") == audit_row.run_id)
        .drop(*_RUN_METADATA_COLUMNS)
    )


def _publish_metric(
    data: Dataset, metric: Metric, start: datetime, end: datetime
) -> DataFrame:
    features = create_scratch_table(data.spark, "features", layouts.FEATURES)
    publish_range(data.source_table(), features, start, end, [metric])
    return features.read()


def _snapshot_catalog_totals(
    spark: SparkSession, database: str, stage: int
) -> DataFrame:
    """Return the current monthly totals, checkpointed so that later writes do not affect them."""
    keys = [
        lit(stage).alias("stage"),
        col("ts_month").cast("int").alias("ts_month"),
        "application_id",
        "metric",
    ]
    totals = (
        sum_or_zero(name).alias(name)
        for name in ("total_windows", "bad_windows", "total_requests")
    )
    current, versions = (
        spark.table(f"{database}.{name}").groupBy(*keys)
        for name in (CURRENT_ROWS, ALL_VERSIONS)
    )
    hour_stats = versions.agg(
        count_distinct("ts_hour").alias("hours"), F.max("ts_hour").alias("last_hour")
    )
    return reliable_checkpoint(
        current.agg(count("*").alias("current_rows"), *totals).join(
            hour_stats, hour_stats.columns[: len(keys)]
        )
    )
