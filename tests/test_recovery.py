"""Tests for recovery from partial writes and for conflicts between jobs that share tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest

from hourwise.operators.versions import current_features
from hourwise.plans import upkeep
from hourwise.plans.archive import (
    ARCHIVE,
    archive_old_days,
    aggregate_to_daily,
    build_daily_history,
)
from hourwise.plans.backfill import LEDGER, backfill
from hourwise.plans.publish import import_features
from hourwise.plans.refresh import refresh
from hourwise.plans.repair import repair
from hourwise.plans.schedule import catch_up
from hourwise.schemas import (
    FEATURE_KEY,
    FEATURES,
    INGESTED_WINDOWS,
    WINDOWS,
    SchemaMismatch,
)
from hourwise.sources import layouts
from hourwise.sources import table as table_module
from hourwise.sources.layouts import Layout
from hourwise.sources.table import MixedWritersError, Table
from hourwise.sources.warehouse import Warehouse
from hourwise.streaming.delivery import run_available_now, read_parquet_stream
from hourwise.streaming.features import closed_hours
from tests.comparison import assert_same_rows
from tests.rows import (
    EXAMPLE_WINDOWS,
    at,
    make_complete_hour,
    feature,
    make_df,
    values,
    window,
)

TWO_PROJECT_WINDOWS = [
    window(at(hour), project_id=project) for hour in range(4) for project in (1, 2)
]


class SimulatedKill(BaseException):
    """Simulates a process kill. Extends BaseException to bypass `except Exception` handlers."""


@pytest.fixture
def torn(monkeypatch):
    """Return a context manager in which the first append writes only project 1, then kills the job."""

    @contextmanager
    def simulate_partial_write() -> Iterator[None]:
        original_append = Table.append

        def partial_append(table, df):
            original_append(table, df.filter("project_id = 1"))
            raise SimulatedKill

        with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
            patch.setattr(Table, "append", partial_append)
            yield

    return simulate_partial_write


@pytest.fixture
def scanned(monkeypatch) -> list[str]:
    """Return a list that records the name of each directory scanned in a partitioned table."""
    scanned_dirs, original_scan = [], Table._scan

    def record_scan(table, *paths, **options):
        scanned_dirs.extend(
            Path(path).name for path in paths if table.layout.partitioning
        )
        return original_scan(table, *paths, **options)

    monkeypatch.setattr(Table, "_scan", record_scan)
    return scanned_dirs


def read_window_counts(features: Table):
    return values(
        current_features(features.read(), FEATURE_KEY),
        "ts_hour",
        "project_id",
        "total_windows",
    )


def expected_window_counts(*hours):
    return [(at(hour), project, 1) for hour in hours for project in (1, 1, 2, 2)]


def test_refresh_recovers_from_partial_write_with_different_chunk_size(warehouse, torn):
    tables = warehouse(TWO_PROJECT_WINDOWS)
    with torn():
        refresh(tables, chunk_hours=2)
    assert tables.features.read().count() == 4

    run = refresh(tables, chunk_hours=1)
    assert (run.status, run.first_hour_processed, run.total_hours_processed) == (
        "success",
        at(0),
        3,
    )
    assert read_window_counts(tables.features) == expected_window_counts(0, 1, 2)
    assert (refresh(tables).status, tables.features.read().count()) == (
        "up_to_date",
        16,
    )


def test_up_to_date_refresh_recovers_partial_backfill_before_cursor(
    warehouse, table, torn
):
    tables = warehouse(TWO_PROJECT_WINDOWS, make_complete_hour(at(2)))
    with torn():
        backfill(tables.source, tables.features, table(LEDGER), at(0), at(1))
    assert refresh(tables).status == "up_to_date"
    assert read_window_counts(tables.features)[:-2] == expected_window_counts(0)


def test_repair_reprocesses_hour_after_partial_write(warehouse, torn):
    tables = warehouse(TWO_PROJECT_WINDOWS[:2], make_complete_hour(at(2)))
    with torn():
        repair(tables.source, tables.features)
    assert values(repair(tables.source, tables.features), "ts_hour") == [(at(0),)]
    assert read_window_counts(tables.features)[:-2] == expected_window_counts(0)


def test_catch_up_recovers_from_partial_write_without_duplicates(warehouse, torn):
    tables = warehouse(TWO_PROJECT_WINDOWS)
    with torn():
        catch_up(tables, at(9))
    catch_up(tables, at(9))
    assert values(
        tables.features.read(), "ts_hour", "project_id", "total_windows"
    ) == expected_window_counts(0, 1, 2)
    assert tables.audit.read().count() == 4


def test_ensure_restores_staged_partition_after_killed_compaction_without_duplicates(
    spark, table
):
    features = table(layouts.FEATURES, [feature(at(5))])
    staging = Table(spark, f"{features.path}/.spark-staging-1", layouts.FEATURES)
    staging.append(make_df(spark, FEATURES, [feature(at(0))]))
    features.append(make_df(spark, FEATURES, [feature(at(1))]))
    assert values(features.ensure().read(), "ts_hour") == [(at(0),), (at(1),), (at(5),)]


def test_rejects_mixed_streaming_and_batch_writers(spark, warehouse, table, tmp_path):
    windows_stream = read_parquet_stream(
        spark, table(Layout(WINDOWS), EXAMPLE_WINDOWS).path, WINDOWS
    )
    batch_table = table(layouts.FEATURES, make_complete_hour(at(0)))
    for create_writer in (closed_hours, lambda stream, features: features.sink(stream)):
        with pytest.raises(MixedWritersError):
            create_writer(windows_stream, batch_table)
    assert upkeep.compact(batch_table) == ["202401"]

    tables = warehouse(EXAMPLE_WINDOWS)
    run_available_now(
        closed_hours(windows_stream, tables.features), str(tmp_path / "checkpoint")
    )
    streamed_files = tables.features.files()
    for job in (lambda: refresh(tables), lambda: upkeep.compact(tables.features)):
        with pytest.raises(MixedWritersError):
            job()
    assert (
        tables.features.files() == streamed_files
        and not Path(tables.audit.path).exists()
    )


def test_late_hours_for_archived_day_are_counted_exactly_once(spark, table):
    def make_latency_feature(hour, latency, requests, **overrides):
        return feature(
            at(hour),
            "latency",
            avg_latency=latency,
            total_requests=requests,
            **overrides,
        )

    def append_and_archive(*rows):
        features.append(make_df(spark, FEATURES, rows))
        archive_old_days(features, archive)
        assert values(features.read(), "ts_hour") == [(at(999),)]
        return values(
            archive.read(), "hours", "total_windows", "bad_windows", "avg_latency"
        )

    features = table(layouts.FEATURES, [feature(at(999))])
    archive = table(ARCHIVE)
    assert append_and_archive(
        make_latency_feature(-2, 100.0, 10), make_latency_feature(-1, None, 50)
    ) == [(2, 24, 0, 100)]
    duplicate_hour = make_latency_feature(-1, None, 50, updated_at=at(2000))
    assert append_and_archive(
        make_latency_feature(0, 500.0, 30, bad_windows=12), duplicate_hour
    ) == [(3, 36, 12, 400)]
    assert append_and_archive(
        *(make_latency_feature(hour, 1.0, 1) for hour in (-2, -1, 0))
    ) == [(3, 36, 12, 400)]
    assert append_and_archive(
        *(
            make_latency_feature(hour, 7.0, 1, updated_at=at(3000))
            for hour in (-2, -1, 0, 1)
        )
    ) == [(4, 48, 0, 7)]


def test_refresh_and_repair_do_not_republish_archived_days(warehouse, table):
    tables = warehouse(
        [window(at(hour)) for hour in (0, 1, 50, 51)],
        [*make_complete_hour(at(0)), feature(at(50))],
    )
    archive = table(ARCHIVE)
    archive_old_days(tables.features, archive, retention_days=1)
    archived_rows = archive.read().collect()

    assert upkeep.run_maintenance(
        tables, archive, retention_days=9
    ).first_hour_processed == at(26)
    assert repair(tables.source, tables.features).isEmpty()
    assert_same_rows(archive.read().collect(), archived_rows)
    assert aggregate_to_daily(tables.features.read()).count() == 2
    history_df = build_daily_history(tables.features, archive).filter(
        "metric = 'latency'"
    )
    assert values(history_df, "day", "tier", "total_windows") == [
        (at(0).date(), "archive", 12),
        (at(50).date(), "hourly", 1),
    ]


def test_incremental_refresh_prunes_old_partitions_and_writes_version_newer_than_import(
    spark, warehouse, scanned
):
    tables = warehouse(
        [window(at(hour)) for hour in (-900, 30, 60, 61)], make_complete_hour(at(-900))
    )
    refresh(tables, chunk_hours=None)
    import_features(
        make_df(spark, FEATURES, [feature(at(-900), updated_at=datetime(2999, 1, 1))]),
        tables.features,
    )
    tables.source.append(make_df(spark, INGESTED_WINDOWS, [window(at(62))]))

    scanned.clear()
    assert refresh(tables).total_hours_processed == 1
    assert set(scanned) == {"ts_month=202402", "ts_day=2024-02-02", "ts_day=2024-02-03"}
    assert values(tables.features.between(at(61), at(62)), "updated_at")[0] == (
        datetime(2999, 1, 1, 0, 0, 1),
    )


def test_outlier_timestamps_do_not_cause_extra_source_listings(warehouse, monkeypatch):
    tables = warehouse(
        [window(ts) for ts in (datetime(1970, 1, 1), at(0), datetime(2099, 1, 1))]
    )
    listed_paths = []
    original_partition_labels = table_module.partition_labels

    def record_listing(spark, folder, column):
        listed_paths.append(folder)
        return original_partition_labels(spark, folder, column)

    monkeypatch.setattr(table_module, "partition_labels", record_listing)
    assert (
        refresh(tables).batch_count
        == (datetime(2099, 1, 1) - datetime(1970, 1, 1)).days
    )
    assert (
        listed_paths.count(tables.source.path) <= 5
        and tables.features.read().count() == 4
    )


def test_subsequent_catch_up_prunes_partitions_before_cursor(warehouse, scanned):
    tables = warehouse([window(at(hour)) for hour in (0, 30, 31, 32)])
    catch_up(tables, at(31, 30))
    scanned.clear()
    catch_up(tables, at(99))
    assert set(scanned) == {"ts_month=202402", "ts_day=2024-02-02"}
    assert (tables.features.read().count(), tables.audit.read().count()) == (6, 33)


def test_missing_ingested_at_raises_in_catch_up_and_warns_in_repair(
    spark, table, caplog
):
    base_tables = (
        table(layouts.SOURCE, EXAMPLE_WINDOWS),
        table(layouts.FEATURES, make_complete_hour(at(1))),
        table(layouts.AUDIT),
    )
    tables = Warehouse.at(spark, *(base_table.path for base_table in base_tables))
    with pytest.raises(SchemaMismatch, match="ingested_at"):
        catch_up(tables, at(99))
    with caplog.at_level(logging.WARNING):
        assert values(repair(tables.source, tables.features), "ts_hour", "reason") == [
            (at(0), "missing")
        ]
    assert "no ingested_at" in caplog.text
