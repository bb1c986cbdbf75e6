from datetime import timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hourwise.functions.objectives import LATENCY
from hourwise.functions.time import to_instant
from hourwise.operators.versions import current_features
from hourwise.plans.backfill import LEDGER, backfill, with_chunk
from hourwise.plans.publish import PublishRangeError, publish_range, split_range
from hourwise.plans.refresh import refresh
from hourwise.plans.repair import repair
from hourwise.plans.schedule import catch_up
from hourwise.schemas import (
    INGESTED_WINDOWS,
    REPLACEMENT_KEY,
    RUNS,
    WINDOWS,
    SchemaMismatch,
)
from hourwise.sources.layouts import Layout
from hourwise.sources.table import Table
from hourwise.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.rows import (
    EXAMPLE_FEATURES,
    EXAMPLE_WINDOWS,
    at,
    make_complete_hour,
    feature,
    make_df,
    values,
    window,
)

OUTCOME_COLUMNS = RUNS.names[3:-1]


def get_run_outcome(run):
    return tuple(run[name] for name in OUTCOME_COLUMNS)


def append_source_windows(tables, *windows):
    tables.source.append(make_df(tables.source.spark, INGESTED_WINDOWS, windows))


def read_current_features(features: Table):
    return current_features(features.read()).drop("updated_at").collect()


def test_refresh_processes_only_newly_closed_hours(warehouse):
    tables = warehouse(EXAMPLE_WINDOWS)
    assert get_run_outcome(refresh(tables)) == (
        "success",
        at(3),
        None,
        at(0),
        at(3),
        4,
        0,
        0,
    )
    assert tables.features.partitions() == ["202401", "202402"]

    append_source_windows(tables, window(at(0, 30)))
    assert get_run_outcome(refresh(tables)) == (
        "up_to_date",
        at(3),
        at(3),
        None,
        None,
        0,
        0,
        0,
    )
    assert_same_rows(
        tables.features.read().drop("updated_at").collect(), EXAMPLE_FEATURES
    )

    append_source_windows(tables, window(at(5)))
    assert get_run_outcome(refresh(tables)) == (
        "success",
        at(4),
        at(3),
        at(4),
        at(4),
        1,
        0,
        0,
    )
    assert tables.features.read().count() == 8
    assert tables.audit.read().select("run_id").distinct().count() == 3


@pytest.mark.parametrize(
    ("windows", "status"), [([], "noop"), ([window(at())], "up_to_date")]
)
def test_run_without_closed_hours_is_audited(warehouse, windows, status):
    tables = warehouse(windows)
    refresh(tables)
    assert tables.features.read().isEmpty()
    assert values(tables.audit.read(), "status", "total_hours_processed") == [
        (status, 0)
    ]


def test_missing_source_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError):
        refresh(warehouse(None))


def test_missing_measure_column_raises_schema_mismatch(spark, tmp_path):
    source_path = str(tmp_path / "with space")
    make_df(spark, WINDOWS, EXAMPLE_WINDOWS).drop("p90_latency").write.parquet(
        source_path
    )
    with pytest.raises(SchemaMismatch, match="p90_latency"):
        Warehouse.at(
            spark, source_path, str(tmp_path / "features"), str(tmp_path / "audit")
        )


@pytest.mark.parametrize(
    ("hours", "mode", "days"), [(23, 0, 0), (24, 1, 1), (49, 1, 2)]
)
def test_counters_include_empty_hours(warehouse, hours, mode, days):
    assert get_run_outcome(refresh(warehouse([window(at()), window(at(hours))])))[
        -3:
    ] == (hours, mode, days)


def test_partially_written_hour_is_superseded_despite_clock_skew(warehouse):
    tables = warehouse(
        EXAMPLE_WINDOWS,
        [
            feature(at(0)),
            *make_complete_hour(at(1)),
            feature(at(3), updated_at=at(900)),
        ],
    )
    assert get_run_outcome(refresh(tables, clock=lambda: at(4)))[2:6] == (
        at(1),
        at(2),
        at(3),
        2,
    )
    assert values(
        current_features(tables.features.read()), "ts_hour", "metric", "total_windows"
    ) == [
        (at(0), "success_rate", 12),
        (at(1), "latency", 12),
        (at(1), "success_rate", 12),
        (at(3), "latency", 1),
        (at(3), "success_rate", 1),
    ]


def test_complete_hour_requires_exactly_two_metrics_across_services(warehouse):
    cross_service_rows = [feature(at(0)), feature(at(0), "latency", service_id=11)]
    tables = warehouse(
        [],
        [*cross_service_rows, *make_complete_hour(at(3)), feature(at(3), "saturation")],
    )
    assert refresh(tables).last_processed_hour_before_run == at(0)


def test_empty_hours_after_cursor_accept_late_rows(warehouse):
    tables = warehouse([window(at(0)), window(at(3))], make_complete_hour(at(0)))
    assert refresh(tables).total_hours_processed == 2
    append_source_windows(tables, window(at(1)))
    assert refresh(tables).total_hours_processed == 2
    assert tables.features.read().count() == 4


def test_failed_chunk_reports_range_skips_audit_and_is_resumed(warehouse, monkeypatch):
    tables = warehouse([window(at(hour)) for hour in (0, 23, 30, 31)])
    original_append = Table.append

    def fail_after_first_append(table, df):
        if table.partitions():
            raise OSError("disk full")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(PublishRangeError) as exc_info:
        patch.setattr(Table, "append", fail_after_first_append)
        refresh(tables)
    assert (exc_info.value.start, exc_info.value.end) == (at(24), at(31))
    assert tables.audit.read().isEmpty()

    assert refresh(tables).first_hour_processed == at(24)
    assert tables.features.read().count() == 6


def test_run_stopped_between_chunks_is_not_audited(warehouse):
    tables = warehouse(EXAMPLE_WINDOWS)
    assert refresh(tables, chunk_hours=2, max_chunks=1) is None
    refresh(tables, chunk_hours=2)
    assert values(tables.audit.read(), "first_hour_processed") == [(at(2),)]
    assert_same_rows(read_current_features(tables.features), EXAMPLE_FEATURES)


def test_unpartitioned_source_in_small_chunks_produces_same_features(
    spark, table, tmp_path
):
    unpartitioned_source = table(Layout(INGESTED_WINDOWS), EXAMPLE_WINDOWS)
    tables = Warehouse.at(
        spark,
        unpartitioned_source.path,
        str(tmp_path / "features"),
        str(tmp_path / "audit"),
    )
    refresh(tables, chunk_hours=1)
    assert_same_rows(read_current_features(tables.features), EXAMPLE_FEATURES)


def test_long_backlog_from_unpartitioned_source_is_committed_in_order(
    spark, table, tmp_path
):
    unpartitioned_source = table(
        Layout(INGESTED_WINDOWS), [window(at(hour)) for hour in (0, 239, 240, 999)]
    )
    tables = Warehouse.at(
        spark,
        unpartitioned_source.path,
        str(tmp_path / "features"),
        str(tmp_path / "audit"),
    )
    assert refresh(tables, max_chunks=10) is None
    assert values(tables.features.read(), "ts_hour") == [
        (at(0),),
        (at(0),),
        (at(239),),
        (at(239),),
    ]


def test_catalog_source_accepts_zoned_timestamps_int_ids_and_missing_ingested_at(
    spark, tmp_path
):
    column_casts = {
        "ts": to_instant("ts"),
        "application_id": col("application_id").cast("int"),
    }
    make_df(spark, WINDOWS, EXAMPLE_WINDOWS).withColumns(
        column_casts
    ).createOrReplaceTempView("zoned_windows")
    tables = Warehouse.at(
        spark,
        "table:zoned_windows",
        str(tmp_path / "features"),
        str(tmp_path / "audit"),
    )
    refresh(tables)
    assert_same_rows(read_current_features(tables.features), EXAMPLE_FEATURES)


def test_rows_within_files_are_sorted_by_replacement_key(warehouse):
    tables = warehouse(
        [window(at(hour), service_id=-i) for i in range(9) for hour in range(5)]
    )
    refresh(tables)
    files = list(Path(tables.features.path).glob("ts_month=*/*.parquet"))
    assert files
    for path in files:
        keys = [
            tuple(row.values())
            for row in pq.read_table(path, columns=list(REPLACEMENT_KEY)).to_pylist()
        ]
        assert keys == sorted(keys)


def test_ranges_are_split_on_utc_hour_boundaries():
    assert [(chunk.start, chunk.end) for chunk in split_range(at(0), at(25), 24)] == [
        (at(0), at(24)),
        (at(24), at(25)),
    ]
    assert split_range(at(1), at(0), 24) == []
    assert split_range(at(2).replace(tzinfo=timezone(timedelta(hours=2))), at(1), None)[
        0
    ].start == at(0)
    with pytest.raises(ValueError, match="whole UTC hour"):
        split_range(at(0, 30), at(2), 24)


def test_publish_range_is_end_exclusive_and_includes_open_hour(warehouse):
    tables = warehouse(EXAMPLE_WINDOWS)
    publish_range(tables.source, tables.features, at(0), at(1), [LATENCY])
    publish_range(tables.source, tables.features, at(4), at(5), [LATENCY])
    assert values(tables.features.read(), "ts_hour", "metric") == [
        (at(0), "latency"),
        (at(4), "latency"),
    ]


def test_backfill_resumes_after_last_chunk_and_skips_open_hour(warehouse, table):
    tables = warehouse(EXAMPLE_WINDOWS, make_complete_hour(at(0)))
    ledger = table(LEDGER)

    def run_backfill(**options):
        return [
            chunk.number
            for chunk in backfill(
                tables.source, tables.features, ledger, at(-2), at(9), 2, **options
            )
        ]

    assert [run_backfill(max_chunks=2), run_backfill(), run_backfill()] == [
        [1, 2],
        [3],
        [],
    ]
    assert_same_rows(read_current_features(tables.features), EXAMPLE_FEATURES)
    lineage_df = with_chunk(
        tables.features.read().filter("metric = 'latency'"), ledger.read()
    )
    assert values(lineage_df, "ts_hour", "chunk") == [
        (at(0), None),
        (at(0), 2),
        (at(1), 2),
        (at(3), 3),
    ]


def test_repair_recomputes_missing_and_stale_hours_once(warehouse):
    windows = [
        window(at(0)),
        window(at(0, 5), ingested_at=at(900)),
        window(at(1)),
        window(at(3)),
        window(at(4)),
    ]
    tables = warehouse(
        windows,
        [
            *make_complete_hour(at(0)),
            feature(at(1)),
            feature(at(2)),
            *make_complete_hour(at(3)),
        ],
    )
    assert repair(tables.source, tables.features, lookback_hours=2).isEmpty()

    stale_df = repair(tables.source, tables.features, clock=lambda: at(5))
    assert values(stale_df, "ts_hour", "reason") == [
        (at(0), "late"),
        (at(1), "missing"),
    ]
    current_df = current_features(tables.features.read()).filter(
        "metric = 'success_rate'"
    )
    assert values(current_df, "ts_hour", "total_windows") == [
        (at(0), 2),
        (at(1), 1),
        (at(2), 12),
        (at(3), 12),
    ]
    assert repair(tables.source, tables.features).isEmpty()


def test_catch_up_in_two_calls_matches_scheduled_refreshes(warehouse):
    windows = [
        window(at(0), ingested_at=at(0, 25)),
        window(at(0, 50), ingested_at=at(1, 25)),
        window(at(1), ingested_at=at(1, 10)),
        window(at(0, 55), ingested_at=at(1, 25, 1)),
        window(at(3), ingested_at=at(3, 5)),
        window(at(30), ingested_at=at(3, 6)),
        window(at(2), ingested_at=at(3, 30)),
        window(at(3, 40), ingested_at=at(3, 45)),
        window(at(4), ingested_at=at(4, 5)),
    ]
    refresh_tables = warehouse([])
    for hour in range(5):
        append_source_windows(
            refresh_tables,
            *(
                row
                for row in windows
                if at(hour - 1, 25) < row["ingested_at"] <= at(hour, 25)
            )
        )
        refresh(refresh_tables, clock=lambda: at(hour, 25), chunk_hours=None)

    catch_up_tables = warehouse(windows)
    catch_up(catch_up_tables, at(3, 24))
    assert (
        values(catch_up_tables.features.read(), "ts_hour", "total_windows")
        == [(at(0), 2)] * 2
    )
    catch_up(catch_up_tables, at(99))
    assert_same_rows(
        catch_up_tables.features.read().collect(),
        refresh_tables.features.read().collect(),
    )
    assert values(
        catch_up_tables.audit.read(), "started_at", *OUTCOME_COLUMNS
    ) == values(refresh_tables.audit.read(), "started_at", *OUTCOME_COLUMNS)
