from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hourwise.operators.versions import current_features
from hourwise.plans import deliveries, identity, status, upkeep, validation
from hourwise.plans.archive import (
    ARCHIVE,
    archive_old_days,
    drop_hours_before,
    write_archive,
)
from hourwise.schemas import FEATURES, INGESTED_WINDOWS, SchemaMismatch
from hourwise.sources import layouts
from hourwise.sources import table as table_module
from hourwise.sources.layouts import Layout
from hourwise.sources.table import Table
from tests.comparison import assert_same_rows
from tests.rows import at, feature, make_df, values, window

FEATURE_VERSIONS = [
    feature(at(0), "latency", avg_latency=5.0),
    feature(at(0), "latency", updated_at=at(9)),
    feature(at(0), "latency", service="Checkout"),
    feature(at(3), project_id=0),
    feature(at(3)),
    feature(at(3)),
]


def files(table: Table, partition: str = "*") -> set[Path]:
    return set(Path(table.path).glob(f"{partition}/**/*.parquet"))


def test_compaction_keeps_latest_rows_intact_and_resumes_between_months(table):
    features = table(layouts.FEATURES, FEATURE_VERSIONS)
    current_rows = current_features(features.read()).collect()

    upkeep.compact(features, ["202401"])
    assert features.read().count() == 5
    assert_same_rows(current_features(features.read()).collect(), current_rows)

    assert upkeep.compact(features) == ["202402"]
    assert_same_rows(features.read().collect(), current_rows)
    assert values(features.read(), "project_id", "avg_latency") == [(100, None)] * 3


def test_compaction_skips_unchanged_partitions(spark, table):
    features = table(layouts.FEATURES, FEATURE_VERSIONS)
    upkeep.compact(features)
    features.append(make_df(spark, FEATURES, FEATURE_VERSIONS[:1]))
    assert [upkeep.compact(features), upkeep.compact(features)] == [["202401"], []]
    assert features.read().count() == 3


def test_compacted_files_have_disjoint_application_id_ranges(table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    features = table(
        layouts.FEATURES,
        [feature(at(0), application_id=app_id) for app_id in range(40)],
    )
    upkeep.compact(features)
    ranges = sorted(
        pq.read_table(path)["application_id"].to_pylist() for path in files(features)
    )
    assert len(ranges) > 1 and sum(ranges, []) == list(range(40))


def test_compaction_rejects_unpartitioned_feature_table(spark, table):
    unpartitioned_table = Table(
        spark, table(Layout(FEATURES), FEATURE_VERSIONS).path, layouts.FEATURES
    )
    with pytest.raises(ValueError, match="not partitioned"):
        upkeep.compact(unpartitioned_table)


def test_externally_created_table_is_not_overwritten(spark, table):
    unowned_table = table(layouts.FEATURES)
    make_df(spark, FEATURES, FEATURE_VERSIONS[:3]).write.parquet(
        f"{unowned_table.path}/ts_month=202401"
    )
    files_before = unowned_table.files()
    with pytest.raises(PermissionError):
        upkeep.compact(unowned_table)
    with pytest.raises(PermissionError):
        drop_hours_before(unowned_table, at(2))
    assert unowned_table.files() == files_before


def test_archiving_is_idempotent_after_interruption_and_partial_backfill(spark, table):
    expired_hours = [at(0), at(1), at(25)]
    retained_hours = [at(26), at(26 + 14 * 24)]
    features = table(layouts.FEATURES, map(feature, expired_hours + retained_hours))
    archive = table(ARCHIVE, [])
    expected_archive = [(at(0).date(), 2, 24), (at(25).date(), 1, 12)]

    write_archive(features, archive, cutoff=at(26))
    archive_old_days(features, archive)
    assert values(archive.read(), "day", "hours", "total_windows") == expected_archive
    assert values(features.read(), "ts_hour") == [(hour,) for hour in retained_hours]

    february_files = files(features, "ts_month=202402")
    features.append(make_df(spark, FEATURES, [feature(at(1), updated_at=at(999))]))
    archive_old_days(features, archive)
    assert values(archive.read(), "day", "hours", "total_windows") == expected_archive
    assert files(features, "ts_month=202402") == february_files


@pytest.mark.parametrize(("order", "broadcast_limit"), [((0, 1, 1), 1000), ((1, 0), 0)])
def test_upsert_keeps_latest_record_regardless_of_batch_order(
    spark, table, monkeypatch, order, broadcast_limit
):
    monkeypatch.setattr(table_module, "MOST_BROADCAST_KEYS", broadcast_limit)
    batches = [
        [window(at(0), 90), window(at(1), 91)],
        [
            window(at(0), 80, total_count=None, ingested_at=at(30)),
            window(at(0), None, ingested_at=at(30)),
        ],
    ]
    latest_table = table(
        deliveries.LATEST_WINDOWS, [window(at(50), 92, first_ingested_at=at(51))]
    )
    files_before = files(latest_table)
    for batch_index in order:
        deliveries.upsert_windows(
            make_df(spark, INGESTED_WINDOWS, batches[batch_index]), latest_table
        )
    assert values(latest_table.read(), "ts", "success_rate", "first_ingested_at") == [
        (at(0), None, at(0, 6)),
        (at(1), 91, at(1, 6)),
        (at(50), 92, at(51)),
    ]
    assert files_before < files(latest_table)


def test_late_row_rewrites_only_its_hour_partition(spark, table):
    latest_table = table(deliveries.LATEST_WINDOWS)
    deliveries.upsert_windows(
        make_df(spark, INGESTED_WINDOWS, [window(at(hour)) for hour in (-1, 0, 1)]),
        latest_table,
    )
    files_before = files(latest_table)
    deliveries.upsert_windows(
        make_df(spark, INGESTED_WINDOWS, [window(at(0, 5), ingested_at=at(70))]),
        latest_table,
    )
    assert {path.parent.name for path in files_before ^ files(latest_table)} == {
        "hour_of_day=22"
    }
    assert latest_table.read().count() == 4


def test_multi_day_upsert_writes_one_file_per_partition(spark, table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    incoming_rows = [
        window(at(24 * day), service_id=service)
        for day in range(10)
        for service in range(20)
    ]
    latest_table = table(deliveries.LATEST_WINDOWS)
    deliveries.upsert_windows(
        make_df(spark, INGESTED_WINDOWS, incoming_rows).repartition(3), latest_table
    )
    assert (len(latest_table.files()), latest_table.read().count()) == (10, 200)


def test_backfill_does_not_overwrite_newer_hour_in_serving_table(spark, table):
    serving_table = table(status.STATUS)
    status.update_status(make_df(spark, FEATURES, [feature(at(2))]), serving_table)
    next_batch = [feature(at(0), updated_at=at(99)), feature(at(7), service_id=11)]
    status.update_status(make_df(spark, FEATURES, next_batch), serving_table)
    assert values(serving_table.read(), "service_id", "ts_hour", "hours_behind") == [
        (10, at(2), 5),
        (11, at(7), 0),
    ]


def test_reverted_name_creates_new_version_and_publish_overwrites_history(spark, table):
    history = table(identity.IDENTITY_HISTORY)
    names = [(0, "a"), (30, "a"), (31, "a"), (31, "b"), (32, "a")]
    windows_df = make_df(
        spark,
        INGESTED_WINDOWS,
        [window(at(hour), service=name) for hour, name in names],
    )
    identity.publish_identity_history(windows_df, history)
    assert values(history.read(), "version", "service", "valid_to", "windows") == [
        (1, "a", at(31), 2),
        (2, "b", at(32), 1),
        (3, "a", None, 1),
    ]
    identity.publish_identity_history(windows_df.limit(0), history)
    assert history.read().isEmpty()


def test_invalid_windows_are_quarantined_with_all_violation_flags(spark, table):
    clean = table(layouts.INGESTED_SOURCE)
    quarantine = table(validation.INVALID_WINDOWS)
    windows = [
        window(at(0), 0),
        window(at(1), None),
        window(at(2, 0, 1), 101, ingested_at=at(2)),
    ]
    report_df = validation.validate(
        make_df(spark, INGESTED_WINDOWS, windows), clean, quarantine
    )
    assert values(report_df, "clean_rows", "quarantined_rows") == [(0, 1), (1, 1)]
    assert values(clean.read(), "ts") == [(at(0),)]
    assert values(quarantine.read(), "ts", *validation.VIOLATION_FLAGS) == [
        (at(1), True, False, False, False, False, False),
        (at(2, 0, 1), False, True, False, False, True, True),
    ]


def test_validation_fails_on_missing_or_mistyped_column(spark, table):
    windows_df = make_df(spark, INGESTED_WINDOWS, [window(at())])
    invalid_df = windows_df.drop("p90_latency").withColumn(
        "total_count", windows_df.total_count.cast("int")
    )
    with pytest.raises(
        SchemaMismatch,
        match="total_count should be bigint but is int; p90_latency .* missing",
    ):
        validation.validate(
            invalid_df,
            table(layouts.INGESTED_SOURCE),
            table(validation.INVALID_WINDOWS),
        )
