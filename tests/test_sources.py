from datetime import datetime
from pathlib import Path

import pytest

from hourwise.functions.time import (
    HOUR,
    WEEK,
    floor_to_period,
    from_instant,
    to_instant,
)
from hourwise.schemas import TIME, WINDOWS, schema
from hourwise.sources import folders, layouts
from tests.rows import at, make_df, values, window


def test_time_arithmetic_ignores_session_timezone(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    timestamps_df = make_df(
        spark, schema(ts=TIME), [{"ts": in_dst_gap}, {"ts": before_epoch}]
    )
    result_rows = timestamps_df.select(
        from_instant(to_instant("ts")),
        floor_to_period("ts", HOUR),
        floor_to_period("ts", WEEK),
    ).collect()
    assert list(map(tuple, result_rows)) == [
        (in_dst_gap, datetime(2024, 3, 10, 2), datetime(2024, 3, 4)),
        (before_epoch, datetime(1969, 12, 31, 23), datetime(1969, 12, 29)),
    ]


def test_range_read_prunes_day_partitions(table):
    source = table(layouts.SOURCE, [window(at(hour)) for hour in (1, 2, 25, 26)])
    result_df = source.between(at(2), at(26))
    assert values(result_df, "ts") == [(at(2),), (at(25),)]
    assert {Path(path).parent.name for path in result_df.inputFiles()} == {
        "ts_day=2024-02-01"
    }


def test_ensure_creates_empty_table_and_preserves_existing_data(spark, table):
    source = table(layouts.SOURCE).ensure()
    assert source.read().schema == WINDOWS and source.read().isEmpty()
    reordered_df = make_df(spark, WINDOWS, [window(at())]).select(
        *reversed(WINDOWS.names)
    )
    source.append(reordered_df)
    assert values(source.ensure().read(), "service", "ts") == [("checkout", at())]


def test_temporary_folder_is_under_checkpoint_dir_and_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), folders.temporary_folder(
        spark, "trial"
    ) as temp_dir:
        assert temp_dir.startswith(
            spark.conf.get(
                folders.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
            )
        )
        assert folders.partition_labels(spark, temp_dir, "day") == []
        raise ZeroDivisionError
    with pytest.raises(FileNotFoundError):
        folders.partition_labels(spark, temp_dir, "day")


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(folders, "CHECKPOINT_SETTING", "hourwise.unset")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        folders.create_scratch_folder(spark, "trial")


def test_catalog_table_includes_partitions_written_before_and_after_registration(
    spark, table
):
    source = table(layouts.SOURCE, [window(at(0))])
    try:
        source.register("registered_windows")
        source.append(make_df(spark, WINDOWS, [window(at(5))]))
        assert values(spark.table("registered_windows"), "ts_day") == [
            ("2024-01-31",),
            ("2024-02-01",),
        ]
    finally:
        spark.sql("DROP TABLE IF EXISTS registered_windows")
