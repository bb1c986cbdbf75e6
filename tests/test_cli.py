import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hourwise.cli import main
from hourwise.schemas import FEATURES, SchemaMismatch
from hourwise.sources import layouts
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


def test_refresh_backfill_and_compact_produce_expected_features(
    table, tmp_path, capsys
):
    source = table(layouts.SOURCE, EXAMPLE_WINDOWS)
    features = table(layouts.FEATURES)
    table_args = ["--source", source.path, "--features", features.path]

    main(["refresh", *table_args, "--audit", str(tmp_path / "audit")])
    main(
        [
            "backfill",
            *table_args,
            "--ledger",
            str(tmp_path / "ledger"),
            "--start",
            str(at(0)),
            "--end",
            str(at(2)),
        ]
    )
    assert features.read().count() == 10
    main(["compact", "--features", features.path])
    main(["pending", *table_args])

    assert_same_rows(features.read().drop("updated_at").collect(), EXAMPLE_FEATURES)
    stdout = capsys.readouterr().out
    assert (
        "success: 4 hours" in stdout
        and "committed 1 chunks" in stdout
        and "up_to_date" in stdout
    )


def test_dry_run_before_first_refresh_writes_nothing(table, tmp_path, capsys):
    main(
        [
            "pending",
            "--source",
            table(layouts.SOURCE, EXAMPLE_WINDOWS).path,
            "--features",
            str(tmp_path / "features"),
        ]
    )
    assert "pending_rows 6" in " ".join(
        capsys.readouterr().out.replace("|", "").split()
    )
    assert not (tmp_path / "features").exists()


def test_lists_named_queries_and_writes_query_output(
    spark, sample_dir, tmp_path, capsys
):
    main(["list"])
    assert "latest_safe_hour" in capsys.readouterr().out
    main(
        [
            "query",
            "latest_safe_hour",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_sql_readers_see_deduplicated_rows_and_new_partitions_automatically(
    spark, table, tmp_path
):
    feature_args = ["--features", table(layouts.FEATURES).path]
    january_path, both_months_path = (
        table(layouts.SOURCE, windows).path
        for windows in (EXAMPLE_WINDOWS[:5], EXAMPLE_WINDOWS)
    )
    spark.sql(
        "CREATE DATABASE fleet LOCATION {folder}", folder=str(tmp_path / "database")
    )
    try:
        main(
            [
                "refresh",
                "--source",
                january_path,
                *feature_args,
                "--audit",
                str(tmp_path / "audit"),
                "--database",
                "fleet",
            ]
        )
        assert [
            spark.table(f"fleet.{name}").count()
            for name in ("current_features", "rollup_runs")
        ] == [2, 1]
        range_args = ["--start", str(at(0)), "--end", str(at(9))]
        main(
            [
                "backfill",
                "--source",
                both_months_path,
                *feature_args,
                "--ledger",
                str(tmp_path / "ledger"),
                *range_args,
            ]
        )
        current_df = spark.table("fleet.current_features").drop(
            "updated_at", "ts_month"
        )
        assert_same_rows(current_df.collect(), EXAMPLE_FEATURES)
        assert spark.table("fleet.hourly_features").count() == 8
        main(["compact", *feature_args])
        assert spark.table("fleet.hourly_features").count() == 6
    finally:
        spark.sql("DROP DATABASE fleet CASCADE")


def test_upkeep_preserves_unsigned_service_ids_after_type_widening(
    spark, table, tmp_path
):
    service_ids = [2**64 - 1, 2**64 - 2, 2**63, 1]
    source_path = str(tmp_path / "source.parquet")
    windows = pa.Table.from_pylist([window(at(hour)) for hour in (0, 50, 50, 51)])
    pq.write_table(
        windows.set_column(1, "service_id", pa.array(service_ids, pa.uint64())),
        source_path,
    )
    signed_path = table(layouts.FEATURES, make_complete_hour(at(-1))).path
    widened_path = tmp_path / "wide"
    archive_path = tmp_path / "archive"
    upkeep_args = [
        "upkeep",
        "--source",
        source_path,
        "--audit",
        str(tmp_path / "audit"),
        "--archive",
        str(archive_path),
    ]
    with pytest.raises(SchemaMismatch, match="signed"):
        main([*upkeep_args, "--features", signed_path])

    main(
        [
            "import",
            "--export",
            signed_path,
            "--features",
            str(widened_path),
            "--unsigned-ids",
        ]
    )
    main([*upkeep_args, "--features", str(widened_path), "--retention-days", "1"])
    for path, expected in (
        (widened_path, {2**64 - 2, 2**63}),
        (archive_path, {10, 2**64 - 1}),
    ):
        assert {
            int(service_id)
            for (service_id,) in values(spark.read.parquet(str(path)), "service_id")
        } == expected


def test_repeated_export_keeps_one_line_per_key_and_preserves_values(
    spark, table, tmp_path, caplog
):
    service_name = 'a "b"\r\n\té\u2028'
    features = table(
        layouts.FEATURES,
        [feature(at(0), service=service_name, updated_at=at(hour)) for hour in (2, 3)],
    )
    output_args = [
        "--lines",
        str(tmp_path / "export"),
        "--quarantine",
        str(tmp_path / "quarantine"),
    ]
    main(["export", "--features", features.path, *output_args])
    features.append(
        make_df(
            spark,
            FEATURES,
            [feature(at(0), service=service_name, updated_at=at(4)), feature(at(2))],
        )
    )
    main(["export", "--features", features.path, *output_args])
    assert (
        "1 rows were rewritten" in caplog.text
        and spark.read.text(str(tmp_path / "export")).count() == 2
    )
    (line,) = b"".join(
        map(Path.read_bytes, tmp_path.glob("export/ts_month=202401/*.txt"))
    ).splitlines()
    timestamps = {"ts_hour": "2024-01-31 22:00:00", "updated_at": "2024-02-01 01:00:00"}
    assert (
        json.loads(line)
        == dict.fromkeys(FEATURES.names)
        | feature(at(0), service=service_name)
        | timestamps
    )
