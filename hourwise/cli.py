"""CLI that runs one job per invocation, for cron, a workflow scheduler or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Row, SparkSession

from hourwise import schemas
from hourwise.catalog import get_query_registry
from hourwise.functions.literals import create_empty_df
from hourwise.functions.objectives import METRICS
from hourwise.functions.time import MINUTE, utc_now
from hourwise.plans import upkeep
from hourwise.plans.archive import ARCHIVE, RETENTION_DAYS, archive_old_days
from hourwise.plans.backfill import LEDGER, backfill
from hourwise.plans.export import REJECTED_FEATURES, export_json_lines
from hourwise.plans.publish import CHUNK_HOURS, import_features, publish_range
from hourwise.plans.refresh import refresh
from hourwise.plans.repair import repair
from hourwise.plans.schedule import catch_up
from hourwise.reports.freshness import pending_range
from hourwise.sources import layouts
from hourwise.sources.folders import exists
from hourwise.sources.layouts import Layout
from hourwise.sources.source import Source, open_source
from hourwise.sources.table import Table
from hourwise.sources.warehouse import Warehouse, open_table, register_tables
from hourwise.streaming.delivery import run_available_now, read_parquet_stream
from hourwise.streaming.features import closed_hours

Arguments = argparse.Namespace

_LOCATION_HELP = {
    "source": "the five-minute windows: a Parquet path or, for batch jobs, table:NAME",
    "features": "the hourly feature table",
    "audit": "the audit table",
    "ledger": "where this backfill notes its finished chunks",
    "archive": "the daily archive table",
    "checkpoint": "the stream's checkpoint folder",
    "export": "Parquet files of feature rows from elsewhere",
    "lines": "the folder for the JSON lines",
    "quarantine": "the table of the rows that cannot be exported",
    "database": "an existing database in the session's catalog",
    "data": "the folder of the input tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed. Exceptions propagate to the caller."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_registry().items():
            print(f"{name:34}{_get_docstring_summary(query)}")
        return
    logging.basicConfig()
    logging.getLogger("hourwise").setLevel(logging.INFO)
    args.run(SparkSession.builder.getOrCreate(), args)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Roll up the hours that have closed since the last run."""
    _print_run_summary(
        refresh(_open_warehouse(spark, args), chunk_hours=args.chunk_hours)
    )


def _upkeep(spark: SparkSession, args: Arguments) -> None:
    """Refresh, repair, archive and compact, in that order."""
    warehouse = _open_warehouse(spark, args)
    archive = _open_related_table(warehouse.features, args.archive, ARCHIVE)
    _print_run_summary(
        upkeep.run_maintenance(
            warehouse, archive, args.retention_days, chunk_hours=args.chunk_hours
        )
    )


def _pending(spark: SparkSession, args: Arguments) -> None:
    """Show what a refresh would do, without writing."""
    features_df = (
        _open_feature_table(spark, args).read()
        if exists(spark, args.features)
        else create_empty_df(spark, schemas.FEATURES)
    )
    pending_range(open_source(spark, args.source).read(), features_df).show(
        vertical=True
    )


def _rollup(spark: SparkSession, args: Arguments) -> None:
    """Append one or both metrics for a range of hours."""
    metrics = [metric for metric in METRICS if args.metric in (None, metric.name)]
    publish_range(
        *_open_source_and_features(spark, args), args.start, args.end, metrics
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute a long range of hours in restartable chunks."""
    ledger = Table(spark, args.ledger, LEDGER)
    committed_chunks = backfill(
        *_open_source_and_features(spark, args),
        ledger,
        args.start,
        args.end,
        args.chunk_hours,
    )
    print(f"committed {len(committed_chunks)} chunks")


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Recompute service-hours before the cursor that are missing or have late-arriving data."""
    repaired_df = repair(
        *_open_source_and_features(spark, args), lookback_hours=args.lookback_hours
    )
    print(f"repaired {repaired_df.count()} service-hours")


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Publish each hour as of its scheduled hourly run."""
    catch_up(_open_warehouse(spark, args), args.until or utc_now())


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the feature table to remove superseded row versions."""
    dedup_key = schemas.FEATURE_KEY if args.keep_projects else schemas.REPLACEMENT_KEY
    upkeep.compact(_open_feature_table(spark, args), args.months, dedup_key)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Move days past the retention period from the feature table to the daily archive."""
    features = _open_feature_table(spark, args)
    archive_old_days(
        features,
        _open_related_table(features, args.archive, ARCHIVE),
        args.retention_days,
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Incrementally export features as JSON Lines for a serving database."""
    features = _open_feature_table(spark, args)
    export_json_lines(
        features.read(),
        args.lines,
        _open_related_table(features, args.quarantine, REJECTED_FEATURES),
    )


def _import(spark: SparkSession, args: Arguments) -> None:
    """Append exported feature rows, preserving their versions, so that refreshes resume after them."""
    exported_df = spark.read.parquet(args.export)
    id_type = (
        schemas.UNSIGNED_LONG
        if args.unsigned_ids
        else schemas.service_id_type(exported_df.schema)
    )
    import_features(
        exported_df, open_table(spark, args.features, layouts.FEATURES, id_type)
    )


def _register(spark: SparkSession, args: Arguments) -> None:
    """Register the feature and audit tables in the catalog, along with a deduplicated feature view."""
    register_tables(
        _open_feature_table(spark, args),
        Table(spark, args.audit, layouts.AUDIT),
        args.database,
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Process the files that have arrived since the last run and append the newly closed hours."""
    id_type = schemas.UNSIGNED_LONG if args.unsigned_ids else None
    features = open_table(spark, args.features, layouts.FEATURES, id_type)
    windows_df = read_parquet_stream(
        spark,
        args.source,
        schemas.with_service_ids(schemas.WINDOWS, features.service_id_type()),
    )
    run_available_now(
        closed_hours(windows_df, features, args.grace_minutes * MINUTE), args.checkpoint
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query and show its first rows, or write the full result to a new directory."""
    result_df = get_query_registry()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    warehouse = Warehouse.at(spark, args.source, args.features, args.audit)
    if args.database:
        register_tables(warehouse.features, warehouse.audit, args.database)
    return warehouse


def _open_source_and_features(
    spark: SparkSession, args: Arguments
) -> tuple[Source, Table]:
    source = open_source(spark, args.source)
    return source, open_table(
        spark, args.features, layouts.FEATURES, source.service_id_type()
    )


def _open_feature_table(spark: SparkSession, args: Arguments) -> Table:
    return open_table(spark, args.features, layouts.FEATURES)


def _open_related_table(features: Table, path: str, layout: Layout) -> Table:
    return open_table(features.spark, path, layout, features.service_id_type())


def _print_run_summary(run: Row) -> None:
    print(f"{run.status}: {run.total_hours_processed} hours in run {run.run_id}")


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hourwise",
        description="Times are ISO text, in UTC unless they name a zone.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *locations: str, has_range: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        if has_range:
            subparser.add_argument(
                "--start",
                required=True,
                type=datetime.fromisoformat,
                help="the first hour",
            )
            subparser.add_argument(
                "--end",
                required=True,
                type=datetime.fromisoformat,
                help="the hour after the last",
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh, "source", "features", "audit")
    upkeep_parser = add_command(
        "upkeep", _upkeep, "source", "features", "audit", "archive"
    )
    catch_up_parser = add_command("catch-up", _catch_up, "source", "features", "audit")
    catch_up_parser.add_argument(
        "--until", type=datetime.fromisoformat, help="now if left out"
    )
    for audited_parser in (refresh_parser, upkeep_parser, catch_up_parser):
        audited_parser.add_argument(
            "--database", help=f"name the tables in {_LOCATION_HELP['database']}"
        )
    for chunked_parser in (
        refresh_parser,
        upkeep_parser,
        add_command(
            "backfill", _backfill, "source", "features", "ledger", has_range=True
        ),
    ):
        chunked_parser.add_argument(
            "--chunk-hours", type=int, default=CHUNK_HOURS, help="hours per commit"
        )
    add_command("pending", _pending, "source", "features")
    add_command("rollup", _rollup, "source", "features", has_range=True).add_argument(
        "--metric", choices=[metric.name for metric in METRICS], help="both if left out"
    )
    add_command("repair", _repair, "source", "features").add_argument(
        "--lookback-hours",
        type=int,
        help="how far behind the cursor to look; everywhere if left out",
    )
    compact_parser = add_command("compact", _compact, "features")
    compact_parser.add_argument(
        "--months", nargs="+", metavar="YYYYMM", help="all if left out"
    )
    compact_parser.add_argument(
        "--keep-projects",
        action="store_true",
        help="do not let projects replace each other",
    )
    for retention_parser in (
        upkeep_parser,
        add_command("archive", _archive, "features", "archive"),
    ):
        retention_parser.add_argument(
            "--retention-days",
            type=int,
            default=RETENTION_DAYS,
            help="days kept before the newest",
        )
    stream_parser = add_command("stream", _stream, "source", "features", "checkpoint")
    stream_parser.add_argument(
        "--grace-minutes", type=int, default=0, help="event time to wait for stragglers"
    )
    for id_type_parser in (
        stream_parser,
        add_command("import", _import, "export", "features"),
    ):
        id_type_parser.add_argument(
            "--unsigned-ids",
            action="store_true",
            help="start a table of unsigned service ids",
        )
    add_command("export", _export, "features", "lines", "quarantine")
    add_command("register", _register, "features", "audit", "database")
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name", choices=list(get_query_registry()), metavar="NAME"
    )
    query_parser.add_argument("--output", help="a new folder for the result")
    subparsers.add_parser("list", help="List the named queries.")
    return parser
