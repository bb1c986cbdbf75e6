"""A Parquet table with a declared schema, partitioning and sort order.

Tables are plain Hive-style Parquet directories that any tool can read. They have no transaction log,
so each supports one writer at a time. Tables are never deleted, and partitions are overwritten only
in tables created by this library, so a wrong path cannot cause data loss.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType, StructType

from hourwise.functions.literals import create_empty_df
from hourwise.functions.partitions import get_min_partitions, get_num_partitions
from hourwise.functions.time import timestamp_literal
from hourwise.schemas import service_id_type
from hourwise.sources.folders import (
    claim_folder,
    exists,
    has_content,
    make_folder,
    list_folder,
    partition_labels,
)
from hourwise.sources.layouts import (
    HOUR_PARTITION_COLUMN,
    MAX_FILES_PER_TASK,
    PARQUET_OPTIONS,
    Layout,
)
from hourwise.sources.notes import TableMetadata

# Keys are broadcast as 64-bit hashes, so the hash table takes tens of megabytes at this limit.
MOST_BROADCAST_KEYS = 1_000_000

# Spark ignores any file that is not listed in the file sink's commit log.
_SINK_METADATA_DIR = "_spark_metadata"
_STREAM_MARKER = "_stream"
_NAME_METADATA_KEY = "name"


class MixedWritersError(RuntimeError):
    """Raised when a stream tries to write to a batch table, or a batch job to a streaming table."""


@dataclass(frozen=True)
class Table:
    """The Parquet table at ``path``. Reads and writes use exactly the layout's columns, resolved by name.

    A *leaf partition* is the smallest unit of overwrite: a partition, or an hourly subpartition if the layout has them.
    """

    spark: SparkSession
    path: str
    layout: Layout
    known_partitions: Sequence[str] | None = None
    is_streamed: bool = False

    @property
    def notes(self) -> TableMetadata:
        """The metadata that jobs have recorded for this table."""
        return TableMetadata(self.spark, self.path)

    def ensure(self) -> "Table":
        """Create an empty table if none exists, and complete any interrupted partition overwrite.

        Unpartitioned data is rejected if the layout is partitioned, because Spark would stop reading
        the top-level files once a partition was written next to them.
        """
        if claim_folder(self.spark, self.path):
            self._finish_replacements()
        if self.layout.partitioning and not self.partitions() and self.stored_schema():
            raise ValueError(
                f"{self.path} is not partitioned by {self.layout.partitioning.name}"
            )
        return self

    def for_stream(self) -> "Table":
        """Return the table marked for streaming writes. It must hold no batch data and will reject batch writes."""
        if not (self._holds(_STREAM_MARKER) or self._holds(_SINK_METADATA_DIR)):
            if self.ensure().stored_schema():
                raise MixedWritersError(
                    f"{self.path} was written by a batch job; give the stream a folder of its own"
                )
            make_folder(self.spark, f"{self.path}/{_STREAM_MARKER}")
        return replace(self, is_streamed=True)

    def listed(self) -> "Table":
        """Return the table with its current partition listing cached for repeated range reads."""
        return replace(self, known_partitions=self.partitions())

    def partitions(self) -> Sequence[str]:
        """List the partition labels, oldest first. An empty or unpartitioned table has none."""
        if self.known_partitions is not None:
            return self.known_partitions
        partitioning = self.layout.partitioning
        return (
            partition_labels(self.spark, self.path, partitioning.name)
            if partitioning
            else []
        )

    def files(self) -> set[str]:
        """Return the paths of the current data files."""
        return set(self.read().inputFiles())

    def stored_schema(self) -> StructType | None:
        """Infer the schema from one of the newest files, or return None if there are no files."""
        for folder in [*map(self._folder, reversed(self.partitions()))] or [self.path]:
            try:
                if has_content(self.spark, folder):
                    return self.spark.read.parquet(folder).schema
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
        return None

    def service_id_type(self) -> DataType:
        """Return the data type used to read and write ``service_id``."""
        return service_id_type(self.layout.schema)

    def read(self) -> DataFrame:
        """Read all rows from the current data files."""
        return self._scan(self.path)

    def read_partitions(self, labels: Iterable[str]) -> DataFrame:
        """Read the given partitions or leaf partitions without listing the files of the others."""
        existing_labels = self._stored_among(labels)
        if not existing_labels:
            return create_empty_df(self.spark, self.layout.schema)
        return self._scan(*map(self._folder, existing_labels), basePath=self.path)

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows whose partitioning timestamp is in ``[start, end)``."""
        partitioning = self.layout.partitioning
        labels = self.partitions()
        rows = (
            self.read_partitions(partitioning.overlapping(labels, start, end))
            if labels
            else self.read()
        )
        time_col = col(partitioning.time)
        return rows.filter(
            (time_col >= timestamp_literal(start)) & (time_col < timestamp_literal(end))
        )

    def ends(self, since: datetime | None = None) -> DataFrame:
        """Read the first and last non-empty partitions, or all rows of an unpartitioned table.

        With ``since``, the latest non-empty partition preceding it, if any, is read instead of the first.
        """
        labels = self.partitions()
        earlier = [
            label
            for label in labels
            if since and label < self.layout.partitioning.label(since)
        ]

        def find_non_empty(candidates: Iterable[str]) -> list[str]:
            return next(
                (
                    [label]
                    for label in candidates
                    if not self.read_partitions([label]).isEmpty()
                ),
                [],
            )

        if not labels:
            return self.read()
        return self.read_partitions(
            find_non_empty([*reversed(earlier), *labels])
            + find_non_empty(reversed(labels))
        )

    def has_partitions_for(self, start: datetime, end: datetime) -> bool | None:
        """Return whether a partition overlaps ``[start, end)``, or None if the table has no partitions."""
        labels = self.partitions()
        return (
            bool(self.layout.partitioning.overlapping(labels, start, end))
            if labels
            else None
        )

    def parts_of(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by leaf partition label. The result has at most one entry per calendar hour."""
        return dict(rows.groupBy(self.layout.part_label()).count().collect())

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by leaf partition, scaling the number of tasks to the data size.

        Otherwise, after a shuffle by key, every task would write a small file to every leaf partition.
        """
        partition_exprs = self.layout.derived_folders()
        return rows.withColumns(partition_exprs).hint("rebalance", *partition_exprs)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` in a single commit."""
        self.require_writable()._writer(rows).mode("append").parquet(self.path)
        self._update_catalog()

    def load(self, rows: DataFrame) -> None:
        """Bulk-append any number of ``rows`` read directly from files. The input is scanned up to three times.

        Each task would otherwise sort everything it reads, so large inputs are first range-partitioned
        by the table's sort order. A row id lets rows with equal sort keys span several ranges.
        """
        row_count = rows.count()
        if get_min_partitions(row_count) > 1:
            labelled_df, partition_columns = self._labelled(rows)
            rows = labelled_df.withColumn(
                "row_id", monotonically_increasing_id()
            ).repartitionByRange(
                get_num_partitions(self.spark, row_count),
                *partition_columns,
                *self.layout.order,
                "row_id",
            )
        self.append(rows)

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose ``key`` is not yet in their leaf partition, making repeated loads idempotent."""
        partition_counts = self.parts_of(rows)
        new_df = rows.join(
            self.read_partitions(partition_counts), list(key), "left_anti"
        )
        self.append(
            self.gathered(new_df)
            if len(partition_counts) > MAX_FILES_PER_TASK
            else new_df
        )

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``rows`` into their leaf partitions, using ``deduplicate`` to keep one row per ``key``.

        A few late rows can affect a large partition. If they are few enough, their keys are broadcast
        so that existing rows with no matching key can be copied without a shuffle.
        """
        partition_counts = self.parts_of(rows)
        if not partition_counts:
            return
        existing_labels = self._stored_among(partition_counts)
        candidate_df, unchanged_df = self.read_partitions(
            existing_labels
        ), create_empty_df(self.spark, self.layout.schema)
        if (
            0
            < sum(partition_counts[label] for label in existing_labels)
            <= MOST_BROADCAST_KEYS
        ):
            late_df = rows.filter(self.layout.part_label().isin(existing_labels))
            hashes_df = broadcast(late_df.select(xxhash64(*key).alias("late_key")))
            key_matches = xxhash64(*key) == col("late_key")
            candidate_df, unchanged_df = (
                candidate_df.join(hashes_df, key_matches, how)
                for how in ("left_semi", "left_anti")
            )
        merged_df = deduplicate(candidate_df.unionByName(self._typed(rows)))
        if len(partition_counts) > MAX_FILES_PER_TASK:
            merged_df = self.gathered(merged_df)
        self.replace_partitions(self._typed(merged_df).unionByName(unchanged_df))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Replace the leaf partitions that ``rows`` belong to, using dynamic partition overwrite.

        The old files remain until all new ones are written, so ``rows`` may be derived from them and
        failed tasks can be retried.
        """
        self._require_own()
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        self._update_catalog()

    def write_partition(self, label: str, rows: DataFrame) -> None:
        """Overwrite one partition with ``rows``, which may be empty but must not be read from that partition."""
        self._require_own()
        self._sorted(self._typed(rows)).write.mode("overwrite").parquet(
            self._folder(label)
        )
        self._update_catalog()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite a ``SinglePartition`` table. The old data stays readable until the new rows are computed."""
        previous_files = self.ensure().files()
        self.replace_partitions(rows)
        if previous_files and self.files() == previous_files:
            self.clear_partition(self.layout.partitioning.value)

    def clear_partition(self, label: str) -> None:
        """Truncate a partition, which ``replace_partitions`` cannot do."""
        self.write_partition(label, create_empty_df(self.spark, self.layout.schema))

    def stamp(self, label: str, tag: str) -> None:
        """Write a ``tag`` marker for a partition's current files. Any change to that file set invalidates it."""
        make_folder(self.spark, self._stamp_path(label, tag))

    def is_stamped(self, label: str, tag: str) -> bool:
        """Return whether a ``tag`` marker exists for exactly the partition's current files."""
        return exists(self.spark, self._stamp_path(label, tag))

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends ``stream`` to the table with exactly-once semantics."""
        rows, partition_columns = self.for_stream()._labelled(stream)
        writer = (
            rows.writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.path)
        )
        return writer.partitionBy(*partition_columns) if partition_columns else writer

    def register(self, name: str) -> None:
        """Register the directory as an external table in the catalog. Every later write refreshes it."""
        labelled_df, partition_columns = self.ensure()._labelled(
            create_empty_df(self.spark, self.layout.schema)
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER({{name}}) ({labelled_df.schema.toDDL()})"
            f" USING parquet {partition_clause} LOCATION {{path}}",
            name=name,
            path=self.path,
        )
        self.notes.write(_NAME_METADATA_KEY, name)
        self._update_catalog()

    def require_writable(self) -> "Table":
        """Like ``ensure``, but raise ``MixedWritersError`` if a batch job targets a streaming table."""
        self._require_same_writer()
        return self.ensure()

    def _require_same_writer(self) -> None:
        if self._holds(_SINK_METADATA_DIR) or (
            not self.is_streamed and self._holds(_STREAM_MARKER)
        ):
            raise MixedWritersError(
                f"{self.path} belongs to a stream; batch jobs may only read it"
            )

    def _require_own(self) -> None:
        self._require_same_writer()
        if not claim_folder(self.spark, self.path):
            raise PermissionError(
                f"{self.path} was not started by hourwise; append its rows to a new table first"
            )

    def _holds(self, name: str) -> bool:
        return exists(self.spark, f"{self.path}/{name}")

    def _finish_replacements(self) -> None:
        """Commit partitions that a killed job left staged, since Spark moves them into place one at a time."""
        for name in list_folder(self.spark, self.path, ".spark-staging-*"):
            staging_path = f"{self.path}/{name}"
            if self._holds(f"{name}/_SUCCESS") and not self._holds(f"{name}/_finished"):
                self.replace_partitions(self._scan(staging_path))
                make_folder(self.spark, f"{staging_path}/_finished")

    def _update_catalog(self) -> None:
        """Recover new partitions and refresh the table if it is registered in this session's catalog."""
        catalog = self.spark.catalog
        name = self.notes.read(_NAME_METADATA_KEY)
        if name is None or not catalog.tableExists(name):
            return
        if self.layout.partitioning:
            registered = {
                row.partition
                for row in self.spark.sql(
                    "SHOW PARTITIONS IDENTIFIER({name})", name=name
                ).collect()
            }
            if any(
                f"{self.layout.partitioning.name}={label}" not in registered
                for label in self.partitions()
            ):
                catalog.recoverPartitions(name)
        catalog.refreshTable(name)

    def _stored_among(self, labels: Iterable[str]) -> list[str]:
        requested = set(labels)
        partitions = {label.partition("/")[0] for label in requested}.intersection(
            self.partitions()
        )
        hour_partitions = {
            f"{label}/{name}"
            for label in partitions - requested
            for name in list_folder(
                self.spark, self._folder(label), f"{HOUR_PARTITION_COLUMN}=*"
            )
        }
        return sorted(requested & (partitions | hour_partitions))

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.layout.schema).options(**options)
        return reader.parquet(*paths).selectExpr(*self.layout.schema.names)

    def _folder(self, label: str) -> str:
        return f"{self.path}/{self.layout.partitioning.name}={label}"

    def _stamp_path(self, label: str, tag: str) -> str:
        hash_input = "\n".join(
            [tag, *sorted(self.read_partitions([label]).inputFiles())]
        )
        return f"{self._folder(label)}/_stamp-{sha256(hash_input.encode()).hexdigest()}"

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.layout.schema
            )
        )

    def _labelled(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        partition_exprs = self.layout.derived_folders()
        return self._typed(rows).withColumns(partition_exprs), [
            *partition_exprs,
            *self.layout.subfolders,
        ]

    def _sorted(self, rows: DataFrame, *leading_columns: str) -> DataFrame:
        return (
            rows.sortWithinPartitions(*leading_columns, *self.layout.order)
            if self.layout.order
            else rows
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        labelled_df, partition_columns = self._labelled(rows)
        sorted_df = self._sorted(labelled_df, *partition_columns)
        return sorted_df.write.options(**PARQUET_OPTIONS).partitionBy(
            *partition_columns
        )
