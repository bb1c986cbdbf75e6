"""Table storage layouts, including those of the source, feature and audit tables used by a refresh."""

from abc import ABC, abstractmethod
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, hour, lit, lpad
from pyspark.sql.types import DataType, StructType

from hourwise import schemas
from hourwise.functions.time import MICROSECOND, utc_date, month_key

# Metrics compress so well that a default-sized row group holds millions of rows, all read by one task.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "250000"}

# Above this many partitions per write, an extra shuffle is cheaper than the small files it avoids.
MAX_FILES_PER_TASK = 8

HOUR_PARTITION_COLUMN = "hour_of_day"


@dataclass(frozen=True)
class ByTime(ABC):
    """Time-based partitioning. The partition column ``name`` is derived from ``time`` and sorts chronologically."""

    time: str
    name: str

    @abstractmethod
    def column(self) -> Column:
        """Return an expression for each row's partition value."""

    @abstractmethod
    def label(self, timestamp: datetime) -> str:
        """Return the partition value for ``timestamp``."""

    def overlapping(
        self, partitions: Sequence[str], start: datetime, end: datetime
    ) -> Sequence[str]:
        """Prune the sorted ``partitions`` to those that overlap ``[start, end)``."""
        return partitions[
            bisect_left(partitions, self.label(start)) : bisect_right(
                partitions, self.label(end - MICROSECOND)
            )
        ]


@dataclass(frozen=True)
class ByMonth(ByTime):
    """Monthly partitioning, with values such as ``202502``."""

    name: str = "ts_month"

    def column(self) -> Column:
        return lpad(month_key(self.time).cast("string"), 6, "0")

    def label(self, timestamp: datetime) -> str:
        return f"{timestamp.year:04}{timestamp.month:02}"


@dataclass(frozen=True)
class ByDay(ByTime):
    """Daily partitioning, with values such as ``2025-02-24``."""

    name: str = "ts_day"

    def column(self) -> Column:
        return utc_date(self.time).cast("string")

    def label(self, timestamp: datetime) -> str:
        return timestamp.date().isoformat()


@dataclass(frozen=True)
class SinglePartition:
    """A single constant partition, so overwriting the table leaves the rest of its directory intact."""

    name: str = "edition"
    value: str = "current"

    def column(self) -> Column:
        """Return the constant partition value as a literal column."""
        return lit(self.value)


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order.

    ``order`` sorts each file so readers can skip row groups. ``by_hour`` adds hourly subpartitions,
    for tables where late rows must not force a whole day to be reprocessed. ``subfolders`` lists
    additional partition columns, whose partitions can be overwritten independently.
    """

    schema: StructType
    partitioning: ByTime | SinglePartition | None = None
    order: Sequence[str] = ()
    by_hour: bool = False
    subfolders: Sequence[str] = ()

    def derived_folders(self) -> dict[str, Column]:
        """Return the derived partition column expressions by name, outermost first."""
        partition_columns = (
            {self.partitioning.name: self.partitioning.column()}
            if self.partitioning
            else {}
        )
        return (
            partition_columns | {HOUR_PARTITION_COLUMN: hour(self.partitioning.time)}
            if self.by_hour
            else partition_columns
        )

    def part_label(self) -> Column:
        """Return each row's partition label, such as ``2025-02-24``, or ``2025-02-24/hour_of_day=7`` with ``by_hour``."""
        return concat_ws(f"/{HOUR_PARTITION_COLUMN}=", *self.derived_folders().values())

    def with_service_ids(self, data_type: DataType) -> "Layout":
        """Return a copy of this layout with ``service_id`` typed as ``data_type``."""
        return replace(self, schema=schemas.with_service_ids(self.schema, data_type))


# The source may also be an unpartitioned directory or a single file; daily partitions only speed up range scans.
SOURCE = Layout(schemas.WINDOWS, ByDay("ts"), order=schemas.WINDOW_KEY)
INGESTED_SOURCE = Layout(schemas.INGESTED_WINDOWS, ByDay("ts"))

FEATURES = Layout(schemas.FEATURES, ByMonth("ts_hour"), order=schemas.REPLACEMENT_KEY)

AUDIT = Layout(schemas.RUNS, order=("started_at",))
