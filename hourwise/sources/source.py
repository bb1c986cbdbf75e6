"""Sources of five-minute windows: a Parquet path or any table in the Spark catalog."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DataType

from hourwise.functions.time import from_instant, timestamp_literal, to_instant
from hourwise.schemas import (
    INGESTED_WINDOWS,
    WINDOWS,
    SchemaMismatch,
    service_id_type,
    with_service_ids,
)
from hourwise.sources.layouts import INGESTED_SOURCE
from hourwise.sources.table import Table

CATALOG_PREFIX = "table:"


class Source(Protocol):
    """The read interface that jobs require of a source. ``Table`` also implements it."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all windows."""

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the windows with ``ts`` in ``[start, end)``."""

    def ends(self, since: datetime | None = None) -> DataFrame:
        """Return a cheap-to-read subset with the latest ``ts`` and either the earliest or one before ``since``."""

    def listed(self) -> "Source":
        """Return the source with its current partition listing cached for repeated range reads."""

    def service_id_type(self) -> DataType:
        """Return the data type of the ``service_id`` column."""

    def has_partitions_for(self, start: datetime, end: datetime) -> bool | None:
        """Return whether a partition overlaps ``[start, end)``, or None if a range read may need a full scan."""


@dataclass(frozen=True)
class CatalogSource:
    """A source backed by a named table or view, such as one in a JDBC catalog.

    Columns are cast to the declared schema. Timestamps may be timezone-aware, and ``ingested_at`` is optional.
    """

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        """Read all windows."""
        return _cast_to_schema(self.spark.table(self.name))

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the windows in ``[start, end)``, filtering before any cast to allow predicate pushdown."""
        raw_df = self.spark.table(self.name)
        lower_bound = timestamp_literal(start)
        upper_bound = timestamp_literal(end)
        if _is_timestamp_ltz(raw_df, "ts"):
            lower_bound = to_instant(lower_bound)
            upper_bound = to_instant(upper_bound)
        return _cast_to_schema(
            raw_df.filter((col("ts") >= lower_bound) & (col("ts") < upper_bound))
        )

    def listed(self) -> "CatalogSource":
        """Return the source unchanged, since the connector handles partition listing."""
        return self

    def service_id_type(self) -> DataType:
        """Return the data type of the ``service_id`` column."""
        return service_id_type(self.spark.table(self.name).schema)

    def ends(self, since: datetime | None = None) -> DataFrame:
        """Return the minimum and maximum ``ts``, using an aggregate that the connector may push down."""
        bounds_df = self.spark.table(self.name).agg(
            F.min("ts").alias("oldest"), F.max("ts").alias("newest")
        )
        ts_df = bounds_df.select(explode(array("oldest", "newest")).alias("ts"))
        return (
            ts_df.select(from_instant("ts").alias("ts"))
            if _is_timestamp_ltz(ts_df, "ts")
            else ts_df
        )

    def has_partitions_for(self, start: datetime, end: datetime) -> None:
        """Return None (unknown), since the connector manages partitioning."""


def open_source(spark: SparkSession, location: str) -> Source:
    """Open the source at a Parquet path, or from the catalog if ``location`` is ``table:NAME``.

    Raises ``SchemaMismatch`` if the files lack a required column, which the declared schema would read as nulls.
    Unsigned 64-bit service ids are preserved.
    """
    if location.startswith(CATALOG_PREFIX):
        return CatalogSource(spark, location.removeprefix(CATALOG_PREFIX))
    stored_schema = Table(spark, location, INGESTED_SOURCE).stored_schema() or WINDOWS
    missing_columns = sorted(set(WINDOWS.names).difference(stored_schema.names))
    if missing_columns:
        raise SchemaMismatch(
            f"{location} lacks the columns {', '.join(missing_columns)}"
        )
    return Table(
        spark,
        location,
        INGESTED_SOURCE.with_service_ids(service_id_type(stored_schema)),
    )


def _is_timestamp_ltz(df: DataFrame, column_name: str) -> bool:
    return (column_name, "timestamp") in df.dtypes


def _cast_to_schema(df: DataFrame) -> DataFrame:
    def get_column(name: str) -> Column:
        if name == "ingested_at" and name not in df.columns:
            return lit(None)
        return from_instant(name) if _is_timestamp_ltz(df, name) else col(name)

    target_schema = with_service_ids(INGESTED_WINDOWS, service_id_type(df.schema))
    return df.select(
        *(
            get_column(field.name).cast(field.dataType).alias(field.name)
            for field in target_schema
        )
    )
