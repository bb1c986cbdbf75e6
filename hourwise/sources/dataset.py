"""Access to the directory of input tables used by the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hourwise import schemas
from hourwise.sources import layouts
from hourwise.sources.folders import create_scratch_folder
from hourwise.sources.layouts import Layout
from hourwise.sources.table import Table

TABLES = {
    "metrics_5m": schemas.INGESTED_WINDOWS,
    "stored_features": schemas.FEATURES,
    "rollup_runs": schemas.RUNS,
    "metrics_feed": schemas.FEED,
    "request_log": schemas.REQUESTS,
    "slo_targets": schemas.TARGETS,
    "incidents": schemas.INCIDENTS,
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to ``TABLES``, each stored as a ``<name>.parquet`` file or directory in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table_name}.parquet"

    def windows(self) -> DataFrame:
        """Read the five-minute windows per service, as ingested."""
        return self._read("metrics_5m")

    def features(self) -> DataFrame:
        """Read the hourly features, including all versions."""
        return self._read("stored_features")

    def runs(self) -> DataFrame:
        """Read the audit table, which has one row per finished refresh."""
        return self._read("rollup_runs")

    def feed(self) -> DataFrame:
        """Read the five-minute windows as raw JSON lines."""
        return self._read("metrics_feed")

    def requests(self) -> DataFrame:
        """Read the request log, which may contain duplicates."""
        return self._read("request_log")

    def targets(self) -> DataFrame:
        """Read every saved version of each service's SLO targets."""
        return self._read("slo_targets")

    def incidents(self) -> DataFrame:
        """Read the incidents. A null ``service_id`` means the incident applies to the whole application."""
        return self._read("incidents")

    def source_table(self) -> Table:
        """Return the five-minute windows as a job's source table."""
        return Table(self.spark, self.path("metrics_5m"), layouts.INGESTED_SOURCE)

    def copy_of_features(self) -> Table:
        """Create a writable, month-partitioned copy of the stored features."""
        table = create_scratch_table(self.spark, "features", layouts.FEATURES)
        table.load(self.features())
        return table

    def copy_of_runs(self) -> Table:
        """Create a writable copy of the audit table."""
        return create_scratch_table(self.spark, "runs", layouts.AUDIT, self.runs())

    def _read(self, table_name: str) -> DataFrame:
        return Table(
            self.spark, self.path(table_name), Layout(TABLES[table_name])
        ).read()


def create_scratch_table(
    spark: SparkSession, prefix: str, layout: Layout, df: DataFrame | None = None
) -> Table:
    """Create a table in the shared scratch space, populated from ``df`` if provided."""
    table = Table(spark, create_scratch_folder(spark, prefix), layout)
    if df is not None:
        table.append(df)
    return table
