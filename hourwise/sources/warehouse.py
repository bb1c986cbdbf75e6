"""Access to the source, feature and audit tables as one warehouse."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from hourwise.schemas import (
    FEATURES,
    REPLACEMENT_KEY,
    UNSIGNED_LONG,
    SchemaMismatch,
    service_id_type,
)
from hourwise.sources import layouts
from hourwise.sources.dataset import Dataset
from hourwise.sources.folders import exists, create_scratch_folder
from hourwise.sources.layouts import Layout
from hourwise.sources.source import Source, open_source
from hourwise.sources.table import Table

# Table and view names registered in the catalog for SQL users.
ALL_VERSIONS = "hourly_features"
CURRENT_ROWS = "current_features"
RUNS = "rollup_runs"


@dataclass(frozen=True)
class Warehouse:
    """The three tables used by a refresh. The source is read-only."""

    source: Source
    features: Table
    audit: Table

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        source_location: str,
        features_path: str,
        audit_path: str,
    ) -> "Warehouse":
        """Open the tables at the given locations. The feature and audit tables need not exist yet."""
        source = open_source(spark, source_location)
        feature_table = open_table(
            spark, features_path, layouts.FEATURES, source.service_id_type()
        )
        return cls(source, feature_table, Table(spark, audit_path, layouts.AUDIT))

    @classmethod
    def in_scratch(cls, source: Source) -> "Warehouse":
        """Pair ``source`` with feature and audit tables in the shared scratch space, without creating them yet."""
        spark = source.spark
        folder = create_scratch_folder(source.spark, "warehouse")
        feature_table = open_table(
            spark, f"{folder}/features", layouts.FEATURES, source.service_id_type()
        )
        return cls(source, feature_table, Table(spark, f"{folder}/runs", layouts.AUDIT))

    @classmethod
    def copied_from(cls, dataset: Dataset) -> "Warehouse":
        """Pair a dataset's source with writable copies of its feature and audit tables."""
        return cls(
            dataset.source_table(), dataset.copy_of_features(), dataset.copy_of_runs()
        )

    def ensure(self) -> None:
        """Create the feature and audit tables if they are missing, and check that they accept batch writes."""
        self.features.require_writable()
        self.audit.require_writable()


def open_table(
    spark: SparkSession,
    path: str,
    layout: Layout,
    incoming_id_type: DataType | None = None,
) -> Table:
    """Open the table at ``path`` with its stored service id type, falling back to the incoming or layout type.

    A table of unsigned ids accepts signed ids, but the reverse raises ``SchemaMismatch``.
    """
    stored_schema = (
        Table(spark, path, layout).stored_schema() if exists(spark, path) else None
    )
    id_type = (
        service_id_type(stored_schema)
        if stored_schema
        else incoming_id_type or service_id_type(layout.schema)
    )
    if incoming_id_type == UNSIGNED_LONG != id_type:
        raise SchemaMismatch(
            f"{path} has signed service ids; import it into a new table with --unsigned-ids first"
        )
    return Table(spark, path, layout.with_service_ids(id_type))


def register_tables(features: Table, audit: Table, database: str) -> None:
    """Register both tables in an existing ``database``, plus a view of the latest version of each feature row.

    Existing tables and views are kept. Later writes by any job are visible under these names.
    """
    features.register(f"{database}.{ALL_VERSIONS}")
    audit.register(f"{database}.{RUNS}")

    # The month is redundant in the key, but lets month filters push down through the window to prune partitions.
    month_column = features.layout.partitioning.name
    features.spark.sql(
        f"""
        CREATE VIEW IF NOT EXISTS IDENTIFIER({{view}}) AS
        SELECT {", ".join(FEATURES.names)}, {month_column} FROM (
            SELECT *, row_number() OVER (
                PARTITION BY {", ".join(REPLACEMENT_KEY)}, {month_column} ORDER BY updated_at DESC, project_id DESC
            ) AS place
            FROM IDENTIFIER({{versions}})
        )
        WHERE place = 1
        """,
        view=f"{database}.{CURRENT_ROWS}",
        versions=f"{database}.{ALL_VERSIONS}",
    )
