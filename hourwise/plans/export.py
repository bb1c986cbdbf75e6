"""Export features as JSON Lines for a serving database, quarantining rows that violate its column types."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from hourwise.operators.rollup import LATENCY_ONLY_COLUMNS
from hourwise.operators.versions import current_features
from hourwise.schemas import FEATURE_KEY, FEATURES, TEXT, schema
from hourwise.sources.folders import reliable_checkpoint, make_folder
from hourwise.sources.layouts import ByMonth, Layout
from hourwise.sources.table import Table

log = logging.getLogger(__name__)

EXPORTED = "exported"
BY_MONTH = ByMonth("ts_hour")
REJECTED_FEATURES = Layout(schema(*FEATURES, verdict=TEXT, fault_column=TEXT), BY_MONTH)

# Bit widths of the serving table's unsigned integer columns, in column order.
UNSIGNED_BITS = {
    "application_id": 32,
    "service_id": 64,
    "total_windows": 16,
    "total_requests": 64,
    "response_breach_count": 64,
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_json_lines(features: DataFrame, path: str, quarantine: Table) -> None:
    """Append each project's current rows to ``path``, partitioned by month, and invalid rows to ``quarantine``.

    Values are never clamped or filled. Each key is exported only once, so a rerun adds only new hours.
    Rows updated since they were exported trigger a warning and require a new export.
    """
    spark = features.sparkSession
    key = list(FEATURE_KEY)
    make_folder(spark, path)
    exported = read_json_lines(spark, path, features.schema)
    processed = exported.unionByName(
        quarantine.ensure().read(), allowMissingColumns=True
    )
    pending = reliable_checkpoint(
        current_features(features, FEATURE_KEY)
        .join(
            processed.select(*key, col("updated_at").alias("exported_version")),
            key,
            "left",
        )
        .filter("exported_version IS NULL OR exported_version < updated_at")
        .withColumn("fault", _first_validation_error())
    )
    stale_count = pending.filter("exported_version IS NOT NULL").count()
    if stale_count:
        log.warning(
            "%d rows were rewritten after their export; export to new folders to hand them on",
            stale_count,
        )

    new_rows = pending.filter("exported_version IS NULL")
    json_line = to_json(struct(*FEATURES.names), _JSON_OPTIONS)
    valid_lines = new_rows.filter("fault IS NULL").select(
        json_line.alias("value"), BY_MONTH.column().alias(BY_MONTH.name)
    )
    valid_lines.write.mode("append").partitionBy(BY_MONTH.name).text(path)
    quarantine.append(
        new_rows.filter("fault IS NOT NULL").select(*FEATURES.names, "fault.*")
    )


def read_json_lines(
    spark: SparkSession, path: str, feature_schema: StructType = FEATURES
) -> DataFrame:
    """Read each exported ``line`` along with its columns, parsed using ``feature_schema``."""
    parsed = spark.read.text(path).withColumn(
        "row", from_json("value", feature_schema, _JSON_OPTIONS)
    )
    return parsed.select("row.*", col("value").alias("line"))


def _first_validation_error() -> Column:
    def build_check(name: str, is_invalid: Column, reason: str) -> Column:
        return when(
            is_invalid,
            struct(lit(reason).alias("verdict"), lit(name).alias("fault_column")),
        )

    null_checks = (
        build_check(name, isnull(name), "null_value")
        for name in FEATURES.names
        if name not in LATENCY_ONLY_COLUMNS
    )
    range_checks = (
        build_check(
            name, expr(f"{name} NOT BETWEEN 0 AND {2**bits - 1}"), "out_of_range"
        )
        for name, bits in UNSIGNED_BITS.items()
    )
    return coalesce(*null_checks, *range_checks)
