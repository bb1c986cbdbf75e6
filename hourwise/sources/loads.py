"""Split a DataFrame into ordered batches in a single pass."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame

from hourwise.sources.folders import partition_labels, temporary_folder
from hourwise.sources.layouts import PARQUET_OPTIONS

_BATCH_COLUMN = "load_number"


def write_batches(df: DataFrame, batch_id_expr: Column, folder: str) -> dict[int, str]:
    """Write ``df`` partitioned by the integer ``batch_id_expr`` and return the paths by ascending batch ID."""
    df.withColumn(_BATCH_COLUMN, batch_id_expr).write.options(**PARQUET_OPTIONS).mode(
        "append"
    ).partitionBy(_BATCH_COLUMN).parquet(folder)
    batch_ids = sorted(
        map(int, partition_labels(df.sparkSession, folder, _BATCH_COLUMN))
    )
    return {batch_id: f"{folder}/{_BATCH_COLUMN}={batch_id}" for batch_id in batch_ids}


@contextmanager
def staged_loads(
    df: DataFrame, batch_id_expr: Column
) -> Iterator[dict[int, DataFrame]]:
    """Stage ``df`` and yield its non-empty batches by ascending batch ID, readable until the context exits.

    Filtering the input once per batch would require a full scan each time, because Spark cannot skip
    Parquet row groups on ``timestamp_ntz`` columns.
    """
    spark = df.sparkSession
    with temporary_folder(spark, "loads") as staging_dir:
        paths = write_batches(df, batch_id_expr, staging_dir)
        yield {
            batch_id: spark.read.schema(df.schema).parquet(path)
            for batch_id, path in paths.items()
        }
