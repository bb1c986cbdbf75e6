"""Shuffle partition sizing by row count, so that per-task sort size stays bounded as tables grow.

Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition count.
Metrics compress so well that a single task can end up with millions of rows.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 200_000


def get_min_partitions(row_count: int) -> int:
    """Return the minimum number of partitions needed for ``row_count`` rows."""
    return max(ceil(row_count / ROWS_PER_TASK), 1)


def get_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Round the minimum partition count up to a multiple of the default parallelism, so no core is idle."""
    parallelism = spark.sparkContext.defaultParallelism
    return ceil(get_min_partitions(row_count) / parallelism) * parallelism


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``row_count`` rows. Small inputs are left to AQE."""
    if get_min_partitions(row_count) == 1:
        return rows.repartition(*keys)
    return rows.repartition(get_num_partitions(rows.sparkSession, row_count), *keys)
