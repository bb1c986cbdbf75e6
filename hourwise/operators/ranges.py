"""Hierarchical time blocks that turn a range join into an equi-join with bounded fan-out.

Hours are grouped into blocks of increasing size. A range of any length decomposes exactly into a
few whole blocks per level and at most two partial hours. Range totals can then be summed from
pre-aggregated block totals, and only the two boundary hours need row-level data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
)

from hourwise.functions.time import HOUR, MICROSECOND, period_number, period_start
from hourwise.operators.timeline import integer_range

# Sentinel ``block_hours`` value for an hour's row-level data, as opposed to block totals.
ROW_LEVEL = 0

# The largest blocks span over a century, so even an open-ended range needs fewer than 100 of them.
_FAN_OUT = 100
_BLOCK_HOURS = [_FAN_OUT**level for level in range(4)]


def with_enclosing_blocks(hours: DataFrame, hour_number_col: str) -> DataFrame:
    """Explode each row into one row per block containing its hour, adding ``block_hours`` and ``block``."""
    return hours.withColumn("block_hours", explode(lit(_BLOCK_HOURS))).withColumn(
        "block", floor(col(hour_number_col) / col("block_hours"))
    )


def block_start() -> Column:
    """Return the start timestamp of each row's block."""
    return period_start(col("block") * col("block_hours"), HOUR)


def with_covering_blocks(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each non-empty range ``[start_col, end_col)`` into the disjoint blocks that cover it.

    The first and last hours are marked ``ROW_LEVEL`` and must still be filtered by exact timestamp.
    """
    first_hour = col("first_hour_number")
    last_hour = col("last_hour_number")
    block_size = col("block_hours")
    start_block = ceil((first_hour + 1) / block_size)
    end_block = floor(last_hour / block_size)
    parent_start = least(ceil(start_block / _FAN_OUT) * _FAN_OUT, end_block)
    parent_end = greatest(floor(end_block / _FAN_OUT) * _FAN_OUT, parent_start)
    blocks = when(
        block_size == ROW_LEVEL, array_distinct(array(first_hour, last_hour))
    ).otherwise(
        concat(
            integer_range(start_block, parent_start),
            integer_range(parent_end, end_block),
        )
    )
    return (
        ranges.withColumns(
            {
                "first_hour_number": period_number(start_col, HOUR),
                "last_hour_number": period_number(col(end_col) - MICROSECOND, HOUR),
            }
        )
        .withColumn("block_hours", explode(lit([ROW_LEVEL, *_BLOCK_HOURS])))
        .select(*ranges.columns, "block_hours", explode(blocks).alias("block"))
    )
