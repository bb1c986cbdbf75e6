"""Size-based broadcast hints that avoid shuffling the large side of a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

MOST_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 8


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measures ``rows``, and marks them for broadcast if they are within ``MOST_BROADCAST_BYTES``.

    Adaptive execution would find that out only after shuffling the other side. Larger rows come
    back as they are, for a shuffle join. They are read once more, so they should be materialized.
    """
    size_bytes = (
        rows.agg(
            F.sum(_estimate_size_bytes(struct(*rows.columns), rows.schema))
        ).first()[0]
        or 0
    )
    return broadcast(rows) if size_bytes <= MOST_BROADCAST_BYTES else rows


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in Spark's row format, in bytes."""
    field_bytes = lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            field_bytes,
        )
    if isinstance(kind, ArrayType):
        return coalesce(
            aggregate(
                value,
                3 * field_bytes,
                lambda acc, item: acc + _estimate_size_bytes(item, kind.elementType),
            ),
            field_bytes,
        )
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(field_bytes + octet_length(value), field_bytes)
    return field_bytes
