"""Find shared buckets when the vast majority of buckets have a single member.

A group-by count would cost a hash table entry and a shuffled row per bucket. Instead, buckets are
shuffled as arrays and sorted within shards, where duplicates become adjacent.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from hourwise.llm.frames import Stage
from hourwise.operators.joins import broadcast_if_small

# Approximate number of buckets sorted at once. Larger inputs increase the shard count, not the shard size.
SHARD_BUCKETS = 2**18
SHARDS_PER_TASK = 4

# Number of leading bits each task groups its buckets by. At 128 groups, Spark falls back to sort-based aggregation.
_PACK_BITS = 6

# Stride used to probe a sorted array for long runs of the same bucket.
_LONG_RUN_LENGTH = 32

# The min, max and XOR of the node ids uniquely identify the members of a bucket up to this size.
_KNOWN_BUCKET_SIZE = 3


def find_distinct_shared_buckets(
    members: DataFrame, expected_rows: int, stage: Stage
) -> DataFrame:
    """Like ``linkage.find_shared_buckets``, but deduplicate small buckets that have identical members."""
    duplicate_buckets = broadcast_if_small(
        stage(_find_duplicate_buckets(build_sorted_shards(members, expected_rows)))
    )
    members = stage(members.join(duplicate_buckets, "bucket"))
    signature_aggs = {
        "crowd": F.count("*"),
        "lowest": F.min("node"),
        "highest": F.max("node"),
        "mixed": bit_xor("node"),
    }
    distinct_buckets = (
        members.groupBy("bucket")
        .agg(*(expr.alias(name) for name, expr in signature_aggs.items()))
        .groupBy(
            *signature_aggs, when(col("crowd") > _KNOWN_BUCKET_SIZE, col("bucket"))
        )
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "crowd")
    )
    return stage(members.join(broadcast_if_small(stage(distinct_buckets)), "bucket"))


def build_sorted_shards(members: DataFrame, expected_rows: int) -> DataFrame:
    """Partition 64-bit ``bucket`` hashes into sorted ``buckets`` arrays. Shared buckets appear at least twice."""
    shard_bits = max((expected_rows // SHARD_BUCKETS).bit_length(), 1)
    return (
        members.select("bucket", spark_partition_id().alias("task"))
        .groupBy("task", shiftright("bucket", 64 - _PACK_BITS))
        .agg(sort_array(collect_list("bucket")).alias("buckets"))
        .select(_cap_duplicates(col("buckets")).alias("buckets"))
        .select(inline(_pieces(col("buckets"), shard_bits)))
        .repartition(ceil(2**shard_bits / SHARDS_PER_TASK), "shard")
        .groupBy("shard")
        .agg(sort_array(flatten(collect_list("buckets"))).alias("buckets"))
    )


def _cap_duplicates(sorted_buckets: Column) -> Column:
    """Keep at most two copies of each bucket if a long run is detected, so hot buckets do not skew a shard."""
    probe_indices = sequence(lit(0), size(sorted_buckets) - 1, lit(_LONG_RUN_LENGTH))
    has_long_run = exists(
        probe_indices,
        lambda i: sorted_buckets[i].eqNullSafe(
            get(sorted_buckets, i + _LONG_RUN_LENGTH)
        ),
    )
    capped_buckets = F.filter(
        sorted_buckets, lambda bucket, i: ~bucket.eqNullSafe(get(sorted_buckets, i - 2))
    )
    return when(has_long_run, capped_buckets).otherwise(sorted_buckets)


def _pieces(sorted_buckets: Column, shard_bits: int) -> Column:
    """Split a sorted array by leading bits into ``(shard, buckets)`` structs, using binary search for the bounds."""

    def shard_at(index: Column) -> Column:
        return shiftright(get(sorted_buckets, index), 64 - shard_bits)

    def find_lower_bound(shard: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return when(shard_at(count + step - 1) < shard, count + step).otherwise(
                count
            )

        return aggregate(
            lit([2**power for power in range(30, -1, -1)]), lit(0), advance
        )

    def slice_shard(shard: Column) -> Column:
        start = find_lower_bound(shard)
        end = find_lower_bound(shard + 1)
        return struct(
            shard.alias("shard"),
            F.slice(sorted_buckets, start + 1, end - start).alias("buckets"),
        )

    return transform(
        sequence(shard_at(lit(0)), shard_at(size(sorted_buckets) - 1)), slice_shard
    )


def _find_duplicate_buckets(shards: DataFrame) -> DataFrame:
    """Return one row per ``bucket`` that appears more than once in its sorted shard."""
    duplicates = F.filter(
        "buckets", lambda bucket, i: bucket.eqNullSafe(get("buckets", i + 1))
    )
    return shards.select(explode(array_distinct(duplicates)).alias("bucket"))
