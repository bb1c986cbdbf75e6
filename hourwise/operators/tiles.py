"""Set comparison by tiled matrix multiplication, for sets that an index cannot prune.

Sets with similar size and span (item ID range) are grouped into blocks of bounded size. A tile is a
pair of blocks, and is pruned if their sizes and spans alone rule out every pair of sets. The remaining
tiles are compared exactly and emit only qualifying pairs. Sets are shuffled as sparse bitsets that
omit all-zero words.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from hourwise.functions.frames import before
from hourwise.sources.folders import reliable_checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SETS_PER_BLOCK = 1024

# Prevents floating-point error from pruning a pair that is exactly at a threshold.
FLOAT_TOLERANCE = 1e-9

_WORDS_PER_PRODUCT = 64
_WORDS_PER_SPAN_STEP = 4
_PAIRS_SCHEMA = (
    "scope long, member_a long, member_b long, size_a long, size_b long, shared long"
)


def find_pairs_by_tile(
    sets: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Find the pairs of sets that meet both thresholds, given ``scope``, ``member`` and ``items`` columns."""
    bitsets = reliable_checkpoint(build_bitset_blocks(sets))
    tiles = find_candidate_tiles(bitsets, min_shared, min_jaccard)
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("row", "column")))
    )

    # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        bitsets.drop("low", "high")
        .join(tile_blocks, ["scope", "block"])
        .repartition(num_partitions, "scope", "row", "column")
        .groupBy("scope", "row", "column")
        .applyInPandas(
            lambda tile: _compare_tile(tile, min_shared, min_jaccard), _PAIRS_SCHEMA
        )
    )


def build_bitset_blocks(sets: DataFrame) -> DataFrame:
    """Encode each set as a sparse bitset (``words`` and ``bits``) with its ``size``, span and ``block``.

    Blocks are filled one size/span bucket at a time, so only the buckets need to be sorted.
    """
    entries = collect_list(struct("word", "bits"))
    bitsets = reliable_checkpoint(
        sets.select("scope", "member", explode("items").alias("item"))
        .groupBy("scope", "member", shiftright("item", 6).alias("word"))
        .agg(
            expr("bit_or(shiftleft(1L, int(item & 63)))").alias("bits"),
            *_span_aggregates("item", "item"),
        )
        .groupBy("scope", "member")
        .agg(
            entries["word"].alias("words"),
            entries["bits"].alias("bits"),
            F.sum(bit_count("bits")).alias("size"),
            *_span_aggregates("low", "high"),
        )
        .withColumn("class", _size_span_bucket())
    )
    bucket_offset = coalesce(
        F.sum("count").over(before(Window.partitionBy("scope").orderBy("class"))),
        lit(0),
    )
    buckets = reliable_checkpoint(
        bitsets.groupBy("scope", "class").count().withColumn("earlier", bucket_offset)
    )
    block = floor((col("earlier") + pmod(xxhash64("member"), "count")) / SETS_PER_BLOCK)
    return (
        bitsets.join(buckets, ["scope", "class"])
        .withColumn("block", block)
        .drop("class", "count", "earlier")
    )


def find_candidate_tiles(
    bitsets: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Return the ``row`` and ``column`` blocks of each tile that could contain a qualifying pair."""
    bounds = struct(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        *_span_aggregates("low", "high"),
    )
    blocks = bitsets.groupBy("scope", "block").agg(bounds)
    left, right = col("one"), col("other")
    common_span = (
        least(left["high"], right["high"]) - greatest(left["low"], right["low"]) + 1
    )
    max_shared = least(left["largest"], right["largest"], common_span)
    min_union = greatest(
        left["smallest"],
        right["smallest"],
        left["smallest"] + right["smallest"] - max_shared,
    )
    return (
        blocks.toDF("scope", "row", "one")
        .join(blocks.toDF("scope", "column", "other"), "scope")
        .where(col("row") <= col("column"))
        .where(
            (max_shared >= min_shared)
            & (max_shared >= min_union * min_jaccard - FLOAT_TOLERANCE)
        )
        .select("scope", "row", "column")
    )


def _span_aggregates(low_col: str, high_col: str) -> list[Column]:
    return [F.min(low_col).alias("low"), F.max(high_col).alias("high")]


def _size_span_bucket() -> Column:
    step = 64 * _WORDS_PER_SPAN_STEP
    return array(
        floor(2 * log2("size")), floor(col("low") / step), floor(col("high") / step)
    )


def _compare_tile(
    tile: pd.DataFrame, min_shared: int, min_jaccard: float
) -> pd.DataFrame:
    members = tile["member"].to_numpy()
    sizes = tile["size"].to_numpy()
    rows = np.flatnonzero(tile["block"] == tile["row"])
    columns = np.flatnonzero(tile["block"] == tile["column"])

    set_idx = np.repeat(np.arange(len(tile)), tile["words"].map(len))
    bits = np.concatenate(tile["bits"].to_list())
    word_codes, unique_words = pd.factorize(np.concatenate(tile["words"].to_list()))
    shared = np.zeros((len(rows), len(columns)))
    for batch_start in range(0, len(unique_words), _WORDS_PER_PRODUCT):
        words = np.zeros(
            (len(tile), min(_WORDS_PER_PRODUCT, len(unique_words) - batch_start)),
            np.int64,
        )
        in_batch = (word_codes >= batch_start) & (
            word_codes < batch_start + words.shape[1]
        )
        words[set_idx[in_batch], word_codes[in_batch] - batch_start] = bits[in_batch]
        incidence_matrix = np.unpackbits(words.view(np.uint8), axis=1).astype(
            np.float32
        )
        shared += incidence_matrix[rows] @ incidence_matrix[columns].T

    is_match = (shared >= min_shared) & (
        shared / (sizes[rows, None] + sizes[columns] - shared) >= min_jaccard
    )
    if tile["row"].iat[0] == tile["column"].iat[0]:
        is_match = np.triu(is_match, k=1)
    match_rows, match_columns = np.nonzero(is_match)
    left_idx = rows[match_rows]
    right_idx = columns[match_columns]
    is_ordered = members[left_idx] < members[right_idx]
    a_idx = np.where(is_ordered, left_idx, right_idx)
    b_idx = np.where(is_ordered, right_idx, left_idx)
    return pd.DataFrame(
        {
            "scope": tile["scope"].iat[0],
            "member_a": members[a_idx],
            "member_b": members[b_idx],
            "size_a": sizes[a_idx],
            "size_b": sizes[b_idx],
            "shared": shared[match_rows, match_columns].astype(np.int64),
        }
    )
