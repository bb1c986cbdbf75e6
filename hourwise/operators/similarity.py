"""Exact Jaccard set-similarity self-join using prefix filtering.

Items are sorted by ascending frequency. Two sufficiently similar sets must share an item in their
prefixes (Chaudhuri, Ganti and Kaushik, 2006). Candidate pairs are generated from an inverted index
of the prefixes, pruned by set size and match count, and then verified.

High-frequency items are excluded from the index because they would pair up every set containing
them. Sets that need such an item in their prefix are flagged ``is_crowded`` and compared with each
other in ``tiles``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from hourwise.functions.aggregates import collect_sorted
from hourwise.operators.tiles import FLOAT_TOLERANCE, find_pairs_by_tile
from hourwise.sources.folders import reliable_checkpoint

MOST_INDEXED_HOLDERS = 64


def find_similar_pairs(
    items: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Find member pairs per scope with at least ``min_shared`` common items and ``min_jaccard`` similarity.

    ``items`` must contain distinct rows of integer ``scope``, ``member`` and ``item``. The result has
    ``scope``, ``member_a`` < ``member_b``, ``size_a``, ``size_b``, ``shared`` and ``overlap``.
    """
    if min_shared < 1:
        raise ValueError("a pair must share at least one item")
    sets = reliable_checkpoint(
        _build_frequency_ordered_sets(items, min_shared, min_jaccard)
    )
    pairs = _find_pairs_by_prefix_index(sets, min_shared, min_jaccard)
    frequent_prefix_sets = sets.filter("is_crowded")
    if not frequent_prefix_sets.isEmpty():
        pairs = pairs.unionByName(
            find_pairs_by_tile(frequent_prefix_sets, min_shared, min_jaccard)
        )
    jaccard = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return pairs.withColumn("overlap", jaccard).filter(
        (col("shared") >= min_shared) & (jaccard >= min_jaccard)
    )


def _build_frequency_ordered_sets(
    items: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Collect each set's ``items`` by ascending frequency and compute its ``indexed`` prefix length."""
    item_frequencies = items.groupBy("scope", "item").agg(count("*").alias("holders"))
    size = count("*")
    prefix_length = (
        size - greatest(lit(min_shared), ceil(size * min_jaccard - FLOAT_TOLERANCE)) + 1
    )
    indexable_count = count_if(col("holders") <= MOST_INDEXED_HOLDERS)
    return (
        items.join(item_frequencies, ["scope", "item"])
        .groupBy("scope", "member")
        .agg(
            collect_sorted(struct("holders", "item"))["item"].alias("items"),
            size.alias("size"),
            least(prefix_length, indexable_count).cast("int").alias("indexed"),
            (indexable_count < prefix_length).alias("is_crowded"),
        )
        .filter(col("size") >= min_shared)
    )


def _find_pairs_by_prefix_index(
    sets: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    def suffix_columns(suffix: str, *names: str) -> list[Column]:
        return [col(name).alias(f"{name}_{suffix}") for name in names]

    def build_prefix_index(suffix: str) -> DataFrame:
        prefix_item = explode(F.slice("items", 1, col("indexed"))).alias("item")
        return sets.select(
            "scope",
            prefix_item,
            *suffix_columns(suffix, "member", "size", "indexed", "is_crowded"),
        )

    size_a, size_b = col("size_a"), col("size_b")
    required_shared = greatest(
        lit(min_shared),
        (size_a + size_b) * (min_jaccard / (1 + min_jaccard)) - FLOAT_TOLERANCE,
    )

    # Any shared item missed by the index must come after whichever indexed prefix ends first.
    max_unindexed = greatest(size_a - col("indexed_a"), size_b - col("indexed_b"))
    candidates = (
        build_prefix_index("a")
        .join(build_prefix_index("b"), ["scope", "item"])
        .filter(col("member_a") < col("member_b"))
        .filter(
            ~(col("is_crowded_a") & col("is_crowded_b"))
            & (least(size_a, size_b) >= required_shared)
        )
        .groupBy("scope", "member_a", "member_b", "size_a", "size_b")
        .agg((count("*") + F.max(max_unindexed)).alias("most_shared"))
        .filter(col("most_shared") >= required_shared)
    )
    shared_count = F.size(array_intersect("items_a", "items_b")).cast("long")
    return (
        candidates.join(
            sets.select("scope", *suffix_columns("a", "member", "items")),
            ["scope", "member_a"],
        )
        .join(
            sets.select("scope", *suffix_columns("b", "member", "items")),
            ["scope", "member_b"],
        )
        .select(
            "scope",
            "member_a",
            "member_b",
            "size_a",
            "size_b",
            shared_count.alias("shared"),
        )
    )
