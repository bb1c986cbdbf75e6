"""Connected components of similar sets from locality-sensitive hash buckets, without enumerating all pairs.

Finding components takes far fewer comparisons than finding every matching pair. Each bucket's members
are first compared with its most central member, which resolves a near-duplicate cluster of any size
in linear time. A bucket remains unresolved only while its other members span multiple components.
Each further pass picks more pivots from outside its largest component and compares them only across
components. Bucket sizes are not capped: the result equals an all-pairs comparison within every bucket.

Similar sets that fall below the threshold would keep a large bucket unresolved until the last pass.
Two exact bounds handle them. A set with too many elements unique to it is pruned from its buckets. The
rest get a parity bitmap (Sandes, Teodoro and Melo, 2020), which filters out most pairs before either
set is fetched.

Buckets are only aggregated and joined, never collected, and only built-in functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from hourwise.llm.frames import Stage, skewed_join
from hourwise.llm.union_find import union_find
from hourwise.operators.joins import broadcast_if_small

# Factor by which the number of pivots grows on each pass.
PIVOT_GROWTH = 1000

# For unresolved buckets up to this size, direct comparison is cheaper than computing bounds.
SMALL_BUCKET_SIZE = 8

_PARITY_COLUMNS = [f"parity_{word}" for word in range(16)]
_BOUND_COLUMNS = ["size", "shareable", *_PARITY_COLUMNS]

# Floating-point tolerance, so that a pair exactly on a bound is not excluded.
_EPSILON = 1e-9


def find_shared_buckets(members: DataFrame, stage: Stage) -> DataFrame:
    """Return the ``(bucket, node)`` rows of buckets with multiple members, with the bucket size as ``crowd``."""
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return stage(members.join(broadcast_if_small(stage(shared_buckets)), "bucket"))


def bucket_components(
    members: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    elements: Callable[[DataFrame], DataFrame],
    threshold: float,
    stage: Stage,
    prune_above_size: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return the ``union_find`` forest of all matches among the ``members`` from ``find_shared_buckets``.

    ``verify_pairs`` keeps the pairs ``(a, b)`` whose Jaccard similarity meets ``threshold``, preserving
    their other columns. ``elements`` adds each ``node``'s set as ``elements``, an array of distinct hashes.
    Pruning by unique elements applies to buckets with more than ``prune_above_size`` members;
    this setting affects only performance.
    """

    def find_edges(pairs: DataFrame) -> DataFrame:
        return verify_pairs(pairs).selectExpr("component_a AS a", "component_b AS b")

    members = stage(_with_central_member(members).filter("node != central"))
    star_pairs = members.selectExpr(
        "central AS a", "node AS b", "central AS component_a", "node AS component_b"
    )
    forest = union_find(find_edges(star_pairs.distinct()), stage)
    members = stage(
        _filter_unresolved_buckets(
            members.withColumns(dict.fromkeys(_BOUND_COLUMNS, lit(None).cast("long"))),
            forest,
        )
    )
    if not members.filter(col("crowd") > SMALL_BUCKET_SIZE).isEmpty():
        members = stage(
            _filter_unresolved_buckets(
                stage(_with_bounds(members, elements, threshold, prune_above_size)),
                forest,
            )
        )

    pivot_quota = 1
    while not members.isEmpty():
        pivot_quota *= PIVOT_GROWTH
        is_pivot = (col("component") != col("largest")) & (
            pmod(xxhash64("node"), "outsiders") < pivot_quota
        )
        pairs = _generate_pivot_pairs(
            members.withColumn("is_pivot", is_pivot), threshold
        )
        forest = union_find(find_edges(pairs).union(forest), stage)
        members = members.filter(~is_pivot & (col("outsiders") > pivot_quota))
        if not members.isEmpty():
            members = stage(_filter_unresolved_buckets(members, forest))
    return forest


def _with_central_member(members: DataFrame) -> DataFrame:
    """Add ``central``: the bucket's member with the most collisions across all its buckets, likely the original."""
    collisions = members.groupBy("node").agg(
        F.sum("crowd").alias("met"), collect_list("bucket").alias("buckets")
    )
    central = F.min(struct(-col("met"), "node"))["node"].alias("central")
    central_members = (
        collisions.withColumn("bucket", explode("buckets"))
        .groupBy("bucket")
        .agg(central)
    )
    return skewed_join(members, central_members, ["bucket"])


def _generate_pivot_pairs(members: DataFrame, threshold: float) -> DataFrame:
    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        columns = "node", "component", "is_pivot", *_BOUND_COLUMNS
        return df.select(
            "bucket", *(col(name).alias(f"{prefix}{name}") for name in columns)
        )

    needs_swap = col("pivot_node") > col("node")
    pair_columns = (
        when(needs_swap, col(f"{swapped_prefix}{name}")).otherwise(
            col(f"{default_prefix}{name}")
        )
        for name in ("node", "component")
        for swapped_prefix, default_prefix in (("", "pivot_"), ("pivot_", ""))
    )
    return (
        prefix_columns(members.filter("is_pivot"), "pivot_")
        .join(prefix_columns(members, ""), "bucket")
        .filter("pivot_component != component AND (NOT is_pivot OR pivot_node < node)")
        .filter(isnull("size") | isnull("pivot_size") | _can_meet_threshold(threshold))
        .select(*pair_columns)
        .toDF("a", "b", "component_a", "component_b")
        .distinct()
    )


def _can_meet_threshold(threshold: float) -> Column:
    """Return whether the upper bound on a pair's similarity meets the threshold.

    Each differing bit in the parity bitmaps implies an element that is in only one of the sets.
    """
    total_size = col("pivot_size") + col("size")
    hamming_distance = sum(
        bit_count(col(f"pivot_{word}").bitwiseXOR(col(word))).cast("double")
        for word in _PARITY_COLUMNS
    )
    max_overlap = least(
        "pivot_shareable", "shareable", (total_size - hamming_distance) / 2
    )
    return max_overlap * (1 + threshold) >= total_size * threshold - _EPSILON


def _filter_unresolved_buckets(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row has its ``component``, the bucket size as ``crowd``, the bucket's ``largest``
    component, and the number of members outside that component as ``outsiders``.
    """
    labeled = members.join(forest, "node", "left").select(
        "bucket", "node", *_BOUND_COLUMNS, coalesce("parent", "node").alias("component")
    )
    bucket_stats = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("crowd"),
            F.max(struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return skewed_join(labeled, bucket_stats.filter("outsiders > 0"), ["bucket"])


def _with_bounds(
    members: DataFrame,
    elements: Callable[[DataFrame], DataFrame],
    threshold: float,
    prune_above_size: int,
) -> DataFrame:
    """Populate ``_BOUND_COLUMNS`` for members of large buckets, and drop members that cannot match any other.

    Size and parity are valid in all of a set's buckets. Unique elements are counted only among the
    sets in buckets eligible for pruning, so they reduce ``shareable`` only in those buckets.
    """
    is_large = col("crowd") > SMALL_BUCKET_SIZE
    is_prunable = col("crowd") > max(prune_above_size, SMALL_BUCKET_SIZE)
    sets = elements(members.filter(is_large).select("node").distinct())
    element_columns = "node", explode_outer("elements").alias("element")
    unique_counts = (
        sets.join(
            broadcast_if_small(members.filter(is_prunable).select("node")),
            "node",
            "semi",
        )
        .select(*element_columns)
        .groupBy("element")
        .agg(F.min("node").alias("node"), F.max("node").alias("highest"))
        .filter("node = highest")
        .groupBy("node")
        .count()
    )
    parity_exprs = (
        f"bit_xor(if(bit >> 6 = {i}, shiftleft(1L, bit), 0L)) AS {word}"
        for i, word in enumerate(_PARITY_COLUMNS)
    )
    bounds = (
        sets.select(*element_columns)
        .withColumn("bit", pmod(F.hash("element"), lit(64 * len(_PARITY_COLUMNS))))
        .groupBy("node")
        .agg(count("*").alias("size"), *map(expr, parity_exprs))
        .join(unique_counts, "node", "left")
    )
    return (
        members.select("bucket", "node", "crowd")
        .join(bounds, "node", "left")
        .withColumn(
            "shareable", col("size") - coalesce(when(is_prunable, col("count")), lit(0))
        )
        .filter(
            isnull("size") | (col("shareable") >= col("size") * threshold - _EPSILON)
        )
        .select("bucket", "node", *_BOUND_COLUMNS)
    )
