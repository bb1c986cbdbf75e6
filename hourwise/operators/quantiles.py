"""Exact per-group order statistics for groups of any size.

A regular group is sorted within one task, which takes a single shuffle. A group too large for one
task is range-partitioned by value and ranked with a two-level cumulative sum. A small sample
selects the strategy for each group; it never affects the results.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    floor,
    lit,
    map_from_entries,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hourwise.functions.aggregates import quantile_of_sorted, collect_sorted, sums
from hourwise.functions.frames import cumulative_frame, full_partition_frame
from hourwise.sources.folders import reliable_checkpoint

# Approximate row count at which a group takes the distributed path. The probability that sampling
# misses a group four times this size is below 1e-18.
LARGE_GROUP_ROWS = 50_000
_SAMPLE_HITS = 25

# Above this many large groups, distribute every group instead of listing each in the predicate.
MOST_NAMED_GROUPS = 1_000


class LargeGroups(NamedTuple):
    """Holds a ``predicate`` on the grouping keys that matches large groups, or None if there are none."""

    predicate: Column | None = None


def find_large_groups(rows: DataFrame, keys: Sequence[str]) -> LargeGroups:
    """Detect large groups in one scan of the key columns. The result is reusable for any subset of ``rows``."""
    key_hash = xxhash64(*keys)
    large_groups = (
        rows.select(*keys)
        .sample(fraction=min(1.0, _SAMPLE_HITS / LARGE_GROUP_ROWS), seed=0)
        .groupBy(key_hash.alias("fingerprint"))
        .count()
        .filter(F.col("count") >= min(_SAMPLE_HITS, LARGE_GROUP_ROWS))
        .take(MOST_NAMED_GROUPS + 1)
    )
    if len(large_groups) > MOST_NAMED_GROUPS:
        return LargeGroups(lit(True))
    return LargeGroups(
        key_hash.isin([row.fingerprint for row in large_groups])
        if large_groups
        else None
    )


def aggregate_with_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    quantiles: Mapping[str, str],
    levels: Sequence[float],
    large: LargeGroups | None = None,
) -> DataFrame:
    """Compute ``rows.groupBy(keys).agg(aggregates)`` plus exact, linearly interpolated quantiles.

    Each entry of ``quantiles`` maps an output name to an input column. The output is an array
    with one element per level, null for a group without values. Keys must not be null.
    Large groups are detected from ``rows`` unless ``large`` is provided.
    """
    is_large = (large or find_large_groups(rows, keys)).predicate
    regular_groups = (
        (rows if is_large is None else rows.filter(~is_large))
        .groupBy(*keys)
        .agg(
            *aggregates,
            *(
                collect_sorted(F.col(col).cast("double")).alias(name)
                for name, col in quantiles.items()
            ),
        )
        .withColumns(
            {
                name: array(*(quantile_of_sorted(name, level) for level in levels))
                for name in quantiles
            }
        )
    )
    if is_large is None:
        return regular_groups
    large_group_rows = rows.filter(is_large)
    return regular_groups.unionByName(
        large_group_rows.groupBy(*keys)
        .agg(*aggregates)
        .join(
            _compute_distributed_quantiles(large_group_rows, keys, quantiles, levels),
            list(keys),
            "left",
        )
        .withColumns({name: F.col("spread")[name] for name in quantiles})
        .drop("spread")
    )


def rank_values(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weights: Sequence[str],
    spread: bool,
) -> DataFrame:
    """Return one row per group and distinct ``value``, with cumulative sums of each of the ``weights``.

    Each weight ``w`` is summed per value, over all smaller values (``w_below``) and over the whole
    group (``w_total``). With ``spread``, the distinct values are range-partitioned evenly across tasks.
    """
    value_weights = rows.groupBy(*keys, value).agg(*sums(*weights))
    if not spread:
        return _with_cumulative_weights(value_weights, keys, value, weights)

    # Range boundaries are sampled, so checkpoint to keep partition IDs stable across both reads.
    partitioned = reliable_checkpoint(
        value_weights.repartitionByRange(*keys, value).withColumn(
            "band", spark_partition_id()
        )
    )
    offsets = _with_cumulative_weights(
        partitioned.groupBy(*keys, "band").agg(*sums(*weights)), keys, "band", weights
    )
    band_window = cumulative_frame(Window.partitionBy(*keys, "band").orderBy(value))
    return (
        partitioned.join(offsets.drop(*weights), [*keys, "band"])
        .withColumns(
            {
                f"{w}_below": F.col(f"{w}_below")
                + F.sum(w).over(band_window)
                - F.col(w)
                for w in weights
            }
        )
        .drop("band")
    )


def value_at_rank(value: str, weight: str, rank: Column) -> Column:
    """Return an aggregate that selects the value at a zero-based rank from the output of ``rank_values``."""
    return F.max(when(F.col(f"{weight}_below") <= rank, F.col(value)))


def _with_cumulative_weights(
    rows: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str]
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy(order)
    below_cols = {
        f"{w}_below": F.sum(w).over(cumulative_frame(window_spec)) - F.col(w)
        for w in weights
    }
    total_cols = {
        f"{w}_total": F.sum(w).over(full_partition_frame(window_spec)) for w in weights
    }
    return rows.withColumns(below_cols | total_cols)


def _compute_distributed_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, str],
    levels: Sequence[float],
) -> DataFrame:
    unpivoted = (
        rows.select(
            *keys,
            *(
                F.col(value).cast("double").alias(name)
                for name, value in quantiles.items()
            ),
        )
        .unpivot(list(keys), list(quantiles), "quantity", "value")
        .filter(F.col("value").isNotNull())
        .withColumn("copies", lit(1))
    )
    ranked = rank_values(
        unpivoted, [*keys, "quantity"], "value", ["copies"], spread=True
    )

    def interpolate_quantile(level: float) -> Column:
        rank = (F.col("copies_total") - 1) * level
        lower = value_at_rank("value", "copies", floor(rank))
        upper = value_at_rank("value", "copies", ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return (
        ranked.groupBy(*keys, "quantity")
        .agg(array(*map(interpolate_quantile, levels)).alias("found"))
        .groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct("quantity", "found"))).alias("spread")
        )
    )
