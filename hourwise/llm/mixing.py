"""Weighted data mixing over a tree of token budgets, such as domain, language and source.

A node splits its budget among its children by weight. Any budget above a child's capacity is
redistributed to its siblings, also by weight. A shortfall propagates to an ancestor only once
the node's whole subtree is exhausted.

A leaf reads its documents in epochs, each in its own seeded order, and selects those that start
within its budget. Only the last epoch is partial. Its cutoff is found from token sums per sort key
range, so even the largest leaf is never sorted in a single partition and no text is shuffled for it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from hourwise.functions.frames import before, full_partition_frame
from hourwise.llm.frames import Stage, stage_persistent, temporary_stage, with_lookup
from hourwise.llm.texts import apply_text_udf
from hourwise.operators.joins import broadcast_if_small

# Sort key prefix lengths, in bits, used to narrow the cutoff to a range before locating the exact document.
_RANGE_BITS = (8, 16)


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree: the ``name`` of a document's node at that level, and the sibling weights.

    A null name is treated as an empty string. A weight of 0 excludes a node and its subtree.
    """

    name: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.other_weight, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")


def estimate_token_count(text: Column | str = "text") -> Column:
    """Estimate tokens without a vocabulary: words split on ASCII whitespace, plus one end-of-text token."""
    return apply_text_udf(
        lambda texts: {"tokens": [len(text.split()) + 1 for text in texts]},
        "tokens long",
        text,
    )["tokens"]


def mix_documents(
    documents: DataFrame,
    levels: Sequence[MixLevel],
    tokens: Column,
    size: float,
    most_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Sample a mix of ``size`` times the corpus's ``tokens``, returning one row per use of a document.

    Adds a zero-based ``epoch`` and the ``leaf_budget`` in tokens. No document is used more than
    ``most_epochs`` times, even if that leaves the mix smaller than requested. A leaf exceeds its budget
    by less than its last document. Rows with the same id and text all count, and are included or
    excluded together. A token count that is null or below 1 is treated as 1.
    """
    leaf_path = array(
        *(coalesce(level.name.cast("string"), lit("")) for level in levels)
    )
    doc_hash = xxhash64("doc_id", "text")
    tokens = greatest(tokens.cast("long"), lit(1))
    with temporary_stage(documents.sparkSession) as stage:
        token_counts = stage(
            documents.select(
                leaf_path.alias("node"),
                doc_hash.alias("identity"),
                tokens.alias("tokens"),
            )
        )
        leaf_totals = stage(
            token_counts.groupBy("node").agg(F.sum("tokens").alias("supply"))
        )
        total_budget = round(size * (leaf_totals.agg(F.sum("supply")).first()[0] or 0))
        capacities = leaf_totals.select(
            "node", (col("supply") * most_epochs).alias("capacity")
        )
        budgets = stage(
            allocate_leaf_budgets(capacities, levels, total_budget).join(
                leaf_totals, "node"
            )
        )
        cutoffs = stage_persistent(_cuts(token_counts, budgets, seed, stage))

    def assign_epochs(cutoff: Column) -> dict[str, Column]:
        is_in_partial_epoch = coalesce(
            _epoch_sort_key(doc_hash, cutoff["full_epochs"], seed)
            <= cutoff["last_draw"],
            lit(False),
        )
        n_epochs = cutoff["full_epochs"] + is_in_partial_epoch.cast("int")
        return {
            "epoch": when(n_epochs > 0, sequence(lit(0), n_epochs - 1)),
            "leaf_budget": cutoff["budget"],
        }

    return with_lookup(
        documents, cutoffs, {"node": leaf_path}, assign_epochs
    ).withColumn("epoch", explode("epoch"))


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[MixLevel], total_budget: int
) -> DataFrame:
    """Split ``total_budget`` tokens into a ``budget`` per ``node`` (an array of names), capped at its ``capacity``."""
    tiers, nodes = [], leaves
    for depth, level in reversed(list(enumerate(levels))):
        weight = lit(float(level.other_weight))
        if level.weights:
            weight_map = map_from_arrays(
                lit(list(level.weights)), lit(list(map(float, level.weights.values())))
            )
            weight = coalesce(weight_map[col("node")[depth]], weight)
        tier = nodes.withColumns(
            {"parent": F.slice("node", 1, depth), "weight": weight}
        ).filter("weight > 0")
        nodes = tier.groupBy(col("parent").alias("node")).agg(
            F.sum("capacity").alias("capacity")
        )
        tiers.append(tier)

    budgets = nodes.select("node", lit(total_budget).cast("long").alias("budget"))
    for tier in reversed(tiers):
        budgets = _allocate_sibling_budgets(
            tier.join(budgets.withColumnRenamed("node", "parent"), "parent")
        )
    return budgets


def _allocate_sibling_budgets(siblings: DataFrame) -> DataFrame:
    """Allocate by water-filling: all siblings get the same tokens per unit of weight, capped at their capacity.

    Siblings saturate in order of capacity per unit of weight. Each one yields a candidate rate by
    assuming that only its predecessors are saturated. No candidate exceeds the true rate and one
    equals it, so the true rate is their maximum.
    """
    saturation_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "node"
    )
    reverse_window = Window.partitionBy("parent").orderBy(
        desc(col("capacity") / col("weight")), desc("node")
    )
    remaining_budget = col("budget") - coalesce(
        F.sum("capacity").over(before(saturation_window)), lit(0)
    )
    rates = siblings.withColumn(
        "rate", remaining_budget / F.sum("weight").over(reverse_window)
    )
    share = F.max("rate").over(full_partition_frame(saturation_window)) * col("weight")
    return rates.select(
        "node", F.round(least("capacity", share)).cast("long").alias("budget")
    )


def _cuts(
    token_counts: DataFrame, budgets: DataFrame, seed: int, stage: Stage
) -> DataFrame:
    """Return each leaf's ``budget``, ``full_epochs`` and ``last_draw``, the cutoff key of its partial epoch, if any."""
    plans = budgets.selectExpr(
        "node",
        "budget",
        "int(budget div supply) AS full_epochs",
        "budget % supply AS rest",
    )
    sort_key = _epoch_sort_key(col("identity"), col("full_epochs"), seed)
    candidates = token_counts.join(
        broadcast_if_small(plans.filter("rest > 0")), "node"
    ).withColumn("draw", sort_key)
    for bits in _RANGE_BITS:
        bucketed = candidates.withColumn("range", shiftright("draw", 64 - bits))
        cutoff_ranges = broadcast_if_small(
            stage(_find_remainder_cutoff(bucketed, "range"))
        )
        candidates = bucketed.drop("rest").join(cutoff_ranges, ["node", "range"])
    cutoff_keys = _find_remainder_cutoff(candidates, "draw")
    return plans.drop("rest").join(
        cutoff_keys.select("node", col("draw").alias("last_draw")), "node", "left"
    )


def _find_remainder_cutoff(candidates: DataFrame, order_column: str) -> DataFrame:
    """Find the ``order_column`` value at which each leaf's cumulative tokens reach ``rest``.

    The returned ``rest`` is the budget remaining after all preceding values.
    """
    prior_tokens = coalesce(
        F.sum("tokens").over(before(Window.partitionBy("node").orderBy(order_column))),
        lit(0),
    )
    return (
        candidates.groupBy("node", "rest", order_column)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("rest", col("rest") - prior_tokens)
        .filter(col("rest").between(1, col("tokens")))
        .select("node", order_column, "rest")
    )


def _epoch_sort_key(doc_hash: Column, epoch: Column, seed: int) -> Column:
    """Return a document's seeded sort key for an epoch."""
    return xxhash64(lit(seed), epoch, doc_hash)
