"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from hourwise.sources.folders import reliable_checkpoint


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge ``(scope, a, b)`` in both directions, as ``(scope, node, neighbour)``."""
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select("scope", inline(array(*directed_edges)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(scope, a, b)`` with a representative node of its ``component``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    contracts the edges. For any graph topology, an iteration is expected to remove a constant
    fraction of the nodes, and no node's adjacency list is ever collected in one place.
    ``edges`` is read more than once, so it should be materialized.
    """
    mappings = []
    for iteration in count():
        if edges.isEmpty():
            break
        mappings.append(
            reliable_checkpoint(_find_lowest_neighbours(edges, seed=iteration))
        )
        edges = reliable_checkpoint(_contract_edges(edges, mappings[-1]))

    # Later mappings are smaller, so compose the labels in reverse order.
    labels_df = edges.select(
        "scope", col("a").alias("node"), col("a").alias("component")
    )
    for mapping_df in reversed(mappings):
        leader_labels_df = labels_df.withColumnRenamed("node", "leader")
        labels_df = mapping_df.join(
            leader_labels_df, ["scope", "leader"], "left"
        ).select("scope", "node", coalesce("component", "leader").alias("component"))
    return labels_df


def _find_lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    node_hash = xxhash64(lit(seed), "node")
    neighbour_hash = xxhash64(lit(seed), "neighbour")
    leader = when(node_hash <= F.min(neighbour_hash), col("node")).otherwise(
        min_by("neighbour", neighbour_hash)
    )
    return symmetrize_edges(edges).groupBy("scope", "node").agg(leader.alias("leader"))


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in "ab":
        leaders_df = mapping_df.select(
            "scope",
            col("node").alias(endpoint),
            col("leader").alias(f"leader_{endpoint}"),
        )
        edges = edges.join(leaders_df, ["scope", endpoint])
    return (
        edges.filter(col("leader_a") != col("leader_b"))
        .select(
            "scope",
            least("leader_a", "leader_b").alias("a"),
            greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )
