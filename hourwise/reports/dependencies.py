"""Detect services that miss their success rate target at the same times, suggesting a shared dependency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    sha2,
    size,
    when,
)

from hourwise.functions.aggregates import collect_sorted
from hourwise.operators.components import symmetrize_edges, connected_components
from hourwise.operators.similarity import find_similar_pairs
from hourwise.operators.slots import get_failing_slots
from hourwise.schemas import SERVICE_KEY
from hourwise.sources.folders import reliable_checkpoint

MIN_SHARED_SLOTS = 6
MIN_OVERLAP = 0.25


def co_breach_pairs(
    windows: DataFrame,
    min_shared: int = MIN_SHARED_SLOTS,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Find service pairs within an application whose bad slots meet ``min_shared`` and ``min_overlap``.

    Results are exact for any application size. Identical sets of bad slots are deduplicated before
    comparison and expanded back to individual services only in the output.
    """
    services = reliable_checkpoint(_failure_patterns(windows, min_shared))
    patterns = reliable_checkpoint(_distinct_patterns(services))
    slot_count = size("slots").cast("long")
    self_pairs = patterns.filter(col("services") > 1).select(
        "scope", "node", "node", slot_count, slot_count, slot_count, lit(1.0)
    )
    members = services.withColumnRenamed("application_id", "scope").join(
        patterns, ["scope", "pattern"]
    )
    pairs = _find_similar_pattern_pairs(patterns, min_shared, min_overlap).union(
        self_pairs
    )
    for side in "ab":
        service_lookup = members.select("scope", "node", "service_id").toDF(
            "scope", f"member_{side}", side
        )
        pairs = pairs.join(service_lookup, ["scope", f"member_{side}"])

    is_ordered = col("a") < col("b")
    return pairs.filter(is_ordered | (col("member_a") != col("member_b"))).select(
        col("scope").alias("application_id"),
        least("a", "b").alias("service_a"),
        greatest("a", "b").alias("service_b"),
        when(is_ordered, col("size_a")).otherwise(col("size_b")).alias("bad_a"),
        when(is_ordered, col("size_b")).otherwise(col("size_a")).alias("bad_b"),
        col("shared").alias("shared_slots"),
        "overlap",
    )


def failure_domains(
    windows: DataFrame,
    min_shared: int = MIN_SHARED_SLOTS,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Assign each service to a failure domain: a connected component of the ``co_breach_pairs`` graph.

    A domain's ID is its smallest ``service_id``; ``links`` is the service's degree in the graph.
    Services with identical bad slots, such as those affected only by one large outage, form a
    clique. Each such clique is collapsed into one node, so its edges are never materialized.
    """
    services = reliable_checkpoint(_failure_patterns(windows, min_shared))
    patterns = reliable_checkpoint(_distinct_patterns(services))
    pairs = _find_similar_pattern_pairs(patterns, min_shared, min_overlap)
    edges = reliable_checkpoint(
        pairs.select("scope", col("member_a").alias("a"), col("member_b").alias("b"))
    )
    pattern_domains = _with_failure_domains(
        patterns.drop("slots"), edges
    ).withColumnRenamed("scope", "application_id")
    return (
        windows.select(*SERVICE_KEY)
        .distinct()
        .join(
            services.drop("slots").join(pattern_domains, ["application_id", "pattern"]),
            list(SERVICE_KEY),
            "left",
        )
        .select(
            *SERVICE_KEY,
            coalesce("domain_id", "service_id").alias("domain_id"),
            "domain_size",
            "links",
        )
        .fillna({"domain_size": 1, "links": 0})
    )


def _failure_patterns(windows: DataFrame, min_slots: int) -> DataFrame:
    """Collect the bad ``slots`` of each service that has at least ``min_slots``, with their hash as ``pattern``."""
    return (
        get_failing_slots(windows)
        .groupBy(*SERVICE_KEY)
        .agg(collect_sorted("slot_number").alias("slots"))
        .filter(size("slots") >= min_slots)
        .withColumn("pattern", sha2(col("slots").cast("string"), 256))
    )


def _distinct_patterns(services: DataFrame) -> DataFrame:
    """Deduplicate to one ``node`` per application and pattern, identified by its smallest ``service_id``."""
    return services.groupBy(col("application_id").alias("scope"), "pattern").agg(
        F.min("service_id").alias("node"),
        count("*").alias("services"),
        first("slots").alias("slots"),
    )


def _find_similar_pattern_pairs(
    patterns: DataFrame, min_shared: int, min_overlap: float
) -> DataFrame:
    items = patterns.select(
        "scope", col("node").alias("member"), explode("slots").alias("item")
    )
    return find_similar_pairs(items, min_shared, min_overlap)


def _with_failure_domains(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``domain_id``, ``domain_size`` and ``links``, weighting each node by its ``services`` count."""
    node_key = ["scope", "node"]
    members = nodes.join(connected_components(edges), node_key, "left")
    members = members.withColumn("component", coalesce("component", "node"))
    domains = members.groupBy("scope", "component").agg(
        F.min("node").alias("domain_id"), F.sum("services").alias("domain_size")
    )
    neighbour_counts = (
        symmetrize_edges(edges)
        .join(nodes.withColumnRenamed("node", "neighbour"), ["scope", "neighbour"])
        .groupBy(*node_key)
        .agg(F.sum("services").alias("neighbours"))
    )
    return (
        members.join(domains, ["scope", "component"])
        .join(neighbour_counts, node_key, "left")
        .withColumn("links", coalesce("neighbours", lit(0)) + col("services") - 1)
    )
