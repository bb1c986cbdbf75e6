"""Distributed union-find by hooking and pointer jumping (Liu and Tarjan, 2019), in built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hourwise.llm.frames import Stage, skewed_join


def union_find(links: DataFrame, stage: Stage) -> DataFrame:
    """For links ``(a, b)``, gives each ``node`` the lowest node of its component as ``parent``; roots have no row.

    In every pass a node hooks onto its lowest neighbour and jumps on to that one's parent, and its
    other links move up to the parents of their ends. Chains halve each time. No node's neighbours
    are ever gathered, and each pass is staged, so a lost executor costs at most that pass.
    """
    edges = stage(_orient_edges(links, col("a"), col("b")))
    while not _is_flat(edges):
        lowest = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        hooked = skewed_join(edges, lowest, ["node"])
        looked_up = skewed_join(
            hooked, lowest.toDF("parent", "above"), ["parent"], "left"
        )
        near_end = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("lowest")
        )
        edges = stage(_orient_edges(looked_up, near_end, coalesce("above", "parent")))
    return edges


def _orient_edges(links: DataFrame, one: Column, other: Column) -> DataFrame:
    ends = greatest(one, other).alias("node"), least(one, other).alias("parent")
    return links.filter(one != other).select(*ends).distinct()


def _is_flat(edges: DataFrame) -> bool:
    """Whether every node that has a parent has only that one, and no children."""
    ends = edges.select(posexplode(array("parent", "node")).alias("as_child", "node"))
    uses = ends.groupBy("node").agg(
        F.max("as_child").alias("as_child"), count("*").alias("edges")
    )
    return uses.filter("as_child = 1 AND edges > 1").isEmpty()
