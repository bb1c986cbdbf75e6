"""Judging URLs by explicit rules, and the rest by path templates learned from labelled pages.

Each host has a tree with one level per path segment. Numbers and ids become placeholders at once.
Then, from the root down, a branch keeps its name only if it is common and its share of bad pages
differs significantly from its siblings'. The others merge into one wildcard, whose subtrees pool
their evidence on the next level. A leaf is a template such as ``/*/tag/{n}``.

The tree grows from counts per host and path shape, so a huge host costs no more than its shapes.
Only built-in functions are used.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substr,
    try_divide,
    when,
)

from hourwise.llm.frames import (
    Stage,
    skewed_join,
    stage_persistent,
    temporary_stage,
    with_lookup,
)
from hourwise.llm.texts import ascii_lower

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"\b(?:\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,})\b"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_NODE_COUNT_COLUMNS = tuple(f"node_{count}" for count in _COUNT_COLUMNS)


class Rule(NamedTuple):
    """A verdict for the paths that start with ``path``, on a lower-case ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """How templates are formed and judged.

    A branch needs ``min_pages`` to keep its name, and must lie ``min_z`` standard errors from its
    siblings. Segments beyond ``depth`` fold into ``**``. A template's share of bad pages is pulled
    towards that of its relatives as if by ``smoothing`` more labels, and blocks from ``block_from``.
    """

    min_pages: int = 5
    min_z: float = 3.0
    depth: int = 6
    smoothing: float = 5.0
    block_from: float = 0.7


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``template``, ``bad_share`` and ``verdict`` to rows with a ``url``.

    ``is_bad`` labels a page, or is null. The longest rule that fits decides; among equally long
    ones the longer host does, then ``block``. Without a rule, the template decides. A null url, or
    one without ``://``, has an empty host and path. Repeated rows count as often as they occur, and
    with no labels at all only rules block.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = ascii_lower(host)
    labelled = pages.select(
        host.alias("host"),
        _normalize_path(path, settings.depth).alias("shape"),
        is_bad.alias("is_bad"),
    )
    with temporary_stage(pages.sparkSession) as stage:
        templates = stage_persistent(_learn_templates(labelled, settings, stage))

    def judgement(learned: Column) -> dict[str, Column]:
        rule = _match_rule(rules)
        by_template = when(
            learned["bad_share"] >= settings.block_from, BLOCK
        ).otherwise(ALLOW)
        return {
            "rule": rule["rule"],
            "template": learned["template"],
            "bad_share": learned["bad_share"],
            "verdict": coalesce(rule["verdict"], by_template),
        }

    keys = {"host": col("host"), "shape": _normalize_path(col("path"), settings.depth)}
    return with_lookup(
        pages.withColumns({"host": host, "path": path}), templates, keys, judgement
    )


def _match_rule(rules: Iterable[Rule]) -> Column:
    def if_it_fits(rule: Rule) -> Column:
        on_host = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(on_host & col("path").startswith(rule.path), outcome)

    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    return coalesce(
        *map(if_it_fits, ranked),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _normalize_path(path: Column, depth: int) -> Column:
    """A path without its leading slash, in at most ``depth`` segments, with placeholders for ids and numbers."""
    folded = regexp_replace(
        substr(path, lit(2)), f"(?s)^((?:[^/]*/){{{depth - 1}}})[^/]*/.*", "$1**"
    )
    return regexp_replace(
        regexp_replace(folded, _HEX_ID_PATTERN, "{id}"), r"\d+", "{n}"
    )


def _learn_templates(
    labelled: DataFrame, settings: TreeSettings, stage: Stage
) -> DataFrame:
    """The ``template`` and smoothed ``bad_share`` of each host and shape.

    On the way down, a shape carries the node that it has reached: its ``template``, its counts, and
    the ``prior`` share of bad pages that the rest of the tree suggests.
    """
    shapes = stage(
        labelled.groupBy("host", "shape").agg(
            F.count("*").alias("pages"),
            F.count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
    )
    levels, overall = shapes.agg(
        F.max(size(_path_segments())), (F.sum("bad") + 1) / (F.sum("labelled") + 2)
    ).first()
    roots = shapes.groupBy("host").agg(
        *_sum_counts(_NODE_COUNT_COLUMNS), lit(overall).cast("double").alias("prior")
    )
    reached = skewed_join(shapes, roots, ["host"]).withColumn("template", lit("/"))
    for level in range(levels or 0):
        reached = _descend(stage(reached), level, settings)
    share = _smoothed_bad_rate(col("node_bad"), col("node_labelled"), settings)
    return reached.select("host", "shape", "template", share.alias("bad_share"))


def _descend(reached: DataFrame, level: int, settings: TreeSettings) -> DataFrame:
    """Moves each shape that has a segment on this level to the child that its segment merges into."""
    node = ["host", "template"]
    state = ["prior", *_NODE_COUNT_COLUMNS]
    stepping = reached.withColumn("segment", get(_path_segments(), level))
    branches = (
        stepping.filter(col("segment").isNotNull())
        .groupBy(*node, *state, "segment")
        .agg(*_sum_counts(_COUNT_COLUMNS))
        .withColumn("name", _branch_name(settings))
    )
    # A child's prior leaves out its own labels, which would otherwise count again on every level.
    prior = _smoothed_bad_rate(
        col("node_bad") - F.sum("bad"),
        col("node_labelled") - F.sum("labelled"),
        settings,
    )
    child = struct(
        concat("template", "name").alias("template"),
        prior.alias("prior"),
        *_sum_counts(_NODE_COUNT_COLUMNS),
    )
    children = (
        branches.groupBy(*node, *state, "name").agg(child.alias("child")).drop(*state)
    )
    steps = skewed_join(
        branches.select(*node, "segment", "name"), children, [*node, "name"]
    )
    moved = skewed_join(stepping, steps, [*node, "segment"], "left")
    return moved.withColumn(
        "child", coalesce("child", struct("template", *state))
    ).select("host", "shape", *_COUNT_COLUMNS, "child.*")


def _branch_name(settings: TreeSettings) -> Column:
    """A branch's own segment if it stands out from its siblings or has none, else the wildcard."""
    labelled, bad, all_labelled, all_bad = (
        col(name).cast("double")
        for name in ("labelled", "bad", "node_labelled", "node_bad")
    )
    pooled = try_divide(all_bad, all_labelled)
    variance = (
        labelled
        * pooled
        * (1 - pooled)
        * try_divide(all_labelled - labelled, all_labelled)
    )
    stands_out = (
        try_divide(F.abs(bad - labelled * pooled), sqrt(variance)) >= settings.min_z
    )
    is_named = (col("pages") >= settings.min_pages) & (
        stands_out | (col("pages") == col("node_pages"))
    )
    return (
        when(is_named, col("segment"))
        .when(col("segment").endswith("/"), "*/")
        .otherwise("*")
    )


def _path_segments() -> Column:
    """Folders with their closing slash, then the name of the page, which may be empty."""
    return split("shape", "(?<=/)")


def _sum_counts(names: Iterable[str]) -> list[Column]:
    return [F.sum(count).alias(name) for count, name in zip(_COUNT_COLUMNS, names)]


def _smoothed_bad_rate(bad: Column, labelled: Column, settings: TreeSettings) -> Column:
    return (bad + col("prior") * settings.smoothing) / (labelled + settings.smoothing)
