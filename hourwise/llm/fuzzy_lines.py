"""Corpus-wide fuzzy deduplication of lines.

Identical lines are first collapsed into one node, so a frequent line costs no more than a rare one.
The MinHash bands from ``LineSimilarity`` generate candidates. Text is fetched only for those
candidates, which are verified on their exact shingles, and union-find merges the matches into
connected components.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hourwise.llm.frames import Stage, stage_persistent, temporary_stage, with_lookup
from hourwise.llm.line_sets import (
    DIGEST_COLUMNS,
    NativeLineSimilarity,
    LineSimilarity,
    evaluate_once,
    with_digest,
)
from hourwise.llm.linkage import bucket_components
from hourwise.llm.sparse_buckets import find_distinct_shared_buckets
from hourwise.operators.joins import broadcast_if_small

_WHITESPACE = " \t\r\x0b\x0c"

# Hashes and distinct lines are unique, so Parquet would build dictionaries only to discard them.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

# Parity bitmaps filter well on sets as small as lines, so up to this size pairing is cheaper than pruning.
_PRUNE_ABOVE_BUCKET_SIZE = 128


def drop_near_duplicate_lines(
    documents: DataFrame, similarity: LineSimilarity = NativeLineSimilarity()
) -> DataFrame:
    """Rewrite ``text`` to keep one line per near-duplicate component, and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and lines are compared with leading and trailing whitespace trimmed.
    A line shorter than a shingle matches only exact duplicates, and blank lines are always kept.
    Each component keeps its first line in the document with the smallest ``doc_id``, nulls last.
    Rows with the same id and text count as one document; rows that share only an id are ordered by
    a hash of their text. Null text stays null and has no lines.
    """
    document_key = {"doc_id": col("doc_id"), "version": xxhash64("text")}
    lines = (
        documents.select(
            *(value.alias(name) for name, value in document_key.items()), "text"
        )
        .select(
            *document_key, posexplode_outer(split("text", "\n")).alias("number", "line")
        )
        .withColumn("line", _trim_line(col("line")))
        .filter(col("line") != "")
    )
    with temporary_stage(documents.sparkSession, _NO_DICTIONARY_OPTIONS) as stage:
        removals = stage_persistent(_find_duplicate_lines(lines, similarity, stage))

    rewritten = with_lookup(
        documents,
        removals,
        document_key,
        lambda removal: {"text": _remove_lines(removal["numbers"])},
    )
    counts = {
        name: coalesce(col("text")[name], lit(0)).cast("long")
        for name in ("n_lines", "n_removed")
    }
    return rewritten.withColumns({"text": col("text")["text"], **counts})


def _find_duplicate_lines(
    lines: DataFrame, similarity: LineSimilarity, stage: Stage
) -> DataFrame:
    """Return the line ``numbers`` to remove per ``doc_id`` and ``version``: all but the first of each component."""
    # Staging materializes the nondeterministic node ids so they cannot change on recomputation.
    nodes = stage(
        similarity.with_buckets(lines.select("line")).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    members = nodes.select(explode("buckets").alias("bucket"), "node")
    members = find_distinct_shared_buckets(
        members, nodes.count() * similarity.bands, stage
    )
    occurrences = stage(_find_candidate_lines(lines, nodes, members, stage))
    texts = stage(
        occurrences.filter(col("line").isNotNull()).select("node", "line").distinct()
    )

    forest = broadcast_if_small(
        _find_line_components(members, texts, similarity, stage)
    )
    labeled = occurrences.join(forest, "node", "left").select(
        coalesce("parent", "node").alias("component"), "place"
    )
    first_occurrences = labeled.groupBy("component").agg(F.min("place").alias("place"))
    return (
        occurrences.select("place.*")
        .unionByName(
            first_occurrences.select("place.*").withColumnRenamed("number", "staying"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id", "version")
        .agg(
            array_except(collect_set("number"), collect_list("staying")).alias(
                "numbers"
            )
        )
        .filter(size("numbers") > 0)
    )


def _find_candidate_lines(
    lines: DataFrame, nodes: DataFrame, members: DataFrame, stage: Stage
) -> DataFrame:
    """Return the ``node`` and ``place`` of each line that has an exact duplicate or shares a bucket.

    ``line`` is populated only for lines that share a bucket.
    """
    candidate_nodes = broadcast_if_small(
        stage(members.select("node", lit(True).alias("is_candidate")).distinct())
    )
    selected_nodes = nodes.join(candidate_nodes, "node", "left").filter(
        "is_candidate OR copies > 1"
    )
    selected_nodes = broadcast_if_small(
        stage(selected_nodes.select("node", "is_candidate", *DIGEST_COLUMNS))
    )
    position = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "version", "number")
    return (
        with_digest(lines)
        .join(selected_nodes, list(DIGEST_COLUMNS))
        .select(
            "node",
            position.alias("place"),
            when(col("is_candidate"), col("line")).alias("line"),
        )
    )


def _find_line_components(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity, stage: Stage
) -> DataFrame:
    def verify_pairs(pairs: DataFrame) -> DataFrame:
        text_pairs = pairs.join(texts.toDF("a", "left"), "a").join(
            texts.toDF("b", "right"), "b"
        )
        return text_pairs.filter(similarity.are_linked(col("left"), col("right")))

    def load_elements(nodes: DataFrame) -> DataFrame:
        return stage(similarity.with_elements(texts.join(nodes, "node")).drop("line"))

    return bucket_components(
        members,
        verify_pairs,
        load_elements,
        similarity.threshold,
        stage,
        _PRUNE_ABOVE_BUCKET_SIZE,
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace, checking the ends first because Spark's trim scans the whole line."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    return when(is_padded, btrim(line, lit(_WHITESPACE))).otherwise(line)


def _remove_lines(line_numbers: Column) -> Column:
    """Return a struct of ``text`` without the given lines, ``n_lines`` and ``n_removed``.

    The text is scanned for line feeds only once.
    """

    def build_result(text: Column, n_lines: Column) -> Column:
        return struct(
            text.alias("text"),
            n_lines.alias("n_lines"),
            array_size(line_numbers).alias("n_removed"),
        )

    def filter_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return build_result(
            array_join(transform(retained_indices, lambda i: lines[i]), "\n"),
            size(lines),
        )

    n_line_feeds = octet_length("text") - octet_length(replace("text", lit("\n")))
    return when(
        line_numbers.isNull(), build_result(col("text"), n_line_feeds + 1)
    ).otherwise(evaluate_once(split("text", "\n"), filter_lines))
