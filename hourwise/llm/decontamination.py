"""Benchmark contamination detection using an Aho-Corasick automaton.

The benchmark and documents are normalized the same way: A-Z is lowercased, and every non-alphanumeric
ASCII character separates words. One automaton holds all benchmark windows (word n-grams), so each
text is scanned once regardless of the number of items. Matches are mapped back to the original text.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from hourwise.llm.frames import (
    stage_persistent,
    temporary_stage,
    with_struct_fields,
    with_lookup,
)
from hourwise.llm.texts import (
    ascii_lower,
    sizes_to_offsets,
    broadcast_with_worker_cache,
    apply_text_udf,
)

WINDOW_WORDS = 10

# In every Python worker, an automaton uses about 50 bytes of memory per byte of window text.
MAX_AUTOMATON_BYTES = 4 * 2**20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else 0x20 for byte in range(256)
).lower()
_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, end_word: long>>"
_MATCHES_SCHEMA = f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``item_ids``, ``spans``, ``n_hit`` and ``contaminated`` for each ``text``.

    A window is an n-gram of ``window_words`` words from one of an item's ``fields``, such as its
    question or answer. A shorter field yields one window, and a field with no words yields none.
    ``spans`` are the maximal runs of words covered by matched windows, as half-open character and word
    ranges in the original text. ``n_hit`` counts those words. ``item_ids`` are the distinct IDs of the
    matched items, as sorted strings. An item with a null ID still contributes matches but is not
    listed.

    The total size of the windows is checked before broadcasting. If it exceeds ``max_automaton_bytes``,
    they are sharded into automata of about that size, which take one scan each and give the same result.
    """
    with temporary_stage(documents.sparkSession) as stage:
        windows_df = stage(_build_benchmark_windows(benchmark, fields, window_words))
        total_bytes = (
            windows_df.agg(
                F.sum(octet_length(concat_ws("", "window", "item_id")))
            ).first()[0]
            or 1
        )
        num_shards = -(-total_bytes // max_automaton_bytes)
        if num_shards == 1:
            annotated_df = with_struct_fields(
                documents, _match_with_automaton(windows_df)
            )
        else:
            shard_col = pmod(xxhash64("window", "item_id"), lit(num_shards))
            shard_matches = [
                stage(
                    _find_window_matches(
                        documents, windows_df.filter(shard_col == shard_id)
                    )
                )
                for shard_id in range(num_shards)
            ]
            annotated_df = _with_merged_matches(
                documents, reduce(DataFrame.unionByName, shard_matches)
            )

    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return annotated_df.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def _build_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return distinct ``(window, item_id)`` pairs. Windows are space-padded so they match only whole words."""
    texts_df = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    words_df = texts_df.select(
        "item_id",
        regexp_extract_all(ascii_lower("text"), lit(_WORD_PATTERN), 0).alias("words"),
    )
    start_positions = sequence(
        lit(1), greatest(size("words") - window_words + 1, lit(1))
    )
    exploded_df = words_df.filter(size("words") > 0).withColumn(
        "first", explode(start_positions)
    )
    window = concat(
        lit(" "),
        array_join(F.slice("words", col("first"), window_words), " "),
        lit(" "),
    )
    return exploded_df.select(window.alias("window"), "item_id").distinct()


def _match_with_automaton(windows_df: DataFrame) -> Column:
    patterns = [
        (bytes(row[0]), row[1])
        for row in windows_df.select(col("window").cast("binary"), "item_id").collect()
    ]
    get_automaton = broadcast_with_worker_cache(
        windows_df.sparkSession, _build_automaton, patterns
    )
    return apply_text_udf(
        partial(_scan, automaton=get_automaton), _MATCHES_SCHEMA, "text"
    )


def _find_window_matches(documents: DataFrame, windows_df: DataFrame) -> DataFrame:
    matches_df = with_struct_fields(
        documents.select("text"), _match_with_automaton(windows_df)
    ).filter(size("spans") > 0)
    return matches_df.select(
        sha2("text", 256).alias("digest"), "item_ids", "spans"
    ).distinct()


def _with_merged_matches(documents: DataFrame, matches_df: DataFrame) -> DataFrame:
    empty_spans = array().cast(_SPANS_TYPE)

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        merged_span = span.withField("start", last_span["start"]).withField(
            "first_word", last_span["first_word"]
        )
        return (
            when(span["end_word"] <= last_span["end_word"], acc)
            .when(
                span["first_word"] <= last_span["end_word"],
                array_append(F.slice(acc, 1, size(acc) - 1), merged_span),
            )
            .otherwise(array_append(acc, span))
        )

    def build_columns(match: Column) -> dict[str, Column]:
        return {
            "n_words": coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
                "long"
            ),
            "item_ids": coalesce(match["item_ids"], array()),
            "spans": coalesce(match["spans"], empty_spans),
        }

    merged_df = matches_df.groupBy("digest").agg(
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        aggregate(
            sort_array(flatten(collect_list("spans"))), empty_spans, merge_span
        ).alias("spans"),
    )
    return with_lookup(
        documents,
        stage_persistent(merged_df),
        {"digest": sha2("text", 256)},
        build_columns,
    )


def _build_automaton(
    patterns: Sequence[tuple[bytes, str | None]],
) -> ahocorasick.Automaton:
    """Build an automaton that maps each window, decoded as one character per byte, to its word count and item IDs."""
    item_ids_by_window: dict[bytes, set[str | None]] = {}
    for window, item_id in patterns:
        item_ids_by_window.setdefault(window, set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        automaton.add_word(
            window.decode("latin-1"),
            (window.count(b" ") - 1, frozenset(item_ids - {None})),
        )
    automaton.make_automaton()
    return automaton


def _scan(
    texts: list[bytes], automaton: Callable[[], ahocorasick.Automaton]
) -> dict[str, list]:
    matcher = automaton()
    results = {"n_words": [], "item_ids": [], "spans": []}
    for text in texts:
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = (
            list(matcher.iter(b" ".join([b"", *words, b""]).decode("latin-1")))
            if len(matcher)
            else []
        )
        results["n_words"].append(len(words))
        results["item_ids"].append(
            sorted(frozenset().union(*{item_ids for _, (_, item_ids) in matches}))
        )
        results["spans"].append(
            _matches_to_spans(text, words, matches) if matches else []
        )
    return results


def _matches_to_spans(
    text: bytes, words: list[bytes], matches: list[tuple]
) -> list[tuple[int, int, int, int]]:
    """Convert matches, which end on a space in the normalized text, to merged spans in the original text."""
    space_offsets = sizes_to_offsets([len(word) + 1 for word in words])
    match_mask = np.zeros(len(words), np.int8)
    for end, (_, (num_words, _)) in zip(
        np.searchsorted(space_offsets, [end for end, _ in matches]), matches
    ):
        match_mask[end - num_words : end] = 1
    word_ranges = (
        np.flatnonzero(np.diff(match_mask, prepend=0, append=0)).reshape(-1, 2).tolist()
    )
    char_spans = [
        word.span()
        for word in re.finditer(_WORD_PATTERN, text.decode(errors="replace"))
    ]
    return [
        (char_spans[start][0], char_spans[end - 1][1], start, end)
        for start, end in word_ranges
    ]
