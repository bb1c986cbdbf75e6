import random
import re
from collections import Counter

import pytest

from hourwise.llm.queries import repetition_verdicts
from hourwise.llm.repetition import RepetitionLimits, evaluate_repetition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    make_documents_df,
    generate_text,
    read_table_rows,
    tally,
    generate_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_measure_repetition(text):
    words = split(text)
    lines = [line for line in text.split("\n") if split(line)]
    word_chars = sum(map(len, words))

    def make_ngrams(length):
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    def compute_ngram_coverage(length):
        seen, covered_positions = set(), set()
        for start, ngram in enumerate(make_ngrams(length)):
            covered_positions.update(
                range(start, start + length) if ngram in seen else ()
            )
            seen.add(ngram)
        return sum(len(words[position]) for position in covered_positions) / max(
            word_chars, 1
        )

    trigram_counts = Counter(make_ngrams(3))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(make_ngrams(3))
        if trigram_counts[ngram] > 1
        for offset in range(3)
    }
    duplicate_line_chars = sum(
        (count - 1) * sum(map(len, split(line)))
        for line, count in Counter(lines).items()
    )
    counts = (
        len(words),
        word_chars,
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return [
        *counts,
        duplicate_line_chars / max(word_chars, 1),
        *map(compute_ngram_coverage, sorted(RepetitionLimits().ngram_coverage)),
    ]


def test_repetition_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "bé ", "B\t", "<|> ", "\n", " \n", "😀\x0b", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)),
    ]
    texts += [texts[-1], "a b c", "a b c", (generate_text(40_000, 1) + "\n") * 4]
    rows = evaluate_repetition(
        make_documents_df(spark, [(None, text) for text in texts])
    ).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        actual = [
            *(row[name] for name in COUNT_COLUMNS),
            row.line_coverage,
            *row.ngram_coverage,
        ]
        assert actual == pytest.approx(reference_measure_repetition(row.text or ""))


def test_thresholds_are_inclusive(spark):
    unique_words = [f"w{index:03}" for index in range(100)]
    expected = {
        generate_text(49, 1): (True, False),
        generate_text(50, 1): (False, True),
        " ".join(unique_words[:75] + unique_words[:25]): (False, False),
        " ".join(unique_words[:74] + unique_words[:25]): (True, False),
        " ".join(unique_words[:85] + unique_words[:15]): (False, True),
        " ".join(unique_words[:84] + unique_words[:15]): (False, False),
        "\n".join(unique_words[:80] + unique_words[:20][::-1]): (False, True),
        "\n".join(unique_words[:79] + unique_words[:20][::-1]): (False, False),
        " ".join(unique_words[:60] + [word * 9 for word in generate_words(4, 2)] * 2): (
            False,
            False,
        ),
        None: (True, False),
    }
    result_df = evaluate_repetition(make_documents_df(spark, enumerate(expected)))
    assert {
        row.text: (row.base_failed, row.kept) for row in result_df.collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert evaluate_repetition(make_documents_df(spark, [])).collect() == []


def test_sample_matches_sql_reference_and_keeps_high_quality_documents(
    spark, sample_dir
):
    verdicts_df = repetition_verdicts(spark, sample_dir)
    assert tally(
        verdicts_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == run_sql_definition("repetition_counts", sample_dir)
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(
            sample_dir, "labels", "doc_id", "quality"
        )
        if quality
    }
    kept_flags = [
        row.kept
        for row in verdicts_df.collect()
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)
