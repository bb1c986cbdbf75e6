import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from hourwise.llm.decontamination import MAX_AUTOMATON_BYTES, find_contamination
from hourwise.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    make_documents_df,
    generate_text,
    table,
    tally,
)


def find_word_matches(text):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_find_contamination(text, items, ngram_size):
    word_matches = find_word_matches(text)
    hit_indices = set()
    matched_ids = set()
    doc_words = [match[0] for match in word_matches]
    for item_id, item_text in items:
        item_words = [match[0] for match in find_word_matches(item_text)]
        for ngram in filter(
            None,
            (
                item_words[start : start + ngram_size]
                for start in range(max(len(item_words) - ngram_size, 0) + 1)
            ),
        ):
            for start in (
                start
                for start in range(len(doc_words))
                if doc_words[start : start + len(ngram)] == ngram
            ):
                hit_indices.update(range(start, start + len(ngram)))
                matched_ids.add(item_id)
    span_starts, span_ends = (
        sorted(index for index in hit_indices if index + offset not in hit_indices)
        for offset in (-1, 1)
    )
    spans = [
        (word_matches[first].start(), word_matches[last].end(), first, last + 1)
        for first, last in zip(span_starts, span_ends)
    ]
    return (
        len(doc_words),
        len(hit_indices),
        sorted(map(str, matched_ids - {None})),
        spans,
        bool(hit_indices),
    )


@pytest.mark.parametrize("most_bytes", [MAX_AUTOMATON_BYTES, 120])
def test_single_and_multiple_automata_match_brute_force_search(spark, most_bytes):
    rng = random.Random(3)

    def random_text(num_words):
        words = ["a", "A", "ab", "é", "É", "7"]
        separators = [" ", ", ", "_\n"]
        parts = (rng.choice(words) + rng.choice(separators) for _ in range(num_words))
        return "".join(parts)

    items = [(item_id, random_text(rng.randint(3, 8))) for item_id in range(5, 14)]
    items += [items[0], (9, "One_TWO!"), (None, "x"), (20, None), (21, "?!")]
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng.randrange(90)) for _ in range(80))] * 2
    benchmark_df = table(spark, "item_id long, text string", items)
    corpus_df = make_documents_df(spark, [(1, text) for text in texts])
    rows = find_contamination(
        corpus_df, benchmark_df, ["text"], 4, most_bytes
    ).collect()
    assert len(rows) == len(texts) and 20 < sum(row.contaminated for row in rows) < len(
        rows
    )
    for row in rows:
        actual = (
            row.n_words,
            row.n_hit,
            row.item_ids,
            list(map(tuple, row.spans)),
            row.contaminated,
        )
        assert actual == reference_find_contamination(row.text, items, 4)


def test_finds_question_and_answer_at_end_of_long_text(spark):
    question = generate_text(12, "question")
    answer = generate_text(3, "answer")
    leaked = question.title().replace(" ", " -- ")
    text = f"😀 {generate_text(200_000, 1)} ({leaked})? {answer}s {answer}"
    benchmark_df = table(
        spark,
        "item_id string, question string, answer string",
        [("q1", question, answer)],
    )
    result = find_contamination(
        make_documents_df(spark, [(None, text)]), benchmark_df, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [leaked, answer]
    assert (result.n_hit, result.item_ids) == (15, ["q1"])


def test_empty_benchmark_or_corpus_has_no_matches(spark):
    empty_benchmark_df = table(spark, "item_id long, text string", [])
    assert tally(
        find_contamination(make_documents_df(spark, [(1, "a b")]), empty_benchmark_df),
        "n_words",
        "n_hit",
    ) == {(2, 0): 1}
    assert (
        find_contamination(make_documents_df(spark, []), empty_benchmark_df).collect()
        == []
    )


def test_benchmark_overlap_matches_sql_definition(spark, sample_dir):
    overlap_df = benchmark_overlap(spark, sample_dir)
    actual = tally(overlap_df, *overlap_df.columns)
    assert actual == run_sql_definition("benchmark_overlap", sample_dir)
    assert any(contaminated for *_, contaminated in actual)
