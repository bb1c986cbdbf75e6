import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourwise.llm.queries import passage_removals
from hourwise.llm.repeated_passages import ShardingSettings, remove_repeated_passages
from hourwise.llm.seeds import iter_seed_runs
from hourwise.llm.suffix_index import SuffixIndex
from hourwise.llm.texts import sizes_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)

TINY_SHARDING = ShardingSettings(
    bundle_bytes=3000,
    census_bytes=9000,
    index_bytes=20_000,
    frequent_holders=4,
    batch_passages=7,
)


def make_byte_ngrams(data, length):
    return [data[start : start + length] for start in range(len(data) - length + 1)]


def reference_remove_passages(rows, length):
    """Yield the document ID, byte length, removed spans and remaining bytes for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_ngram = {}
    for doc_id, data in sorted(
        (row for row in encoded_rows if row[0] is not None), reverse=True
    ):
        min_doc_id_by_ngram.update(
            dict.fromkeys(make_byte_ngrams(data, length), doc_id)
        )
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start, ngram in enumerate(make_byte_ngrams(data, length)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        ), remaining_bytes


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab\0", max_size=70).map(str.encode), max_size=6),
    st.integers(12, 25),
)
def test_seed_runs_cover_each_ngram_once_and_equal_ngrams_share_a_seed(texts, length):
    data = b"".join(texts * 2)
    covered_ngrams = []
    seed_by_ngram = {}
    for runs in iter_seed_runs(
        data, sizes_to_offsets([len(text) for text in texts * 2]), length
    ):
        for start, count, seed in zip(*runs):
            run_ngrams = make_byte_ngrams(
                data[start : start + count + length - 1], length
            )
            assert all(
                seed_by_ngram.setdefault(ngram, seed) == seed for ngram in run_ngrams
            )
            covered_ngrams += run_ngrams
    assert covered_ngrams == [
        ngram for text in texts * 2 for ngram in make_byte_ngrams(text, length)
    ]


def test_suffix_index_levels_merge_in_powers_of_two_and_stay_sorted():
    index = SuffixIndex(12)
    passages = [generate_text(20, seed).encode() for seed in range(11)]
    for doc_id, passage in enumerate(passages):
        assert not index.add([passage, passage], np.array([doc_id, doc_id])).any()
    assert [level.batches for level in index.levels] == [8, 2, 1]
    for level in index.levels:
        prefixes = [level.text[start : start + 12] for start in level.suffixes]
        assert prefixes == sorted(set(prefixes))
    duplicate_mask = index.add(
        [passages[3][5:18] + b"?", passages[10][:12]], np.array([10, 10])
    )
    assert duplicate_mask.tolist() == [True, True, False, False]


@pytest.mark.parametrize(
    ("length", "sharding"),
    [(50, ShardingSettings()), (50, TINY_SHARDING), (13, TINY_SHARDING)],
)
def test_removals_match_reference_regardless_of_sharding(spark, length, sharding):
    rng = random.Random(8)
    source_text = generate_text(400, "source")

    def sample_passage():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.choice([30, 45, 50, 55, 200])]

    parts = [
        rng.choice([sample_passage(), source_text[:80], generate_text(5, rng.random())])
        for _ in range(450)
    ]
    mixed_texts = (
        "".join(parts[start : start + 5]) for start in range(0, len(parts), 5)
    )
    digits = "".join(map(str, range(100, 140)))
    boundary_texts = [
        digits[:25],
        digits[25:50],
        digits,
        digits[:49],
        digits[:50],
        digits[50:100],
        digits[:100],
    ]
    texts = [*EDGE_CASE_TEXTS, *mixed_texts, *boundary_texts]
    texts += [
        "\0" * 60,
        "\0" * 70 + "x",
        "ab" * 900,
        "ba" * 40,
        generate_text(9000, "long") + source_text,
        source_text,
    ]
    rows = [
        *enumerate(texts, start=-3),
        (500, generate_text(30, 1)),
        (500, generate_text(30, 1)),
        (500, generate_text(31, 1)),
        (None, source_text),
    ]
    rows += [
        (None, generate_text(30, 2)),
        (501, generate_text(30, 2)),
        *[(502, source_text[:70] + generate_text(9, 3))] * 20,
    ]

    result_rows = remove_repeated_passages(
        make_documents_df(spark, rows), length, sharding
    ).collect()
    actual = (
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert Counter(actual) == Counter(reference_remove_passages(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(20, 1))]])
def test_removes_nothing_with_fewer_than_two_documents(spark, rows):
    result_rows = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert [(row.doc_id, row.kept.decode(), row.spans) for row in result_rows] == [
        (1, text or "", []) for _, text in rows
    ]


def test_sample_matches_reference(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in reference_remove_passages(
            read_table_rows(sample_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert sorted(map(tuple, passage_removals(spark, sample_dir).collect())) == sorted(
        expected
    )
