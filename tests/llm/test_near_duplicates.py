import random
from collections import Counter

import numpy as np
import pytest

from hourwise.llm import near_duplicates
from hourwise.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
    filter_candidate_pairs,
)
from hourwise.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    run_sql_definition,
    make_documents_df,
    generate_text,
    tally,
    generate_words,
)


def make_shingles(text, length):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length, 0) + 1)
    } - {()}


def test_groups_match_all_pairs_reference(spark):
    rng, texts = random.Random(2), [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\ttwo ",
        "é",
        "É",
    ]
    for seed in range(12):
        variant_words = generate_words(60, seed)
        for step in range(6):
            texts.append(" ".join(variant_words))
            for position in rng.sample(range(60), rng.randint(1, 2)):
                variant_words[position] = f"edit{step}"
    boundary_words = generate_words(22, "exact")
    long_text = generate_text(150_000, "long")
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[4:]),
        long_text,
        f"{long_text} end",
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)

    shingles = [make_shingles(text, 3) for text in texts]

    def is_similar(left, right):
        return shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= 85 * len(shingles[left] | shingles[right])

    component_ids = {
        doc_id: min(component)
        for doc_id, component in find_connected_components(
            range(len(texts)), is_similar
        ).items()
    }
    expected = Counter(
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in component_ids.items()
    )
    grouped_df = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)), SimilaritySettings(3, 0.85)
    )
    assert tally(grouped_df, "doc_id", "n_shingles", "component_id", "kept") == expected


def test_null_ids_link_transitively_and_one_row_per_group_is_kept(
    spark, without_broadcasts
):
    first_text, middle_text, last_text = (
        " ".join(generate_words(120, 1)[start : start + 100]) for start in (0, 8, 16)
    )
    unique_text = generate_text(9, 2)
    duplicate_text = generate_text(9, 3)
    rows = [
        (5, first_text),
        (None, middle_text),
        (3, last_text),
        (3, last_text),
        (None, unique_text),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, ""),
        (9, None),
    ]
    expected_unique_rows = [
        (5, 3, False),
        (None, 3, False),
        (None, None, False),
        (8, 8, True),
        (9, 9, True),
    ]
    grouped_df = group_near_duplicates(make_documents_df(spark, rows))
    assert tally(grouped_df, "doc_id", "component_id", "kept") == Counter(
        expected_unique_rows + [(3, 3, True), (7, 7, True)] * 2
    )
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert deduplicated_df.columns == make_documents_df(spark, []).columns
    assert tally(deduplicated_df, "doc_id", "text", "kept") == Counter(
        (*row, "extra")
        for row in [
            (3, last_text),
            (None, unique_text),
            (7, duplicate_text),
            (8, ""),
            (9, None),
        ]
    )


@pytest.mark.parametrize(("shared", "survivors"), [(80, 300), (50, 0)])
def test_banding_and_pruning_keep_pairs_at_threshold_and_drop_dissimilar_pairs(
    shared, survivors
):
    settings = SimilaritySettings(shingle_words=1, threshold=0.8)
    unique_word_count = (100 - shared) // 2
    pairs = [[f"{pair}-{word}" for word in range(100)] for pair in range(300)]
    left, right = (
        near_duplicates._compute_minhash_sketches(
            [" ".join(pair[side]).encode() for pair in pairs], settings
        )
        for side in (slice(unique_word_count, None), slice(-unique_word_count))
    )
    shares_bucket = [
        bool({*left_buckets} & {*right_buckets})
        for left_buckets, right_buckets in zip(left["buckets"], right["buckets"])
    ]
    signatures = (
        np.array([list(row) for row in side["signature"]]) for side in (left, right)
    )
    assert sum(shares_bucket) > 100
    assert (
        sum(shares_bucket & filter_candidate_pairs(*signatures, settings)) == survivors
    )


def test_pruning_cutoff_is_where_posterior_falls_below_miss_probability():
    settings = SimilaritySettings(threshold=0.8, miss_probability=0.001)
    match_rates = np.linspace(0, 1, 100_001)

    def compute_tail_probability(matches):
        posterior = match_rates**matches * (1 - match_rates) ** (64 - matches)
        return posterior[match_rates >= 0.8 + 0.2 / 256].sum() / posterior.sum()

    min_matches = settings.least_matches(64)
    assert (
        compute_tail_probability(min_matches - 1)
        < 0.001
        <= compute_tail_probability(min_matches)
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_matches_sql_reference(spark, sample_dir):
    groups_df = near_duplicate_groups(spark, sample_dir)
    assert tally(groups_df, *groups_df.columns) == run_sql_definition(
        "near_duplicate_groups", sample_dir
    )
