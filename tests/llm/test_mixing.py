from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from hourwise.llm import mixing
from hourwise.llm.mixing import (
    MixLevel,
    allocate_leaf_budgets,
    mix_documents,
    estimate_token_count,
)
from hourwise.llm.queries import DOMAIN_SOURCES, DOMAIN_WEIGHTS, source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    tally,
)


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        pytest.param(40, [10, 10, 5, 15], id="no shortage"),
        pytest.param(120, [10, 50, 15, 45], id="a sibling makes up for it"),
        pytest.param(400, [10, 90, 75, 225], id="only then does the rest of the tree"),
        pytest.param(9999, [10, 90, 1000, 1000], id="everything is used up"),
    ],
)
def test_budget_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, total, expected
):
    capacities = [
        (["a", "x"], 10),
        (["a", "y"], 90),
        (["b", "x"], 1000),
        (["b", "z"], 1000),
        (["b", "off"], 50),
    ]
    levels = [MixLevel(lit("")), MixLevel(lit(""), {"z": 3, "off": 0})]
    budgets_df = allocate_leaf_budgets(
        table(spark, "node array<string>, capacity long", capacities), levels, total
    )
    assert [row.budget for row in sorted(budgets_df.collect())] == expected


@pytest.mark.parametrize(("seed", "range_bits"), [(0, (8, 16)), (7, (1, 3))])
def test_each_leaf_samples_epochs_in_seeded_order_until_budget_is_reached(
    spark, monkeypatch, seed, range_bits
):
    monkeypatch.setattr(mixing, "_RANGE_BITS", range_bits)
    rows = [
        (
            doc_id,
            generate_text(doc_id % 17, doc_id),
            "en",
            "hot" if doc_id % 5 else "small",
        )
        for doc_id in range(300)
    ]
    rows += [(None, text, None, None) for text in EDGE_CASE_TEXTS] + [
        (-1, generate_text(200_000, 0), "de", "long")
    ]
    documents_df = make_documents_df(spark, rows)
    levels = [MixLevel(col("lang"), {"en": 8}), MixLevel(col("source"))]
    mixed_rows = mix_documents(
        documents_df,
        levels,
        estimate_token_count(),
        size=0.015,
        most_epochs=3,
        seed=seed,
    ).collect()

    rows_by_source = defaultdict(list)
    sort_keys = array(
        *(
            mixing._epoch_sort_key(xxhash64("doc_id", "text"), lit(epoch), seed)
            for epoch in range(3)
        )
    )
    for row in documents_df.select(
        "doc_id", "text", "source", sort_keys.alias("draws")
    ).collect():
        rows_by_source[row.source].append(row)
    budgets = {row.source: row.leaf_budget for row in mixed_rows}
    expected = Counter()
    for source, source_rows in rows_by_source.items():
        cumulative_tokens = 0
        for epoch in range(3):
            for row in sorted(source_rows, key=lambda row: row.draws[epoch]):
                if cumulative_tokens < budgets[source]:
                    expected[row.doc_id, row.text, epoch] += 1
                cumulative_tokens += len((row.text or "").encode().split()) + 1

    assert Counter((row.doc_id, row.text, row.epoch) for row in mixed_rows) == expected
    assert budgets["hot"] == budgets["small"]
    assert {row.epoch for row in mixed_rows if row.source == "small"} == {0, 1, 2}
    assert 0 < sum(row.source == "hot" for row in mixed_rows) < 240


def test_duplicate_rows_are_sampled_together(spark, without_broadcasts):
    documents_df = make_documents_df(
        spark, [(doc_id, "a b c", "en", "s") for doc_id in range(10)] * 2
    )
    mixed_df = mix_documents(
        documents_df, [MixLevel(col("source"))], lit(None), size=0.5
    )
    assert list(tally(mixed_df, "doc_id", "epoch").values()) == [2] * 5


def test_empty_input_returns_no_rows_and_negative_weights_are_rejected(spark):
    assert (
        mix_documents(
            make_documents_df(spark, []),
            [MixLevel(col("source"))],
            estimate_token_count(),
            size=1,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        MixLevel(col("source"), {"s": -1})


def test_sample_mix_matches_domain_weights(spark, sample_dir):
    domain_by_source = {
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    }
    token_counts = Counter()
    for row in source_mix(spark, sample_dir).collect():
        token_counts[domain_by_source.get(row.source, "web")] += (
            len(row.text.split()) + 1
        )
    token_shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert token_shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.02)
