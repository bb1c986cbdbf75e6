import random

import pytest
from pyspark.sql.functions import array_intersect, array_union, size

from hourwise.llm import linkage
from hourwise.llm.linkage import bucket_components, find_shared_buckets
from hourwise.llm.union_find import union_find
from tests.llm.corpus import find_connected_components, table


def build_expected_forest(components):
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def link_sets(spark, stage, sets, members, threshold):
    """Cluster bucketed sets by Jaccard similarity and return the node-to-root map and comparison count."""
    elements_df = stage(table(spark, "node long, elements array<long>", sets.items()))
    pair_counts = []

    def verify_pairs(pairs_df):
        pairs_df = stage(pairs_df)
        pair_counts.append(pairs_df.count())
        joined_df = pairs_df.join(elements_df.toDF("a", "one"), "a").join(
            elements_df.toDF("b", "other"), "b"
        )
        intersection_size = size(array_intersect("one", "other"))
        union_size = size(array_union("one", "other"))
        return joined_df.filter(intersection_size >= threshold * union_size)

    buckets_df = find_shared_buckets(
        table(spark, "bucket long, node long", members), stage
    )
    forest_df = bucket_components(
        buckets_df,
        verify_pairs,
        lambda nodes_df: nodes_df.join(elements_df, "node"),
        threshold,
        stage,
    )
    return dict(forest_df.collect()), sum(pair_counts)


def test_union_find_flattens_long_chains_and_stars_in_few_passes(
    spark, stage, staged_plans
):
    shuffled_nodes = random.Random(0).sample(range(1000, 1200), 200)
    star_edges = [(2500, leaf) for leaf in range(2000, 2100)]
    edges = [
        *zip(range(199), range(1, 200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *star_edges,
    ]
    forest_df = union_find(
        table(spark, "a long, b long", [*edges, *edges[:5], (7000, 7000)]), stage
    )
    nodes_by_root = {
        0: range(1, 200),
        1000: range(1001, 1200),
        2000: [*range(2001, 2100), 2500],
    }
    assert dict(forest_df.collect()) == {
        node: root for root, nodes in nodes_by_root.items() for node in nodes
    }
    assert len(staged_plans) <= 12


def test_pivot_linkage_matches_all_pairs_reference_within_buckets(
    spark, stage, monkeypatch
):
    monkeypatch.setattr(linkage, "PIVOT_GROWTH", 4)
    rng = random.Random(5)
    sets = {
        node: rng.sample(range(13), 6) + [100 + node] * (node % 2) for node in range(70)
    }
    buckets_by_node = {node: {rng.randrange(2), 2 + rng.randrange(25)} for node in sets}

    def are_linked(left, right):
        intersection = {*sets[left]} & {*sets[right]}
        union = {*sets[left], *sets[right]}
        return buckets_by_node[left] & buckets_by_node[right] and len(
            intersection
        ) >= 0.625 * len(union)

    expected = build_expected_forest(find_connected_components(sets, are_linked))
    assert len(set(expected.values())) > 3
    assert (
        link_sets(
            spark,
            stage,
            sets,
            [(bucket, node) for node in sets for bucket in buckets_by_node[node]],
            0.625,
        )[0]
        == expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_comparison_count_is_linear_for_near_duplicates_and_boilerplate(spark, stage):
    shared_elements = list(range(20))
    near_duplicates = {node: [*shared_elements, -node] for node in range(1, 400)}
    boilerplate = {
        node: [*shared_elements, *range(10 * node, 10 * node + 9)]
        for node in range(400, 800)
    }
    sets = near_duplicates | boilerplate | {800: boilerplate[799]}
    forest, comparison_count = link_sets(
        spark, stage, sets, [(0, node) for node in sets], 0.8
    )
    assert forest == {**dict.fromkeys(range(2, 400), 1), 800: 799}
    assert comparison_count < 2 * len(sets)


def test_comparison_count_is_linear_when_original_has_highest_id_and_some_variants_are_below_threshold(
    spark, stage
):
    rng = random.Random(9)

    def make_variant(edit_count):
        edit_positions = rng.sample(range(100), edit_count)
        return [
            position + 100 * (position in edit_positions) for position in range(100)
        ]

    sets = {node: make_variant(11 if node % 4 else 16) for node in range(300)} | {
        300: make_variant(0)
    }
    members = [(node % 3, node) for node in range(300)] + [
        (bucket, 300) for bucket in range(3)
    ]
    forest, comparison_count = link_sets(spark, stage, sets, members, 0.8)
    assert forest == {node: 1 for node in range(2, 301) if node % 4 or node == 300}
    assert comparison_count < 2 * len(sets)


def test_large_bucket_bitmaps_prune_small_bucket_comparisons_without_losing_links(
    spark, stage
):
    sets = {
        node: [(10 * node + offset) % 120 for offset in range(20)] for node in range(12)
    }
    sets[5] += [500, 501, 502, 503]
    sets[12] = sets[5] + [504, 505, 506]
    members = (
        [(0, node) for node in range(12)]
        + [(bucket, node) for bucket in (1, 2) for node in range(6)]
        + [(2, 12)]
    )
    forest, comparison_count = link_sets(spark, stage, sets, members, 0.8)
    assert forest == {12: 5}
    assert comparison_count == 12 + 5
