import random
from collections import Counter

import pytest

from hourwise.llm import sparse_buckets
from hourwise.llm.sparse_buckets import (
    find_distinct_shared_buckets,
    build_sorted_shards,
)
from tests.llm.corpus import table, tally

MEMBERS_SCHEMA = "bucket long, node long"


def generate_hashes(count):
    rng = random.Random(count)
    return [rng.getrandbits(64) - 2**63 for _ in range(count)]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("shard_buckets", [8, 2**18])
def test_sort_based_shared_buckets_match_reference_counts(
    spark, stage, monkeypatch, shard_buckets
):
    monkeypatch.setattr(sparse_buckets, "SHARD_BUCKETS", shard_buckets)
    monkeypatch.setattr(sparse_buckets, "SHARDS_PER_TASK", 128)
    boundary_hashes = [-(2**63), -(2**58), -1, 0, 2**55 - 1, 2**55, 2**63 - 1]
    buckets = (
        generate_hashes(3000)
        + generate_hashes(3000)[:200]
        + generate_hashes(3000)[:20]
        + boundary_hashes * 2
        + [7] * 500
    )
    random.Random(1).shuffle(buckets)
    rows = [(bucket, node) for node, bucket in enumerate(buckets)]
    bucket_sizes = Counter(buckets)

    shared_buckets_df = find_distinct_shared_buckets(
        stage(table(spark, MEMBERS_SCHEMA, rows).repartition(3)), len(rows), stage
    )
    expected = Counter(
        (bucket, node, bucket_sizes[bucket])
        for bucket, node in rows
        if bucket_sizes[bucket] > 1
    )
    assert tally(shared_buckets_df, "bucket", "node", "crowd") == expected


def test_deduplicates_only_buckets_with_identical_members(spark, stage):
    bucket_members = [
        (0, 9),
        (0, 9),
        (0, 1, 9),
        (0, 1, 9),
        (0, 2, 9),
        (0, 2, 3, 9),
        (0, 4, 5, 9),
    ]
    rows = [
        (bucket, node) for bucket, nodes in enumerate(bucket_members) for node in nodes
    ]
    shared_buckets_df = find_distinct_shared_buckets(
        table(spark, MEMBERS_SCHEMA, rows), len(rows), stage
    )
    assert tally(shared_buckets_df, "bucket", "node") == Counter(
        row for row in rows if row[0] not in (1, 3)
    )


def test_hot_bucket_does_not_skew_shard_sizes(spark, monkeypatch):
    monkeypatch.setattr(sparse_buckets, "SHARD_BUCKETS", 1000)
    rows = [
        (bucket, node) for node, bucket in enumerate(generate_hashes(5000) + [7] * 5000)
    ]
    shards_df = build_sorted_shards(table(spark, MEMBERS_SCHEMA, rows), len(rows))
    assert max(len(shard.buckets) for shard in shards_df.collect()) < 1000
