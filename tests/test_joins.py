"""The joins that Spark lacks, against brute force."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hourwise.definitions import load_definition
from hourwise.functions.time import timestamp_literal
from hourwise.operators import joins, similarity, tiles
from hourwise.operators.components import connected_components
from hourwise.operators.targets import with_effective_targets
from hourwise.reports import queries
from hourwise.schemas import LONG, TARGETS, WINDOWS, schema
from tests.awkward_fleet import generate_edge_case_tables, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import at, make_df, make_ticket, window


@pytest.mark.parametrize(
    "most_indexed_holders", [0, 14, 1000], ids=["tiles", "both", "index"]
)
def test_overlapping_pairs_are_exact_by_every_route(
    spark, monkeypatch, most_indexed_holders
):
    monkeypatch.setattr(similarity, "MOST_INDEXED_HOLDERS", most_indexed_holders)
    monkeypatch.setattr(tiles, "SETS_PER_BLOCK", 16)
    monkeypatch.setattr(tiles, "_WORDS_PER_PRODUCT", 2)
    chance = random.Random(3)
    sets = {
        (scope, member): {
            int(chance.expovariate(1 / spread)) for _ in range(chance.randrange(1, 50))
        }
        for scope in (1, 2)
        for member, spread in enumerate([8, 30, 60] * 20)
    }
    sets |= {
        (3, 0): set(range(6)),
        (3, 1): set(range(24)),
        (3, 2): set(range(25)),
        (3, 3): set(range(6)),
    }
    expected = [
        (
            scope,
            a,
            b,
            len(one),
            len(other),
            len(one & other),
            len(one & other) / len(one | other),
        )
        for ((scope, a), one), ((other_scope, b), other) in combinations(
            sorted(sets.items()), 2
        )
        if scope == other_scope
        and len(one & other) >= 6
        and 4 * len(one & other) >= len(one | other)
    ]
    rows = (
        {"scope": scope, "member": member, "item": item}
        for (scope, member), held in sets.items()
        for item in held
    )
    items = make_df(spark, schema(scope=LONG, member=LONG, item=LONG), rows)
    assert_same_rows(similarity.find_similar_pairs(items, 6, 0.25).collect(), expected)


def test_tiles_of_sets_too_unlike_in_size_or_too_far_apart_are_skipped(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "SETS_PER_BLOCK", 10)
    kinds = [range(10), range(40), range(161), range(5000, 5040)]
    sets = [(1, member, list(kinds[member % 4])) for member in range(40)]
    blocked = tiles.build_bitset_blocks(
        spark.createDataFrame(sets, "scope long, member long, items array<long>")
    )
    kind_of = {row.block: row.member % 4 for row in blocked.collect()}
    hopeful = tiles.find_candidate_tiles(blocked, 6, 0.25).collect()
    compared = {
        frozenset({kind_of[row], kind_of[column]}) for _, row, column in hopeful
    }
    assert compared == set(map(frozenset, [{0}, {1}, {2}, {3}, {0, 1}]))


def test_components_of_a_long_chain_a_star_and_the_same_ids_in_another_scope(spark):
    components = [(1, range(60)), (1, range(100, 140)), (2, range(2))]
    edges = (
        [(1, node, node + 1) for node in range(59)]
        + [(1, 139, node) for node in range(100, 139)]
        + [(2, 0, 1)]
    )
    rows = (dict(zip(("scope", "a", "b"), edge)) for edge in edges)
    found = {}
    for scope, node, label in connected_components(
        make_df(spark, schema(scope=LONG, a=LONG, b=LONG), rows)
    ).collect():
        found.setdefault((scope, label), []).append(node)
    assert sorted((scope, sorted(nodes)) for (scope, _), nodes in found.items()) == [
        (scope, list(nodes)) for scope, nodes in components
    ]


def test_services_that_fail_alike_keep_all_their_links(spark, tmp_path):
    spans = (
        [(0, 12)] * 4
        + [(6, 18)] * 2
        + [(12, 24)]
        + [(50, 56)] * 3
        + [(70, 75)] * 2
        + [(90, 99)]
    )
    windows = [
        window(at(0, 5 * slot), 0, service_id=-number)
        for number, span in enumerate(spans)
        for slot in range(*span)
    ]
    data_dir = write_tables(tmp_path, {"metrics_5m": [*windows, window(at())]})
    domains = queries.failure_domains(spark, data_dir)
    assert_matches_sql(domains, load_definition("failure_domains"), data_dir)
    assert {row.domain_size for row in domains.collect()} == {1, 3, 7}
    assert (
        assert_matches_sql(
            queries.co_breach_pairs(spark, data_dir),
            load_definition("co_breach_pairs"),
            data_dir,
        )
        == 20
    )


def test_each_window_gets_the_setting_in_force(spark):
    tables = generate_edge_case_tables(seed=4)
    windows = tables["metrics_5m"]
    changes = tables["slo_targets"]

    def in_force(row):
        earlier = (
            (change["valid_from"], change["change_id"])
            for change in changes
            if change["service_id"] == row["service_id"]
            and change["valid_from"] <= row["ts"]
        )
        return max(earlier, default=(None, None))[1]

    found = with_effective_targets(
        make_df(spark, WINDOWS, windows), make_df(spark, TARGETS, changes)
    )
    assert_same_rows(
        found.select("service_id", "ts", "setting.change_id").collect(),
        [(row["service_id"], row["ts"], in_force(row)) for row in windows],
    )


def test_a_busy_hour_of_the_as_of_join_is_split_over_tasks(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    one_instant = {"service_id": lit(10).cast("long"), "ts": timestamp_literal(at())}
    windows = spark.range(100_000, numPartitions=8).withColumns(one_instant)
    windows = windows.unionByName(
        make_df(spark, WINDOWS, [window(at(1))]), allowMissingColumns=True
    )
    joined = with_effective_targets(
        windows,
        make_df(
            spark, TARGETS, [{"change_id": 1, "service_id": 10, "valid_from": at(-9)}]
        ),
    )
    totals = joined.agg(count("setting"), F.max("id"))
    assert totals.collect()[0][0] == 100_001
    totals.explain()
    assert "skew=true" in capsys.readouterr().out


def test_only_rows_measured_as_small_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 1000)
    short, long = (
        make_df(spark, WINDOWS, [window(at(), service="x" * length)])
        for length in (10, 1000)
    )
    assert joins.broadcast_if_small(short) is not short
    assert joins.broadcast_if_small(long) is long


@pytest.mark.parametrize(
    "query", [queries.incident_impact, queries.compliance_outside_maintenance]
)
def test_tickets_from_seconds_to_centuries_long(spark, tmp_path, query):
    chance = random.Random(5)

    def time():
        hour = chance.randrange(chance.choice([3, 300, 30_000, 3_000_000]))
        return at(hour, chance.choice([0, 5, 55]), chance.randrange(2))

    windows = [
        window(time(), chance.randrange(90, 101), service_id=chance.randrange(40))
        for _ in range(800)
    ]
    tickets = [
        make_ticket(
            number,
            time(),
            chance.choice([time(), time(), None]),
            service_id=chance.choice([None, number % 40]),
        )
        for number in range(300)
    ]
    tickets += [
        make_ticket(300 + number, time(), time(), service_id=number, kind="maintenance")
        for number in range(40)
    ]
    tickets += [make_ticket(400, at(1, 5), at(2), service_id=None, kind="maintenance")]
    data_dir = write_tables(tmp_path, {"metrics_5m": windows, "incidents": tickets})
    assert_matches_sql(
        query(spark, data_dir), load_definition(query.__name__), data_dir
    )
