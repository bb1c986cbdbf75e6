import pytest
from pyspark.sql.functions import col, isnotnull, when

from hourwise.llm.queries import URL_RULES, url_verdicts
from hourwise.llm.url_filter import ALLOW, BLOCK, Rule, TreeSettings, classify_urls
from tests.llm.corpus import (
    run_sql_definition,
    python_nodes,
    table,
    tally,
    with_clashing_columns,
    generate_words,
)


def run_url_filter(spark, pages, rules=(), **settings):
    pages_df = with_clashing_columns(table(spark, "url string, is_bad boolean", pages))
    return classify_urls(pages_df, rules, col("is_bad"), TreeSettings(**settings))


def test_longest_matching_rule_applies_to_host_and_subdomains(spark):
    expected = [
        (
            "https://a.Example.COM/en/1?x=/y#z",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", ALLOW),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, ALLOW),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
        ("://É.NET/fr/\nx", "É.net", "/fr/\nx", "net/fr/", BLOCK),
        (
            "x://net/es/" + "a/" * 50_000,
            "net",
            "/es/" + "a/" * 50_000,
            "net/es/",
            BLOCK,
        ),
        ("a.net/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ] * 2
    result_df = run_url_filter(
        spark, [(url, None) for url, *_ in expected], URL_RULES, depth=2
    )
    assert tally(result_df, "url", "host", "path", "rule", "verdict") == dict.fromkeys(
        expected, 2
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule(BLOCK, "org", "/ab"),
        Rule(ALLOW, "a.org", "/"),
        Rule(ALLOW, "b.org", "/"),
        Rule(BLOCK, "b.org", "/"),
    ]
    result_df = run_url_filter(
        spark, [("x://a.org/ab", True), ("x://b.org/c", False)], rules
    )
    assert set(tally(result_df, "rule", "verdict")) == {
        ("a.org/", ALLOW),
        ("b.org/", BLOCK),
    }


def test_templates_group_similar_paths_and_block_only_with_sufficient_evidence(
    spark, staged_plans, without_broadcasts
):
    pages = []
    for language in ("en", "de", "fr"):
        pages += [
            (f"x://shop.test/{language}/tag/{tag_id}", True) for tag_id in range(8)
        ]
        pages += [
            (f"x://shop.test/{language}/story/{slug}", False)
            for slug in generate_words(12, language)
        ]
    pages += [(f"x://blog.test/en/tag/{tag_id}", tag_id == 0) for tag_id in range(20)]
    expected_unlabelled = {
        "x://shop.test/es/tag/99": ("/*/tag/{n}", BLOCK),
        "x://shop.test/en/story/new": ("/*/story/*", ALLOW),
        "x://blog.test/en/tag/99": ("/en/tag/{n}", ALLOW),
        **{f"x://ids.test/{'0a' * 8}{digit}": ("/{id}", ALLOW) for digit in "bcdef"},
    }
    pages += [
        ("x://tiny.test/only", True),
        *((url, None) for url in expected_unlabelled),
    ]

    result_df = run_url_filter(spark, pages)
    rows_by_url = {row.url: row for row in result_df.collect()}
    assert {
        url: (rows_by_url[url].template, rows_by_url[url].verdict)
        for url in expected_unlabelled
    } == expected_unlabelled
    prior_bad_rate = (24 + 1 + 1 + 1) / (60 + 20 + 1 + 2)
    assert rows_by_url["x://tiny.test/only"].bad_share == pytest.approx(
        (1 + 5 * prior_bad_rate) / 6
    )
    assert rows_by_url["x://tiny.test/only"].verdict == ALLOW
    assert not any(map(python_nodes, [result_df, *staged_plans]))


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []


def test_sample_rule_results_match_sql_reference(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir).withColumn(
        "ruled", when(isnotnull("rule"), col("verdict"))
    )
    assert tally(
        verdicts_df, "page_id", "host", "path", "rule", "ruled"
    ) == run_sql_definition("url_rule_matches", sample_dir)
    assert set(tally(verdicts_df, "verdict")) == {(ALLOW,), (BLOCK,)}
