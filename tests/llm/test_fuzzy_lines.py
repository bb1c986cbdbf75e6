import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    col,
    collect_list,
    explode,
    expr,
    xxhash64,
)

from hourwise.llm import fuzzy_lines
from hourwise.llm.fuzzy_lines import drop_near_duplicate_lines
from hourwise.llm.line_sets import NativeLineSimilarity, NumpyLineSimilarity
from hourwise.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    generate_text,
    python_nodes,
    read_table_rows,
    table,
    tally,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")

parametrize_backends = pytest.mark.parametrize(
    "sets", [NumpyLineSimilarity(), NativeLineSimilarity()], ids=["numpy", "built-in"]
)


def trim_line(line):
    return line.strip(" \t\r\x0b\x0c")


def reference_deduplicate_lines(rows):
    distinct_lines = {
        trim_line(line) for _, text in rows for line in (text or "").split("\n")
    } - {""}
    shingles = {
        line: {line[start : start + 8] for start in range(max(len(line) - 8, 0) + 1)}
        for line in distinct_lines
    }

    def is_similar(left, right):
        intersection_size = len(shingles[left] & shingles[right])
        return 5 * intersection_size >= 4 * (
            len(shingles[left]) + len(shingles[right]) - intersection_size
        )

    components = find_connected_components(distinct_lines, is_similar)
    seen = set()
    deduplicated = {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            if trim_line(line) not in seen:
                retained_lines.append(line)
            seen |= components.get(trim_line(line), set())
        deduplicated[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return Counter(deduplicated[row] for row in rows)


@parametrize_backends
def test_line_deduplication_matches_all_pairs_reference(spark, staged_plans, sets):
    rng, lines = random.Random(4), []
    for seed in range(15):
        variant = generate_text(40, seed)
        for _ in range(5):
            lines.append(variant)
            for position in rng.sample(range(len(variant)), rng.choice([1, 1, 2, 9])):
                variant = f"{variant[:position]}😀{variant[position + 1 :]}"
    lines += [
        "abcdefghijk",
        "abcdefghijkl",
        "abcdefghijklmn",
        "menu",
        " menu\r",
        "Menu",
        "",
        " ",
    ]
    lines += [
        padded
        for space in " \t\r\x0b\x0c"
        for padded in (f"{space}menu", f"menu{space}", space)
    ]
    long_text = generate_text(30_000, "long")
    mixed_texts = ("\n".join(rng.choices(lines, k=6)) for _ in range(40))
    texts = [
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        "\n".join(lines),
        long_text,
        f"{long_text}!",
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, f"{lines[0]}\nonly here")]

    deduplicated_df = drop_near_duplicate_lines(make_documents_df(spark, rows), sets)
    assert tally(deduplicated_df, *RESULT_COLUMNS) == reference_deduplicate_lines(rows)
    assert any(map(python_nodes, [deduplicated_df, *staged_plans])) == isinstance(
        sets, NumpyLineSimilarity
    )


def test_default_backend_runs_no_python_on_executors(spark, staged_plans):
    line = generate_text(40, "near")
    rows = [(1, f"{line}\nmenu"), (2, f"menu\n{line}!\nonly here")]
    deduplicated_df = drop_near_duplicate_lines(make_documents_df(spark, rows))
    assert tally(deduplicated_df, *RESULT_COLUMNS) == Counter(
        [(1, rows[0][1], 2, 0), (2, "only here", 3, 2)]
    )
    assert not any(map(python_nodes, [deduplicated_df, *staged_plans]))


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplicates_lines_across_rows_with_same_doc_id(spark):
    deduplicated_df = drop_near_duplicate_lines(
        make_documents_df(spark, [(1, "shared\na"), (1, "shared\nb")])
    )
    assert sorted(
        line for row in deduplicated_df.collect() for line in row.text.split("\n")
    ) == ["a", "b", "shared"]


@parametrize_backends
def test_lsh_banding_has_high_recall_at_threshold_across_line_lengths(spark, sets):
    pairs = []
    for union_size in (10, 20, 30, 50, 100, 400):
        texts = (
            generate_text(union_size, (union_size, seed)).replace(" ", "-")[
                : union_size + 7
            ]
            for seed in range(300)
        )
        pairs += [
            (union_size, text, line)
            for text in texts
            for line in (text[union_size // 10 :], text[: -union_size // 10])
        ]
    bucketed_df = sets.with_buckets(
        table(spark, "size int, pair string, line string", pairs)
    )
    pair_buckets_df = bucketed_df.groupBy("size", "pair").agg(
        collect_list("buckets").alias("sides")
    )
    recall_df = pair_buckets_df.groupBy("size").agg(
        avg(
            arrays_overlap(pair_buckets_df.sides[0], pair_buckets_df.sides[1]).cast(
                "int"
            )
        )
    )
    assert all(recall >= 0.98 for _, recall in recall_df.collect()), recall_df.collect()


@parametrize_backends
def test_links_match_exact_jaccard_for_short_repetitive_and_special_character_lines(
    spark, sets
):
    # Synthetic test data.
    lines = [
        "a",
        "abcdefg",
        "abcdefgh",
        "abcdefghijk",
        "abcdefghijkl",
        "ab" * 5,
        "ab" * 200,
        "ab" * 200 + "c",
    ]
    lines += [
        f"a{char}bcdefghijk{char}"[:end]
        for char in "\r\x00\x85\u2028é😀"
        for end in (3, 8, 10, 11, 12, 13)
    ]
    shingles = {
        line: {line[start : start + 8] for start in range(max(len(line) - 8, 0) + 1)}
        for line in lines
    }
    pairs = list(product(lines, lines))
    expected = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    linked_df = table(spark, "a string, b string", pairs).filter(
        sets.are_linked(col("a"), col("b"))
    )
    assert tally(linked_df, "a", "b") == Counter(expected)


def test_checksum_prefilter_rejects_pair_below_threshold_and_keeps_pair_at_threshold(
    spark,
):
    pairs_df = table(
        spark,
        "a string, b string",
        [("abcdefghijk", "abcdefghij"), ("abcdefghijk", "abcdefghijkl")],
    )
    candidates_df = pairs_df.filter(
        NativeLineSimilarity().may_be_linked(col("a"), col("b"))
    )
    assert [row.b for row in candidates_df.collect()] == ["abcdefghijkl"]


def test_duplicate_lines_are_shingled_once(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    line = generate_text(40, "copied")
    bucketed_df = NativeLineSimilarity().with_buckets(
        table(spark, "line string", [(line,)] * 50)
    )
    assert [row.copies for row in bucketed_df.collect()] == [50]

    plan_node = bucketed_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Generate":
        assert plan_node.nodeName() != "Exchange"
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() == len(line) - 7


def test_bands_match_reference_with_and_without_empty_bins(spark):
    lines_df = table(
        spark,
        "text string",
        [(generate_text(80, size)[:size],) for size in range(40, 400, 10)],
    )
    hashes_col = expr(
        "transform(sequence(1, length(text) - 7), i -> hash(encode(substring(text, i, 8), 'UTF-32')))"
    )
    bands, signature_lengths = [], set()
    for text, shingle_hashes in lines_df.select("text", hashes_col).collect():
        bins = [
            [value for value in shingle_hashes if value % 24 == bin_index]
            for bin_index in range(24)
        ]
        signature = [
            value
            for bin_hashes in bins
            if bin_hashes
            for value in sorted({min(bin_hashes), max(bin_hashes)})
        ]
        band_starts = {
            next(
                (
                    index
                    for index, value in enumerate(signature)
                    if value % 24 // 2 == band
                ),
                0,
            )
            for band in range(12)
        }
        bands += [
            (text, (signature * 2)[start : start + 4])
            for start in (band_starts if len(signature) > 24 else range(len(signature)))
        ]
        signature_lengths.add(len(signature))
    assert 48 in signature_lengths and len(signature_lengths) > 5

    expected_df = table(spark, "text string, band array<int>", bands).withColumn(
        "bucket", xxhash64("band")
    )
    bucketed_df = NativeLineSimilarity().with_buckets(
        lines_df.withColumn("line", col("text"))
    )
    actual_df = bucketed_df.withColumn("bucket", explode("buckets"))
    assert tally(actual_df, "text", "bucket") == tally(expected_df, "text", "bucket")


def test_checksums_are_exact_only_when_all_shingles_are_eight_bytes(spark):
    # Synthetic test data.
    eligible_lines = ["abcdefgh", "\x00bcdefg\x85éÿ"]
    ineligible_lines = ["abcdefg", "éééé", "abcdefgh\u0100", "😀abcdefgh"]
    pairs_df = table(
        spark,
        "a string, b string",
        product(eligible_lines + ineligible_lines, repeat=2),
    )
    exact_pairs_df = pairs_df.filter(
        NativeLineSimilarity().have_exact_checksums(col("a"), col("b"))
    )
    assert tally(exact_pairs_df, "a", "b") == Counter(
        product(eligible_lines, eligible_lines)
    )
    assert pairs_df.filter(
        NativeLineSimilarity(shingle_chars=9).have_exact_checksums(col("a"), col("b"))
    ).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicate_lines(make_documents_df(spark, [])).collect() == []


def test_removes_exact_and_near_duplicate_lines_from_sample(spark, sample_dir):
    input_lines = {
        trim_line(line)
        for (text,) in read_table_rows(sample_dir, "documents", "text")
        for line in text.split("\n")
    }
    output_lines = [
        trim_line(line)
        for row in deduplicated_lines(spark, sample_dir).collect()
        for line in row.text.splitlines()
    ]
    assert (
        len(set(output_lines)) == len(output_lines)
        and set(output_lines) < input_lines
        and len(output_lines) > 0.9 * len(input_lines)
    )


def test_line_deduplication_matches_all_pairs_reference_across_bucket_sizes(spark):
    lines = [
        f"{generate_text(40, group_size)} {generate_text(2 + variant % 12, (group_size, variant))}"
        for group_size in (3, 30, 300)
        for variant in range(group_size)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    assert tally(
        drop_near_duplicate_lines(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == reference_deduplicate_lines(rows)


def test_buckets_with_same_line_pair_are_deduplicated_before_linkage(
    spark, monkeypatch
):
    original_bucket_components = fuzzy_lines.bucket_components
    member_counts = []

    def spy_bucket_components(members_df, *args):
        member_counts.append(members_df.count())
        return original_bucket_components(members_df, *args)

    monkeypatch.setattr(fuzzy_lines, "bucket_components", spy_bucket_components)
    line = generate_text(40, "near")
    deduplicated_df = drop_near_duplicate_lines(
        make_documents_df(spark, [(1, line), (2, f"{line}!")])
    )
    assert tally(deduplicated_df, *RESULT_COLUMNS) == Counter(
        [(1, line, 1, 0), (2, "", 1, 1)]
    )
    assert member_counts == [2]
