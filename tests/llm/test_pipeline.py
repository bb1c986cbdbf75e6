from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, table

BENCHMARK_TEXT = generate_text(15, "benchmark")
CLEAN_DOCS = [
    (
        doc_id,
        generate_text(80, doc_id),
        ["en", "de", None][doc_id % 3],
        f"src{doc_id % 2}",
    )
    for doc_id in range(60)
]
CLEAN_DOCS += [
    (None, generate_text(80, "no id"), "en", None),
    (60, generate_text(400, "long"), "fr", "src5"),
]
LOW_QUALITY_DOCS = [
    (100 + index, text, "en", "src0")
    for index, text in enumerate([*EDGE_CASE_TEXTS, "so it goes " * 40])
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (200, CLEAN_DOCS[2][1], "en", "src0"),
    (201, f"{CLEAN_DOCS[3][1]} and more", "en", "src0"),
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(70, 300)} {BENCHMARK_TEXT.title()}.", "en", "src0")
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    ).write.parquet(str(path / "documents.parquet"))
    table(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(
    spark, stage, folder
):
    source_df = spark.read.parquet(f"{folder}/documents.parquet")
    documents_df, stage_outputs = source_df, []
    for _, transform in STAGES[:-1]:
        documents_df = stage(transform(spark, documents_df, folder))
        assert (
            documents_df.dtypes == source_df.dtypes
            and documents_df.exceptAll(source_df).isEmpty()
        )
        stage_outputs.append(Counter(row[:4] for row in documents_df.collect()))
    assert stage_outputs[:3] == [
        Counter(CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS),
        Counter(CLEAN_DOCS + CONTAMINATED_DOCS),
        Counter(CLEAN_DOCS),
    ]
    assert stage_outputs[3] < stage_outputs[2] and stage_outputs[
        3
    ].total() > 0.75 * len(CLEAN_DOCS)

    output_rows = sorted(
        corpus_pipeline.run(spark, folder).collect(), key=lambda row: row.start
    )
    doc_ids = sorted(
        (row[0] for row in stage_outputs[3]),
        key=lambda doc_id: (doc_id is not None, doc_id),
    )
    assert [row.doc_id for row in output_rows] == doc_ids
    assert [row.start for row in output_rows] == list(
        accumulate((row.n_tokens for row in output_rows[:-1]), initial=0)
    )


@pytest.mark.parametrize("function", [function for _, function in STAGES])
def test_each_stage_handles_empty_input(spark, folder, function):
    assert function(spark, make_documents_df(spark, []), folder).collect() == []
