import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hourwise.llm import language
from hourwise.llm.language import identify_languages, train_language_model
from hourwise.llm.quality import TrainingSettings, score_quality, train_quality_model
from hourwise.llm.queries import language_predictions, quality_scores, read_table
from hourwise.llm.training import balanced_sample, is_held_out
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    table,
    tally,
)

# Three synthetic languages that share an alphabet.
SYLLABLES_BY_LANGUAGE = {
    "aa": ["ka", "to", "mi", "ru"],
    "bb": ["ak", "ot", "im", "ur"],
    "cc": ["kri", "tum", "mor", "ta"],
}


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_sample_is_balanced_bounded_and_independent_of_partitioning(spark):
    rows = (
        [("common", generate_text(5, seed)) for seed in range(400)]
        + [("rare", "r")] * 3
        + [(None, "x")]
    )
    samples = [
        balanced_sample(
            table(spark, "label string, text string", rows, num_partitions), 20
        )
        for num_partitions in (1, 5)
    ]
    assert tally(samples[0], "label") == {("common",): 10, ("rare",): 1}
    assert tally(samples[0], "text", "place") == tally(samples[1], "text", "place")
    assert (
        balanced_sample(
            table(spark, "label string, text string", rows), 20, most_bytes=2
        ).count()
        == 2
    )
    with pytest.raises(ValueError, match="labels"):
        balanced_sample(table(spark, "label string, text string", rows), 1)


def test_language_model_matches_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark,
):
    examples = [
        (0, generate_text(6, seed, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(8)
    ]
    model = train_language_model(make_documents_df(spark, examples), ridge=0.5)

    features = language._build_feature_matrix(
        [text.encode() for _, text, _ in examples]
    ).astype(float)
    one_hot_labels = np.array(
        [[label == lang for lang in SYLLABLES_BY_LANGUAGE] for *_, label in examples],
        float,
    )
    coefficients = np.linalg.solve(
        features @ features.T + 0.5 * np.eye(len(examples)), one_hot_labels
    )
    np.testing.assert_allclose(model.weights, features.T @ coefficients, atol=1e-4)


def test_identifies_language_from_full_text_and_marks_texts_without_letters_undetermined(
    spark,
):
    examples = [
        (seed, generate_text(30, seed, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(20)
    ]
    examples += [
        (None, None, "dd"),
        (1, "123", "dd"),
        (2, generate_text(9, 0), None),
        examples[0],
    ]
    model = train_language_model(make_documents_df(spark, examples), landmarks=12)
    assert list(model.languages) == list(SYLLABLES_BY_LANGUAGE)

    expected = {
        generate_text(8, "new", syllables).upper(): lang
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    }
    expected[
        generate_text(20_000, 1, SYLLABLES_BY_LANGUAGE["aa"])
        + " "
        + generate_text(200_000, 1, SYLLABLES_BY_LANGUAGE["bb"])
    ] = "bb"
    expected |= dict.fromkeys([None, "", "12 + 3 😀"], "und")
    mislabelled_df = make_documents_df(
        spark, [(None, text, "cc") for text in [*expected, *EDGE_CASE_TEXTS]]
    )
    rows = identify_languages(mislabelled_df, model).collect()
    assert {row.text: row.lang_pred for row in rows if row.text in expected} == expected
    assert all(
        0 <= row.score <= 1
        and (row.score == 0 or row.lang_pred in SYLLABLES_BY_LANGUAGE)
        for row in rows
    )


def test_models_trained_on_empty_data_return_default_predictions(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "word")])
    language_model = train_language_model(empty_df)
    quality_model = train_quality_model(
        empty_df, table(spark, "doc_id long, quality int", [])
    )
    assert tally(
        identify_languages(single_doc_df, language_model), "lang_pred", "score"
    ) == {("und", 0): 1}
    assert tally(score_quality(single_doc_df, quality_model), "score") == {(0.5,): 1}
    assert (
        identify_languages(empty_df, language_model).collect()
        == score_quality(empty_df, quality_model).collect()
        == []
    )


def test_quality_model_learns_from_subwords_and_scores_full_text(spark):
    def make_text(seed, is_good, num_words=40):
        return (
            generate_text(num_words, seed)
            if is_good
            else generate_text(num_words, seed).replace(" ", "qx ")
        )

    train_df = make_documents_df(
        spark,
        [(seed, make_text(seed, seed % 2)) for seed in range(60)]
        + [(60, None), (None, "x")],
    )
    labels = [(seed, seed % 2) for seed in range(61)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    settings = TrainingSettings(min_steps=600)
    model = train_quality_model(
        train_df, table(spark, "doc_id long, quality int", labels), settings
    )

    good_text = make_text("a", True)
    bad_text = make_text("b", False)
    mostly_bad_text = make_text("c", True, 5_000) + make_text("d", False, 150_000)
    rows = score_quality(
        make_documents_df(
            spark, enumerate([good_text, bad_text, mostly_bad_text, *EDGE_CASE_TEXTS])
        ),
        model,
    ).collect()
    scores = {row.text: row.score for row in rows}
    assert (
        scores[good_text] > 0.9
        and scores[bad_text] < 0.1
        and scores[mostly_bad_text] < 0.1
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.fixture(scope="module")
def spoiled_dir(spark, sample_dir, tmp_path_factory):
    """Copy the sample tables, corrupting the language and quality labels of every held-out document."""
    output_dir = tmp_path_factory.mktemp("spoiled")
    is_holdout = is_held_out(col("doc_id"))
    for name, column, wrong_label in (
        ("documents", "lang", lit("xx")),
        ("labels", "quality", 1 - col("quality")),
    ):
        label_expr = when(is_holdout, wrong_label).otherwise(col(column))
        corrupted_df = read_table(spark, sample_dir, name).withColumn(
            column, label_expr
        )
        corrupted_df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_predicts_held_out_languages_without_label_leakage(
    spark, sample_dir, spoiled_dir
):
    true_labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = language_predictions(spark, spoiled_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: held_out(doc_id) for doc_id in true_labels
    }
    assert "xx" not in {row.lang_pred for row in rows}
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_predicts_held_out_quality_without_label_leakage(
    spark, sample_dir, spoiled_dir
):
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, spoiled_dir).collect()
    assert sorted(rows) == sorted(quality_scores(spark, sample_dir).collect())
    assert all(
        row.predicted == (row.score >= 0.7) and row.held_out == held_out(row.doc_id)
        for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        >= 0.98
    )
