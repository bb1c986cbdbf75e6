"""Language identification with a string kernel and kernel ridge regression.

The kernel is the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the cosine
similarity between two texts' sets of byte n-grams of length one to four. The Nyström method
restricts the regression to the span of a few landmark texts, so training only has to aggregate
a small one-versus-rest linear system across tasks.

A very long text would contain nearly every n-gram, so texts are scored in segments and the
scores are averaged, weighted by segment length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hourwise.llm.frames import temporary_stage, with_struct_fields
from hourwise.llm.texts import (
    bounded_slices,
    split_evenly,
    ngram_hashes,
    apply_text_udf,
    to_utf8,
)
from hourwise.llm.training import balanced_sample

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
SEGMENT_BYTES = 8192

_FEATURE_BITS = 16
_ROWS_PER_PRODUCT = 32
_TRAINING_TASKS = 8


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language classifier with one weight per hashed n-gram for each of the ``languages``.

    The weights are the landmark features multiplied by their regression coefficients, so one matrix
    product both evaluates the kernel against every landmark and combines the results.
    """

    languages: Sequence[str]
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> dict[str, Sequence]:
        """Return the most likely language of each text and its regression score, clipped to [0, 1]."""
        text_indices, segments = _segment_texts(texts)
        segment_weights = np.array([len(segment) + 1 for segment in segments])
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            scores,
            text_indices,
            _project_features(segments, self.weights) * segment_weights[:, None],
        )
        scores /= np.bincount(text_indices, segment_weights)[:, None]
        return {
            "lang_pred": [self.languages[best] for best in scores.argmax(1)],
            "score": scores.max(1).clip(0, 1),
        }


def train_language_model(
    examples: DataFrame,
    max_rows: int = 4096,
    max_bytes: int = 64 * 2**20,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of a ``balanced_sample`` limited to ``max_rows`` and ``max_bytes``.

    Rows with no language or no letters are ignored. If no rows remain, the model always predicts
    ``und`` with score 0. Every language gets an equal share of the ``landmarks``, at least one.
    """
    valid_examples = examples.filter(_has_letter()).select(
        col("lang").alias("label"), to_utf8("text").alias("text")
    )
    with temporary_stage(examples.sparkSession) as stage:
        sample = stage(balanced_sample(valid_examples, max_rows, max_bytes))
        languages = sorted(
            row.label
            for row in sample.filter(col("place") == 1).select("label").collect()
        )
        if not languages:
            return LanguageModel(
                [UNDETERMINED], np.zeros((2**_FEATURE_BITS, 1), np.float32)
            )
        landmark_rows = sorted(
            sample.filter(col("place") <= max(1, landmarks // len(languages))).collect()
        )
        landmark_segments = [_segment_texts([row.text])[1][0] for row in landmark_rows]
        ktk, kty = _compute_normal_equations(sample, landmark_segments, languages)

    features = _build_feature_matrix(landmark_segments)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (features @ features.T).astype(np.float64)
    )
    is_significant = eigenvalues > eigenvalues[-1] * 1e-5
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    regularized_gram = whitening.T @ ktk @ whitening + ridge * np.eye(
        is_significant.sum()
    )
    coefficients = whitening @ np.linalg.solve(regularized_gram, whitening.T @ kty)
    return LanguageModel(languages, features.T @ coefficients.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1], based only on ``text``.

    Text that is null or has no letters gets ``und`` and 0. Ties go to the language that sorts first.
    """
    predicted = with_struct_fields(
        documents,
        apply_text_udf(model.predict, "lang_pred string, score double", "text"),
    )
    return predicted.withColumns(
        {
            "lang_pred": when(_has_letter(), col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(_has_letter(), col("score")).otherwise(0.0),
        }
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_normal_equations(
    sample: DataFrame, landmarks: list[bytes], languages: list[str]
) -> list[np.ndarray]:
    """Return K'K and K'Y, where K is the segment-by-landmark kernel matrix and Y holds the one-hot labels."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        features = _build_feature_matrix(landmarks).T
        sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
        for chunk in (
            batch[rows] for batch in batches for rows in bounded_slices(batch["text"])
        ):
            text_indices, segments = _segment_texts(chunk["text"].to_pylist())
            kernel = _project_features(segments, features).astype(np.float64)
            one_hot = np.eye(len(languages))[
                [languages.index(label) for label in chunk["label"].to_pylist()]
            ]
            sums += kernel.T @ np.hstack([kernel, one_hot[text_indices]])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.repartition(_TRAINING_TASKS)
        .mapInArrow(aggregate_partition, "sums binary")
        .collect()
    )
    return np.hsplit(
        sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
            len(landmarks), -1
        ),
        [len(landmarks)],
    )


def _segment_texts(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Split texts into segments, returning each segment's source text index and the segments."""
    segments_by_text = [
        split_evenly(text, SEGMENT_BYTES, NGRAM_LENGTHS[-1] - 1) for text in texts
    ]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(segments) for segments in segments_by_text]
    )
    return text_indices, [
        segment for segments in segments_by_text for segment in segments
    ]


def _build_feature_matrix(segments: Sequence[bytes]) -> np.ndarray:
    """Build one L2-normalized row of hashed n-gram indicators per segment. Row dot products give the kernel."""
    features = np.zeros((len(segments), 2**_FEATURE_BITS), np.float32)
    for row, segment in zip(features, segments):
        for hashes in ngram_hashes(
            np.frombuffer(b" " + segment.lower() + b" ", np.uint8), NGRAM_LENGTHS
        ):
            row[(hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)] = 1
        row *= 1 / np.sqrt(row @ row)
    return features


def _project_features(segments: Sequence[bytes], matrix: np.ndarray) -> np.ndarray:
    starts = range(0, len(segments), _ROWS_PER_PRODUCT)
    return np.concatenate(
        [
            _build_feature_matrix(segments[start : start + _ROWS_PER_PRODUCT]) @ matrix
            for start in starts
        ]
    )
