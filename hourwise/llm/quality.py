"""A fastText-style quality classifier using learned subword embeddings (Joulin et al., 2017).

Words, word bigrams and byte n-grams are hashed into one embedding table. A document is represented
by its mean embedding, which a softmax layer maps to probabilities for labels 0 and 1. The
embeddings and output layer are trained jointly by stochastic gradient descent on a size-limited
sample. Scoring is a single pass over the texts, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from hourwise.llm.frames import temporary_stage, with_struct_fields
from hourwise.llm.texts import (
    split_evenly,
    ngram_hashes,
    apply_text_udf,
    to_utf8,
    word_hashes,
)
from hourwise.llm.training import balanced_sample

CHARACTER_NGRAMS = (3, 4, 5)

_TABLE_BITS = 18
_SEGMENT_BYTES = 2**18


@dataclass(frozen=True)
class TrainingSettings:
    """Sample limits and hyperparameters for training.

    The sample is collected to the driver and capped by ``most_rows`` and ``most_bytes``. Training
    runs for ``epochs`` passes, or more if that would give fewer than ``min_steps`` updates.
    The ``learning_rate`` decays linearly to zero.
    """

    most_rows: int = 2048
    most_bytes: int = 32 * 2**20
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 1500
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Model weights: the ``embeddings`` table and the ``output`` layer, which has one column per label."""

    embeddings: np.ndarray
    output: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Train on a ``balanced_sample`` of the documents whose ``quality`` in ``labels`` is 0 or 1.

    Other values, nulls and labels for unknown ids are ignored. Duplicate labels count once, and
    conflicting labels are both used. With no labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    with temporary_stage(documents.sparkSession) as stage:
        # Sample the labels before joining the texts, so at most ``most_rows`` rows are broadcast.
        sampled_labels = broadcast(balanced_sample(valid_labels, settings.most_rows))
        texts = documents.select("doc_id", to_utf8("text").alias("text"))
        examples = stage(texts.join(sampled_labels, "doc_id").select("label", "text"))
        sample = balanced_sample(
            examples, settings.most_rows, settings.most_bytes
        ).collect()
    return _run_gradient_descent(
        sorted((row.label, bytes(row.text)) for row in sample), settings
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given only ``text``. Null and empty texts get the same score."""
    # The output layer is linear, so applying it to the embeddings first leaves one scalar per n-gram to average.
    log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])

    def mean_log_odds(text: bytes) -> float:
        totals, counts = zip(
            *(
                (log_odds.take(indices).sum(dtype=np.float64), len(indices))
                for indices in _iter_feature_indices(text)
            )
        )
        return sum(totals) / sum(counts)

    def score_batch(texts: list[bytes]) -> dict[str, Sequence]:
        return {
            "score": _softmax(np.array([[0.0, mean_log_odds(text)] for text in texts]))[
                :, 1
            ]
        }

    return with_struct_fields(
        documents, apply_text_udf(score_batch, "score double", "text")
    )


def _run_gradient_descent(
    examples: Sequence[tuple[int, bytes]], settings: TrainingSettings
) -> QualityModel:
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((2**_TABLE_BITS, settings.dimensions), np.float32)
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    epochs = max(settings.epochs, settings.min_steps // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])

    for step, index in enumerate(order):
        label, text = examples[index]
        feature_indices, frequencies = _feature_frequencies(text)
        vectors = embeddings.take(feature_indices, axis=0)
        doc_embedding = frequencies @ vectors
        error = _softmax(doc_embedding @ output_weights)
        error[label] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        # Normalize the update so that the change in the mean embedding is independent of text length.
        embeddings[feature_indices] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(doc_embedding, error) / (
            1 + doc_embedding @ doc_embedding
        )
    return QualityModel(embeddings, output_weights)


def _iter_feature_indices(text: bytes) -> Iterator[np.ndarray]:
    """Yield the embedding indices of all n-grams, one segment at a time. Padding ensures empty texts have features."""
    for segment in split_evenly(
        b"\n\n" + text + b"\n\n", _SEGMENT_BYTES, CHARACTER_NGRAMS[-1] - 1
    ):
        unigrams, bigrams = ngram_hashes(word_hashes(segment.split()), (1, 2))
        # All repeated-word bigrams share one embedding, so repetition need not be learned separately for each word.
        bigrams[unigrams[1:] == unigrams[:-1]] = 0
        byte_ngrams = ngram_hashes(np.frombuffer(segment, np.uint8), CHARACTER_NGRAMS)
        yield (
            np.concatenate([unigrams, bigrams, *byte_ngrams])
            >> np.uint64(64 - _TABLE_BITS)
        ).astype(np.int32)


def _feature_frequencies(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    indices, counts = np.unique(
        np.concatenate(list(_iter_feature_indices(text))), return_counts=True
    )
    return indices, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(-1, keepdims=True))
    return weights / weights.sum(-1, keepdims=True)
