"""Quality filters for within-document repetition, based on Rae et al. (2021).

Rolling hashes of word n-grams are extended one word at a time. An n-gram can only repeat if its
first n - 1 words do, so each length narrows the candidate positions for the next. No shuffle is needed.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hourwise.llm.frames import with_struct_fields
from hourwise.llm.texts import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    apply_text_udf,
    word_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " line_coverage double, ngram_coverage array<double>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filter. Coverage is a fraction of a document's non-whitespace characters.

    ``ngram_coverage`` maps each n-gram length to its maximum coverage. Short n-grams repeat
    naturally in prose, so they have higher limits.
    """

    min_words: int = 50
    repeat_words_percent: int = 50
    line_coverage: float = 0.2
    ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.25, 5: 0.2, 7: 0.18, 10: 0.15}
    )


def evaluate_repetition(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics for each ``text``, along with the ``base_failed`` and ``kept`` flags.

    Text is split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    any occurrence of a repeated trigram). ``base_failed`` checks ``n_words`` and ``n_repeat_words``.

    ``line_coverage`` and ``ngram_coverage`` (ordered by ascending n-gram length) are the fractions of
    characters in lines or n-grams seen earlier in the text. ``kept`` requires passing both the base
    checks and the coverage limits, which are inclusive. A text without words has all-zero metrics and fails.
    """
    lengths = sorted(limits.ngram_coverage)
    with_metrics = with_struct_fields(
        documents,
        apply_text_udf(
            partial(_compute_repetition_metrics, lengths=lengths),
            _METRICS_SCHEMA,
            "text",
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.repeat_words_percent * n_words
    )
    passes_filter = ~base_failed & (col("line_coverage") <= limits.line_coverage)
    for index, length in enumerate(lengths):
        passes_filter &= col("ngram_coverage")[index] <= limits.ngram_coverage[length]
    return with_metrics.withColumns({"base_failed": base_failed, "kept": passes_filter})


def _compute_repetition_metrics(
    texts: list[bytes], lengths: Sequence[int]
) -> dict[str, Sequence]:
    hashes = [word_hashes(text.split()) for text in texts]
    n_words = np.array([len(words) for words in hashes])
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    char_offsets = sizes_to_offsets(
        np.fromiter(
            chain.from_iterable(map(_word_lengths, texts)), np.int64, len(text_indices)
        )
    )
    word_chars = np.diff(char_offsets[sizes_to_offsets(n_words)])

    def count_covered(
        starts: np.ndarray, length: int, prefix_sums: np.ndarray
    ) -> np.ndarray:
        """Count the words or characters covered by the windows in each text, clipping overlaps to avoid double counting."""
        ends = np.minimum(starts + length, np.append(starts[1:], len(text_indices)))
        return np.bincount(
            text_indices[starts], prefix_sums[ends] - prefix_sums[starts], len(texts)
        ).astype(np.int64)

    repeats = dict(
        _find_repeated_ngrams(
            np.concatenate(hashes), text_indices, max([REPEAT_WINDOW, *lengths])
        )
    )
    ngram_chars = np.array(
        [count_covered(repeats[length][1], length, char_offsets) for length in lengths]
    )
    n_dup_lines, line_chars = np.array(
        [_count_duplicate_lines(text) for text in texts]
    ).T
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": count_covered(
            repeats[REPEAT_WINDOW][0], REPEAT_WINDOW, np.arange(len(text_indices) + 1)
        ),
        "line_coverage": line_chars / np.maximum(word_chars, 1),
        "ngram_coverage": (
            ngram_chars.reshape(-1, len(texts)) / np.maximum(word_chars, 1)
        ).T.tolist(),
    }


def _find_repeated_ngrams(
    words: np.ndarray, text_indices: np.ndarray, max_length: int
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """For each length, yield the start positions of n-grams repeated within a text: all occurrences, and all but the first."""
    starts = np.arange(len(words))
    hashes = text_indices.astype(np.uint64)
    padded_text_indices = np.append(text_indices, -1)
    for length in range(1, max_length + 1):
        in_bounds = padded_text_indices[starts + length - 1] == text_indices[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_RATIO_64 + words[starts + length - 1]

        # Codes are assigned in order of first appearance, so each first occurrence increases the running maximum.
        codes = pd.factorize(hashes)[0]
        seen_before = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
        is_repeated = np.bincount(codes)[codes] > 1
        yield length, (starts[is_repeated], starts[seen_before])
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _count_duplicate_lines(text: bytes) -> tuple[int, int]:
    """Count the non-blank lines that duplicate an earlier line, and their non-whitespace characters."""
    seen, duplicate_lengths = set(), []
    for line in text.split(b"\n"):
        if line in seen and line.strip():
            duplicate_lengths.append(sum(_word_lengths(line)))
        seen.add(line)
    return len(duplicate_lengths), sum(duplicate_lengths)


def _word_lengths(text: bytes) -> Iterator[int]:
    return map(len, text.translate(None, _CONTINUATION_BYTES).split())
