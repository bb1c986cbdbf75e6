"""Incremental n-gram index built from suffix arrays with the logarithmic method (Bentley and Saxe, 1980).

Each batch of text gets its own suffix array, which is merge-scanned against the existing levels.
Its unseen n-grams form a new level, and levels with the same batch count are merged, like carries
in a binary counter. The number of levels and the number of merges per suffix are therefore both
logarithmic, and nothing is sorted twice.

Only fixed-length matches are needed, so suffixes are sorted and deduplicated by a prefix of that
length, keeping the earliest occurrence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hourwise.llm.texts import sizes_to_offsets, expand_ranges


@dataclass(frozen=True, eq=False)
class SuffixArrayLevel:
    """A suffix array over the ``text`` of one or more batches. ``owners`` holds each suffix's first document id."""

    text: bytes
    suffixes: np.ndarray
    owners: np.ndarray
    batches: int


class SuffixIndex:
    """Maps each n-gram of ``length`` bytes to its first document. Documents must be added in ascending id order."""

    def __init__(self, length: int):
        self.length = length
        self.levels: list[SuffixArrayLevel] = []

    def add(self, passages: Sequence[bytes], doc_ids: np.ndarray) -> np.ndarray:
        """Index a batch of passages, each at least ``length`` bytes long.

        Return a mask over all n-grams, in input order, marking those that also occur in a lower ``doc_id``.
        """
        text = b"".join(passages)
        sizes = np.array([len(passage) for passage in passages])
        ngram_counts = sizes - self.length + 1
        suffixes = expand_ranges(sizes_to_offsets(sizes)[:-1], ngram_counts)
        suffix_doc_ids = np.repeat(doc_ids, ngram_counts)

        prefixes = self._heads(text, suffixes)
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        is_first = np.concatenate([[True], prefixes[1:] != prefixes[:-1]])
        first_indices = order[is_first]
        prefixes = prefixes[is_first]

        first_doc_ids = suffix_doc_ids[first_indices]
        unseen = np.arange(len(first_indices))
        for level in self.levels:
            matched, positions = self._merge_scan(level, prefixes[unseen])
            first_doc_ids[unseen[matched]] = level.owners[positions]
            unseen = np.delete(unseen, matched)
        self._push(
            SuffixArrayLevel(
                text, suffixes[first_indices[unseen]], first_doc_ids[unseen], batches=1
            )
        )

        is_duplicate = np.empty(len(suffixes), bool)
        is_duplicate[order] = (
            first_doc_ids[np.cumsum(is_first) - 1] < suffix_doc_ids[order]
        )
        return is_duplicate

    def _merge_scan(
        self, level: SuffixArrayLevel, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the sorted ``prefixes`` found in ``level``, and their positions in it."""
        level_prefixes = self._heads(level.text, level.suffixes)
        positions = np.searchsorted(level_prefixes, prefixes)
        in_bounds = np.flatnonzero(positions < len(level_prefixes))
        matched = in_bounds[level_prefixes[positions[in_bounds]] == prefixes[in_bounds]]
        return matched, positions[matched]

    def _push(self, level: SuffixArrayLevel) -> None:
        if not len(level.suffixes):
            return
        while self.levels and self.levels[-1].batches == level.batches:
            older = self.levels.pop()
            positions = np.searchsorted(
                self._heads(older.text, older.suffixes),
                self._heads(level.text, level.suffixes),
            )
            level = SuffixArrayLevel(
                older.text + level.text,
                np.insert(older.suffixes, positions, level.suffixes + len(older.text)),
                np.insert(older.owners, positions, level.owners),
                older.batches + level.batches,
            )
        self.levels.append(level)

    def _heads(self, text: bytes, suffixes: np.ndarray) -> np.ndarray:
        """Return the first ``length`` bytes of each suffix."""
        return np.ndarray(
            len(text) - self.length + 1, f"S{self.length}", text, strides=1
        )[suffixes]
