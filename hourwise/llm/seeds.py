"""Content-defined seed selection for fixed-length byte n-grams.

Identical n-grams get the same seed regardless of position, so partitioning suffixes by seed keeps
all matches in the same task. Adjacent n-grams usually share a seed and are shuffled as a single run.
Seeds are selected with the mod-minimizer (Groot Koerkamp and Pibiri, 2024): for 50-byte n-grams, a
seed is 28 bytes long and a run contains about 16 n-grams.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hourwise.llm.texts import GOLDEN_RATIO_64, expand_ranges

MIN_MATCH_LENGTH = 12

_STRINGS_PER_STEP = 2**15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class SeedRuns(NamedTuple):
    """Parallel arrays of each run's start offset, n-gram count (``strings``) and 64-bit seed hash."""

    starts: np.ndarray
    strings: np.ndarray
    seeds: np.ndarray


def iter_seed_runs(
    data: bytes, boundaries: np.ndarray, length: int
) -> Iterator[SeedRuns]:
    """Yield batches of runs covering every n-gram of ``length`` bytes that does not cross a boundary."""
    for offset in range(0, len(data) - length + 1, _STRINGS_PER_STEP):
        chunk = data[offset : offset + _STRINGS_PER_STEP + length - 1]
        chunk_boundaries = boundaries[
            np.searchsorted(boundaries, offset, "right") : np.searchsorted(
                boundaries, offset + len(chunk)
            )
        ]
        starts, ngram_counts, seeds = _runs(chunk, chunk_boundaries - offset, length)
        yield SeedRuns(starts + offset, ngram_counts, seeds)


def _runs(data: bytes, boundaries: np.ndarray, length: int) -> SeedRuns:
    probe_bytes = 5 + length % 2
    window_size = (length + 1 - probe_bytes) // 2
    words = np.ndarray(len(data), "<u8", data + bytes(7), strides=1)

    # A rank packs the hash into the high bits and the position into the low bits, so ties go to the leftmost probe.
    num_probes = len(data) - probe_bytes + 1
    ranks = (
        (words[:num_probes] << np.uint64(64 - 8 * probe_bytes)) * GOLDEN_RATIO_64
    ) & ~_LOW_32_BITS_MASK
    min_positions = (
        _sliding_minimum(
            ranks | np.arange(num_probes, dtype=np.uint64), 2 * window_size
        )
        & _LOW_32_BITS_MASK
    ).view(np.int64)
    anchors = min_positions - window_size * (
        min_positions - np.arange(len(min_positions)) >= window_size
    )

    first_crossing = np.maximum(boundaries - length + 1, 0)
    anchors[
        expand_ranges(
            first_crossing, np.minimum(boundaries, len(anchors)) - first_crossing
        )
    ] = -1
    run_offsets = np.flatnonzero(np.diff(anchors, prepend=-2, append=-2) != 0)
    is_valid = anchors[run_offsets[:-1]] >= 0
    starts = run_offsets[:-1][is_valid]
    ngram_counts = np.diff(run_offsets)[is_valid]

    last_word_offset = window_size + probe_bytes - 8
    seeds = np.zeros(len(starts), np.uint64)
    for word_offset in (*range(0, last_word_offset, 8), last_word_offset):
        seeds = (seeds ^ words[anchors[starts] + word_offset]) * GOLDEN_RATIO_64
        seeds ^= seeds >> np.uint64(32)
    return SeedRuns(starts, ngram_counts, seeds)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
