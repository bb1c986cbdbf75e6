"""MinHash banding and exact Jaccard similarity for lines, represented as sets of character shingles.

A line's shingle hashes are placed on a hash ring, and each band consists of the next few hashes after
one of several evenly spaced anchors. Two lines collide in a band about as often as with independent
permutations, but every shingle is hashed only once (one-permutation hashing: Li, Owen and Zhang,
2012). A short line starts a band at every hash. A line shorter than a shingle counts as one shingle.

This is the only per-character work, and it has two implementations. ``NativeLineSimilarity``,
the default, needs no Python on the executors. ``NumpyLineSimilarity`` runs in Python workers.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, reduce
from math import ceil
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    crc32,
    encode,
    explode_outer,
    expr,
    first,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from hourwise.llm.frames import with_struct_fields
from hourwise.llm.texts import (
    GOLDEN_RATIO_64,
    ngram_hashes,
    sizes_to_offsets,
    apply_text_udf,
    expand_ranges,
)

DIGEST_COLUMNS = ("digest_high", "digest_low")

# Fixed-width encodings let a shingle be sliced by byte offset without scanning the string.
_WIDE, _NARROW = "UTF-32", "ISO-8859-1"
_WIDTHS = {_WIDE: 4, _NARROW: 1}
_EIGHT_NARROW = r"\A[\x00-\xFF]{8}[\x00-\xFF]*\z"

# Leaves the high bits free for the line's index within a batch.
_HASH_BITS = 48
_BATCH_BYTES = 2**16


@dataclass(frozen=True)
class LineSimilarity(ABC):
    """Matches lines whose sets of ``shingle_chars``-character shingles reach a Jaccard similarity of ``threshold``.

    Banding finds a pair of similarity s with a probability of about 1 - (1 - s^band_rows)^bands. With
    the defaults, recall is 99.8% at the threshold, and three pairs in a million are missed at 0.9.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 12
    band_rows: int = 4

    @abstractmethod
    def with_buckets(self, lines: DataFrame) -> DataFrame:
        """Deduplicate rows, adding their count as ``copies`` and one hash per distinct band as ``buckets``.

        ``line`` must not be empty, and is replaced by the ``DIGEST_COLUMNS``.
        """

    @abstractmethod
    def with_elements(self, lines: DataFrame) -> DataFrame:
        """Add the distinct shingle hashes of each ``line`` as ``elements``."""

    @abstractmethod
    def are_linked(self, left: Column, right: Column) -> Column:
        """Return whether two lines meet the threshold, using exact shingles and integer arithmetic."""

    def _reaches_threshold(self, intersection_size, total_size):
        """Check the threshold given the intersection size and the sum of both set sizes, as numbers or columns."""
        ratio = Fraction(str(self.threshold))
        return (
            intersection_size * (ratio.numerator + ratio.denominator)
            >= total_size * ratio.numerator
        )


class NumpyLineSimilarity(LineSimilarity):
    """Vectorized implementation that holds the hash rings of a batch of lines in one sorted array."""

    def with_buckets(self, lines: DataFrame) -> DataFrame:
        banded = with_struct_fields(
            with_digest(lines),
            apply_text_udf(self._buckets, "buckets array<long>", "line", _BATCH_BYTES),
        )
        return banded.groupBy(*_row_key_columns(lines)).agg(
            count("*").alias("copies"), first("buckets").alias("buckets")
        )

    def with_elements(self, lines: DataFrame) -> DataFrame:
        return with_struct_fields(
            lines,
            apply_text_udf(
                self._elements, "elements array<long>", "line", _BATCH_BYTES
            ),
        )

    def are_linked(self, left: Column, right: Column) -> Column:
        length = self.shingle_chars

        def compare(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
            # Pairs arrive in the order of their last join, so one side tends to repeat.
            @lru_cache(maxsize=3)
            def get_shingles(line: str) -> set[str]:
                return {
                    line[start : start + length]
                    for start in range(max(len(line) - length, 0) + 1)
                }

            set_pairs = (
                (get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in zip(left_lines, right_lines)
            )
            counts = np.array([(len(a & b), len(a) + len(b)) for a, b in set_pairs])
            return pa.array(self._reaches_threshold(*counts.T))

        return arrow_udf(compare, "boolean")(
            make_valid_utf8(left), make_valid_utf8(right)
        )

    def _rings(self, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (line index, hash) pairs packed into integers, and each line's offsets."""
        padded = [
            line.decode(errors="replace").ljust(self.shingle_chars, "\n")
            for line in lines
        ]
        sizes = np.array([len(line) for line in padded])
        hashes = next(
            ngram_hashes(
                np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"),
                [self.shingle_chars],
            )
        )
        line_prefixes = np.arange(len(lines) + 1) << _HASH_BITS
        shingle_counts = sizes - self.shingle_chars + 1
        line_hashes = (
            hashes[expand_ranges(sizes_to_offsets(sizes)[:-1], shingle_counts)]
            >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        rings = _sorted_unique(
            line_hashes | np.repeat(line_prefixes[:-1], shingle_counts)
        )
        return rings, np.searchsorted(rings, line_prefixes)

    def _elements(self, lines: list[bytes]) -> dict[str, Sequence]:
        rings, ring_offsets = self._rings(lines)
        return {
            "elements": pa.ListArray.from_arrays(
                ring_offsets.astype(np.int32), rings % 2**_HASH_BITS
            )
        }

    def _buckets(self, lines: list[bytes]) -> dict[str, Sequence]:
        rings, ring_offsets = self._rings(lines)
        starts = ring_offsets[:-1]
        sizes = np.diff(ring_offsets)
        anchors = (np.arange(len(lines)) << _HASH_BITS) + (
            np.arange(self.bands)[:, None] << _HASH_BITS
        ) // self.bands
        anchor_indices = starts + (np.searchsorted(rings, anchors) - starts) % sizes
        is_short = sizes <= 2 * self.bands
        band_starts = _sorted_unique(
            np.append(anchor_indices, expand_ranges(starts[is_short], sizes[is_short]))
        )

        line_ids = rings[band_starts] >> _HASH_BITS
        buckets = np.zeros(len(band_starts), np.uint64)
        for row in range(self.band_rows):
            hashes = (
                rings[
                    starts[line_ids]
                    + (band_starts - starts[line_ids] + row) % sizes[line_ids]
                ]
                % 2**_HASH_BITS
            )
            buckets = (buckets + hashes.view(np.uint64)) * GOLDEN_RATIO_64
        bucket_offsets = np.searchsorted(band_starts, ring_offsets).astype(np.int32)
        return {
            "buckets": pa.ListArray.from_arrays(bucket_offsets, buckets.view(np.int64))
        }


class NativeLineSimilarity(LineSimilarity):
    """Implementation that uses only Spark's built-in functions.

    Spark generates code for aggregates but interprets lambdas, so a ring is aggregated from one row per shingle.
    The hashes are binned, and the ring holds the minimum and maximum of each bin, which is all the bands need.
    """

    def with_buckets(self, lines: DataFrame) -> DataFrame:
        key_columns = _row_key_columns(lines)
        bins_per_band = ceil(self.band_rows / 2)
        n_bins = self.bands * bins_per_band
        extremes = [
            expr(f"{agg}(hash) FILTER (WHERE bin = {i})")
            for i in range(n_bins)
            for agg in ("min", "max")
        ]
        is_full = reduce(
            and_,
            (
                bin_min < bin_max
                for bin_min, bin_max in zip(extremes[::2], extremes[1::2])
            ),
        )
        copies = expr("max(copies) FILTER (WHERE first = 1)")
        compacted_ring = array_except("extremes", array(lit(None).cast("int")))

        def find_band_start(anchor: int) -> Column:
            """Return the ring position of an anchor's band, falling back to the first band if its bins are empty."""
            min_hash = coalesce(
                *(col("extremes")[2 * i] for i in range(anchor, anchor + bins_per_band))
            )
            return coalesce(array_position("ring", min_hash).cast("int"), lit(1))

        def hash_band(start: Column) -> Column:
            return xxhash64(F.slice("closed_ring", start, self.band_rows))

        def hash_full_ring_band(anchor: int) -> Column:
            """Hash a band at a fixed offset. No search is needed when every bin holds two hashes."""
            return xxhash64(
                *(get("ring", 2 * anchor + row) for row in range(self.band_rows))
            )

        anchors = range(0, n_bins, bins_per_band)
        buckets = (
            when(
                F.size("ring") <= 2 * self.bands,
                transform(sequence(lit(1), F.size("ring")), hash_band),
            )
            .when(
                F.size("ring") == 2 * n_bins, array(*map(hash_full_ring_band, anchors))
            )
            .otherwise(
                array_distinct(
                    array(*(hash_band(find_band_start(anchor)) for anchor in anchors))
                )
            )
        )

        # Equivalent to ``pmod``, but avoids a sign check per shingle and a null check per aggregate.
        bin_index = coalesce((col("hash") + n_bins * 2**31) % n_bins, lit(0))

        # Deduplicate lines before shingling. The second groupBy uses the same key, so it needs no shuffle.
        return (
            with_digest(lines)
            .groupBy(*key_columns)
            .agg(count("*").alias("copies"), first("line").alias("line"))
            .withColumn("encoded", encode("line", _WIDE))
            .withColumn("first", explode_outer(self._firsts(col("encoded"))))
            .withColumn("hash", F.hash(self._shingle(col("encoded"), col("first"))))
            .withColumn("bin", bin_index)
            .groupBy(*key_columns)
            .agg(
                copies.alias("copies"),
                array(*extremes).alias("extremes"),
                is_full.alias("is_full"),
            )
            .withColumn(
                "ring", when(col("is_full"), col("extremes")).otherwise(compacted_ring)
            )
            .withColumn(
                "closed_ring", concat("ring", F.slice("ring", 1, self.band_rows))
            )
            .select(*key_columns, "copies", buckets.alias("buckets"))
        )

    def with_elements(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn(
            "elements", array_distinct(self._shingles(col("line"), xxhash64))
        )

    def are_linked(self, left: Column, right: Column) -> Column:
        def compare(sets: Column) -> Column:
            size = F.size(sets[0]).cast("long")
            return self._reaches_threshold(
                size - F.size(array_except(sets[0], sets[1])), size + F.size(sets[1])
            )

        # The lookahead captures a shingle at each character, or the whole line if it is shorter than a shingle.
        shingle_pattern = lit(rf"(?s)(?=(.{{{self.shingle_chars}}}|\A.+)).")
        sets = (
            array_distinct(regexp_extract_all(side, shingle_pattern))
            for side in (left, right)
        )
        checksum_match = self._checksums_reach_threshold(left, right, array_distinct)
        is_match = when(
            self.have_exact_checksums(left, right), checksum_match
        ).otherwise(evaluate_once(array(*sets), compare))
        return when(self.may_be_linked(left, right), is_match).otherwise(False)

    def may_be_linked(self, left: Column, right: Column) -> Column:
        """Apply a cheap prefilter that every matching pair passes.

        Checksum collisions and repeated shingles can only overestimate the similarity.
        """
        return self._checksums_reach_threshold(left, right, lambda checksums: checksums)

    def have_exact_checksums(self, left: Column, right: Column) -> Column:
        """Return whether every shingle is eight Latin-1 bytes, for which ``xxhash64`` is collision-free."""
        return (
            lit(self.shingle_chars == 8)
            & left.rlike(_EIGHT_NARROW)
            & right.rlike(_EIGHT_NARROW)
        )

    def _checksums_reach_threshold(
        self, left: Column, right: Column, preprocess: Callable[[Column], Column]
    ) -> Column:
        """Check the threshold on shingle checksums, taking each line's size from ``preprocess(checksums)``.

        Spark evaluates the repeated subexpressions here only once.
        """
        is_exact = self.have_exact_checksums(left, right)
        ratio = Fraction(str(self.threshold))
        checksums = [
            when(is_exact, self._shingles(side, xxhash64, _NARROW)).otherwise(
                self._shingles(side, crc32)
            )
            for side in (left, right)
        ]
        union_size = F.size(array_union(*checksums)).cast("long")
        total_size = sum(F.size(preprocess(side)).cast("long") for side in checksums)
        return (
            total_size - union_size
        ) * ratio.denominator >= union_size * ratio.numerator

    def _shingles(
        self, line: Column, hash_fn: Callable[[Column], Column], charset: str = _WIDE
    ) -> Column:
        """Apply ``hash_fn`` to every shingle of a line, including duplicates."""

        def hash_shingles(encoded: Column) -> Column:
            starts = self._firsts(encoded, charset)
            return transform(
                starts, lambda start: hash_fn(self._shingle(encoded, start, charset))
            )

        return evaluate_once(encode(line, charset), hash_shingles)

    def _firsts(self, encoded: Column, charset: str = _WIDE) -> Column:
        """Return the 1-based byte position at which each shingle of an encoded line starts."""
        last_start = F.length(encoded) - _WIDTHS[charset] * self.shingle_chars + 1
        return sequence(lit(1), greatest(last_start, lit(1)), lit(_WIDTHS[charset]))

    def _shingle(self, encoded: Column, start: Column, charset: str = _WIDE) -> Column:
        return substring(encoded, start, _WIDTHS[charset] * self.shingle_chars)


def with_digest(lines: DataFrame) -> DataFrame:
    """Add the ``DIGEST_COLUMNS`` used to identify exact duplicate lines."""
    return lines.withColumns(
        {name: xxhash64(lit(name), "line") for name in DIGEST_COLUMNS}
    )


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Inlined in a lambda, it would be recomputed per element."""
    return transform(array(value), fn)[0]


def _row_key_columns(lines: DataFrame) -> list[str]:
    return [*(name for name in lines.columns if name != "line"), *DIGEST_COLUMNS]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])]
