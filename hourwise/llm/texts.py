"""Utilities for passing text to NumPy code in size-bounded batches, plus shared hash functions."""

import ctypes
import platform
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, translate
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

BATCH_BYTES = 2**20

# 2^64 divided by the golden ratio: an odd multiplier that mixes its input into the high bits (Fibonacci hashing).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_ROW_BYTES = 64

Source = TypeVar("Source")
Built = TypeVar("Built")


def to_utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def bounded_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    batch_fn: Callable[[list[bytes]], Mapping[str, Sequence]],
    output_ddl: str,
    text: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` to batches of UTF-8 texts and return its columns as a struct with schema ``output_ddl``."""
    schema = arrow_schema(output_ddl)

    def apply(texts: pa.Array) -> pa.Array:
        release_memory()
        results = (
            batch_fn(texts[rows].to_pylist())
            for rows in bounded_slices(texts, batch_bytes)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(result, schema=schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return arrow_udf(apply, output_ddl).asNondeterministic()(to_utf8(text))


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a task-side getter for ``build(source)``, built once per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_evenly(text: bytes, max_bytes: int, overlap: int) -> list[bytes]:
    """Split ``text`` evenly into the fewest chunks within ``max_bytes``, then extend each by ``overlap`` bytes."""
    num_chunks = max(1, -(-len(text) // max_bytes))
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks + overlap]
        for i in range(num_chunks)
    ]


def word_hashes(words: Collection[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(values: np.ndarray, lengths: Iterable[int]) -> Iterator[np.ndarray]:
    """Yield rolling hashes of all n-grams for each of the ascending ``lengths``. The high bits are best mixed."""
    values = values.astype(np.uint64) + np.uint64(1)
    hashes = values * GOLDEN_RATIO_64
    current_length = 1
    for length in lengths:
        for offset in range(current_length, length):
            hashes = (hashes[:-1] + values[offset:]) * GOLDEN_RATIO_64
        current_length = length
        yield hashes
