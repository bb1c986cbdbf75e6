"""Exact, byte-level substring deduplication across documents (Lee et al., 2022).

A single suffix array would be several times the size of the corpus. Instead, suffixes are
partitioned into shards by their ``seeds``, and each shard builds its own ``SuffixIndex``:

1. Texts are packed into compressed bundles of a few megabytes, which are staged once. A text with
   the same SHA-256 digest as an earlier one is treated as a full match and excluded from the search.
2. The document frequency of each seed is computed. A suffix whose seed occurs in no other document
   cannot match, so it is never sent to an index shard.
3. The remaining suffixes are shuffled to their seed's shard as runs. To avoid skew, runs with a very
   frequent seed are split into individual windows and partitioned by content. Each bundle sends the
   bytes of identical passages only for the first document that contains them.
4. Each shard indexes its passages in batches, in ascending ``doc_id`` order. The matches are then
   shuffled back to their bundles and removed from the texts.

Seeds only determine partitioning. Matches are determined by comparing the actual bytes.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
)

from hourwise.llm.frames import skewed_join, stage_persistent
from hourwise.llm.seeds import MIN_MATCH_LENGTH, SeedRuns, iter_seed_runs
from hourwise.llm.suffix_index import SuffixIndex
from hourwise.llm.texts import (
    GOLDEN_RATIO_64,
    bounded_slices,
    sizes_to_offsets,
    expand_ranges,
    to_utf8,
    word_hashes,
)

MATCH_BYTES = 50

_BUNDLES_SCHEMA = "doc_ids array<long>, rows array<long>, digests array<binary>, bounds array<long>, data binary, size long"
_SEED_COUNTS_SCHEMA = "shard long, bundle long, seeds array<int>, holders array<short>"
_SEED_FLAGS_SCHEMA = "bundle long, seeds array<long>, is_frequent array<boolean>"
_PASSAGES_SCHEMA = (
    "shard long, bundle long, doc_id long, start long, end long, passage binary"
)
_MATCHES_SCHEMA = "bundle long, starts array<long>, ends array<long>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_BUNDLE_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "4",
}


@dataclass(frozen=True)
class ShardingSettings:
    """Size limits that bound per-task memory without affecting the result.

    There is one seed-count shard per ``census_bytes`` of text and one index shard per ``index_bytes``.
    A seed is frequent if it occurs in at least ``frequent_holders`` documents. Passages are indexed
    in batches of ``batch_passages``.
    """

    bundle_bytes: int = 4 * 2**20
    census_bytes: int = 8 * 2**20
    index_bytes: int = 2 * 2**20
    frequent_holders: int = 8192
    batch_passages: int = 1024


def remove_repeated_passages(
    documents: DataFrame,
    match_length: int = MATCH_BYTES,
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Remove every substring of ``match_length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` as maximal half-open ranges, and the ``kept``
    bytes, which may contain partial UTF-8 characters. Other columns are dropped. Matches are computed
    on the original input and never cross document boundaries. Rows that share an id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    if match_length < MIN_MATCH_LENGTH:
        raise ValueError(f"a match must have at least {MIN_MATCH_LENGTH} bytes")
    texts = documents.select(col("doc_id").cast("long"), to_utf8("text").alias("text"))
    packed = texts.mapInArrow(
        lambda batches: _build_bundles(batches, sharding.bundle_bytes), _BUNDLES_SCHEMA
    )
    staged = stage_persistent(
        packed.withColumn("bundle", monotonically_increasing_id()),
        _BUNDLE_WRITE_OPTIONS,
    )
    search = _PassageSearch(
        match_length, sharding, corpus_bytes=staged.agg(F.sum("size")).first()[0] or 0
    )
    bundles = staged.drop("digests").join(
        _find_exact_duplicates(staged).hint("merge"), "bundle", "left"
    )

    # Wrap methods in lambdas: Spark counts parameters to decide whether to pass the key, and would count ``self`` too.
    def apply_per_shard(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return df.groupBy("shard").applyInArrow(lambda shard: func(shard), schema)

    def apply_per_bundle(
        df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = bundles.groupBy("bundle").cogroup(df.groupBy("bundle"))
        return cogrouped.applyInArrow(lambda bundle, rows: func(bundle, rows), schema)

    seed_flags = apply_per_shard(
        bundles.mapInArrow(search.tally, _SEED_COUNTS_SCHEMA),
        search.answer,
        _SEED_FLAGS_SCHEMA,
    )
    matches = apply_per_shard(
        apply_per_bundle(seed_flags, search.deal, _PASSAGES_SCHEMA),
        search.match,
        _MATCHES_SCHEMA,
    )
    return apply_per_bundle(matches, search.cut, _RESULT_SCHEMA)


def _find_exact_duplicates(bundles: DataFrame) -> DataFrame:
    """Return, per ``bundle``, the indices of texts that also occur with a smaller ``doc_id``."""
    exploded = posexplode(
        arrays_zip(col("doc_ids").alias("doc_id"), col("digests").alias("digest"))
    )
    texts = bundles.select("bundle", exploded.alias("place", "text")).select(
        "bundle", "place", "text.*"
    )
    with_min_id = skewed_join(
        texts, texts.groupBy("digest").agg(F.min("doc_id").alias("owner")), ["digest"]
    )
    return (
        with_min_id.filter("owner < doc_id")
        .groupBy("bundle")
        .agg(collect_list("place").alias("copies"))
    )


class _Bundle:
    """A decompressed bundle of texts, concatenated in ``data`` with offsets in ``bounds`` and ids in ``doc_ids``.

    ``copies`` holds the indices of exact duplicates of earlier documents. Input rows with the same
    id and text are stored once per bundle, with their count in ``rows``.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["bundle"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.rows = row["rows"][0].values.to_numpy()
        self.bounds = row["bounds"][0].values.to_numpy()
        self.data = zstandard.decompress(row["data"][0].as_py())
        self.copies = np.array(row["copies"][0].as_py() or [], np.int64)

    def places(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset."""
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def holders(self, offsets: np.ndarray) -> pa.Array:
        """Return the ``doc_id`` of the text containing each byte offset."""
        return self.doc_ids.take(self.places(offsets))


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side steps of the passage search, in execution order."""

    length: int
    sharding: ShardingSettings
    corpus_bytes: int

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count distinct documents per seed in each bundle and group the partial counts by seed-count shard."""
        for bundle in (
            _Bundle(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        ):
            runs = self._runs(bundle)
            occurrences = pa.table(
                {"seed": runs.seeds, "doc_id": bundle.holders(runs.starts)}
            )
            seed_counts = occurrences.group_by("seed", use_threads=False).aggregate(
                [("doc_id", "count_distinct")]
            )
            seeds = seed_counts["seed"].to_numpy()
            doc_counts = seed_counts["doc_id_count_distinct"].to_numpy()
            shards, *list_columns = _collect_lists_by_key(
                seeds >> 32,
                seeds.astype(np.int32),
                doc_counts.clip(0, 2**15 - 1).astype(np.int16),
            )
            bundle_ids = np.full(len(shards), bundle.number)
            yield pa.record_batch(
                [shards, bundle_ids, *list_columns],
                ["shard", "bundle", "seeds", "holders"],
            )

    def answer(self, seed_counts: pa.Table) -> pa.Table:
        """Sum one shard's partial seed counts and return each bundle's shared seeds, flagging the frequent ones."""
        bundle_ids = np.repeat(
            seed_counts["bundle"].to_numpy(),
            pc.list_value_length(seed_counts["seeds"]).to_numpy(),
        )
        seeds = pc.list_flatten(seed_counts["seeds"]).to_numpy().view(np.uint32)
        codes = np.unique(seeds, return_inverse=True)[1]
        doc_counts = np.bincount(
            codes, pc.list_flatten(seed_counts["holders"]).to_numpy()
        )[codes]
        is_shared = doc_counts > 1
        seed_keys = seeds[is_shared].astype(np.int64) | (
            seed_counts["shard"][0].as_py() << 32
        )
        is_frequent = doc_counts[is_shared] >= self.sharding.frequent_holders
        return pa.table(
            _collect_lists_by_key(bundle_ids[is_shared], seed_keys, is_frequent),
            ["bundle", "seeds", "is_frequent"],
        )

    def deal(self, bundle_row: pa.Table, seed_flags: pa.Table) -> pa.Table:
        """Assign a bundle's runs with shared seeds to index shards. A null ``passage`` marks a known duplicate."""
        bundle = _Bundle(bundle_row)
        shared_seeds = pc.list_flatten(seed_flags["seeds"])
        runs = self._runs(bundle)
        is_shared = _is_in(runs.seeds, shared_seeds)
        starts, window_counts, shard_keys = (values[is_shared] for values in runs)
        is_frequent = _is_in(
            shard_keys, shared_seeds.filter(pc.list_flatten(seed_flags["is_frequent"]))
        )
        passages = self._passages(bundle, starts, window_counts, shard_keys)

        needs_split = is_frequent & passages["passage"].is_valid().to_numpy()
        window_starts = expand_ranges(starts[needs_split], window_counts[needs_split])
        return pa.concat_tables(
            [
                passages.filter(~needs_split),
                self._passages(bundle, window_starts, np.ones_like(window_starts)),
            ]
        )

    def match(self, passages: pa.Table) -> pa.Table:
        """Find the byte ranges in one index shard that also occur with a smaller ``doc_id``, grouped by bundle."""
        passages = passages.sort_by("doc_id")
        bundle_ids, doc_ids, starts, ends = (
            passages[name].to_numpy() for name in ("bundle", "doc_id", "start", "end")
        )
        texts = passages["passage"].combine_chunks()
        is_duplicate = texts.is_null().to_numpy(False) | _occurs_in_earlier_doc(
            texts.fill_null(b""), doc_ids
        )
        matches = [(bundle_ids[is_duplicate], starts[is_duplicate], ends[is_duplicate])]

        index = SuffixIndex(self.length)
        pending_rows = np.flatnonzero(~is_duplicate)
        for batch_start in range(0, len(pending_rows), self.sharding.batch_passages):
            batch = pending_rows[
                batch_start : batch_start + self.sharding.batch_passages
            ]
            window_counts = ends[batch] - starts[batch] - self.length + 1
            is_repeat = index.add(texts.take(batch).to_pylist(), doc_ids[batch])
            rows = np.repeat(batch, window_counts)[is_repeat]
            offsets = expand_ranges(starts[batch], window_counts)[is_repeat]
            is_span_start = (np.diff(rows, prepend=-1) != 0) | (
                np.diff(offsets, prepend=-2) != 1
            )
            matches.append(
                (
                    bundle_ids[rows[is_span_start]],
                    offsets[is_span_start],
                    offsets[np.roll(is_span_start, -1)] + self.length,
                )
            )
        return pa.table(
            _collect_lists_by_key(*map(np.concatenate, zip(*matches))),
            ["bundle", "starts", "ends"],
        )

    def cut(self, bundle_row: pa.Table, matches: pa.Table) -> pa.Table:
        """Remove matched ranges from a bundle's documents. Exact duplicates of at least ``length`` bytes match in full."""
        bundle = _Bundle(bundle_row)
        duplicate_indices = bundle.copies[
            np.diff(bundle.bounds)[bundle.copies] >= self.length
        ]
        starts = np.append(
            pc.list_flatten(matches["starts"]).to_numpy(),
            bundle.bounds[duplicate_indices],
        )
        ends = np.append(
            pc.list_flatten(matches["ends"]).to_numpy(),
            bundle.bounds[duplicate_indices + 1],
        )
        texts = _remove_byte_ranges(bundle, np.sort(starts), np.sort(ends))
        return texts.take(np.repeat(np.arange(len(texts)), bundle.rows))

    def _runs(self, bundle: _Bundle) -> SeedRuns:
        """Return the bundle's seed runs, excluding exact duplicates and texts with a null id.

        Each seed is reduced to a key with its seed-count shard in the high bits and its hash in the low 32 bits.
        """
        empty_runs = SeedRuns(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        )
        starts, window_counts, seeds = map(
            np.concatenate,
            zip(empty_runs, *iter_seed_runs(bundle.data, bundle.bounds, self.length)),
        )
        num_shards = self.corpus_bytes // self.sharding.census_bytes + 1
        is_eligible = bundle.doc_ids.is_valid().to_numpy(False)
        is_eligible[bundle.copies] = False
        mask = is_eligible[bundle.places(starts)]
        return SeedRuns(
            starts[mask],
            window_counts[mask],
            (seeds[mask] % np.uint64(num_shards << 32)).view(np.int64),
        )

    def _passages(
        self,
        bundle: _Bundle,
        starts: np.ndarray,
        window_counts: np.ndarray,
        shard_keys: np.ndarray | None = None,
    ) -> pa.Table:
        """Build one passage row per run, partitioned by ``shard_keys`` or, if omitted, by content hash."""
        ends = starts + window_counts + self.length - 1
        doc_ids = bundle.holders(starts).to_numpy()
        passage_to_code: dict[bytes, int] = {}
        passages = (
            bundle.data[start:end] for start, end in zip(starts.data, ends.data)
        )
        codes = np.fromiter(
            (
                passage_to_code.setdefault(passage, len(passage_to_code))
                for passage in passages
            ),
            np.int64,
            len(starts),
        )
        is_duplicate = _occurs_in_earlier_doc(pa.array(codes), doc_ids)
        shard_keys = (
            word_hashes(passage_to_code).view(np.int64)[codes]
            if shard_keys is None
            else shard_keys
        )

        # Known duplicates need no index lookup, so partition them by bundle id to avoid skew.
        shard_hashes = (
            np.where(is_duplicate, bundle.number, shard_keys).view(np.uint64)
            * GOLDEN_RATIO_64
        ) >> np.uint64(24)
        return pa.table(
            {
                "shard": shard_hashes.view(np.int64)
                % (self.corpus_bytes // self.sharding.index_bytes + 1),
                "bundle": np.full(len(starts), bundle.number),
                "doc_id": doc_ids,
                "start": starts,
                "end": ends,
                "passage": pa.array(list(passage_to_code), pa.binary()).take(
                    pa.array(codes, mask=is_duplicate)
                ),
            }
        )


def _build_bundles(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in bounded_slices(batch["text"], max_bytes)
    ):
        row_counts = Counter(
            zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist())
        )
        doc_ids, texts = zip(*row_counts)
        offsets = sizes_to_offsets([len(text) for text in texts])
        yield pa.record_batch(
            {
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "rows": [list(row_counts.values())],
                "digests": [[sha256(text).digest() for text in texts]],
                "bounds": [offsets],
                "data": [zstandard.compress(b"".join(texts))],
                "size": offsets[-1:],
            }
        )


def _remove_byte_ranges(
    bundle: _Bundle, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Merge overlapping or adjacent byte ranges within each text and remove them.

    ``starts`` and ``ends`` must be sorted independently. A new span begins after a gap or in a new text.
    """
    text_indices = bundle.places(starts)
    is_span_start = (starts > np.roll(ends, 1)) | (
        np.diff(text_indices, prepend=-1) != 0
    )
    starts, ends, text_indices = (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        text_indices[is_span_start],
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(bundle.bounds)))
    spans = pa.StructArray.from_arrays(
        [starts - bundle.bounds[text_indices], ends - bundle.bounds[text_indices]],
        ["start", "end"],
    )

    retained_bytes = b"".join(
        bundle.data[start:end]
        for start, end in zip([0, *ends], [*starts, len(bundle.data)])
    )
    retained_offsets = bundle.bounds - sizes_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": bundle.doc_ids,
            "n_bytes": np.diff(bundle.bounds),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": [
                retained_bytes[start:end]
                for start, end in zip(retained_offsets, retained_offsets[1:])
            ],
        }
    )


def _occurs_in_earlier_doc(values: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the values that also occur with a smaller ``doc_id``."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return min_doc_ids[codes] < doc_ids


def _is_in(values: np.ndarray, value_set: pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(values, value_set).to_numpy(False)


def _collect_lists_by_key(keys: np.ndarray, *columns: np.ndarray) -> list:
    """Return the distinct keys, followed by each column grouped into one list per key.

    A few large rows shuffle faster than many small ones.
    """
    order = np.argsort(keys)
    distinct_keys, sizes = np.unique(keys[order], return_counts=True)
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    return [
        distinct_keys,
        *(pa.ListArray.from_arrays(offsets, column[order]) for column in columns),
    ]
