"""Token files store the token ids of a corpus as one sequence, in blocks of compressed planes.

Documents are range-partitioned into *shards* by ``doc_id``. Each shard is split into blocks with a
fixed token count; only the last block may be shorter. A folder contains two Parquet tables, written
with Spark's normal commit protocol so that failed tasks leave no partial files:

- ``blocks`` has one row per block, with its ``planes`` and the bounds of the documents it overlaps.
- ``index`` is the chunk index. It records each block's global ``start`` offset, document id range,
  file name and plane sizes. It is written last and marks the folder as complete.

Texts are shuffled once and encoded once. Global offsets are derived from the shard sizes.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from hourwise.functions.frames import before
from hourwise.llm.planes import BYTE_PLANES, pack_planes, unpack_planes
from hourwise.llm.texts import (
    arrow_schema,
    bounded_slices,
    sizes_to_offsets,
    broadcast_with_worker_cache,
    release_memory,
    to_utf8,
)
from hourwise.llm.tokenizing import encoder_for
from hourwise.operators.joins import broadcast_if_small

TOKENS_PER_BLOCK = 2**16

# Block and document offsets are measured in tokens from the start of the shard.
BLOCKS_SCHEMA = (
    "shard int, offset long, n_ids int, plane_bits int, plane_bytes array<int>, planes array<binary>,"
    " documents array<struct<doc_id: long, offset: long, n_tokens: long>>"
)

_FRAGMENTS_SCHEMA = "doc_id long, start long, n_tokens long, position long, ids binary"
_ENCODED_BYTES = 4 * 2**20
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "128",
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    eos_id: int,
    tokens_per_block: int = TOKENS_PER_BLOCK,
    plane_bits: int = BYTE_PLANES,
) -> None:
    """Tokenize each ``text``, append ``eos_id`` and write the token ids in ascending ``doc_id`` order.

    Null or empty text produces only the EOS token. Null document ids sort first, ties are broken by
    a hash of the text, and duplicate rows are preserved. Other columns are not stored. ``folder``
    must not already contain token files. Executors do not need access to ``tokenizer_file``.
    """
    spark = documents.sparkSession
    schema = arrow_schema(BLOCKS_SCHEMA)
    get_encoder = broadcast_with_worker_cache(
        spark, encoder_for, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = None
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in bounded_slices(batch["text"], _ENCODED_BYTES)
        ):
            release_memory()
            builder = builder or _BlockBuilder(
                chunk["shard"][0].as_py(), tokens_per_block, plane_bits
            )
            ids, token_counts = get_encoder().encode(chunk["text"].to_pylist())
            builder.add(
                chunk["doc_id"].to_pylist(),
                np.insert(ids, np.cumsum(token_counts), eos_id),
                token_counts + 1,
            )
            yield pa.RecordBatch.from_pylist(
                list(builder.blocks(at_least=tokens_per_block)), schema
            )
        if builder:
            yield pa.RecordBatch.from_pylist(list(builder.blocks(at_least=1)), schema)

    sort_keys = col("doc_id"), xxhash64("text")
    texts = documents.select(
        col("doc_id").cast("long"), to_utf8(make_valid_utf8("text")).alias("text")
    )
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
    )
    shards.mapInArrow(write_shard, BLOCKS_SCHEMA).write.options(
        **_BLOCK_WRITE_OPTIONS
    ).parquet(f"{folder}/blocks")
    _build_chunk_index(_read_blocks(spark, folder)).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the chunk index, which has one row per block."""
    return spark.read.parquet(f"{folder}/index")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers and includes the EOS token. Blocks are
    decoded map-side; only documents that span multiple blocks are shuffled for reassembly.
    """
    blocks = _read_blocks_with_offsets(spark, folder, read_index(spark, folder))
    sorted_fragments = sort_array(collect_list(struct("position", "ids")))["ids"]
    merged_ids = aggregate(
        sorted_fragments, lit(b""), lambda acc, fragment: concat(acc, fragment)
    )
    multi_block_docs = (
        _extract_fragments(blocks, whole=False)
        .groupBy("doc_id", "start", "n_tokens")
        .agg(merged_ids.alias("ids"))
    )
    return (
        _extract_fragments(blocks, whole=True)
        .drop("position")
        .unionByName(multi_block_docs)
    )


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Read the token ids at positions ``[start, end)``, as one row of ``start`` and ``ids`` per block.

    Blocks are pruned using the index, and only those that overlap the range are decoded.
    """
    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_ids"), lit(end)
    )
    index_entries = read_index(spark, folder).filter(overlaps_range)
    first_shard, last_shard = index_entries.agg(F.min("shard"), F.max("shard")).first()
    blocks = _read_blocks_with_offsets(spark, folder, index_entries).filter(
        col("shard").between(lit(first_shard), lit(last_shard))
    )

    def slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in _decode_blocks(batches):
            slice_start = max(start, block["start"])
            ids_in_range = ids[slice_start - block["start"] : end - block["start"]]
            yield pa.record_batch(
                {"start": [slice_start], "ids": [ids_in_range.tobytes()]}
            )

    return blocks.filter(overlaps_range).mapInArrow(
        slice_blocks, "start long, ids binary"
    )


class _BlockBuilder:
    """Buffers a shard's documents in order and emits them as blocks."""

    def __init__(self, shard: int, tokens_per_block: int, plane_bits: int):
        self._shard = shard
        self._block_ids = tokens_per_block
        self._plane_bits = plane_bits
        self._offset = 0
        self._ids = np.zeros(0, np.uint32)
        self._doc_ids = []
        self._bounds = np.zeros(1, np.int64)

    def add(
        self, doc_ids: list[int | None], ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        self._ids = np.concatenate([self._ids, ids])
        self._doc_ids += doc_ids
        self._bounds = np.concatenate(
            [self._bounds[:-1], self._bounds[-1] + sizes_to_offsets(token_counts)]
        )

    def blocks(self, at_least: int) -> Iterator[dict]:
        while len(self._ids) >= at_least:
            ids, self._ids = self._ids[: self._block_ids], self._ids[self._block_ids :]
            end = self._offset + len(ids)
            doc_offsets = self._bounds[: np.searchsorted(self._bounds, end) + 1]
            planes = pack_planes(ids, self._plane_bits)
            yield {
                "shard": self._shard,
                "offset": self._offset,
                "n_ids": len(ids),
                "plane_bits": self._plane_bits,
                "plane_bytes": [len(plane) for plane in planes],
                "planes": planes,
                "documents": list(
                    zip(
                        self._doc_ids,
                        doc_offsets.tolist(),
                        np.diff(doc_offsets).tolist(),
                    )
                ),
            }
            num_completed = np.searchsorted(self._bounds, end, "right") - 1
            self._offset, self._doc_ids, self._bounds = (
                end,
                self._doc_ids[num_completed:],
                self._bounds[num_completed:],
            )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BLOCKS_SCHEMA).parquet(f"{folder}/blocks")


def _build_chunk_index(blocks: DataFrame) -> DataFrame:
    # The unpartitioned window only processes one row per shard, i.e. one per write task.
    shard_start = coalesce(F.sum("size").over(before(Window.orderBy("shard"))), lit(0))
    shard_offsets = (
        blocks.groupBy("shard")
        .agg(F.sum("n_ids").alias("size"))
        .select("shard", shard_start.alias("earlier"))
    )
    entries = blocks.selectExpr(
        "shard",
        "offset",
        "n_ids",
        "plane_bytes",
        "element_at(documents.doc_id, 1) AS first_doc_id",
        "element_at(documents.doc_id, -1) AS last_doc_id",
        "_metadata.file_name AS file",
    )
    return (
        entries.join(shard_offsets, "shard")
        .withColumn("start", col("earlier") + col("offset"))
        .drop("earlier")
    )


def _read_blocks_with_offsets(
    spark: SparkSession, folder: str, index: DataFrame
) -> DataFrame:
    """Read the blocks of the shards in ``index`` and add each block's global ``start`` offset."""
    shard_offsets = broadcast_if_small(
        index.selectExpr("shard", "start - offset AS earlier").distinct()
    )
    return (
        _read_blocks(spark, folder)
        .join(shard_offsets, "shard")
        .withColumn("start", col("earlier") + col("offset"))
    )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for row in batch.to_struct_array():
            block = row.as_py()
            yield block, unpack_planes(
                block["planes"], block["n_ids"], block["plane_bits"]
            )


def _extract_fragments(blocks: DataFrame, whole: bool) -> DataFrame:
    """Extract single-block documents if ``whole`` is true, otherwise the fragments of multi-block documents."""
    schema = arrow_schema(_FRAGMENTS_SCHEMA)

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in _decode_blocks(batches):
            rows = []
            for document in block["documents"]:
                relative_offset = document["offset"] - block["offset"]
                fragment = ids[
                    max(relative_offset, 0) : relative_offset + document["n_tokens"]
                ]
                if (len(fragment) == document["n_tokens"]) == whole:
                    start = block["start"] + relative_offset
                    rows.append(
                        {
                            **document,
                            "start": start,
                            "position": block["start"],
                            "ids": fragment.tobytes(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return blocks.mapInArrow(split_blocks, _FRAGMENTS_SCHEMA)
