import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from hourwise.llm.planes import BIT_PLANES, BYTE_PLANES, pack_planes, unpack_planes
from hourwise.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE, token_file_checksums
from hourwise.llm.token_files import (
    read_documents,
    read_index,
    read_range,
    write_token_files,
)
from hourwise.llm.tokenizing import encoder_for
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def reference_encode(texts):
    encodings = Tokenizer.from_file(str(TOKENIZER_PATH)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, EOS_TOKEN_ID], "<u4").tobytes()
        for encoding in encodings
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)),
    st.sampled_from([BIT_PLANES, BYTE_PLANES]),
)
def test_plane_packing_round_trips_token_ids(ids, plane_bits):
    assert (
        unpack_planes(
            pack_planes(np.array(ids, np.uint32), plane_bits), len(ids), plane_bits
        ).tolist()
        == ids
    )


def test_planes_compress_better_than_plain_zstd_and_detect_corruption():
    ids = np.frombuffer(reference_encode([generate_text(9000, 1)])[0], "<u4")
    planes = pack_planes(ids, BYTE_PLANES)
    assert len(planes) == 2 and sum(map(len, planes)) < len(
        zstandard.compress(ids.tobytes(), 1)
    )
    with pytest.raises(zstandard.ZstdError):
        unpack_planes([planes[0][:-9] + bytes(9), planes[1]], len(ids), BYTE_PLANES)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    path = TOKENIZER_PATH.with_name(name)
    rng = random.Random(6)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "a",
        "The",
        "é",
        "à",
        "'s",
        "'",
        "12",
        ".",
        "ll",
        "|",
        "😀",
        "<|endoftext|>",
    ]
    fragments += map(
        chr, (0x1C, 0x85, 0xA0, 0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x3000)
    )
    encoder = encoder_for(path.read_text(encoding="utf-8"), most_pieces=300)
    reference_tokenizer = Tokenizer.from_file(str(path))
    for batch_size in (1, 400, 400, 400):
        texts = [
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(25)))
                for _ in range(batch_size - 1)
            ),
        ]
        ids, token_counts = encoder.encode([text.encode() for text in texts])
        actual = [part.tolist() for part in np.split(ids, np.cumsum(token_counts)[:-1])]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]


@pytest.mark.parametrize(
    ("block_ids", "plane_bits"), [(64, BIT_PLANES), (4096, BYTE_PLANES)]
)
def test_token_files_round_trip_documents_in_order_and_support_range_reads(
    spark, configure, tmp_path, block_ids, plane_bits
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(10 * block_ids, "long"),
        *(generate_text(seed % 40, seed) for seed in range(150)),
    ]
    rows = [
        (None, "first"),
        *((3 * position - 50, text) for position, text in enumerate(texts)),
        *[(999, "last")] * 2,
    ]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, rows[::-1]),
        output_dir,
        TOKENIZER_PATH,
        EOS_TOKEN_ID,
        block_ids,
        plane_bits,
    )

    encoded_docs = reference_encode([text for _, text in rows])
    offsets = accumulate(
        (len(token_bytes) // 4 for token_bytes in encoded_docs), initial=0
    )
    expected = [
        (doc_id, start, len(token_bytes) // 4, token_bytes)
        for (doc_id, _), start, token_bytes in zip(rows, offsets, encoded_docs)
    ]
    assert (
        sorted(
            map(tuple, read_documents(spark, output_dir).collect()),
            key=lambda row: row[1],
        )
        == expected
    )

    index = read_index(spark, output_dir).orderBy("start").collect()
    assert [block.start for block in index] == list(
        accumulate((block.n_ids for block in index[:-1]), initial=0)
    )
    assert (
        max(
            Counter(block.shard for block in index if block.n_ids != block_ids).values()
        )
        == 1
    )
    assert (
        len({block.shard for block in index}) > 1
        and Path(output_dir, "blocks", index[0].file).exists()
    )
    for start, end in ((100, index[-1].start + 1), (5, 5)):
        parts = sorted(read_range(spark, output_dir, start, end).collect())
        assert (
            b"".join(part.ids for part in parts)
            == b"".join(encoded_docs)[4 * start : 4 * end]
        )


def test_empty_input_writes_empty_output_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), TOKENIZER_PATH, EOS_TOKEN_ID
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), TOKENIZER_PATH, EOS_TOKEN_ID
        )


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    )
    encoded_docs = reference_encode(texts)
    token_counts = [len(token_bytes) // 4 for token_bytes in encoded_docs]
    expected = list(
        zip(
            doc_ids,
            accumulate(token_counts, initial=0),
            token_counts,
            map(zlib.crc32, encoded_docs),
        )
    )
    assert (
        sorted(map(tuple, token_file_checksums(spark, sample_dir).collect()))
        == expected
    )
