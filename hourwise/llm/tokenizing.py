"""Encode text with a ``tokenizers`` vocabulary, caching the token ids of each distinct word.

With the byte-level pre-tokenizer, a token never spans a non-whitespace character and a following
space, or a letter and following punctuation. Splitting text at those boundaries therefore preserves
the token ids, and most of the pieces are cache hits. Other tokenizers encode each text unsplit.
"""

import json
import os
from collections.abc import Sequence
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hourwise.llm.texts import bounded_slices, sizes_to_offsets

MAX_CACHED_PIECES = 1_000_000

# All Unicode whitespace (the highest is U+3000), plus two characters formerly classified as whitespace.
_WHITESPACE = [
    chr(code).encode()
    for code in range(0x3001)
    if chr(code).isspace() or code in (0x180E, 0x200B)
]
_BYTES_PER_CALL = 2**14


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 ``texts`` and the token count of each text."""
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return np.fromiter(
            chain.from_iterable(enc.ids for enc in encodings), np.uint32
        ), np.fromiter(map(len, encodings), int)


class PieceEncoder(Encoder):
    """An equivalent encoder for plain byte-level vocabularies that caches up to ``most_pieces`` pieces."""

    def __init__(self, tokenizer: Tokenizer, most_pieces: int):
        super().__init__(tokenizer)
        self._most_pieces = most_pieces
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

        # Byte-level tokens use one character per byte, while added tokens are stored verbatim.
        vocab = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        split_chars = set(punctuation).difference(
            *(token.content for token in added_tokens.values())
        )
        self._is_mark = bytes(chr(byte) in split_chars for byte in range(256))
        self._is_letter = bytes(chr(byte) in ascii_letters for byte in range(256))

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        piece_offsets = self._cuts(data, text_offsets)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(piece_offsets) - 1,
            [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)],
        )
        cache_indices = self._codes(pieces)
        ids = self._ids.take(cache_indices)
        self._forget_if_full()
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)]
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        is_letter, is_punctuation = (
            np.frombuffer(data.translate(table), bool)
            for table in (self._is_letter, self._is_mark)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & is_punctuation[1:]
        is_boundary[text_offsets] = is_boundary[
            _find_spaces_after_non_whitespace(data)
        ] = True
        return np.flatnonzero(is_boundary)

    def _codes(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any new pieces, then return the cache index of every piece."""
        dict_encoded = pieces.dictionary_encode()

        # Build the hash table on the batch and probe it with the cache, so the table stays small.
        batch_indices = pc.index_in(self._pieces, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))

        new_pieces = dict_encoded.dictionary.take(cache_misses)
        new_ids = (
            self._encode_apart(new_pieces[rows])
            for rows in bounded_slices(new_pieces, _BYTES_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _encode_apart(self, pieces: pa.Array) -> pa.Array:
        """Encode the pieces in one tokenizer call, recovering their boundaries from the token byte lengths."""
        words = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(pc.binary_length(pieces).to_numpy()),
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _forget_if_full(self) -> None:
        """Evict the newest pieces when the cache is over capacity.

        The earliest pieces tend to be the most frequent. Long pieces count more towards the limit.
        """
        cumulative_weight = (
            np.arange(len(self._ids) + 1, dtype=np.int32)
            + self._ids.offsets.to_numpy() // 16
        )
        if cumulative_weight[-1] > self._most_pieces:
            num_retained = (
                int(
                    np.searchsorted(
                        cumulative_weight, self._most_pieces * 7 // 8, "right"
                    )
                )
                - 1
            )
            self._pieces, self._ids = (
                self._pieces[:num_retained],
                self._ids[:num_retained],
            )


def encoder_for(tokenizer_json: str, most_pieces: int = MAX_CACHED_PIECES) -> Encoder:
    """Return the fastest exact encoder for the given tokenizer file contents."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return (
        PieceEncoder(tokenizer, most_pieces)
        if _is_plain_byte_level(json.loads(tokenizer_json))
        else Encoder(tokenizer)
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and "merges" in model
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


def _find_spaces_after_non_whitespace(data: bytes) -> np.ndarray:
    """Return the positions of spaces that are not preceded by whitespace."""
    space_positions = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x20)
    preceding_bytes = np.ndarray(len(data) + 1, ">u4", bytes(4) + data, strides=1)[
        space_positions
    ].astype(np.uint32)
    follows_whitespace = np.zeros(len(space_positions), bool)
    for character in _WHITESPACE:
        follows_whitespace |= (
            preceding_bytes & (256 ** len(character) - 1)
        ) == int.from_bytes(character)
    return space_positions[~follows_whitespace]
