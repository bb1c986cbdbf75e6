"""Bit-plane and byte-plane compression for blocks of token ids.

Frequent tokens have small ids, so the high bits have much lower entropy than the low bits.
Transposing a block groups each bit or byte position into a plane that is compressed separately.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

BIT_PLANES, BYTE_PLANES = 1, 8

_COMPRESSION_LEVEL = 1


def pack_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Compress ids into one zstandard frame per plane, least significant first, omitting all-zero high planes."""
    if plane_bits not in (BIT_PLANES, BYTE_PLANES):
        raise ValueError("a plane has one bit or eight")
    compressor = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, write_checksum=True)
    planes = (
        (ids >> shift).astype(np.uint8)
        for shift in range(0, int(ids.max(initial=0)).bit_length(), plane_bits)
    )
    return [
        compressor.compress(
            np.packbits(plane & 1) if plane_bits == BIT_PLANES else plane
        )
        for plane in planes
    ]


def unpack_planes(frames: Sequence[bytes], count: int, plane_bits: int) -> np.ndarray:
    """Decompress a block into ``count`` little-endian 32-bit ids. Raise ``ZstdError`` if a frame is corrupt."""
    ids = np.zeros(count, "<u4")
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        values = (
            np.unpackbits(plane, count=count) if plane_bits == BIT_PLANES else plane
        )
        ids |= values.astype(np.uint32) << (plane_index * plane_bits)
    return ids
