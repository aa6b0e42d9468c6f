"""CRC-32 of many byte ranges at once, for the words of a block of texts."""

from __future__ import annotations

import zlib

import numpy as np

LONG = 64  # bytes; zlib is faster than numpy from about here on
_POLYNOMIAL = np.uint32(0xEDB88320)
_FLIP = np.uint32(0xFFFFFFFF)
_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _TABLE = np.where(_TABLE & 1, (_TABLE >> 1) ^ _POLYNOMIAL, _TABLE >> 1).astype(np.uint32)


def crc32_ranges(data: np.ndarray, begin: np.ndarray, end: np.ndarray, start: np.ndarray | int = 0) -> np.ndarray:
    """The unsigned CRC-32 of each range ``begin`` to ``end`` of ``data``.

    ``start`` holds the checksums of the bytes that come before each range,
    as in ``zlib.crc32(data, start)``; empty ranges return it unchanged.
    """
    length = end - begin
    out = np.broadcast_to(np.asarray(start, np.uint32), length.shape).copy()
    order = np.argsort(-np.minimum(length, LONG + 1), kind="stable")
    long = int(np.count_nonzero(length > LONG))
    for i in order[:long]:
        out[i] = zlib.crc32(data[begin[i]:end[i]], int(out[i]))
    order = order[long:]
    at, size, state = begin[order], length[order], out[order] ^ _FLIP
    for step in range(int(size[0]) if len(size) else 0):
        active = np.searchsorted(-size, -step)  # sizes fall, so the longer ones lead
        state[:active] = _TABLE[(state[:active] ^ data[at[:active] + step]) & 255] ^ (state[:active] >> 8)
    out[order] = state ^ _FLIP
    return out
