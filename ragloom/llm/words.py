"""Words of many texts as 64-bit hashes, computed in numpy from UTF-8 bytes.

A word is a maximal run of bytes other than the six ASCII white-space
characters. Hashing a block of texts at once costs a few nanoseconds per
byte, against about half a microsecond per word for Python strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLAIN = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the hash (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1024)
        out = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            out.append(np.multiply.accumulate(steps))
        _powers[:] = out
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``hashes`` has one value per word, ``first[i]:first[i + 1]`` are the
    words of text i, ``data`` the block's bytes, ``starts`` and ``ends``
    the words' places in it, ``offsets`` where each text begins, and ``sums``
    the running sums that ``pieces`` needs.
    """

    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def pieces(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``begin`` to ``end`` of the block."""
        _, inverse = _powers_to(len(self.data) + 1)
        length = (end - begin).astype(np.uint64)
        return mix((self.sums[end] - self.sums[begin]) * inverse[begin] + length)

    def plain(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, end, text) of every run of ASCII letters, digits and bytes
        beyond ASCII, which leaves out the marks around and inside words."""
        edges = np.flatnonzero(np.diff(_PLAIN[self.data].view(np.int8), prepend=0, append=0))
        begin, end = edges[::2], edges[1::2]
        return begin, end, np.searchsorted(self.offsets, begin, "right") - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words_of(texts: list[str | None], lower: bool = True) -> Words:
    """Split and hash texts; null counts as empty, A-Z as a-z if ``lower``."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = b"\n".join(raw) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    offsets = np.zeros(len(raw) + 1, np.int64)
    np.cumsum([len(b) + 1 for b in raw], out=offsets[1:])
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(data) and not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    power, _ = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * power[:len(data)], out=sums[1:])
    words = Words(sums[:0], np.searchsorted(starts, offsets), data, starts, ends, offsets, sums)
    words.hashes = words.pieces(starts, ends)
    return words


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(BASE) + hashes[k:n + k]
    return mix(out)


def text_blocks(batches: Iterable[pa.RecordBatch], text_col: str,
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text
    or a single row, whatever the lengths of the texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size.astype(np.int64))
        lo = 0
        while lo < batch.num_rows:
            before = total[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi
