"""Embedding models callable from executors.

An embedder is a picklable object with an ``id`` (recorded with every index
built from it), a ``dim`` and ``embed(texts) -> list[vector | None]`` that
maps n texts to n vectors in order. Remote or heavyweight models implement
the same three members; ``load()`` is called once per task so a model can
open its client or weights there instead of on the driver.

The offline default is signed feature hashing (Weinberger et al., 2009): it
matches words, not meaning, and lets every job run without a model.
"""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np

_WORD = re.compile(r"[^\W_]+")
KNOWN_TOKENS = 200_000  # remembered by one task: about 40 MB
TEXTS = 256  # hashed at once


class _Slots(dict):
    """Token to 2 * bucket, plus 1 for a negative sign; remembers the first tokens it sees."""

    def __init__(self, dim: int):
        super().__init__()
        self.dim = dim

    def __missing__(self, tok: str) -> int:
        h = hashlib.md5(tok.encode("utf-8")).hexdigest()
        slot = int(h[:8], 16) % self.dim * 2 + int(h[8], 16) % 2
        if len(self) < KNOWN_TOKENS:
            self[tok] = slot
        return slot


class HashingEmbedder:
    """Signed feature hashing of lower-cased letter and digit runs.

    Token bucket = first 8 hex digits of md5(token) modulo ``dim``; the sign
    is + when the 9th hex digit is even. Vectors are L2-normalised; a text
    without tokens maps to null.
    """

    def __init__(self, dim: int = 1024, name: str = "hash-md5"):
        self.dim = dim
        self.id = f"{name}-{dim}"
        self._slots = _Slots(dim)

    def __getstate__(self):
        # The token cache is rebuilt in each task, never shipped.
        return {k: v for k, v in self.__dict__.items() if k != "_slots"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._slots = _Slots(self.dim)

    def load(self) -> "HashingEmbedder":
        return self

    def _some(self, texts: list[str | None]) -> list:
        toks = [_WORD.findall(t.lower()) if t is not None else [] for t in texts]
        slots = np.fromiter(map(self._slots.__getitem__, itertools.chain.from_iterable(toks)), np.int64)
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in toks])
        V = np.bincount(rows * self.dim + slots // 2, weights=1.0 - 2.0 * (slots % 2),
                        minlength=len(texts) * self.dim).reshape(len(texts), self.dim)
        norm = np.sqrt(np.einsum("ij,ij->i", V, V))
        V = (V / np.where(norm > 0, norm, 1.0)[:, None]).astype(np.float32)
        return [v if n > 0 else None for v, n in zip(V, norm)]

    def embed(self, texts: list[str | None]) -> list:
        return [v for lo in range(0, len(texts), TEXTS) for v in self._some(texts[lo:lo + TEXTS])]


class FunctionEmbedder:
    """Wrap a plain ``list[str] -> list[vector]`` function as an embedder."""

    def __init__(self, fn, dim: int, id: str):
        self.fn, self.dim, self.id = fn, dim, id

    def load(self) -> "FunctionEmbedder":
        return self

    def embed(self, texts: list[str | None]) -> list:
        return list(self.fn(texts))


def clean_vector(v):
    """float32 array, or None for a missing or all-zero vector."""
    if v is None:
        return None
    a = np.asarray(v, dtype=np.float32)
    if a.size == 0 or not np.any(a):
        return None
    return a
