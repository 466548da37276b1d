"""Vectorised scans over the UTF-8 bytes of Arrow batches of texts.

Jobs that hash words, lines or windows run over every byte of the corpus, so the
per-text Python cost matters.  These helpers look at many texts at once: a chunk
of a batch is one byte array with the texts back to back, and every step is a
numpy operation on the whole chunk.  A chunk holds about a megabyte, which
bounds the memory of a task whatever the batch size; a longer text is a chunk
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
U64 = np.uint64

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | U64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def by_byte(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The entry of a ``table`` of 256 for every byte, in a third of the time of ``table[data]``."""
    return np.take(table, data, mode="clip")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word (a bijection)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


class Chunk:
    """Texts ``first`` to ``last`` (exclusive) of a batch: ``data`` with text ``i`` at ``starts[i]:ends[i]``."""

    def __init__(self, first: int, offsets: np.ndarray, data: np.ndarray):
        self.first, self.last = first, first + len(offsets) - 1
        self.data = data[offsets[0]:offsets[-1]]
        self.starts = (offsets[:-1] - offsets[0]).astype(np.int64)
        self.ends = (offsets[1:] - offsets[0]).astype(np.int64)

    def lower(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return by_byte(_LOWER, self.data)


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow string column in chunks of about ``size`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Chunk(first, offsets[first:last + 1], raw)
        first = last


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, U64), np.full(n, _BASE_INVERSE, U64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U64), np.cumprod(down, dtype=U64)


class SpanHash:
    """64-bit hashes of any spans of a byte array, each in constant time after one pass."""

    def __init__(self, data: np.ndarray):
        size = max(CHUNK_BYTES * 2, 1 << int(len(data) + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(by_byte(_BYTE_VALUES, data) * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``; they depend on the bytes and the length alone."""
        h = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(h + (ends - starts).astype(U64) * U64(0xD6E8FEB86659FD93))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of every window of ``width`` bytes, by start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, U64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


def words(chunk: Chunk, data: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text (relative to the chunk) of every word: a run of bytes other than space and 0x09-0x0D.

    ``data`` may replace the chunk's bytes one for one.
    """
    inside = np.zeros(len(chunk.data) + 2, bool)
    inside[1:-1] = ~by_byte(_SPACE, chunk.data if data is None else data)
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    filled = chunk.ends > chunk.starts
    heads, tails = chunk.starts[filled], chunk.ends[filled] - 1
    opens[heads] = inside[heads + 1]
    closes[tails] = inside[tails + 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(chunk.ends, starts, "right")
