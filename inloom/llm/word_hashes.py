"""Words of UTF-8 texts as 64-bit hashes, computed over whole Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are polynomials over the bytes, read off a
running sum, so the work per batch is a fixed number of numpy passes whatever
the vocabulary; no text becomes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result; one-to-one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RangeHasher:
    """Hashes of ranges of a sequence of 64-bit codes, each in constant time."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = max(n, 2 * len(self._up))
            for name, base in (("_up", _BASE), ("_down", _BASE_INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self._up[:n], self._down[:n]

    def __call__(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = self._powers(len(codes) + 1)
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=total[1:])
        return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some rows: row ``r`` has words ``first[r]`` to ``first[r + 1]``."""

    rows: slice
    hashes: np.ndarray
    first: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text column; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets


def row_slices(offsets: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows of about ``max_bytes``, one row at least."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield slice(row, min(end, rows))
        row = min(end, rows)


class WordHasher:
    """Splits text columns in words and hashes them; ``lower`` folds A-Z first."""

    def __init__(self, lower: bool = False) -> None:
        self._codes = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64)
        if lower:
            self._codes[ord("A") : ord("Z") + 1] = self._codes[ord("a") : ord("z") + 1]
        self._space = np.zeros(256, bool)
        self._space[list(_SPACES)] = True
        self._ranges = RangeHasher()

    def __call__(self, column: pa.Array) -> Iterator[Words]:
        data, offsets = text_buffers(column)
        for rows in row_slices(offsets):
            part = data[offsets[rows.start] : offsets[rows.stop]]
            at = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
            space = self._space[part]
            breaks = np.ones(len(part) + 1, bool)  # between which bytes a word cannot run on
            breaks[1:-1] = space[:-1] | space[1:]
            breaks[at] = True
            starts = np.flatnonzero(breaks[:-1] & ~space)
            ends = np.flatnonzero(breaks[1:] & ~space) + 1
            hashes = self._ranges(self._codes[part], starts, ends)
            yield Words(rows, hashes, np.searchsorted(starts, at))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; callers skip runs that cross rows."""
    count = max(0, len(words) - n + 1)
    h = np.full(count, n, np.uint64)
    for j in range(n):
        h = h * np.uint64(_BASE) + words[j : j + count]
    return mixed(h)
