"""Words, lines and word windows of a whole column of texts, as NumPy arrays.

Spark hands a task its rows in Arrow batches.  The UTF-8 bytes of a batch lie in
one buffer, so words are found and hashed for thousands of texts at once, without
a Python object per word.  All separators used here are ASCII, hence finding
them in the bytes is the same as finding them in the characters.

Hashes have 64 bits and depend only on the bytes (or words) hashed, never on the
row, the batch or the machine, so they can be compared across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes, which bounds the memory of the arrays.
GROUP_BYTES = 1 << 20
#: Spans longer than this are hashed one by one.
BLOCK = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser), so sums of them keep apart."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and of its inverse, up to the block size."""
    up, down = np.full(BLOCK + 1, _BASE, np.uint64), np.full(BLOCK + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    up, down = _powers()
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + BLOCK, "right"))
        if j <= i:
            digest = blake2b(data[low : ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        part = data[low : ends[j - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=total[1:])
        a = starts[i:j] - low
        out[i:j] = (total[ends[i:j] - low] - total[a]) * down[a]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The Rabin-Karp hash of every run of ``size`` consecutive word hashes.

    The polynomial is put together from runs of 1, 2, 4, ... words, so any
    length costs a few passes.  Entry i covers words i .. i + size - 1.
    """
    run, run_size = words, 1
    out, out_size = None, 0
    while True:
        if size & run_size:
            if out is None:
                out, out_size = run, run_size
            else:
                n = max(0, len(words) - out_size - run_size + 1)
                out = out[:n] * np.uint64(pow(_BASE, run_size, 1 << 64)) + run[out_size : out_size + n]
                out_size += run_size
        if run_size * 2 > size:
            return mix(out[: max(0, len(words) - size + 1)])
        n = max(0, len(run) - run_size)
        run = run[:n] * np.uint64(pow(_BASE, run_size, 1 << 64)) + run[run_size : run_size + n]
        run_size *= 2


def byte_class(characters: str) -> np.ndarray:
    """A table over the 256 byte values: true for these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


#: Everything but blank, tab, newline, vertical tab, form feed and carriage return.
PLAIN_WORD = ~byte_class(" \t\n\v\f\r")
#: ASCII letters and digits, and every character beyond ASCII.
ALNUM_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class Texts:
    """Consecutive rows of a batch: their bytes, and where each row starts in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes' flags are set in each row."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])


@dataclass
class Words:
    """The words of some texts, in order: bytes [starts, ends), 64-bit hashes, first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words that lie within one row."""
        hashes = window_hashes(self.hashes, size)
        left = np.repeat(self.offsets[1:], np.diff(self.offsets))[: len(hashes)] - np.arange(len(hashes))
        at = np.flatnonzero(left >= size)
        return at, hashes[at]


def texts_of(column: pa.Array | pa.ChunkedArray, group_bytes: int = GROUP_BYTES) -> Iterator[Texts]:
    """The rows of a string column in groups of about ``group_bytes``; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + group_bytes, "right")) - 1)
        yield Texts(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def words_of(texts: Texts, word_bytes: np.ndarray = PLAIN_WORD, lower: bool = False) -> Words:
    """Find and hash the longest runs of ``word_bytes``; ``lower`` folds A-Z first."""
    data = _LOWER[texts.data] if lower else texts.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = texts.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, texts.offsets))


def in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that also depend on the row, to compare values within rows only."""
    return mix(hashes + mix(rows.astype(np.uint64) + np.uint64(1)))


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for every key that occurs at least twice."""
    if len(keys) < 2:
        return np.zeros(len(keys), bool)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``size`` words that starts at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:n]) > 0
