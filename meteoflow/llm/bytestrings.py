"""Vectorized hashing of byte strings inside Arrow batches.

Every function works on the UTF-8 bytes of many texts at once, so that a
task never loops over characters. Hashes are 64-bit polynomial sums over a
table of random byte values: the hash of any substring comes from two prefix
sums, and equal strings have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are joined into pieces of about this many bytes, which bounds the memory of a task.
PIECE_BYTES = 1 << 17
#: Rows of a batch that a task works on at once.
PART_ROWS = 500

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20250601).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


#: True for the bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: True for the bytes that are no part of a run of letters; bytes of characters beyond ASCII count as letters.
NO_LETTERS = ~(np.isin(np.arange(256) | 0x20, np.arange(ord("a"), ord("z") + 1)) | (np.arange(256) >= 0x80))
_CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_FOLDED_VALUES = _BYTE_VALUES[np.arange(256) + 32 * _CAPITALS]


class _PowerTable:
    """Powers of the base and of its inverse, grown when a longer piece comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def at_least(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


_TABLE = _PowerTable()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most PART_ROWS, so that what a task derives from them stays small."""
    for batch in batches:
        for first in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(first, PART_ROWS)


def pieces(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts; a null text is empty.

    offsets has one entry more than the run has texts and starts at 0.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, raw_offsets, raw_data = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw_data, np.uint8) if raw_data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1)
        own = offsets[first:last + 1]
        yield first, data[own[0]:own[-1]], own - own[0]
        first = last


class Hashes:
    """Hashes of substrings of one piece of bytes."""

    def __init__(self, data: np.ndarray, fold_case: bool = False) -> None:
        """fold_case: A-Z count as a-z."""
        values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
        up, self._down = _TABLE.at_least(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of bytes[start:end] for each pair."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def grams(self, length: int) -> np.ndarray:
        """Hash of the string of this length at every position that has room for it."""
        n = max(len(self._sums) - length, 0)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each text and one past the last) of the words of a piece."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    cut = edges[inside[edges] & inside[edges + 1]]
    begins[cut] = stops[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)
