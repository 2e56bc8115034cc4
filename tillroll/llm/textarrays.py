"""Whole-batch text arithmetic: words, hashes and windows of many texts at once.

The helpers work on the UTF-8 bytes of an Arrow string column as one numpy
array, so finding words, hashing them and hashing every window of n words are a
few array passes per batch instead of a Python loop per word. Separators are
ASCII, so byte positions are safe for any script.

Hashes are 64 bits wide and depend on content alone, never on the position in
the batch, the partition or the Python process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20  # texts are handled in blocks of about this size
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class TextBlock:
    """Consecutive texts: ``data[bounds[i]:bounds[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass(frozen=True)
class Words:
    """Words of a block: byte ranges, and for each text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self) -> np.ndarray:
        """The block's text number for every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; NULL counts as empty.

    A text longer than ``block_bytes`` forms a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def byte_class(pattern_bytes) -> np.ndarray:
    """A 256-entry membership table for the given byte values."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


# Words separated by white space: the space and the control characters tab to carriage return.
NOT_SPACE = ~byte_class([0x20, *range(0x09, 0x0E)])


def find_words(block: TextBlock, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of word bytes; no word crosses from one text into the next."""
    inside = word_bytes[block.data]
    n = len(inside)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(block.bounds), np.int64))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = block.bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.bounds))


_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), _BASE)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
        factors[1:] = _BASE_INVERSE
        _inverse_powers = np.multiply.accumulate(factors)
    return _powers, _inverse_powers


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits (a bijection)."""
    v = values ^ (values >> np.uint64(32))
    v *= np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    return v


class RangeHasher:
    """Hashes of any ranges of a sequence, from one running sum over its items.

    The items are bytes, or hashes of larger parts such as words.
    """

    def __init__(self, items: np.ndarray):
        powers, self._inverse = _power_tables(len(items) + 1)
        codes = _BYTE_CODES[items] if items.dtype == np.uint8 else items
        self._sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(codes * powers[:len(items)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of neighbouring parts; order matters."""
    return scramble(left * np.uint64(0xA0761D6478BD642F) + (right ^ np.uint64(0xE7037ED1A0B428DB)))


def window_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive items; entry i covers items i to i + n - 1."""
    if len(items) < n:
        return np.zeros(0, np.uint64)
    whole, done, span, size = None, 0, items, 1
    while True:
        if n & size:
            part = span[done:done + len(items) - n + 1]
            whole = part if whole is None else join_hashes(whole, part)
            done += size
        if done == n:
            return whole
        span = join_hashes(span[:-size], span[size:])
        size *= 2


def inside_one_text(bounds: np.ndarray, n: int) -> np.ndarray:
    """For windows of n items over texts with these item bounds: which lie in one text."""
    total = int(bounds[-1]) - n + 1
    if total <= 0:
        return np.zeros(0, bool)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:total]
    return np.arange(total) + n <= ends


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash in every window of ``width`` hashes.

    Ties go to the earliest position, so windows of equal content always select
    the same place in it. Minima of fixed blocks, run forwards and backwards,
    give each window's minimum from two lookups.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    packed = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    packed[:len(hashes)] = ((hashes >> bits) << bits) | np.arange(len(hashes), dtype=np.uint64)
    rows = packed.reshape(-1, width)
    forwards = np.minimum.accumulate(rows, axis=1).ravel()
    backwards = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(backwards[:count], forwards[width - 1:width - 1 + count])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of equal neighbours."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return first, np.diff(np.append(first, len(values)))
