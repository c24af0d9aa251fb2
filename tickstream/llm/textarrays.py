"""Text columns as NumPy arrays inside Arrow tasks.

The text operators work on the UTF-8 bytes of whole columns at once. A string column of a
record batch already is one byte buffer with offsets, so splitting into words and hashing
every word, line or byte window takes a handful of array operations and no Python string.

Hashes are polynomial: a window's hash is a difference of running sums, shifted to position
zero by a power of the inverse base. Regular patterns cancel in such sums once they are long, so
a window of more than 64 values is hashed in blocks, and the sequence of its block hashes again.
Hashes are 64 bits wide and depend on the bytes alone, so all tasks agree on them. Operators that
need certainty carry two of different bases or compare the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1_000_000
# Values hashed in one sum; 64 alternating ones still leave more than half of the bits.
BLOCK = 64


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes (or list elements) of ``column``,
    one row at least, so that temporary arrays stay small whatever the batch length."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and the n + 1 offsets between them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; computed for a power-of-two length and kept."""
    return _powers(base, 1 << max(16, int(n - 1).bit_length()))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def running(values: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Running sums from which ``window_hashes`` takes any window's hash."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(base, len(values)), out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Hash of each window [start, end) of the values behind ``sums``."""
    inverse = powers(pow(base, -1, 1 << 64), len(sums))
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    long = np.flatnonzero(ends - starts > BLOCK)
    if len(long):
        starts, ends = starts[long], ends[long]
        blocks = -(-(ends - starts) // BLOCK)
        first = ranges(np.zeros(len(blocks), np.int64), blocks) * BLOCK + np.repeat(starts, blocks)
        last = np.minimum(first + BLOCK, np.repeat(ends, blocks))
        after = np.cumsum(blocks)
        parts = running(mix((sums[last] - sums[first]) * inverse[first]), base)
        hashes[long] = window_hashes(parts, after - blocks, after, base)
    return hashes


def every_window(sums: np.ndarray, size: int, base: int = BASES[0]) -> np.ndarray:
    """Hash of the window of ``size`` values at every place where one fits."""
    n = max(0, len(sums) - size)
    if size > BLOCK:
        return window_hashes(sums, np.arange(n), np.arange(n) + size, base)
    return mix((sums[size:] - sums[:n]) * powers(pow(base, -1, 1 << 64), len(sums))[:n])


def spans(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without a separator; none crosses two texts."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Words:
    """The words of a string column: where each starts and ends, its hash, and ``bounds``,
    the n + 1 places in these arrays between the texts."""

    def __init__(self, column: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE):
        self.data, self.offsets = utf8(pc.utf8_lower(column) if lower else column)
        self.starts, self.ends = spans(self.data, self.offsets, separators)
        self.hashes = window_hashes(running(self.data), self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.offsets)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element of the concatenated groups, the number of its group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, end to end."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
