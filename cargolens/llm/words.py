"""Word spans and 64-bit hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and \\t-\\r, so it never splits a
UTF-8 character. All functions work on a slice of rows whose texts lie one
after another in one byte array; nothing is computed per word in Python.
"""

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.arange(256, dtype=np.uint8)
_WHITE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library of most Linux systems has it
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, kept between calls."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((int(_STEP), pow(int(_STEP), -1, 1 << 64))):
            column = np.full(size, np.uint64(base))
            column[0] = 1
            _powers[k] = np.multiply.accumulate(column)
    return _powers[0], _powers[1]


@dataclass
class TextSlice:
    """Rows `first` to `last` of a batch; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return self.last - self.first

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return sums_between(flags, self.offsets)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A hash of the bytes from each start to its end; equal bytes have equal hashes."""
        up, down = _powers_to(len(self.data) + 1)
        values = (_VALUES[_LOWER] if lower else _VALUES)[self.data]
        values *= up[:len(values)]
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice in text order: row and byte span of each; row i has words first[i] to first[i + 1]."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def sums_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def give_back_memory() -> None:
    """Return freed memory to the system: workers stay alive, idle ones too, beside the JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Consecutive rows with about `limit` bytes of text in all, or one longer text; NULL is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield TextSlice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
    give_back_memory()


def find_words(texts: TextSlice) -> Words:
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~_WHITE[texts.data]
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    first = np.searchsorted(start, texts.offsets)
    first[-1] = len(start)
    return Words(np.repeat(np.arange(texts.rows), np.diff(first)), start, end, first)


def window_hashes(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of `size` consecutive words within one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total, step = np.zeros(n, np.uint64), np.ones(1, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * step
        step = step * _WINDOW_STEP
    starts = np.flatnonzero(row[:n] == row[size - 1:])
    return starts, mix(total[starts])


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words from each start to its end, from the words' own hashes; equal runs have equal hashes."""
    up, down = _powers_to(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def cover(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of `size` words that begins at one of `starts`."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def arrow_strings(values: list) -> pa.Array:
    return pa.array(values, pa.string())
