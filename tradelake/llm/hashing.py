"""Hashes of words, shingles and byte windows over Arrow text columns.

Everything works on whole columns with NumPy, in slices of about one
megabyte of text, so a task's memory does not depend on its batch size.
A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16
# Sums of powers stay apart for short ranges only: longer ones with a regular
# pattern can get equal sums, so they get a digest.
SHORT_BYTES = 64
# Powers that a worker keeps; longer texts get theirs anew.
KEPT_POWERS = SLICE_BYTES + (SLICE_BYTES >> 4)
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_tables = {"power": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _first_powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > KEPT_POWERS:
        return _first_powers(_ODD, n), _first_powers(_INVERSE, n)
    if len(_tables["power"]) < n:
        size = min(2 * n, KEPT_POWERS)
        _tables.update(power=_first_powers(_ODD, size), inverse=_first_powers(_INVERSE, size))
    return _tables["power"][:n], _tables["inverse"][:n]


class Ranges:
    """Hashes of any byte ranges of one buffer, each from two prefix sums."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * power[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal for equal bytes, wherever they lie."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def all_of_length(self, size: int) -> np.ndarray:
        """The hash of every range of ``size`` bytes, by its start."""
        return (self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one byte array and the offsets of its values; a null
    counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into ones of about ``limit`` text bytes and at most
    ``SLICE_ROWS`` rows; a longer text stands alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
            end = max(row + 1, min(end, row + SLICE_ROWS, batch.num_rows))
            yield batch.slice(row, end - row)
            row = end


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges that follow one another."""
    out = np.empty(len(start), np.uint64)
    for k in np.flatnonzero(end - start > SHORT_BYTES):
        digest = hashlib.blake2b(data[start[k] : end[k]], digest_size=8).digest()
        out[k] = int.from_bytes(digest, "little")
    short = np.flatnonzero(end - start <= SHORT_BYTES)
    begins, ends = start[short], end[short]
    at = 0
    while at < len(short):
        base = begins[at]
        until = int(np.searchsorted(ends, base + SLICE_BYTES, side="right"))
        ranges = Ranges(data[base : ends[until - 1]])
        out[short[at:until]] = mix(ranges.of(begins[at:until] - base, ends[at:until] - base))
        at = until
    return out


class Words:
    """The words of a text column: where they start and end in its bytes, a
    64-bit hash of each, and the row each belongs to."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE):
        self.data, self.offsets = data, offsets
        inside = ~space[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        bounds = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[bounds] = inside[bounds]
        last = inside
        last[:-1] &= ~inside[1:] | first[1:]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.row = np.searchsorted(offsets, self.start, side="right") - 1
        self.count = np.bincount(self.row, minlength=len(offsets) - 1)
        self.hash = hash_ranges(data, self.start, self.end)

    @classmethod
    def of(cls, column: pa.Array) -> "Words":
        return cls(*text_bytes(column))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for every word, of it and the ``size - 1`` after it in its
        text, and whether there are so many."""
        n = len(self.hash)
        total = np.zeros(n, np.uint64)
        whole = np.ones(n, bool)
        for k in range(min(size, n)):
            weight = np.uint64(pow(_ODD, k + 1, 1 << 64))
            same = self.row[k:] == self.row[: n - k]
            total[: n - k] += np.where(same, self.hash[k:] * weight, np.uint64(0))
            whole[: n - k] &= same
            whole[n - k :] = False
        if n < size:
            whole[:] = False
        return mix(total), whole

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and row of every run of ``size`` words; a text with fewer
        words, but at least one, is one shingle."""
        total, whole = self.runs(size)
        head = np.ones(len(total), bool)
        head[1:] = self.row[1:] != self.row[:-1]
        kept = whole | (head & (self.count[self.row] < size))
        return total[kept], self.row[kept]


def keyed(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one row."""
    return mix(hashes + row.astype(np.uint64) * np.uint64(_INVERSE))


def occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key, how often it occurs and whether this is its first place."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    group = np.cumsum(new) - 1
    count = np.empty(len(keys), np.int64)
    count[order] = np.bincount(group, minlength=1)[group] if len(keys) else 0
    first = np.empty(len(keys), bool)
    first[order] = new
    return count, first
