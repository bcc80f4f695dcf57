"""Vectorised access to the texts of an Arrow batch: words, hashes and distinct word runs without Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, so memory does not depend on the batch size.
SLICE_BYTES = 2 << 20

BYTE = np.arange(256)
LOWER = np.where((BYTE >= 65) & (BYTE <= 90), BYTE + 32, BYTE).astype(np.uint8)
# Anything but blank, tab and the four other ASCII line and page breaks.
NOT_BLANK = ~((BYTE == 0x20) | ((BYTE >= 0x09) & (BYTE <= 0x0D)))
# ASCII digits and letters, and every byte of a character beyond ASCII.
ALPHANUMERIC = ((BYTE >= 0x30) & (BYTE <= 0x39)) | ((BYTE >= 0x41) & (BYTE <= 0x5A)) | ((BYTE >= 0x61) & (BYTE <= 0x7A)) | (BYTE >= 0x80)

_SEED = np.random.default_rng(20240229)
_BYTE_CODE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which `range_hashes` gets the hash of any range of `data`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(_BASE_INVERSE, len(sums))[start])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each row; a null row is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[at[0]:at[-1]], at - at[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about `limit` bytes; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


class Words:
    """Words of consecutive rows: `row`, `start` and `end` (bytes within the slice) of each, in order."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray):
        self.data, self.rows = data, len(offsets) - 1
        inside = kind[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        borders = offsets[1:-1]
        borders = borders[(borders > 0) & (borders < len(data))]
        first[borders] = inside[borders]
        last[borders - 1] = inside[borders - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.count = np.diff(np.searchsorted(self.start, offsets))
        self.row = np.repeat(np.arange(self.rows), self.count)
        self._sums: np.ndarray | None = None

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word with A-Z lower-cased, or of its first `length` bytes."""
        if self._sums is None:
            self._sums = running_hash(LOWER[self.data])
        return range_hashes(self._sums, self.start, self.end if length is None else np.minimum(self.end, self.start + length))


def words_of(column: pa.Array, kind: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """For each slice of about `limit` bytes of the column: first row, row after the last, and their words."""
    data, offsets = text_bytes(column)
    for i, j in row_slices(offsets, limit):
        yield i, j, Words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], kind)


def distinct_in_row(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs ordered by row, then value; how often each occurs, and where one of them stands."""
    if not len(row):
        return row, value, np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(value)
    by_row = row[order]
    order = order[np.argsort(by_row.astype(np.uint16) if row.max() < 65536 else by_row, kind="stable")]
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    return row[at], value[at], np.diff(np.append(at, len(row))), order[at]


def shingles(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of `length` words of each row as hashes; a shorter row is one run, an empty one has none."""
    h = words.hashes()
    n = len(h)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    left = np.cumsum(words.count)[words.row] - np.arange(n)  # words from here to the end of the row
    start = (left >= length) | ((words.count[words.row] < length) & (left == words.count[words.row]))
    run = np.zeros(n, np.uint64)
    for k in range(length):
        more = np.flatnonzero(left > k)
        run[more] = run[more] * np.uint64(_BASE) + h[more + k]
    return distinct_in_row(words.row[start], mix(run[start]))[:2]
