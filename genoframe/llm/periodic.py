"""Runs of words: stretches that repeat with one period, such as a phrase said over and over.

The first phase of Baier's suffix sorter groups the positions of a text by the longest Lyndon word that starts there.
Done under an order of the words and under its reverse, this names a Lyndon root of every run. Each root is extended to
both sides as far as words one period apart agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from genoframe.llm.text import NOT_BLANK, Words, mix, range_hashes, row_slices, running_hash, text_bytes

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_STEP = np.uint64(0x9E3779B97F4A7C15)
SPACE = 0x20


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position; 0 is a border that no word contains.

    Groups hold the positions known to start with the same Lyndon word and stand in the order of those words. The
    greatest group is final: its word joins the smaller one before it, once for each copy that follows directly, and
    positions with more copies move to a greater group.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    bounds = np.flatnonzero(np.diff(symbols[order], prepend=-1, append=-1))
    sorted_out, edges = order.tolist(), bounds.tolist()
    members = [sorted_out[a:b] for a, b in zip(edges, edges[1:], strict=False)]
    group = np.empty(n, np.int64)
    group[order] = np.repeat(np.arange(len(members)), np.diff(bounds))
    group = group.tolist()
    size, below, above = [1] * len(members), list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    before = np.arange(-1, n)  # where the word to the left starts
    before[np.flatnonzero(symbols == 0) + 1] = -1
    before = before.tolist()
    longest = [0] * n
    top, last = len(members) - 1, 0 if n and symbols[order[0]] == 0 else -1
    above[-1:] = [-1] * bool(members)
    while top > last:
        length, ahead = size[top], {}
        for i in members[top]:
            if group[i] == top:
                longest[i] = length
                left = before[i + length] = before[i]
                if left >= 0:
                    ahead[left] = ahead.get(left, 0) + 1
        if ahead:
            moved: dict[tuple[int, int], list[int]] = {}
            for i, copies in ahead.items():
                moved.setdefault((group[i], copies), []).append(i)
            old = under = -1
            for (origin, copies), positions in sorted(moved.items()) if len(moved) > 1 else moved.items():
                new, under = len(members), under if origin == old else origin
                over = above[under]
                members.append(positions), size.append(size[origin] + copies * length), below.append(under), above.append(over)
                above[under] = below[over] = new
                for i in positions:
                    group[i] = new
                old, under = origin, new
        top = below[top]
    return np.array(longest, np.int64)


def block_names(symbols: np.ndarray) -> list[np.ndarray]:
    """For each k a number per position: equal numbers, equal blocks of 2**k symbols. Ends where no block occurs twice."""
    names = [np.unique(symbols, return_inverse=True)[1]]
    while len(names[-1]) > 1 << (len(names) - 1):
        step = 1 << (len(names) - 1)
        found, pair = np.unique(names[-1][:-step] * np.int64(len(symbols)) + names[-1][step:], return_inverse=True)
        if len(found) == len(pair):
            break
        names.append(pair)
    return names


def agreement(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many symbols from a and from b > a on are equal; backwards, how many before them."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(names) - 1, -1, -1):
        step, table = 1 << k, names[k]
        x, y = (a - length - step, b - length - step) if backwards else (a + length, b + length)
        inside = np.flatnonzero((x >= 0) & (y < len(table)))
        length[inside[table[x[inside]] == table[y[inside]]]] += step
    return length


def runs_of(symbols: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least `least` symbols and two periods; 0 is a border."""
    border = symbols == 0
    names = block_names(np.where(border, -np.cumsum(border), symbols))
    top, found = symbols.max(initial=0) + 1, []
    for ordered in (symbols, np.where(border, 0, top - symbols)):
        period = lyndon_lengths(ordered)
        start = np.flatnonzero(period)
        period = period[start]
        left = agreement(names, start, start + period, backwards=True)
        length = left + period + agreement(names, start, start + period)
        good = length >= np.maximum(least, 2 * period)
        found.append(np.stack([(start - left)[good], length[good], period[good]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _twice(value: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(value)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros(len(value), bool)
    return repeated[np.minimum(np.searchsorted(repeated, value), len(repeated) - 1)] == value


def _covered(at: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n places lie in one of the ranges [at, at + width)."""
    return np.cumsum(np.bincount(at, minlength=n + 1) - np.bincount(at + width, minlength=n + 1))[:n] > 0


def repetitive_parts(word: np.ndarray, row: np.ndarray, width: int) -> np.ndarray:
    """A number from 1 for each stretch of words that may hold runs, 0 for all other words.

    A run of 2 * width words or more, at least two periods long, consists of phrases of `width` words that occur in it
    twice. So a stretch only counts while it is covered by phrases that recur within it.
    """
    n = len(word)
    phrase = np.zeros(n, np.uint64)
    for k in range(min(width, n)):
        phrase[:n - k] = phrase[:n - k] * _STEP + word[k:]
    at = np.flatnonzero(row[:max(n - width + 1, 0)] == row[width - 1:]) if n >= width else np.zeros(0, np.int64)
    part = row
    while True:
        again = at[_twice(mix(phrase[at] + mix(part[at].astype(np.uint64) + _STEP)))]
        covered = _covered(again, width, n)
        opens = covered.copy()
        opens[1:] &= ~covered[:-1] | (row[1:] != row[:-1])
        part = np.cumsum(opens) * covered
        if len(again) == len(at):
            return part
        at = again


def word_runs(words: Words, least: int) -> np.ndarray:
    """Rows (start, length, period) of the runs in a slice of texts; start counts the words of the whole slice."""
    spelling = range_hashes(running_hash(words.data), words.start, words.end)
    part = repetitive_parts(spelling, words.row, (least + 1) // 2)
    at = np.flatnonzero(part)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    symbols = np.unique(spelling[at], return_inverse=True)[1] + 1
    borders = np.flatnonzero(np.diff(part[at])) + 1
    runs = runs_of(np.insert(symbols, borders, 0), least)
    runs[:, 0] = np.insert(at, borders, -1)[runs[:, 0]]
    return runs


def joined(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each row with one blank between them: bytes, and where each row ends."""
    start, end, row = words.start[kept], words.end[kept], words.row[kept]
    follows = np.append(row[1:] == row[:-1], False)[:len(row)]
    length = end - start + follows
    ends = np.cumsum(length)
    data = np.append(words.data, np.uint8(SPACE))[np.arange(length.sum()) + np.repeat(start - ends + length, length)]
    data[ends[follows] - 1] = SPACE
    return data, np.append(0, ends)[np.searchsorted(row, np.arange(words.rows + 1))]


def find_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """`documents` with `runs` (array of start, length and period in words) and `collapsed` (the text without repetition).

    Words are what stands between blanks, numbered from 0. A run is a stretch with one smallest period that neither
    neighbouring word continues, of at least `least` words and two periods; runs are ordered by start, then period.
    `collapsed` keeps the first period of each run and joins the words left by one blank. A null, empty or blank text
    has no runs and an empty `collapsed`. Each text is worked on whole and by itself, so repeated rows get equal results
    and no row moves. Columns named runs or collapsed are replaced.
    """
    kept = [f for f in documents.schema.fields if f.name not in ("runs", "collapsed")]
    schema = T.StructType([*kept, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, j in row_slices(offsets):
                words = Words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], NOT_BLANK)
                found = word_runs(words, least)
                start, length, period = found.T
                change = np.bincount(start + period, minlength=len(words.row) + 1) - np.bincount(start + length, minlength=len(words.row) + 1)
                text, ends = joined(words, np.cumsum(change)[:len(words.row)] == 0)
                first = np.append(0, np.cumsum(words.count))
                spans = pa.StructArray.from_arrays(
                    [pa.array(start - first[words.row[start]]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), spans)
                collapsed = pa.LargeStringArray.from_buffers(j - i, pa.py_buffer(ends), pa.py_buffer(text)).cast(pa.string())
                part = batch.slice(i, j - i)
                yield pa.record_batch([*(part.column(f.name) for f in kept), runs, collapsed], [f.name for f in schema.fields])

    return documents.mapInArrow(run, schema)
