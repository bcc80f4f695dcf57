"""Byte-level BPE: texts to token ids by a table of merge ranks, and ids back to bytes.

Within a piece, a segment tree over the byte positions holds the leftmost lowest pair rank. A merge changes the pairs of
two live neighbours only, so it costs a few updates along the tree's height, also in a piece of a million bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from genoframe.llm.text import range_hashes, row_slices, running_hash, text_bytes

# How the rank files' texts are cut into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A task remembers the ids of this many different pieces, then starts anew.
REMEMBERED_PIECES = 500_000
SPACE, LETTER, NUMBER, OTHER = range(4)


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file whose lines hold a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    height = (n - 1).bit_length()
    size, none = 1 << height, 1 << 62
    # A pair is stored as rank and position in one number, so the least number is the leftmost pair of lowest rank.
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank << 32 | i
    for node in range(size - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    after = list(range(1, n + 1))  # where the token that starts here ends
    before = list(range(-1, n - 1))  # where the token to the left starts

    def put(i: int) -> None:
        middle = after[i]
        rank = ranks.get(piece[i:after[middle]]) if middle < n else None
        node = size + i
        value = tree[node] = none if rank is None else rank << 32 | i
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            if other < value:
                value = other
            if tree[node] == value:
                break
            tree[node] = value

    while tree[1] != none:
        i = tree[1] & 0xFFFFFFFF
        gone = after[i]
        end = after[i] = after[gone]
        if end < n:
            before[end] = i
        after[gone] = n  # no pair starts here any more
        put(gone)
        put(i)
        if before[i] >= 0:
            put(before[i])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class Splitter:
    """Cuts UTF-8 texts into the pieces that SPLIT_PATTERN matches, for many texts at once."""

    def __init__(self):
        import regex

        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        self.kind = np.full(0x110000, OTHER, np.uint8)
        for kind, members in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for run in regex.findall(members, every):
                self.kind[ord(run[0]):ord(run[-1]) + 1] = kind

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions where a piece starts, in order; every text that is not empty starts one."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        byte_at = np.flatnonzero((data & 0xC0) != 0x80)
        n = len(points)
        if not n:
            return byte_at
        text_start = np.zeros(n + 1, bool)
        text_start[np.searchsorted(byte_at, offsets)] = True
        kind = self.kind[points]
        run_start = text_start.copy()
        run_start[1:-1] |= kind[1:] != kind[:-1]
        starts = run_start.copy()
        # The last white space before a word is a piece of its own, or belongs to the word if it is a blank.
        word = np.flatnonzero(run_start[1:-1] & ~text_start[1:-1] & (kind[:-1] == SPACE)) + 1
        starts[word - 1] = True
        starts[word[points[word - 1] == 0x20]] = False
        # An apostrophe that starts a piece takes one of the endings s, t, m, d, re, ve and ll with it.
        lone = np.flatnonzero((points == 0x27) & starts[:-1] & run_start[1:] & ~text_start[1:])
        one = points[lone + 1]
        short = lone[np.isin(one, [ord(c) for c in "stmd"])]
        lone = lone[lone + 2 < n]
        lone = lone[~text_start[lone + 2]]
        one, two = points[lone + 1], points[lone + 2]
        long = lone[((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))]
        starts[short + 1] = starts[long + 1] = False
        starts[short + 2] = starts[long + 3] = True
        return byte_at[starts[:-1]]


class PairRanks:
    """Rank of the token that two neighbouring tokens would merge to."""

    def __init__(self, ranks: dict[bytes, int]):
        found = np.array([(ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t))
                          if t[:k] in ranks and t[k:] in ranks], np.int64).reshape(-1, 2)
        found = found[np.argsort(found[:, 0])]
        self.pair, self.rank = np.append(found[:, 0], 1 << 62), np.append(found[:, 1], 0)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """-1 where the two do not merge."""
        pair = left << 32 | right
        at = np.searchsorted(self.pair, pair)
        return np.where(self.pair[at] == pair, self.rank[at], -1)


def merge_pieces(data: np.ndarray, start: np.ndarray, length: np.ndarray, width: int, pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many pieces of at most `width` bytes, and how many each has: `merge_piece` on all of them in step."""
    m, none = len(start), 1 << 62
    at = np.arange(width)
    inside = at < length[:, None]
    token = pairs.single[data[np.where(inside, start[:, None] + at, 0)]]
    after = np.minimum(at + 1, length[:, None])
    before = np.broadcast_to(at - 1, (m, width)).copy()
    tree = np.full((m, 2 * width), none, np.int64)
    rank = pairs(token[:, :-1], token[:, 1:])
    tree[:, width:-1] = np.where((rank >= 0) & inside[:, 1:], rank << 32 | at[:-1], none)
    for node in range(width - 1, 0, -1):
        np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])

    def put(row: np.ndarray, i: np.ndarray, value: np.ndarray | int) -> None:
        node = i + width
        tree[row, node] = value
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def pair_at(row: np.ndarray, i: np.ndarray) -> np.ndarray:
        right = after[row, i]
        there = right < length[row]
        rank = pairs(token[row, i], token[row, np.where(there, right, 0)])
        return np.where(there & (rank >= 0), rank << 32 | i, none)

    live = inside
    row = np.arange(m)
    while len(row := row[tree[row, 1] != none]):
        best = tree[row, 1]
        i = best & 0xFFFFFFFF
        gone = after[row, i]
        end = after[row, gone]
        token[row, i], after[row, i], live[row, gone] = best >> 32, end, False
        more = end < length[row]
        before[row[more], end[more]] = i[more]
        put(row, gone, none)
        put(row, i, pair_at(row, i))
        left = before[row, i]
        has = left >= 0
        put(row[has], left[has], pair_at(row[has], left[has]))
    return token[live], live.sum(axis=1)


class PieceTable:
    """Ids of all pieces met so far, by the hash of a piece."""

    def __init__(self, ranks: dict[bytes, int], pairs: PairRanks):
        self.ranks, self.pairs = ranks, pairs
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def numbers(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each piece; pieces not met before are merged first."""
        hashes, first, inverse = np.unique(range_hashes(running_hash(data), start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        within = at < len(self.hashes)
        new[within] = self.hashes[at[within]] != hashes[within]
        self._learn(data, start[first[new]], end[first[new]], hashes[new], at[new])
        return self.number[np.searchsorted(self.hashes, hashes)][inverse]

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> None:
        length, body = end - start, data.tobytes()
        whole = np.array([self.ranks.get(body[a:b], -1) for a, b in zip(start.tolist(), end.tolist(), strict=True)], np.int64)
        order, ids, counts = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]], [np.ones((whole >= 0).sum(), np.int64)]
        least = 0
        for width in (4, 8, 16, 32, 64):
            same = np.flatnonzero((whole < 0) & (length > least) & (length <= width))
            for part in np.array_split(same, len(same) // 20_000 + 1):
                found, count = merge_pieces(data, start[part], length[part], width, self.pairs)
                order.append(part), ids.append(found), counts.append(count)
            least = width
        for k in np.flatnonzero((whole < 0) & (length > least)).tolist():
            found = merge_piece(body[start[k]:end[k]], self.ranks)
            order.append(np.array([k])), ids.append(np.array(found)), counts.append(np.array([len(found)]))
        number = np.empty(len(start), np.int64)
        number[np.concatenate(order)] = len(self.ends) - 1 + np.arange(len(start))
        self.ids = np.concatenate([self.ids, *ids]).astype(np.int32)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts)))
        self.hashes, self.number = np.insert(self.hashes, at, hashes), np.insert(self.number, at, number)


def gather(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate values[ends[k]:ends[k + 1]] for every k in `chosen`; also the length of each part."""
    length = ends[chosen + 1] - ends[chosen]
    start = np.cumsum(length) - length
    at = np.arange(length.sum()) + np.repeat(ends[chosen] - start, length)
    return values[at], length


def _with(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n != name]
    return pa.record_batch([batch.column(n) for n in kept] + [column], [*kept, name])


def _schema(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def encode(documents: DataFrame, ranks: dict[bytes, int], column: str = "text", to: str = "ids") -> DataFrame:
    """`documents` with the token ids of `column` in `to` (array<int>), which replaces a column of that name.

    A null or empty text has no ids. `ranks` must hold every single byte; special tokens are ordinary text. Rows are
    encoded each by itself, so repeated rows and a text of any length need no shuffle.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, pairs = Splitter(), PairRanks(shared.value)
        known = PieceTable(shared.value, pairs)
        for batch in batches:
            data, offsets = text_bytes(batch.column(column))
            for i, j in row_slices(offsets):
                body, rows = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                start = splitter.pieces(body, rows)
                numbers = known.numbers(body, start, np.append(start[1:], len(body))[:len(start)])
                ids, length = gather(known.ids, known.ends, numbers)
                ends = np.append(0, np.cumsum(length))[np.searchsorted(start, rows)]
                yield _with(batch.slice(i, j - i), to, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)))
                if len(known.hashes) > REMEMBERED_PIECES:
                    known = PieceTable(shared.value, pairs)

    return documents.mapInArrow(run, _schema(documents, to, T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, ranks: dict[bytes, int], column: str = "ids", to: str = "decoded") -> DataFrame:
    """`encoded` with the bytes of the ids of `column` in `to` (binary); null ids give no bytes."""
    tokens = sorted(ranks, key=ranks.get)
    ends = np.zeros(max(ranks.values(), default=-1) + 2, np.int64)
    ends[[ranks[t] + 1 for t in tokens]] = [len(t) for t in tokens]
    shared = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(ends)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        body, ends = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                lists = part.column(column)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                rows = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
                data, length = gather(body, ends, ids.astype(np.int64))
                offsets = np.append(0, np.cumsum(length))[rows]
                yield _with(part, to, pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]))

    return encoded.mapInArrow(run, _schema(encoded, to, T.BinaryType()))
