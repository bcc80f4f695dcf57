"""Training sequences of one size, filled with whole pieces so that as little as possible stays empty.

Only the number of pieces of each length matters for a good filling. Patterns of two or three lengths that fill a
sequence exactly get repeat counts by non-negative least squares against those numbers; the counts are rounded, and
the pieces left over go, longest first, where the least room stays. The result is a short table of places, by which each piece
finds its sequence from its length and its rank among pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genoframe.llm.scratch import Scratch

# Patterns of three lengths that each length takes part in, evenly spread over all possible ones.
PATTERNS_PER_LENGTH = 12
FIT_TURNS = 1000
# Pieces of one length that one task ranks.
RANKED_TOGETHER = 200_000


def fill_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Rows of three lengths, longest first, that add up to `size`; a pair ends in 0. All are from `lengths`."""
    present = np.zeros(size + 1, bool)
    present[lengths] = True
    pairs = lengths[(2 * lengths >= size) & (lengths < size)]
    found = [np.stack([pairs, size - pairs, 0 * pairs], axis=1)[present[size - pairs]]]
    for a in lengths.tolist():
        rest = size - a
        b = lengths[(lengths < rest) & (2 * lengths >= rest)]
        b = b[present[rest - b]]
        if len(b):
            some = b[np.unique(np.linspace(0, len(b) - 1, PATTERNS_PER_LENGTH).astype(np.int64))]
            found.append(np.stack([np.full(len(some), a), some, rest - some], axis=1))
    return np.unique(-np.sort(-np.concatenate(found), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern, 0 or more, so that the squared difference to `counts` (pieces by length) is least.

    A length weighs by its size: short pieces that stay over are easy to place later. Solved by accelerated projected
    gradient descent.
    """
    wanted = counts.astype(float)
    used = np.bincount(patterns.ravel(), minlength=len(counts)).astype(float)
    weight = (np.arange(len(counts)) / len(counts)) ** 2
    step = 1 / (weight * used)[patterns].sum(axis=1)
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(FIT_TURNS):
        over = sum(np.bincount(patterns[:, k], weights=ahead, minlength=len(counts)) for k in range(3)) - wanted
        after = np.maximum(ahead - step * (weight * over)[patterns].sum(axis=1), 0)
        quicker = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = after + (pace - 1) / quicker * (after - repeats)
        repeats, pace = after, quicker
    return repeats


class Places:
    """Where pieces go, as rows (length, first rank, copies, sequences, first sequence, offset).

    `copies` pieces of the length with following ranks stand side by side in each of `sequences` following sequences.
    """

    def __init__(self, counts: np.ndarray):
        self.left, self.rank, self.rows, self.sequences = counts.copy(), np.zeros(len(counts), np.int64), [], 0

    def put(self, content: list[tuple[int, int]], times: int) -> None:
        """Fill `times` new sequences, each with these (length, copies)."""
        offset = 0
        for length, copies in content:
            self.rows.append((length, int(self.rank[length]), copies, times, self.sequences, offset))
            self.rank[length] += copies * times
            self.left[length] -= copies * times
            offset += length * copies
        self.sequences += times


def pack_residual(counts: np.ndarray, size: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Contents (length, copies) and how many sequences hold them: longest pieces first, each where the least room stays.

    Sequences of equal content are one entry, so the work does not grow with the number of pieces.
    """
    rooms: list[int] = []  # the different amounts of room left, in order
    with_room: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}
    done = []

    def keep(content: list[tuple[int, int]], times: int, room: int) -> None:
        if not room:
            done.append((content, times))
        elif room in with_room:
            with_room[room].append((content, times))
        else:
            insort(rooms, room)
            with_room[room] = [(content, times)]

    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                content, times = with_room[room].pop()
                if not with_room[room]:
                    del with_room[room], rooms[at]
            else:
                room, content, times = size, [], n
            copies = min(room // length, n)
            filled = min(times, n // copies)
            keep([*content, (length, copies)], filled, room - length * copies)
            if filled < times and content:
                keep(content, times - filled, room)
            n -= filled * copies
    return done + [entry for room in rooms for entry in with_room[room]]


def plan_places(counts: np.ndarray, size: int) -> Places:
    """Places for all pieces; counts[n] is the number of pieces of length n, up to `size`."""
    places = Places(counts)
    if counts[size]:
        places.put([(size, 1)], int(counts[size]))
    patterns = fill_patterns(np.flatnonzero(places.left[1:]) + 1, size)
    repeats = np.rint(fit_repeats(patterns, places.left)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)].tolist():
        lengths, copies = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        times = min(int(repeats[k]), int((places.left[lengths] // copies).min()))
        if times:
            places.put(list(zip(lengths.tolist(), copies.tolist(), strict=True)), times)
    for content, times in pack_residual(places.left, size):
        places.put(content, times)
    return places


def pack(pieces: DataFrame, size: int = 2048, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, their place in sequences of at most `size` tokens.

    `length` is a piece's number of tokens, from 1 to `size`. Every row gets a place of its own, repeated rows and null keys
    too, and the pieces of a sequence follow each other without gaps from 0. `pieces` is read twice, so it should be a
    stored table. The driver sees one count per length. Columns named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    most = pieces.groupBy("length").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in most.collect():  # at most `size` rows
        counts[row["length"]] = row["n"]
    places = plan_places(counts, size)
    table = np.array(sorted(places.rows), np.int64).reshape(-1, 6)
    shared = spark.sparkContext.broadcast(table)

    # Pieces of a common length are ranked in many parts, each after the ones before it.
    parts = int(-(-counts.max() // RANKED_TOGETHER)) or 1
    part = F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int")
    dealt = pieces.withColumn("_part", part)
    sizes = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*key)) - 1
    ranked = dealt.withColumn("_rank", within).join(sizes.select("length", "_part", before.alias("_before")), ["length", "_part"])
    ranked = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_before")).alias("_rank"))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, copies, _, sequence, offset = shared.value.T
        span = int(first.max(initial=0)) + 1
        for batch in batches:
            n, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_rank"))
            # Places are ordered by length, then first rank: look for the last one that starts at or before the rank.
            order = length * span + first
            at = np.searchsorted(order, n * span + np.minimum(rank, span - 1), "right") - 1
            past = rank - first[at]
            yield pa.record_batch([*(batch.column(c) for c in schema.names[:-2]), pa.array(sequence[at] + past // copies[at]),
                                   pa.array(offset[at] + past % copies[at] * n)], schema.names)

    return ranked.mapInArrow(run, schema)


def packed_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """`pack` over `pieces` stored first, for pieces that are costly to compute."""
    return pack(Scratch(pieces.sparkSession).write(pieces, "pieces"), size)


def join_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, from packed pieces with their `ids`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, cast('' AS binary), (a, p) -> concat(a, p.ids))").alias("ids"))
