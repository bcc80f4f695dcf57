"""Counts and likelihood sums per reference position, added up in one pass over sorted reads.

Reads move once, to the task that owns the stretch of reference they lie on. There each position is finished before the
next stretch begins, so that neither single bases nor half-finished positions are shuffled, spilled or stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions import seq as S
from genoframe.functions.cigar import walk_expr
from genoframe.operators.reference import BIN

LETTERS = "ACGT"
TILE = 5000  # reference positions that one stretch has
READS = 2000  # reads looked at together
SLICES = 8  # parts of the read groups, so that a stretch crowded in many of them keeps several tasks busy
BINS = TILE // BIN  # bins of the reference that a stretch has
OTHER, ABSENT = 4, 5  # kinds of read bases behind the four letters: any other letter, and no sequence at all
KINDS = 6
KIND_OF = np.full(256, OTHER)
for _i, _letter in enumerate(LETTERS):
    KIND_OF[[ord(_letter), ord(_letter.lower())]] = _i
UPPER = np.array([ord(chr(c).upper()) if c < 128 else c for c in range(256)], np.uint8)
NO_REFERENCE, PAST_END = 0, 1  # instead of a reference letter

LOCUS = ("rg_id string, contig string, ref_pos bigint, ref_base string, depth int, n_a int, n_c int, n_g int, n_t int, n_n int, n_fwd int, n_rev int, "
         "n_del int, mean_q double, rms_mapq double, fwd_by_base array<int>, s_true array<bigint>, s_err array<bigint>, s_het array<bigint>, seen int")


def _micro_log10(p: np.ndarray) -> np.ndarray:
    """1e6 * log10(p) rounded half away from zero."""
    x = 1e6 * np.log10(p)
    return np.trunc(x + np.copysign(0.5, x))


_ERROR = 10.0 ** (-np.maximum(np.arange(256), 1) / 10)
BY_QUALITY = np.stack([_micro_log10(1 - _ERROR), _micro_log10(_ERROR / 3), _micro_log10(((1 - _ERROR) + _ERROR / 3) / 2)])

# Columns of the sums of a position.
BASES, FORWARD, TRUE, ERR, HET = (slice(KINDS * i, KINDS * (i + 1)) for i in range(5))
SEEN, DELETED, QUALITY, MAPQ2, REFERENCE = range(5 * KINDS, 5 * KINDS + 5)
WIDTH = 5 * KINDS + 5


class Text:
    """Bytes of a string column, looked up by row and place."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        self.start, self.size = starts[:-1], np.diff(starts)
        data = column.buffers()[2]
        self.data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.known = column.is_valid().to_numpy(zero_copy_only=False)

    def at(self, row: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The byte there, 0 outside the text."""
        found = np.zeros(len(row), np.uint8)
        inside = (place >= 0) & (place < self.size[row])
        found[inside] = self.data[self.start[row[inside]] + place[inside]]
        return found


def numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).fill_null(0).to_numpy()


# Stretches of aligned or deleted bases of a parsed CIGAR. A deletion has no place in the read, as its negative `q` tells.
PARTS = f"""transform(filter({walk_expr()}, w -> w.op in ('M', '=', 'X', 'D') and w.len > 0),
    w -> named_struct('len', w.len, 'q', if(w.op = 'D', -w.len, w.q), 'r', w.r))"""


def aligned(reads: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, offset in the read, reference position and whether it is deleted, of every base in the column `parts`."""
    parts = reads.column("parts")
    flat = parts.flatten()
    size, q, r = (flat.field(c).to_numpy().astype(np.int64) for c in ("len", "q", "r"))
    row = np.repeat(np.repeat(np.arange(len(reads)), parts.value_lengths().to_numpy()), size)
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return row, np.repeat(q, size) + step, numbers(reads, "pos")[row] + np.repeat(r, size) + step, np.repeat(q < 0, size)


# The reference letters at positions under some reads, given the row of each read: NO_REFERENCE, PAST_END or a character.
Letters = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def _own_letters(reads: pa.RecordBatch, row: np.ndarray, ref_pos: np.ndarray) -> np.ndarray:
    """Reference letters from the column `ref_seq`."""
    reference = Text(reads.column("ref_seq"))
    letter = UPPER[reference.at(row, ref_pos - np.maximum(numbers(reads, "pos")[row], 1))]
    return np.where(reference.known[row] & (ref_pos >= 1), np.maximum(letter, PAST_END), NO_REFERENCE)


def _sums(reads: pa.RecordBatch, stretch: np.ndarray, min_base_q: int, letters: Letters) -> tuple[np.ndarray, np.ndarray]:
    """Sorted places (number of the stretch * TILE + offset) that `reads` cover, and the sums of each."""
    row, o, ref_pos, deleted = aligned(reads)
    offset = ref_pos - 1 - numbers(reads, "tile")[row] * TILE
    own = (offset >= 0) & (offset < TILE)
    row, o, ref_pos, deleted = row[own], o[own], ref_pos[own], deleted[own]
    places, cell = np.unique(stretch[row] * TILE + offset[own], return_inverse=True)
    sums = np.zeros((len(places), WIDTH))

    np.maximum.at(sums[:, REFERENCE], cell, letters(reads, row, ref_pos))

    counted = reads.column("counted").to_numpy(zero_copy_only=False)[row]
    sums[:, DELETED] = np.bincount(cell[deleted & counted], minlength=len(places))
    sums[:, SEEN] = np.bincount(cell[~deleted], minlength=len(places))
    quality = Text(reads.column("qual")).at(row, o).astype(np.int64) - 33
    good = ~deleted & counted & (quality >= min_base_q)
    row, o, cell, quality = row[good], o[good], cell[good], quality[good]
    bases = Text(reads.column("seq"))
    kind = cell * KINDS + np.where(bases.known[row], KIND_OF[bases.at(row, o)], ABSENT)
    forward = (numbers(reads, "flag")[row] & S.REVERSE) == 0

    def by_kind(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, weights, len(places) * KINDS).reshape(-1, KINDS)

    sums[:, BASES], sums[:, FORWARD] = by_kind(kind), by_kind(kind[forward])
    for columns, value in zip((TRUE, ERR, HET), BY_QUALITY, strict=True):
        sums[:, columns] = by_kind(kind, value[quality])
    sums[:, QUALITY] = np.bincount(cell, quality, len(places))
    sums[:, MAPQ2] = np.bincount(cell, numbers(reads, "mapq")[row].astype(float) ** 2, len(places))
    return places, sums


def _rows(rg_id: pa.Array, contig: pa.Array, ref_pos: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    def whole(x: np.ndarray) -> pa.Array:
        return pa.array(x.astype(np.int32))

    def by_letter(columns: slice, dtype: type) -> pa.Array:
        values = sums[:, columns][:, :len(LETTERS)].astype(dtype).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, len(LETTERS), dtype=np.int32)), pa.array(values))

    letters = pa.array([None, "", *map(chr, range(2, 256))])
    bases, depth = sums[:, BASES], sums[:, BASES].sum(axis=1)
    forward, none = sums[:, FORWARD].sum(axis=1), depth == 0
    mean = [sums[:, c] / np.maximum(depth, 1) for c in (QUALITY, MAPQ2)]
    columns = [rg_id, contig, pa.array(ref_pos), letters.take(pa.array(sums[:, REFERENCE].astype(np.int32))), whole(depth),
               *(whole(bases[:, k]) for k in range(OTHER + 1)), whole(forward), whole(depth - forward), whole(sums[:, DELETED]),
               pa.array(mean[0], mask=none), pa.array(np.sqrt(mean[1]), mask=none), by_letter(FORWARD, np.int32),
               *(by_letter(c, np.int64) for c in (TRUE, ERR, HET)), whole(sums[:, SEEN])]
    return pa.record_batch(columns, [c.split()[0] for c in LOCUS.split(", ")])


def _add_up(batches: Iterator[tuple[pa.RecordBatch, Letters]], min_base_q: int) -> Iterator[pa.RecordBatch]:
    """Positions under reads that come stretch by stretch, one read group after the other."""
    # The last stretch of a batch may go on in the next one: its sums wait in `waiting` until another stretch begins.
    key, waiting = None, np.zeros((TILE, WIDTH))

    def finished() -> pa.RecordBatch:
        found = np.flatnonzero(waiting.any(axis=1))
        names = (pa.array([k], pa.string()).take(pa.array(np.zeros(len(found), np.int32))) for k in key[:2])
        return _rows(*names, key[2] * TILE + found + 1, waiting[found])

    def add(places: np.ndarray, sums: np.ndarray) -> None:
        at = places % TILE
        letter = np.maximum(waiting[at, REFERENCE], sums[:, REFERENCE])
        waiting[at] += sums
        waiting[at, REFERENCE] = letter

    for whole_batch, letters in batches:
        for start in range(0, len(whole_batch), READS):
            reads = whole_batch.slice(start, READS)
            codes = [reads.column(c).dictionary_encode().indices.fill_null(-1).to_numpy() for c in ("rg_id", "contig")] + [numbers(reads, "tile")]
            stretch = np.cumsum(np.append(0, np.any([c[1:] != c[:-1] for c in codes], axis=0)))
            first = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1]))
            places, sums = _sums(reads, stretch, min_base_q, letters)
            cuts = np.searchsorted(places, [TILE, stretch[-1] * TILE])
            keys = [tuple(reads.column(c)[int(first[i])].as_py() for c in ("rg_id", "contig", "tile")) for i in (0, -1)]
            if key is not None and key != keys[0]:
                yield finished()
                waiting[:] = 0
            key = keys[0]
            add(places[:cuts[0]], sums[:cuts[0]])
            if len(first) == 1:
                continue
            yield finished()
            waiting[:] = 0
            between = slice(cuts[0], cuts[1])
            read = pa.array(first[places[between] // TILE])
            tile = numbers(reads, "tile")[read.to_numpy()]
            yield _rows(reads.column("rg_id").take(read), reads.column("contig").take(read), tile * TILE + places[between] % TILE + 1, sums[between])
            key = keys[1]
            add(places[cuts[1]:], sums[cuts[1]:])
    if key is not None:
        yield finished()


def _tiles() -> Column:
    """The stretches that a read lies on."""
    return F.sequence(F.floor((F.col("pos") - 1) / TILE), F.floor((F.greatest("pos", "end") - 1) / TILE))


def loci(reads: DataFrame, min_base_q: int = 10) -> DataFrame:
    """One row per (rg_id, contig, ref_pos) under `reads`, which carry parsed CIGARs, `ref_seq` and `counted`.

    `seen` is the number of aligned bases of all reads; everything else is about reads with `counted` and bases of quality
    `min_base_q` or more. Arrays hold, for A, C, G, T in that order, forward counts and the sums over bases of that letter of
    micro-log10 of 1-e (s_true), e/3 (s_err) and ((1-e)+e/3)/2 (s_het), e being the error probability.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _add_up(((reads, _own_letters) for reads in batches), min_base_q)

    placed = reads.select("rg_id", "contig", "pos", "flag", "mapq", "seq", "qual", "ref_seq", "counted", F.expr(PARTS).alias("parts"), F.explode(_tiles()).alias("tile"))
    key = ["rg_id", "contig", "tile"]
    return placed.repartition(*key).sortWithinPartitions(*key).mapInArrow(add_up, LOCUS)


def _with_reference(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Letters]]:
    """Reads of each batch with the letters of their stretches, whose bins come before the reads."""
    key, text, known = None, np.zeros(TILE, np.uint8), np.zeros(2 * BINS, bool)
    for batch in batches:
        if not len(batch):
            continue
        is_read = batch.column("is_read").to_numpy(zero_copy_only=False)
        names, tile, part = batch.column("contig").dictionary_encode(), numbers(batch, "tile"), numbers(batch, "slice")
        codes = [names.indices.fill_null(-1).to_numpy(), tile, part]
        first = np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in codes], axis=0)))
        texts, bins = np.zeros((len(first), TILE), np.uint8), np.zeros((len(first), 2 * BINS), bool)
        for g, i in enumerate(first.tolist()):
            if key == (here := (batch.column("contig")[i].as_py(), tile[i], part[i])):
                texts[g], bins[g] = text, known
            key = here
        group = np.searchsorted(first, np.arange(len(batch)), "right") - 1
        place = numbers(batch, "pos") // BIN - tile * BINS  # of a bin, which is in the stretch or in the one before
        for i in np.flatnonzero(~is_read).tolist():
            bins[group[i], place[i] + BINS] = True
            letters = UPPER[np.frombuffer(batch.column("seq")[i].as_py().encode("latin-1", "replace")[:BIN], np.uint8)]
            if place[i] >= 0:
                texts[group[i], place[i] * BIN:place[i] * BIN + len(letters)] = letters
        text, known = texts[-1], bins[-1]
        reads = batch.filter(pa.array(is_read)).append_column("group", pa.array(group[is_read]))

        def letters_at(reads: pa.RecordBatch, row: np.ndarray, ref_pos: np.ndarray, texts: np.ndarray = texts, bins: np.ndarray = bins) -> np.ndarray:
            group, tile = numbers(reads, "group"), numbers(reads, "tile")
            start = (np.maximum(numbers(reads, "pos"), 1) - 1) // BIN - tile * BINS + BINS
            begins = (start < 0) | bins[group, np.clip(start, 0, 2 * BINS - 1)]
            letter = texts[group[row], ref_pos - 1 - tile[row] * TILE]
            return np.where(begins[row] & (ref_pos >= 1), np.maximum(letter, PAST_END), NO_REFERENCE)

        yield reads, letters_at


def distinct_loci(rows: DataFrame, without: DataFrame, ref_bins: DataFrame, min_base_q: int = 10) -> DataFrame:
    """The positions of `loci` under distinct `rows` that are not in `without`, all of them counted.

    `rows` may repeat; the column `row` tells which are equal. `without` has their columns rg_id, contig, pos, end and row. If
    rows have a column `read`, then `row` need only tell the rows of one read apart, and `without` has `read` in its place.
    Repeated rows, rows to leave out and the reference meet on the stretch they lie on, so that reads move only once.
    """
    read = "read" if "read" in rows.columns else "row"

    def placed(of: DataFrame, out: bool, *columns: Column | str) -> DataFrame:
        part = F.pmod(F.xxhash64("rg_id"), F.lit(SLICES)).cast("int").alias("slice")
        return of.select("contig", F.explode(_tiles()).alias("tile"), part, F.lit(True).alias("is_read"), "rg_id", F.col(read).alias("read"), F.lit(out).alias("out"), "pos", *columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _add_up(_with_reference(batches), min_base_q)

    # A stretch also learns which bins the one before it has: reads may begin there.
    stretch = F.floor(F.col("bin") / BINS)
    near = F.array(F.struct(stretch.alias("tile"), F.col("seq")), F.struct((stretch + 1).alias("tile"), F.lit("").alias("seq")))
    # Not dropDuplicates: Spark would not see that several uses of the positions can share one shuffle.
    bins = ref_bins.where("bin is not null and seq is not null").groupBy("contig", "bin").agg(F.min("seq").alias("seq"))
    bins = bins.select("contig", "bin", F.inline(near)).select(
        "contig", "tile", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"), F.lit(False).alias("is_read"),
        F.encode(F.col("bin").cast("string"), "utf-8").alias("read"), F.lit(False).alias("out"), (F.col("bin") * BIN).alias("pos"), "seq")
    reads = placed(rows, False, "row", "flag", "mapq", "seq", "qual", F.expr(PARTS).alias("parts"))
    key = ["contig", "tile", "slice"]
    met = reads.unionByName(placed(without, True), allowMissingColumns=True).unionByName(bins, allowMissingColumns=True).repartition(*key)
    order = [*key, "is_read", "rg_id"]
    same = Window.partitionBy(*order, "read").orderBy(F.desc("out"), "row")
    again = F.coalesce(F.lag("row").over(same) == F.col("row"), F.lit(False))
    kept = met.select("*", F.first("out").over(same).alias("_gone"), again.alias("_again")).where("not _gone and not _again").withColumn("counted", F.lit(True))
    return kept.drop("_gone", "_again", "read", "row", "out").sortWithinPartitions(*order).mapInArrow(add_up, LOCUS)
