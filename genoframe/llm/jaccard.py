"""Groups of documents whose sets of five-word shingles are nearly equal, by an exact set-similarity join.

Sets are put in one global order, rarest shingles first, and indexed by their first quarter: two sets with a Jaccard
similarity of 0.75 must share a shingle there. Index lists are cut into blocks of similar set size, and a posting meets
only blocks and positions from which enough common shingles can still follow. Relations between sets save most of the
rest: equal sets are answered once, sets found similar to the same set are one group already, and a pair whose overlaps
with a common neighbour settle its own overlap is answered from those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.components import connected_components
from genoframe.llm.scratch import Scratch
from genoframe.llm.text import NOT_BLANK, shingles, words_of

# Two sets of sizes m and n are linked if their overlap is at least 3 (m + n) / 7, which is a similarity of 0.75.
# A shingle in at least one document of this many counts as common and goes to the end of the global order.
COMMON = 1000
# Each set also has this many bits, or twice its size if that is more. Shingles flip theirs, so two sets differ in at
# least as many shingles as bits.
PARITY_BITS = 2048
# Linked sets share at least this many of their first shingles (fewer if they are small), for which the indexed part of
# a set is that much longer.
SHARED_FIRST = 8
# Leaders that each index list is compared with in the first turns, before what is left is compared in full.
LEADERS = (8, 48)
# Texts are worked on in slices of this many bytes.
SLICE_BYTES = 1 << 19
# Bytes that travel to Python at once where a row holds whole sets.
SETS_TOGETHER = 4 << 20
# Bits of the filter that tells which documents may have a partner.
FILTER_BITS = 1 << 23


def common_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the shingles that at least one document in COMMON holds, and their document counts.

    Every document is counted. A batch reports the shingles that are common within it; at most COMMON times the mean
    set size of them can exist, which bounds what the driver gets.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.concatenate([np.zeros(0, np.uint64), *(shingles(words)[1] for _, _, words in words_of(batch.column("text"), NOT_BLANK, SLICE_BYTES))])
            value.sort()  # in place; only what is common takes further memory
            apart = max(2, len(batch) // COMMON) - 1
            often = np.unique(value[apart:][value[apart:] == value[:-apart]])
            times = np.searchsorted(value, often, "right") - np.searchsorted(value, often)
            yield pa.record_batch([pa.array(often.view(np.int64)), pa.array(times)], ["shingle", "n"])

    least = max(3, documents.count() // COMMON)
    found = (documents.select("text").mapInArrow(count, "shingle long, n long")
             .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow())
    value = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(value)
    return value[order], found["n"].to_numpy()[order]


def index_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, n, s1, s2, rare, prefix): set size, two hashes of the whole set, its first shingles in the global order,
    and how many of those are not common."""
    common, times = common_shingles(documents)
    shared = documents.sparkSession.sparkContext.broadcast((np.append(common, ~np.uint64(0)), np.append(times, 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, times = shared.value
        for batch in batches:
            for i, j, words in words_of(batch.column("text"), NOT_BLANK, SLICE_BYTES):
                row, value = shingles(words)
                n = np.bincount(row, minlength=j - i)
                ends = np.append(0, np.cumsum(n))
                sums = [np.append(np.uint64(0), np.cumsum(v, dtype=np.uint64)) for v in (value, value * (value >> np.uint64(31) | np.uint64(1)))]
                s1, s2 = ((s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums)
                at = np.searchsorted(common, value)
                weight = np.where(common[at] == value, times[at], 0)
                if weight.any():
                    order = np.lexsort((weight, row))
                    value, weight = value[order], weight[order]
                needed = (3 * n + 3) // 4
                length = n - needed + np.minimum(needed, SHARED_FIRST)
                first = np.arange(len(value)) - ends[row] < length[row]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(value[first].view(np.int64)))
                rare = np.bincount(row[weight == 0], minlength=j - i)
                yield pa.record_batch([batch.column("doc_id")[i:j], pa.array(n), pa.array(s1), pa.array(s2), pa.array(rare), lists],
                                      ["doc_id", "n", "s1", "s2", "rare", "prefix"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, s1 long, s2 long, rare long, prefix array<long>")


def _shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle, those whose shingle stands in another row too."""
    held, matched = None, False
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        value = rows.column("shingle").to_numpy()
        equal = value[1:] == value[:-1]
        keep = np.append(equal, False) | np.append(False, equal)
        keep[0] |= matched
        held, matched = rows.slice(len(rows) - 1), bool(keep[-1])
        yield rows.slice(0, len(rows) - 1).filter(pa.array(keep[:-1]))
    if matched:
        yield held


def shared_postings(index: DataFrame) -> DataFrame:
    """(shingle, doc_id, n, left, block) of every prefix shingle that several documents have there.

    `left` is how many shingles of the set are not before it, `block` the set's size class; classes of linked sets are at
    most one apart. Rare shingles meet in one shuffle; common ones are shared anyway and take no part in it.
    """
    every = index.where("n > 0").select("doc_id", "n", "rare", F.posexplode("prefix").alias("position", "shingle"))
    columns = ["shingle", "doc_id", "n", (F.col("n") - F.col("position")).alias("left"),
               F.floor(F.log(1.34, F.col("n"))).cast("int").alias("block")]
    rare = every.where("position < rare").select(*columns)
    shared = rare.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_shared_shingles, rare.schema)
    return shared.unionByName(every.where("position >= rare").select(*columns))


def _parity(shingles: np.ndarray) -> bytes:
    bits = max(PARITY_BITS, 1 << (2 * len(shingles)).bit_length())
    return np.packbits(np.bincount(shingles % np.uint64(bits), minlength=bits) & 1).tobytes()


def _least_difference(x: bytes, y: bytes) -> int:
    """Shingles that two sets differ in at least; the longer row of bits is folded to the length of the other."""
    a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    while len(a) != len(b):
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def whole_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles, parity) of the documents in `wanted`: sorted 64-bit hashes as bytes, and the set's parity bits.

    A filter of fixed size, made from the wanted ids, keeps most other texts out of the work; the join is exact.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in wanted.groupBy(F.bitmap_bucket_number(place + 1).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("b")).collect():
        bits[(r["k"] - 1) * 4096:r["k"] * 4096] = np.frombuffer(r["b"], np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((shared.value[place >> 3] >> (place & 7)) & 1 == 1))
            for i, j, words in words_of(batch.column("text"), NOT_BLANK, SLICE_BYTES):
                row, value = shingles(words)
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=j - i))) * 8
                sets = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(value)])
                parity = [_parity(value[a:b]) for a, b in zip(ends[:-1] // 8, ends[1:] // 8, strict=True)]
                yield pa.record_batch([batch.column("doc_id")[i:j], sets, pa.array(parity, pa.binary())], ["doc_id", "shingles", "parity"])

    found = documents.select("doc_id", "text", place.alias("place")).mapInArrow(run, "doc_id long, shingles binary, parity binary")
    return found.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def overlaps(pairs: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs with `overlap`, the number of shingles that documents a and b share; without pairs whose parity bits show
    that they differ too much to be linked. Those are stored first, so that the bits leave the disk before sets move."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
                both.sort(kind="stable")
                counts.append(int((both[1:] == both[:-1]).sum()))
            kept = [batch.column(c) for c in ("a", "b", "na", "nb")]
            yield pa.record_batch([*kept, pa.array(counts, pa.int64())], ["a", "b", "na", "nb", "overlap"])

    def differ_little(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.array([_least_difference(x.as_py(), y.as_py()) for x, y in zip(batch.column("x"), batch.column("y"), strict=True)], np.int64)
            size = batch.column("na").to_numpy() + batch.column("nb").to_numpy()
            yield batch.select(["a", "b", "na", "nb"]).filter(pa.array(7 * least <= size))

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col(column).alias("x")), "a")
                .join(sets.select(F.col("doc_id").alias("b"), F.col(column).alias("y")), "b").select("a", "b", "na", "nb", "x", "y"))

    near = scratch.write(with_both(pairs, "parity").mapInArrow(differ_little, "a long, b long, na long, nb long"), "near-pairs", SETS_TOGETHER)
    found = with_both(near, "shingles").mapInArrow(run, "a long, b long, na long, nb long, overlap long")
    found = scratch.write(found, "overlaps", SETS_TOGETHER)
    scratch.drop(near)
    return found


def similar(overlap: Column) -> Column:
    return 7 * overlap >= 3 * (F.col("na") + F.col("nb"))


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct (a, b, na, nb) of postings in one list and neighbouring size blocks that can still reach the overlap.

    Postings of `right` are looked up in their own size block and the two beside it; of the rest of a list nothing is read.
    """
    x = left.select("shingle", "block", *[F.col(c).alias(f"{c}_x") for c in ("doc_id", "n", "left", "component")])
    y = right.withColumn("block", F.explode(F.array(*[F.col("block") + k for k in (-1, 0, 1)])))
    reach = 7 * F.least("left_x", "left") >= 3 * (F.col("n_x") + F.col("n"))
    first = F.col("doc_id_x") < F.col("doc_id")
    return (x.join(y, ["shingle", "block"]).where(reach & (F.col("component_x") != F.col("component")))
            .select(F.least("doc_id_x", "doc_id").alias("a"), F.greatest("doc_id_x", "doc_id").alias("b"),
                    F.when(first, F.col("n_x")).otherwise(F.col("n")).alias("na"),
                    F.when(first, F.col("n")).otherwise(F.col("n_x")).alias("nb")).distinct())


def _settled(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """`pairs` with `least` and `most` common shingles, as far as overlaps with a common neighbour tell.

    For a neighbour z: |x & y| is at least |x & z| + |y & z| - |z| and at most the smaller of the two plus what both
    have outside z.
    """
    both = known.select(F.col("a").alias("doc"), F.col("b").alias("z"), F.col("na").alias("n"), F.col("nb").alias("nz"), "overlap").unionByName(
        known.select(F.col("b").alias("doc"), F.col("a").alias("z"), F.col("nb").alias("n"), F.col("na").alias("nz"), "overlap"))
    # Each document's most similar tested neighbour is the one to derive from.
    best = both.groupBy("doc").agg(F.max_by(F.struct("z", "nz", "overlap"), F.struct("overlap", F.negative("z"))).alias("t"))
    x, y = (best.select(F.col("doc").alias(c), F.col("t").alias(f"t{c}")) for c in "ab")
    joined = pairs.join(x, "a", "left").join(y, "b", "left")
    ox, oy = F.col("ta.overlap"), F.col("tb.overlap")
    same = F.col("ta.z") == F.col("tb.z")
    return joined.select("a", "b", "na", "nb",
                         F.when(same, ox + oy - F.col("ta.nz")).otherwise(0).alias("least"),
                         F.when(same, F.least(ox, oy) + F.least(F.col("na") - ox, F.col("nb") - oy))
                         .otherwise(F.least("na", "nb")).alias("most"))


def list_leaders(placed: DataFrame, count: int, turn: int) -> DataFrame:
    """(shingle, block, leaders, low, high): up to `count` postings of every index list, one from each slice of its
    documents by hash, and the smallest and largest component in the list."""
    order = F.xxhash64("doc_id", F.lit(turn))
    slices = placed.groupBy("shingle", "block", F.pmod(order, F.lit(count)).alias("slice")).agg(
        F.min_by(F.struct("doc_id", "n", "left", "component"), order).alias("leader"),
        F.min("component").alias("low"), F.max("component").alias("high"))
    return slices.groupBy("shingle", "block").agg(F.collect_list("leader").alias("leaders"), F.min("low").alias("low"), F.max("high").alias("high"))


def group_similar(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): component_id is the smallest doc_id reachable through links.

    Shingles are five consecutive words (anything between blanks, A-Z lower-cased), or all words of a shorter text. A
    null or empty text has none and stands alone, as does a row without doc_id. Repeated rows are returned each.
    """
    scratch = Scratch(documents.sparkSession)
    indexed = scratch.write(index_sets(documents), "indexed-sets")
    index = scratch.write(indexed.drop("prefix", "rare"), "sets")
    same = ["n", "s1", "s2"]
    classes = scratch.write(index.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "classes")
    every = scratch.write(shared_postings(indexed), "shared-postings")
    scratch.drop(indexed)
    smallest_partner = F.ceil(0.75 * F.col("n"))
    enough = (every.groupBy("doc_id", "n").count().where(F.col("count") >= F.least(F.lit(SHARED_FIRST), F.ceil(0.75 * smallest_partner)))
              .join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"))
    postings = scratch.write(every.join(enough, "doc_id", "left_semi").distinct(), "postings")
    scratch.drop(every)
    sets = scratch.write(whole_sets(documents, postings.select("doc_id").distinct()), "whole-sets", SETS_TOGETHER)
    tested, links, groups = None, None, None
    for turn in range(len(LEADERS) + 1):
        placed = postings.withColumn("component", F.col("doc_id")) if groups is None else (
            postings.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
        # Every posting first meets a few leaders of its list and size block, others in each turn. What is linked to a
        # leader needs no further comparison within the group.
        leaders = list_leaders(placed, LEADERS[min(turn, len(LEADERS) - 1)], turn)
        if turn < len(LEADERS):
            against = leaders.where("low != high").select("shingle", "block", F.inline("leaders"))
            pairs = _pairs(placed, against)
        else:  # what is still outside the group of most leaders is compared with the whole list
            main = (leaders.select("shingle", "block", F.explode("leaders.component").alias("component"))
                    .groupBy("shingle", "block").agg(F.mode("component", True).alias("main")))
            outside = placed.join(main, ["shingle", "block"]).where("component != main").drop("main")
            # Groups that meet only across the border of two size blocks.
            above = main.select("shingle", (F.col("block") - 1).alias("block"), F.col("main").alias("next"))
            border = main.join(above, ["shingle", "block"]).where("main != next").select("shingle", "block")
            pairs = _pairs(placed, outside).unionByName(_pairs(placed, placed.join(border, ["shingle", "block"], "left_semi"))).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
            bounded = scratch.write(_settled(pairs, tested), "bounded")
            sure = bounded.where(similar(F.col("least"))).select("a", "b", "na", "nb", F.col("least").alias("overlap"))
            open_pairs = bounded.where(similar(F.col("most")) & ~similar(F.col("least"))).select("a", "b", "na", "nb")
            checked = overlaps(open_pairs, sets, scratch)
            new_links = sure.unionByName(checked.where(similar(F.col("overlap")))).select("a", "b")
        else:
            checked = overlaps(pairs, sets, scratch)
            new_links = checked.where(similar(F.col("overlap"))).select("a", "b")
        tested = checked if tested is None else tested.unionByName(checked)
        links = new_links if links is None else links.unionByName(new_links)
        groups = connected_components(links, scratch)
    named = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").withColumn(
        "first", F.coalesce("component", "first"))
    return (index.join(named.select(*same, "first"), same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id")))
