"""Hard negatives for contrastive training: vectors of another class that score close to an anchor's own positives.

Anchors are dealt into slices and each slice is clustered by angle. Within a block of candidates every cluster sorts one
list by the highest score that its members could reach, from the angle between candidate and cluster centre. All members
walk that list and stop as soon as no later entry can matter to them; the bound makes the result exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoframe.llm.scratch import Scratch

# Anchors of a slice and candidates of a block; a task holds one of each.
SLICE_ROWS, BLOCK_ROWS = 2048, 16384
ANCHORS_PER_CLUSTER = 64
CLUSTER_TURNS = 8
# Candidates scored between two looks at the bound.
WALK_STEP = 1024


def usable(embeddings: DataFrame, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that take part: label and vector present, all components finite.

    Components are floor(scale * x), so scores are whole numbers and the same on every machine. An id has one row: the
    smallest by label and vector.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = embeddings.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("double"))
    return rows.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row")) \
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of `width` columns; shorter ones end in zeros."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def cluster(vectors: np.ndarray) -> np.ndarray:
    """A cluster number for each vector, from a few turns of k-means on directions."""
    directions = unit(vectors)
    centres = directions[:: ANCHORS_PER_CLUSTER]
    for _ in range(CLUSTER_TURNS):
        nearest = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        filled = np.linalg.norm(sums, axis=1) > 0
        centres = np.where(filled[:, None], unit(sums), centres)
    return np.argmax(directions @ centres.T, axis=1)


def reach(candidates: np.ndarray, norms: np.ndarray, members: np.ndarray) -> np.ndarray:
    """For each candidate the highest score that a member of unit length could have with it.

    Between candidate and member lies at least the angle between candidate and centre less the widest member's.
    """
    directions = unit(members)
    centre = unit(directions.sum(axis=0, keepdims=True))[0]
    widest = np.arccos(np.clip(directions @ centre, -1, 1).min())
    angle = np.arccos(np.clip(candidates @ centre / np.maximum(norms, 1e-300), -1, 1))
    return norms * np.cos(np.maximum(angle - widest - 1e-6, 0))


def best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n highest scores of each row with their ids, ties by smaller id; -inf stands for none."""
    order = np.lexsort((ids, -scores), axis=1)[:, :n]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def walk(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same: bool, n: int, least: np.ndarray,
         most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n best rows of a block for each anchor and score range [least, most]: scores and ids, -inf for none.

    `same` asks for rows of the anchor's own label other than itself, else for rows of other labels. least and most hold
    one column per range.
    """
    count, ranges = least.shape
    scores, ids = np.full((count, ranges, n), -np.inf), np.zeros((count, ranges, n), np.int64)
    norms = np.linalg.norm(rows["vector"], axis=1)
    lengths = np.linalg.norm(anchors["vector"], axis=1)
    for number in np.unique(anchors["cluster"]):
        members = np.flatnonzero(anchors["cluster"] == number)
        bound = reach(rows["vector"], norms, anchors["vector"][members])
        shared = np.argsort(-bound, kind="stable")
        for at in range(0, len(shared), WALK_STEP):
            # An entry matters while it can reach a range's lower end and is not below the n found there.
            needed = np.maximum(scores[members, :, -1], least[members]).min(axis=1)
            highest = lengths[members] * bound[shared[at]]
            members = members[highest + 1e-9 * np.abs(highest) + 1e-6 >= needed]
            if not len(members):
                break
            chunk = shared[at:at + WALK_STEP]
            found = anchors["vector"][members] @ rows["vector"][chunk].T
            own = anchors["label"][members, None] == rows["label"][chunk]
            allowed = own & (anchors["id"][members, None] != rows["id"][chunk]) if same else ~own
            chunk_ids = np.broadcast_to(rows["id"][chunk], found.shape)
            for r in range(ranges):
                lowest = np.maximum(least[members, r], scores[members, r, -1])
                fits = allowed & (found >= lowest[:, None]) & (found <= most[members, r, None])
                hit = np.flatnonzero(fits.any(axis=1))
                if len(hit):
                    who = members[hit]
                    scores[who, r], ids[who, r] = best(
                        np.concatenate([scores[who, r], np.where(fits[hit], found[hit], -np.inf)], axis=1),
                        np.concatenate([ids[who, r], chunk_ids[hit]], axis=1), n)
    return scores, ids


def _columns(table: pa.Table, width: int) -> dict[str, np.ndarray]:
    plain = {c: table.column(c).to_numpy() for c in table.column_names if c in ("id", "label", "cluster")}
    return plain | {"vector": matrix(table.column("vector"), width)}


def _width(*tables: pa.Table) -> int:
    return max(pc.max(pc.list_value_length(t.column("vector"))).as_py() or 0 for t in tables)


def _meet(anchors: DataFrame, rows: DataFrame, slices: int, blocks: int, work: Callable, schema: str) -> DataFrame:
    """Bring every slice of anchors together with every block of rows, each pair in a group of its own."""
    left = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = rows.withColumn("block", _deal("id", blocks)).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return left.groupBy("slice", "block").cogroup(right.groupBy("slice", "block")).applyInArrow(work, schema)


def _deal(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _clustered(anchors: pa.Table) -> pa.Table:
    numbers = cluster(matrix(anchors.column("vector"), _width(anchors)))
    return anchors.append_column("cluster", pa.array(numbers, pa.int64()))


def mine_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, margin: int = 80,
                   scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from `embeddings` (vec_id, embedding, label).

    Anchors are the rows whose vec_id is divisible by `every`. An anchor's positives are its best rows of the same label,
    its negatives the best rows of other labels that score at least `margin` hundredths of the positive and not above
    it. Scores are inner products of components floor(scale * x); ties go to the smaller vec_id. Fewer rows are returned
    where fewer fit. Rows with a null label, id or vector, or with a null or non-finite component, take no part; of several rows
    under one vec_id the smallest by label and vector counts, and a shorter vector counts as one that ends in zeros. Scores are exact up to 2**53.
    """
    scratch = Scratch(embeddings.sparkSession)
    rows = scratch.write(usable(embeddings, scale), "vectors")
    total, n_anchors = rows.agg(F.count("*"), F.count_if(F.col("id") % every == 0)).first()
    slices, blocks = -(-n_anchors // SLICE_ROWS) or 1, -(-total // BLOCK_ROWS) or 1
    dealt = rows.where(F.col("id") % every == 0).withColumn("slice", _deal("id", slices))
    anchors = scratch.write(dealt.groupBy("slice").applyInArrow(
        _clustered, "id long, label long, vector array<double>, slice int, cluster long"), "anchors")

    def near(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width = _width(anchors, rows)
        a, b = _columns(anchors, width), _columns(rows, width)
        free = np.full((len(a["id"]), 1), np.inf)
        scores, ids = walk(a, b, True, positives, -free, free)
        who, _, place = np.nonzero(scores > -np.inf)
        return pa.table({"anchor_id": a["id"][who], "positive_id": ids[who, 0, place], "positive_score": scores[who, 0, place].astype(np.int64)})

    def first(found: DataFrame, keys: list[str], name: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    pairs = _meet(anchors, rows, slices, blocks, near, "anchor_id long, positive_id long, positive_score long")
    pairs = scratch.write(first(pairs, ["anchor_id"], "positive", positives).drop("rank"), "positives")
    wanted = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("positive_score", "positive_id")), False).alias("wanted"))

    def hard(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width = _width(anchors, rows)
        a, b = _columns(anchors, width), _columns(rows, width)
        lists = anchors.column("wanted").combine_chunks()
        places = np.arange(positives) < lists.value_lengths().to_numpy()[:, None]
        most, ids_of = np.full(places.shape, -np.inf), np.zeros(places.shape, np.int64)
        most[places] = lists.flatten().field("positive_score").to_numpy()
        ids_of[places] = lists.flatten().field("positive_id").to_numpy()
        least = np.where(places, np.ceil(margin * np.where(places, most, 0) / 100), np.inf)
        scores, ids = walk(a, b, False, negatives, least, most)
        who, which, place = np.nonzero(scores > -np.inf)
        return pa.table({"anchor_id": a["id"][who], "positive_id": ids_of[who, which], "negative_id": ids[who, which, place],
                         "positive_score": most[who, which].astype(np.int64), "negative_score": scores[who, which, place].astype(np.int64)})

    found = _meet(anchors.join(wanted, "id"), rows, slices, blocks, hard,
                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
