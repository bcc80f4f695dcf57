"""Groups of nearly equal embeddings from a neighbour graph refined by NN-descent.

Every vector starts with neighbours from blocks of vectors that lie on the same side of random planes. Then neighbours of
neighbours are compared until no new link turns up and a sample's links, counted in full, are found. A list in which every neighbour is near
enough is saturated: the vectors of its group are then compared with the whole group, block by block, and the list goes on
behind the group with the nearest vectors outside it, so that a tight group still finds others close by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from genoframe.llm.components import connected_components
from genoframe.llm.scratch import Scratch

NEIGHBOURS = 10
TABLES = 6  # random arrangements that the first graph is made from
BLOCK = 64  # vectors compared with each other in an arrangement
GROUP_BLOCK = 512
SAMPLE = 500  # vectors whose links are counted in full to measure recall, at first
LINKED = 300  # vectors with links that the sample should hold; it is enlarged for them
MOST_SAMPLED = 32_000
IDLE_TURNS = 4  # turns without a new link after which a recall that is too low is an error
PAIR = "a long, b long, near double"


def unit(column: pa.Array) -> np.ndarray:
    """Rows of equally long vectors, scaled to length 1 in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """(id, kind, v, copies): one row per different vector that can have links; only equal kinds are compared."""
    v = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite & F.exists(v, lambda x: x != 0))
    return (good.groupBy(F.xxhash64("label", F.size("embedding")).alias("kind"), v.alias("v"))
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))


def _best(near: np.ndarray, ids: np.ndarray, group: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each row's nearest others in its group and outside it, and one more link of it, which ties large groups together."""
    k = min(NEIGHBOURS, near.shape[1] - 1)
    if k < 1:
        return
    own = group[:, None] == group
    row = np.repeat(np.arange(len(near)), k)
    for part in (own, ~own):
        there = np.where(part, near, -9)
        top = np.argpartition(-there, k - 1, axis=1)[:, :k]
        yield ids[row], ids[top.ravel()], there[row, top.ravel()]
    first = (near >= least).argmax(axis=1)
    row = np.flatnonzero(near[np.arange(len(near)), first] >= least)
    yield ids[row], ids[first[row]], near[row, first[row]]


def _batch(found: list) -> pa.RecordBatch:
    a, b, near = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    real = near > -2
    return pa.record_batch([pa.array(a[real]), pa.array(b[real]), pa.array(near[real])], ["a", "b", "near"])


def first_graph(points: DataFrame, least: float, seed: int = 1) -> DataFrame:
    """Pairs from blocks of neighbouring signatures in each of TABLES arrangements of `points` (with component)."""
    sides = max(1, int(np.log2(max(2, points.count() / BLOCK))))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("v").value_lengths().to_numpy()
            for dim in np.unique(size):
                part = batch.filter(pa.array(size == dim))
                planes = np.random.default_rng([seed, int(dim)]).normal(size=(int(dim), TABLES * sides))
                bits = (unit(part.column("v")) @ planes > 0).reshape(len(part), TABLES, sides)
                places = (bits << np.arange(sides)).sum(axis=2)
                yield pa.record_batch([part.column("id"), part.column("kind"), part.column("component"), part.column("v"),
                                       pa.FixedSizeListArray.from_arrays(pa.array(places.ravel()), TABLES).cast(pa.list_(pa.int64()))],
                                      ["id", "kind", "component", "v", "places"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kind, group, table = (batch.column(c).to_numpy() for c in ("id", "kind", "component", "arrangement"))
            border = np.flatnonzero(np.append(True, (kind[1:] != kind[:-1]) | (table[1:] != table[:-1])))
            found = []
            for i, j in zip(border, np.append(border[1:], len(ids)), strict=True):
                x = unit(batch.column("v").slice(i, j - i))
                for at in range(0, j - i, BLOCK):
                    at = max(0, min(at, j - i - BLOCK))
                    near = x[at:at + BLOCK] @ x[at:at + BLOCK].T
                    np.fill_diagonal(near, -9)
                    found.extend(_best(near, ids[i:j][at:at + BLOCK], group[i:j][at:at + BLOCK], least))
            yield _batch(found)

    placed = points.select("id", "kind", "component", "v").mapInArrow(sign, "id long, kind long, component long, v array<double>, places array<long>")
    order = ["arrangement", "kind", "place", F.xxhash64("id", "arrangement")]
    rows = placed.select("id", "kind", "component", "v", F.posexplode("places").alias("arrangement", "place"))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, PAIR)


def with_groups(rows: DataFrame, groups: DataFrame, key: str = "id", name: str = "component") -> DataFrame:
    """`rows` with the group of the vector in column `key`; a vector without links is a group of its own."""
    return (rows.join(groups.select(F.col("node").alias(key), F.col("component").alias(name)), key, "left")
            .withColumn(name, F.coalesce(name, key)))


def nearest_of(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b, near): the NEIGHBOURS nearest b of every a in its own group, and as many outside it."""
    order = Window.partitionBy("a", "own").orderBy(F.desc("near"), "b")
    once = pairs.groupBy("a", "b").agg(F.max("near").alias("near"))
    placed = with_groups(with_groups(once, groups, "a", "of_a"), groups, "b", "of_b").withColumn("own", F.expr("of_a = of_b"))
    return placed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEIGHBOURS).select("a", "b", "near")


def descend(graph: DataFrame, points: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Pairs among the neighbours of each vector, in either direction of the graph, with itself.

    Of the vectors that name one as neighbour, the nearest take part, as many as it names itself.
    """
    back = nearest_of(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "near"), groups)
    around = (graph.select("a", "b").unionByName(back.select("a", "b"))
              .unionByName(points.select(F.col("id").alias("a"), F.col("id").alias("b"))).distinct())
    lists = (around.join(points.select(F.col("id").alias("b"), "component", "v"), "b")
             .groupBy("a").agg(F.collect_list(F.struct("b", "component", "v")).alias("near_by")).where(F.size("near_by") > 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = []
                for members in batch.column("near_by").slice(at, 1000):
                    x = unit(members.values.field("v"))
                    near = x @ x.T
                    np.fill_diagonal(near, -9)
                    found.extend(_best(near, *(members.values.field(c).to_numpy() for c in ("b", "component")), least))
                yield _batch(found)

    return lists.select("near_by").mapInArrow(compare, PAIR)


def count_in_group(members: DataFrame, least: float) -> DataFrame:
    """(id, n): how many vectors of its group (component) each links with, every copy counted, itself not.

    Groups are cut into blocks of about GROUP_BLOCK vectors. A task holds two blocks and gives back counts, not pairs.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / GROUP_BLOCK).cast("int").alias("blocks"))
    rows = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asked = rows.select("component", F.col("block").alias("i"), other.alias("j"), "id", "v", "copies", F.lit(True).alias("asks"))
    base = rows.select("component", other.alias("i"), F.col("block").alias("j"), "id", "v", "copies", F.lit(False).alias("asks"))

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["asks"].to_numpy()
        x, y = (unit(table.filter(pa.array(m))["v"].combine_chunks()) if m.any() else None for m in (asks, ~asks))
        ids = table["id"].to_numpy()[asks]
        if x is None or y is None:
            return pa.table({"id": ids, "n": np.zeros(len(ids), np.int64)})
        near = x @ y.T >= least
        near[ids[:, None] == table["id"].to_numpy()[~asks]] = False
        return pa.table({"id": ids, "n": near @ table["copies"].to_numpy()[~asks]})

    return asked.unionByName(base).groupBy("component", "i", "j").applyInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def full_counts(points: DataFrame, size: int, least: float) -> DataFrame:
    """(id, n): links of about `size` vectors, counted against all vectors; those without links are left out."""
    share = min(1.0, size / max(1, points.count()))
    asked = points.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 20)) < int(share * (1 << 20))).select("id", "kind", "v").toArrow()
    shared = points.sparkSession.sparkContext.broadcast(asked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value.combine_chunks()
        kinds = asked["kind"].to_numpy()
        parts = {k: asked.filter(pa.array(kinds == k)) for k in np.unique(kinds)}
        for batch in batches:
            kind, copies = batch.column("kind").to_numpy(), batch.column("copies").to_numpy()
            for k in np.intersect1d(kinds, kind):
                y, others = unit(batch.column("v").filter(pa.array(kind == k))), batch.column("id").to_numpy()[kind == k]
                for at in range(0, len(parts[k]), SAMPLE):
                    part = parts[k].slice(at, SAMPLE).combine_chunks()
                    ids = part["id"].to_numpy()
                    near = unit(part["v"].combine_chunks()) @ y.T >= least
                    near[ids[:, None] == others] = False
                    n = near @ copies[kind == k]
                    yield pa.record_batch([pa.array(ids[n > 0]), pa.array(n[n > 0])], ["id", "n"])

    return points.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def sample_links(points: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """full_counts of a sample with at least LINKED vectors that have links, or of MOST_SAMPLED or all vectors."""
    size, most = SAMPLE, min(MOST_SAMPLED, points.count())
    while True:
        truth = scratch.write(full_counts(points, size, least), "full-counts")
        linked = truth.count()
        if linked >= LINKED or size >= most:
            return truth
        scratch.drop(truth)
        size = min(most, max(2 * size, size * LINKED * 5 // (4 * max(1, linked))))


def recall_of(truth: DataFrame, counts: DataFrame) -> float:
    """Mean share of its links that a vector of `truth` has in `counts`, so large groups weigh no more than pairs."""
    found = truth.join(counts.select("id", F.col("n").alias("got")), "id", "left")
    mean = found.agg(F.avg(F.least("n", F.coalesce("got", F.lit(0))) / F.col("n"))).first()[0]
    return 1.0 if mean is None else mean


def count_links(graph: DataFrame, groups: DataFrame, points: DataFrame, least: float) -> DataFrame:
    """(id, n): links of each vector by its list, or counted in its whole group if a list of the group is saturated."""
    linked = graph.where(F.col("near") >= least)
    near = linked.groupBy("a").agg(F.count("*").alias("near_by"))
    full = near.where(F.col("near_by") >= NEIGHBOURS).join(groups, F.col("a") == F.col("node")).select("component").distinct()
    members = groups.join(full, "component", "left_semi").join(points, F.col("node") == F.col("id")).select("component", "id", "v", "copies")
    listed = (linked.join(points.select(F.col("id").alias("b"), "copies"), "b")
              .groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("n")))
    in_full = count_in_group(members, least)
    return listed.join(in_full, "id", "left_anti").unionByName(in_full)


def link_embeddings(vectors: DataFrame, least: float = 0.98, recall: float = 0.97) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of `vectors` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and their cosine is at least `least`. The graph is refined until
    a turn finds no new link and the vectors of a sample have `recall` of their links on average. If further turns find
    nothing and it is still lower, a RuntimeError gives the recall measured. A null label, and a vector that is null, zero,
    or holds null or non-finite numbers, has no links. Equal vectors, repeated rows too, are linked with each other
    and searched for once. component_id is the smallest vec_id reachable; kept is true for that vector.
    """
    scratch = Scratch(vectors.sparkSession)
    points = scratch.write(usable(vectors), "points")
    truth = sample_links(points, least, scratch)
    pairs = scratch.write(first_graph(points.withColumn("component", F.col("id")), least), "pairs")
    groups = connected_components(pairs.where(F.col("near") >= least), scratch)
    graph = scratch.write(nearest_of(pairs, groups), "graph")
    scratch.drop(pairs)
    turn, idle, before = 1, 0, None
    while True:
        # Links show as longer lists or, where lists are saturated, as groups that have merged.
        known = (graph.where(F.col("near") >= least).count(), groups.count(), groups.where("node = component").count())
        idle = idle + 1 if known == before else 0
        if idle:
            counts = scratch.write(count_links(graph, groups, points, least), "link-counts")
            found = recall_of(truth, counts)
            if found >= recall:
                break
            if idle >= IDLE_TURNS:
                raise RuntimeError(f"only {found:.4f} of the sampled vectors' links were found, {recall} are asked for")
        before, turn = known, turn + 1
        grouped = with_groups(points, groups)
        # Other planes in each turn: a vector without any neighbour near enough gets new ones to start from.
        pairs = scratch.write(descend(graph, grouped, groups, least).unionByName(first_graph(grouped, least, turn)), "pairs")
        links = pairs.where(F.col("near") >= least).select("a", "b")
        groups = connected_components(links.unionByName(groups.toDF("a", "b")), scratch)
        better = scratch.write(nearest_of(graph.unionByName(pairs), groups), "graph")
        scratch.drop(graph, pairs)
        graph = better
    scratch.drop(graph, truth)
    equal = points.select("kind", "v", "id", "copies").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    keyed = vectors.select("vec_id", F.xxhash64("label", F.size("embedding")).alias("kind"), F.transform("embedding", lambda x: x.cast("double")).alias("v"),
                           F.col("label").isNotNull().alias("labelled"))
    return (keyed.join(equal.withColumn("labelled", F.lit(True)), ["kind", "v", "labelled"], "left")
            .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
