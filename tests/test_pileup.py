"""Counts per reference position and per covariate, on reads made up for these tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from genoframe.functions.cigar import with_spans
from genoframe.operators.call import activity_from_pileup, blocks_from_confidence, wide_pileup
from genoframe.operators.common import CHUNK
from genoframe.operators.dups import duplicate_flags
from genoframe.operators.pileup import READS, TILE, distinct_loci
from genoframe.operators.reference import BIN


def reads_at(spark, n, pos):
    """`n` reads of 60 bases A over a reference of C, at the positions that the column `pos` gives."""
    made = spark.range(n).select(
        F.lit("g").alias("rg_id"), F.lit("c1").alias("contig"), pos.cast("bigint").alias("pos"), F.lit(0).alias("flag"), F.lit(60).alias("mapq"),
        F.lit("60M").alias("cigar"), F.lit("A" * 60).alias("seq"), F.lit("I" * 60).alias("qual"), F.lit("C" * 60).alias("ref_seq"))
    return with_spans(made)


def test_positions_under_many_reads_and_at_borders_are_whole(spark):
    n = 3 * READS
    found = wide_pileup(reads_at(spark, n, F.when(F.col("id") % 2 == 0, TILE - 20).otherwise(1 + F.col("id") * 7 % (3 * TILE)))).collect()
    depth = Counter(p + i for k in range(n) for p in [TILE - 20 if k % 2 == 0 else 1 + k * 7 % (3 * TILE)] for i in range(60))
    assert {r.ref_pos: r.depth for r in found} == depth and len(found) == len(depth)
    assert all(r.n_a == r.n_fwd == r.depth and r.ref_base == "C" and r.mean_q == 40 for r in found)


def test_only_reads_are_shuffled(spark):
    plan = wide_pileup(reads_at(spark, 10, F.lit(5)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_repeated_and_left_out_reads_count_once_or_not_at_all(spark):
    rows = reads_at(spark, 40, TILE - 30 + F.col("id") % 20).drop("ref_seq").withColumn("row", F.encode(F.col("pos").cast("string"), "utf-8"))
    bins = spark.createDataFrame([("c1", TILE // BIN - 1, "g" * BIN), ("c1", TILE // BIN, "t" * 10)], "contig string, bin bigint, seq string")
    out = rows.where("pos % 2 = 0").select("rg_id", "contig", "pos", "end", "row")
    found = {r.ref_pos: r for r in distinct_loci(rows, out, bins).collect()}
    depth = Counter(TILE - 30 + k + i for k in range(20) if (TILE - 30 + k) % 2 for i in range(60))
    assert {p: r.depth for p, r in found.items()} == depth
    assert {p: r.ref_base for p, r in found.items()} == {p: "G" if p <= TILE else "T" if p <= TILE + 10 else "" for p in depth}


def test_high_qualities_and_odd_lengths_count_as_they_are(spark):
    # Three reads: usual qualities, one of 93 and more qualities than bases.
    reads = reads_at(spark, 3, F.lit(11)).withColumn("row", F.encode(F.monotonically_increasing_id().cast("string"), "utf-8")).withColumn(
        "qual", F.when(F.col("row") == F.lit(b"0"), "I" * 60).otherwise(F.concat(F.lit("~"), F.lit("+" * 59))))
    reads = reads.withColumn("seq", F.when(F.col("qual").startswith("~"), F.lit("G" * 30)).otherwise(F.lit("A" * 60)))
    more = reads.withColumn("row", F.concat("row", F.lit(b"x"))).withColumn("seq", F.lit("T" * 60)).withColumn("qual", F.concat(F.lit("~"), F.lit("*" * 59)))
    bins = spark.createDataFrame([("c1", 0, "C" * BIN)], "contig string, bin bigint, seq string")
    both = reads.unionByName(more)
    found = {r.ref_pos: r for r in distinct_loci(both, both.select("rg_id", "contig", "pos", "end", "row").limit(0), bins).collect()}
    plain = {r.ref_pos: r for r in wide_pileup(both.withColumn("ref_seq", F.lit("C" * 60))).collect()}
    assert plain and all(found[p].asDict() | {"seen": 0} == r.asDict() | {"seen": 0} for p, r in plain.items())


def test_neighbours_count_across_borders(spark):
    chunk, width = 1000, 3
    at = [x for x in range(1, 3300) if x % 7 and not 1990 < x < 1995]
    p = spark.createDataFrame([("g", "c1", x, "C", 10, 0, 10 - x % 3, 0, 0, 0) for x in at],
                              "rg_id string, contig string, ref_pos bigint, ref_base string, depth int, n_a int, n_c int, n_g int, n_t int, n_del int").coalesce(1)
    raw = {x: x % 3 / 10 for x in at}
    found = {r.ref_pos: r.smoothed for r in activity_from_pileup(p, width, chunk).collect()}
    near = {x: [raw[y] for y in range(x - width, x + width + 1) if y in raw] for x in at}
    assert found.keys() == raw.keys() and all(abs(found[x] - sum(v) / len(v)) < 1e-12 for x, v in near.items())


def test_blocks_go_on_across_batches_and_chunks(spark):
    r = spark.range(CHUNK - 15000, CHUNK + 15000, numPartitions=3).select(
        F.lit("g").alias("rg_id"), F.lit("c1").alias("contig"), F.col("id").alias("ref_pos"), F.when(F.col("id") < CHUNK + 9000, 10).otherwise(20).alias("band"),
        (F.col("id") % 50 + 5).cast("int").alias("depth"), F.lit(12).alias("gq_ref"), F.when(F.col("id") == CHUNK - 15000, "A").otherwise("C").alias("ref_base"))
    found = sorted((b.start, b.end, b.band, b.min_dp, b.min_gq, b.ref) for b in blocks_from_confidence(r).collect())
    assert found == [(CHUNK - 15000, CHUNK + 8999, 10, 5, 12, "A"), (CHUNK + 9000, CHUNK + 14999, 20, 5, 12, "C")]


def test_of_rows_with_other_qualities_the_smallest_stands_for_a_read(spark):
    def row(name, read_no, pos, qual):
        return ("g", name, read_no, 0, "c1", pos, 60, "4M", qual)

    # Pair a scores 4 * 30 by its smallest row and 4 * 40 by the other, pair b lies between.
    aln = spark.createDataFrame([row("a", 1, 5, "????"), row("a", 1, 5, "IIII"), row("a", 2, 50, "????"), row("b", 1, 5, "DDDD"), row("b", 2, 50, "????")],
                                "rg_id string, qname string, read_no int, flag int, contig string, pos bigint, mapq int, cigar string, qual string")
    names = ("sample_name", "fq1", "fq2", "read_group_id", "library_name", "platform_unit", "platform_name", "sequencing_center")
    sheet = spark.createDataFrame([("s", "1", "2", "g", "l", "u", "p", "c")], list(names))
    contigs = spark.createDataFrame([("c1", 0)], "contig string, ord int")
    assert {(r.qname, r.read_no) for r in duplicate_flags(aln, sheet, contigs).where("is_duplicate").collect()} == {("a", 1), ("a", 2)}
