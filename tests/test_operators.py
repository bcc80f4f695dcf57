"""Operators on small hand-made rows with known answers, and laws that tie reports together."""

from __future__ import annotations

import math

from pyspark.sql import Row
from pyspark.sql import functions as F

from genoframe.operators import alignments as A
from genoframe.operators import dups as D
from genoframe.plans import jobs

ALN_SCHEMA = (
    "rg_id string, qname string, read_no int, flag int, contig string, pos bigint, mapq int, cigar string, "
    "mate_contig string, mate_pos bigint, tlen bigint, seq string, qual string, mate_cigar string, nm int, "
    "md string, uq int, tags map<string,string>"
)


def aln_row(qname, read_no, flag, pos, cigar, seq, qual=None, contig="c1", tags=None):
    return (
        "rg1", qname, read_no, flag, contig, pos, 60, cigar, contig, pos, 0, seq, qual or "I" * len(seq), None,
        None, None, None, tags or {},
    )


def ref(spark, seq):
    return spark.createDataFrame([("c1", 0, seq)], "contig string, bin bigint, seq string")


def test_cigar_spans_and_five_prime(spark):
    rows = [aln_row("a", 1, 99, 10, "3S5M2I4M1D2M4S", "N" * 20), aln_row("b", 1, 83, 10, "2S8M3S", "N" * 13)]
    df = spark.createDataFrame(rows, ALN_SCHEMA)
    s = {r.qname: r for r in A.cigar_spans(df).collect()}
    assert (s["a"].ref_span, s["a"].query_span, s["a"].leading_clip, s["a"].trailing_clip) == (12, 20, 3, 4)
    assert s["a"].end == 21
    f = {r.qname: r.five_prime for r in A.unclipped_five_prime(df).collect()}
    assert f["a"] == 7          # forward: pos - leading clip
    assert f["b"] == 17 + 3     # reverse: end + trailing clip


def test_duplicate_pairs_keep_best_score(spark, sf001):
    sheet = spark.createDataFrame([Row(sample_name="s", fq1="a", fq2="b", read_group_id="rg1",
                                       library_name="L", platform_unit="u", platform_name="P",
                                       sequencing_center="C")])
    contigs = spark.createDataFrame([("c1", 1000, 0, "linear")], "contig string, length bigint, ord int, topology string")
    rows = []
    for q, qual in (("x", "I"), ("y", "5"), ("z", "5")):   # same ends; x has the best qualities
        rows.append(aln_row(q, 1, 99, 100, "10M", "A" * 10, qual=qual * 10))
        rows.append(aln_row(q, 2, 147, 300, "10M", "A" * 10, qual=qual * 10))
    rows.append(aln_row("w", 1, 99, 100, "10M", "A" * 10))     # same start, other mate end: not in the set
    rows.append(aln_row("w", 2, 147, 400, "10M", "A" * 10))
    df = spark.createDataFrame(rows + rows[:2], ALN_SCHEMA)     # a verbatim repeat counts once
    flags = {(r.qname, r.read_no): r.is_duplicate for r in D.duplicate_marking(df, sheet, contigs).collect()}
    assert flags == {("x", 1): False, ("x", 2): False, ("y", 1): True, ("y", 2): True, ("z", 1): True,
                     ("z", 2): True, ("w", 1): False, ("w", 2): False}
    m = D.dup_metrics(df, sheet, contigs).collect()[0]
    assert (m.pairs_examined, m.pair_dups) == (4, 2)


def test_dup_histogram_law(spark, sf001):
    h = jobs.dup_histogram(spark, sf001).groupBy("library").agg(
        F.sum((F.col("set_size") - 1) * F.col("n_sets")).alias("d"))
    m = jobs.dup_metrics(spark, sf001).select("library", "pair_dups")
    bad = h.join(m, "library").filter(F.col("d") != F.col("pair_dups")).count()
    assert bad == 0


def test_library_size_solves_equation(spark, sf001):
    for r in jobs.library_size(spark, sf001).collect():
        if r.estimated_size is None:
            continue
        n, c, x = float(r.pairs), float(r.unique_pairs), r.estimated_size
        assert x >= c
        assert math.isclose(c / x, 1 - math.exp(-n / x), rel_tol=1e-6)


def test_stale_tags_law(spark, sf001):
    per = {r.tag: r.n for r in jobs.stale_tags(spark, sf001).groupBy("tag").agg(F.sum("n").alias("n")).collect()}
    aln = spark.read.parquet(f"{sf001}/alignments.parquet")
    mapped = aln.dropDuplicates([c for c in aln.columns if c != "tags"]).filter((F.col("flag").bitwiseAND(4)) == 0).count()
    assert set(per) == {"NM", "MD", "UQ"} and all(v == mapped for v in per.values())


def test_base_observations_row_count_law(spark, sf001):
    obs = jobs.base_observations(spark, sf001).groupBy("rg_id", "qname", "read_no").count()
    spans = A.cigar_spans(spark.read.parquet(f"{sf001}/alignments.parquet")).filter(
        (F.col("flag").bitwiseAND(2308)) == 0).select(
        "rg_id", "qname", "read_no",
        F.expr("aggregate(ops, 0, (a, o) -> a + if(o.op = 'M', o.len, 0))").alias("m"))
    bad = spans.join(obs, ["rg_id", "qname", "read_no"], "left").filter(
        F.coalesce(F.col("count"), F.lit(0)) != F.col("m")).count()
    assert bad == 0


def test_digest_ignores_order(spark, sf001):
    aln = spark.read.parquet(f"{sf001}/alignments.parquet")
    a = A.dataset_digest(aln).collect()[0]
    b = A.dataset_digest(aln.repartition(7).orderBy(F.rand(3))).collect()[0]
    assert a == b and a.n_rows == aln.count()


def test_insert_size_approx_close_to_exact(spark, sf001):
    exact = {r.rg_id: r for r in jobs.insert_size_stats(spark, sf001).collect()}
    approx = {r.rg_id: r for r in jobs.insert_size_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for rg, a in approx.items():
        e = exact[rg]
        assert a.n == e.n and math.isclose(a.mean, e.mean, rel_tol=1e-9)
        for got, want in ((a.q1, e.q1), (a.median, e.median), (a.q3, e.q3)):
            assert abs(got - want) <= max(1.0, 0.05 * want)


def test_provenance_follows_chains_of_any_length(spark):
    from genoframe.operators.runs import provenance_chain

    records = spark.createDataFrame([(i, "unit", f"s{i}", i - 1 if i else None) for i in range(70)],
                                    "record_id long, sample_uid string, step string, parent_id long")
    last = provenance_chain(records).where("record_id = 69").first()
    assert (last["depth"], last["root_id"], len(last["chain"])) == (69, 0, 70)


def test_merge_keeps_the_alignment_of_a_read_with_an_unmapped_mate(spark):
    from genoframe.plans.workflow import merge_alignments

    reads = spark.createDataFrame([("g", "q", 1, "ACGT", "IIII", True), ("g", "q", 2, "ACGT", "IIII", True)],
                                  "rg_id string, qname string, read_no int, seq string, qual string, pf boolean")
    aln = spark.createDataFrame([("g", "q", 1, 73, "c", 5, 60, "4M", None), ("g", "q", 2, 133, "c", 5, 0, "*", None)],
                                "rg_id string, qname string, read_no int, flag int, contig string, pos long, mapq int, cigar string, "
                                "tags map<string,string>")
    contigs = spark.createDataFrame([("c", 100, 1, "linear")], "contig string, length long, ord int, topology string")
    merged = {r["read_no"]: r for r in merge_alignments(reads, aln, contigs).collect()}
    assert (merged[1]["contig"], merged[1]["pos"], merged[1]["cigar"]) == ("c", 5, "4M")
    assert not merged[1]["flag"] & 4 and merged[2]["flag"] & 4


def test_reference_of_long_spans_and_rows_without_position(spark):
    from genoframe.operators.reference import attach_reference

    genome = "".join("ACGT"[(i * i + i // 7) % 4] for i in range(2600))
    bins = spark.createDataFrame([("c1", i, genome[i * 1000:i * 1000 + 1000]) for i in range(3)], "contig string, bin bigint, seq string")
    rows = [("long", 1, 700, 2209), ("long", 2, 700, 2209), ("past", 1, 2590, 2700), ("lost", 1, None, None), ("short", 1, 999, 1002)]
    reads = spark.createDataFrame(rows, "qname string, nm int, pos long, end long").withColumn("contig", F.lit("c1"))
    found = {(r.qname, r.nm): r.ref_seq for r in attach_reference(reads, bins).collect()}
    assert found == {("long", 1): genome[699:2209], ("long", 2): genome[699:2209], ("past", 1): genome[2589:], ("lost", 1): None,
                     ("short", 1): genome[998:1002]}


def test_recalibration_adds_the_shifts_it_knows(spark):
    from genoframe.operators import recal as RC

    counts = spark.createDataFrame(
        [("rg1", 30, 1, None, 9998, 99), ("rg1", 30, 2, "AC", 9998, 99), ("rg1", 20, -1, None, 98, 0)],
        "rg_id string, qual int, cycle int, context string, obs long, errors long")
    rows = [aln_row("a", 1, 0, 5, "4M", "ACGT", "???!"), aln_row("a", 1, 16, 5, "4M", "ACGT", "!???"),
            aln_row("b", 1, 0, 5, "3M", "ACG", "III"), aln_row("b", 1, 0, 5, "3M", "ACG", "III", tags={"X": "1"})]
    other = [("rg9", *aln_row("c", 1, 0, 5, "2M", "AC", "?5")[1:])]
    out = RC.apply_recalibration(spark.createDataFrame(rows + other, ALN_SCHEMA), counts).collect()
    assert len(out) == 5 and all(len(r.new_qual_str) == len(r.qual) for r in out)
    new = {(r.qname, r.flag): [ord(c) - 33 for c in r.new_qual_str] for r in out}
    shifts = RC.quality_shifts(counts)[0].first().shift_rg
    assert new["a", 0] == [20, 20, 20, 0]        # cycle 3 was not counted and gets the other shifts
    assert new["a", 16] == [0, 20, 20, 20]       # low qualities stay where they are
    assert new["b", 0] == [round(40 + shifts)] * 3  # quality 40 was not counted
    assert new["c", 0] == [30, 20]               # a read group without counts keeps its qualities


def test_recalibrated_reads_match_the_lookup(spark, sf0001):
    from genoframe.operators import recal as RC

    t = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("alignments", "ref_bins", "known_sites")}
    counts = RC.covariate_counts(*t.values())
    lookup = {(r.rg_id, r.qual, r.cycle, r.context): r.new_qual for r in RC.recal_lookup_from_counts(counts).collect()}
    complement = str.maketrans("ACGT", "TGCA")
    hits = 0
    for r in RC.apply_recalibration(t["alignments"].where("qual is not null").limit(300), counts).collect():
        seq, old, new = r.seq.upper(), r.qual, r.new_qual_str
        if r.flag & 16:
            seq, old, new = seq.translate(complement)[::-1], old[::-1], new[::-1]
        for i in range(len(seq)):
            key = (r.rg_id, ord(old[i]) - 33, -i - 1 if r.read_no == 2 else i + 1, seq[i - 1:i + 1] if i else None)
            if key in lookup:
                hits += 1
                assert ord(new[i]) - 33 == lookup[key]
    assert hits > 1000


def test_gvcf_values_fit_the_alleles(spark, sf0001):
    records = jobs.gvcf_assembly(spark, sf0001).collect()
    assert any(len(r.alt) == 2 for r in records)
    for r in records:
        alleles = 1 + len(r.alt)
        assert len(r.pl) == alleles * (alleles + 1) // 2 and min(r.pl) == 0
        assert r.ad is None or (len(r.ad) == alleles and min(r.ad) >= 0 and sum(r.ad) <= r.dp)
