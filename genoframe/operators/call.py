"""Pileups, genotype likelihoods and calls, reference blocks, active regions and GVCF records.

One pass over sorted reads (see `pileup`) builds a wide pileup per (read group, contig, position) that
already carries, per base letter, the integer log-likelihood sums a diploid
caller needs (for the letter as the true allele, as an error, and as one half
of a heterozygote). Likelihoods for any (ref, alt) pair are then arithmetic on
that row: no second pass over bases, no join from sites back to reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions import seq as S
from genoframe.functions.cigar import with_spans
from genoframe.operators.alignments import filter_reason, is_placed
from genoframe.operators.bases import reads_with_reference
from genoframe.operators.common import CHUNK, consecutive_runs, join_pieces, row_digest, sized_broadcast, stored, units_of_sheet
from genoframe.functions.ids import strip_unicode
from genoframe.operators.dups import duplicate_flags, places_of_duplicates, primary_reads
from genoframe.operators.pileup import LETTERS, distinct_loci, loci, numbers

GQ_BANDS = [0, 1, 10, 20, 30, 40, 50, 60, 70, 80, 90, 99]
MAX_GQ = 99


def calling_reads(aln: DataFrame, ref_bins: DataFrame, sheet: DataFrame, contigs: DataFrame,
                  min_mapq: int = 20) -> DataFrame:
    """Distinct primary mapped rows kept by the read filters and not marked as duplicates, with reference bases."""
    return reads_with_reference(aln, ref_bins, keep=filter_reason(min_mapq) == "kept", without=duplicate_flags(aln, sheet, contigs).filter("is_duplicate"))


def wide_pileup(reads: DataFrame, min_base_q: int = 10) -> DataFrame:
    """Per (rg_id, contig, ref_pos) with counted bases or deletions: counts, strand counts, deletions, qualities and
    likelihood sums; see `pileup.loci`."""
    return loci(reads.withColumn("counted", F.lit(True)), min_base_q).where("depth + n_del > 0").drop("seen")


PILEUP_COLS = ["rg_id", "contig", "ref_pos", "ref_base", "depth", "n_a", "n_c", "n_g", "n_t", "n_n", "n_fwd",
               "n_rev", "n_del", "mean_q", "rms_mapq"]


def pileup_for(aln, ref_bins, sheet, contigs, min_mapq: int = 20, min_base_q: int = 10, reads: DataFrame | None = None) -> DataFrame:
    """The pileup of the calling reads (see `calling_reads`). Only the places of duplicates are stored, which take little room.

    `reads` are the `primary_reads` of `aln`, if they are known already.
    """
    name = F.unhex(F.md5(F.concat_ws("/", "rg_id", "qname", "read_no"))).alias("read")
    rows = aln.select("*", name, F.substring(row_digest(aln), 1, 8).alias("row"))  # tells the rows of one read apart
    rows = with_spans(rows.where(is_placed() & S.is_primary() & (filter_reason(min_mapq) == "kept")))
    copies = places_of_duplicates(primary_reads(aln, sheet, contigs) if reads is None else reads)
    without = stored(copies.select("rg_id", "contig", "pos", "end", name), "duplicate-places")
    return distinct_loci(rows, without, ref_bins, min_base_q).where("depth + n_del > 0").drop("seen")


def locus_pileup(aln, ref_bins, sheet, contigs, min_mapq: int = 20, min_base_q: int = 10) -> DataFrame:
    return pileup_for(aln, ref_bins, sheet, contigs, min_mapq, min_base_q).select(*PILEUP_COLS)


def _counts_array() -> F.Column:
    return F.array("n_a", "n_c", "n_g", "n_t")


def candidates_from_pileup(p: DataFrame, min_n: int = 2, min_frac: float = 0.2) -> DataFrame:
    """Non-reference letters with n >= min_n and n / depth >= min_frac at loci whose reference is not N."""
    x = p.filter(F.col("ref_base").isin(*LETTERS)).select(
        "*", F.posexplode(_counts_array()).alias("_i", "n"))
    x = x.withColumn("alt", F.substring(F.lit(LETTERS), F.col("_i") + 1, 1))
    x = x.filter((F.col("alt") != F.col("ref_base")) & (F.col("n") >= min_n)
                 & (F.col("n") / F.col("depth") >= min_frac))
    return x.withColumn("frac", F.col("n") / F.col("depth"))


def _is_candidate(min_n: int, min_frac: float) -> F.Column:
    """Whether any letter makes the locus one of `candidates_from_pileup`."""
    found = [(F.col("ref_base") != x) & (F.col(n) >= min_n) & (F.try_divide(F.col(n), F.col("depth")) >= min_frac)
             for x, n in zip(LETTERS, ("n_a", "n_c", "n_g", "n_t"), strict=True)]
    return F.coalesce(found[0] | found[1] | found[2] | found[3], F.lit(False))


def allele_candidates(aln, ref_bins, sheet, contigs, min_n: int = 2, min_frac: float = 0.2) -> DataFrame:
    p = pileup_for(aln, ref_bins, sheet, contigs)
    return candidates_from_pileup(p, min_n, min_frac).select("rg_id", "contig", "ref_pos", "alt", "n", "frac")


def _gl(ref_idx: str, alt_idx: str) -> dict[str, F.Column]:
    """Likelihood sums for (ref, alt) letter indexes (1-based into A, C, G, T)."""
    tot_err = "aggregate(s_err, 0L, (a, v) -> a + v)"
    r, a = ref_idx, alt_idx
    return {
        "gl_rr": F.expr(f"element_at(s_true, {r}) + {tot_err} - element_at(s_err, {r})"),
        "gl_ra": F.expr(f"element_at(s_het, {r}) + element_at(s_het, {a}) + {tot_err} - element_at(s_err, {r})"
                        f" - element_at(s_err, {a})"),
        "gl_aa": F.expr(f"element_at(s_true, {a}) + {tot_err} - element_at(s_err, {a})"),
    }


def _gl_other(ref_idx: str, alt_idx: str) -> dict[str, F.Column]:
    """Likelihood sums of the genotypes with <NON_REF>, which stands for the letters that are neither ref nor alt."""
    def rest(sums: str) -> str:
        return f"(aggregate({sums}, 0L, (a, v) -> a + v) - element_at({sums}, {ref_idx}) - element_at({sums}, {alt_idx}))"

    return {
        "gl_rn": F.expr(f"element_at(s_het, {ref_idx}) + {rest('s_het')} + element_at(s_err, {alt_idx})"),
        "gl_an": F.expr(f"element_at(s_het, {alt_idx}) + {rest('s_het')} + element_at(s_err, {ref_idx})"),
        "gl_nn": F.expr(f"{rest('s_true')} + element_at(s_err, {ref_idx}) + element_at(s_err, {alt_idx})"),
    }


def likelihoods_from_pileup(p: DataFrame, min_n: int = 2, min_frac: float = 0.2) -> DataFrame:
    """Candidate sites (best alt per locus, ties A<C<G<T) with gl_rr, gl_ra, gl_aa in micro-log10."""
    c = candidates_from_pileup(p, min_n, min_frac)
    w = Window.partitionBy("rg_id", "contig", "ref_pos").orderBy(F.desc("n"), F.asc("alt"))
    c = c.withColumn("_rk", F.row_number().over(w)).filter("_rk = 1")
    c = c.withColumn("_r", F.instr(F.lit(LETTERS), F.col("ref_base"))).withColumn(
        "_a", F.instr(F.lit(LETTERS), F.col("alt")))
    g = _gl("_r", "_a") | _gl_other("_r", "_a")
    return c.select(*PILEUP_COLS, "fwd_by_base", F.col("ref_base").alias("ref"), "alt", "n", "_a",
                    *[v.cast("bigint").alias(k) for k, v in g.items()])


def genotype_likelihoods(aln, ref_bins, sheet, contigs) -> DataFrame:
    g = likelihoods_from_pileup(pileup_for(aln, ref_bins, sheet, contigs))
    return g.select("rg_id", "contig", "ref_pos", "ref", "alt", "gl_rr", "gl_ra", "gl_aa")


def calls_from_likelihoods(g: DataFrame) -> DataFrame:
    """PL = round(-10 (gl - max) / 1e6); GT of the zero PL (0/0, 0/1, 1/1 first); GQ second smallest, <= 99."""
    m = F.greatest("gl_rr", "gl_ra", "gl_aa")

    def pl(c):
        return F.round(-10.0 * (F.col(c) - m) / 1e6, 0).cast("int")

    g = g.withColumn("pl", F.array(pl("gl_rr"), pl("gl_ra"), pl("gl_aa")))
    gt = (F.when(F.col("pl")[0] == 0, "0/0").when(F.col("pl")[1] == 0, "0/1").otherwise("1/1"))
    gq = F.least(F.element_at(F.array_sort("pl"), 2), F.lit(MAX_GQ))
    return g.withColumn("gt", gt).withColumn("gq", gq.cast("int")).withColumn(
        "qual", F.when(F.col("gt") != "0/0", F.col("pl")[0]).otherwise(F.lit(0)).cast("int"))


def genotype_calls(aln, ref_bins, sheet, contigs) -> DataFrame:
    c = calls_from_likelihoods(likelihoods_from_pileup(pileup_for(aln, ref_bins, sheet, contigs)))
    return c.select("rg_id", "contig", "ref_pos", "ref", "alt", "gt", "pl", "gq", "qual")


def annotations_from_calls(c: DataFrame) -> DataFrame:
    v = c.filter(F.col("gt") != "0/0")
    counts = _counts_array()
    n_ref = F.element_at(counts, F.instr(F.lit(LETTERS), F.col("ref")))
    n_alt = F.element_at(counts, F.col("_a"))
    alt_fwd = F.element_at("fwd_by_base", F.col("_a"))
    return v.select("rg_id", "contig", "ref_pos", F.col("depth").alias("dp"), F.array(n_ref, n_alt).alias("ad"),
                    F.col("rms_mapq").alias("mq"), alt_fwd.alias("alt_fwd"), (n_alt - alt_fwd).alias("alt_rev"))


def site_annotations(aln, ref_bins, sheet, contigs) -> DataFrame:
    c = calls_from_likelihoods(likelihoods_from_pileup(pileup_for(aln, ref_bins, sheet, contigs)))
    return annotations_from_calls(c)


def band_of(gq: F.Column, bands=GQ_BANDS) -> F.Column:
    expr = None
    for b in sorted(bands, reverse=True):
        cond = gq >= b
        expr = F.when(cond, b) if expr is None else expr.when(cond, b)
    return expr.otherwise(F.lit(bands[0]))


def ref_confidence_from_pileup(p: DataFrame, min_n: int = 2, min_frac: float = 0.2) -> DataFrame:
    """Hom-ref loci (reference not N, no candidate) with likelihoods against the strongest other letter.

    The other letter is the most frequent non-reference letter (ties A<C<G<T),
    or the first letter in A..T order that is not the reference when none was seen.
    gq_ref = min(99, max(0, round(10 (gl_rr - max(gl_ra, gl_aa)) / 1e6))).
    """
    x = p.filter(F.col("ref_base").isin(*LETTERS) & ~_is_candidate(min_n, min_frac))
    x = x.withColumn("_r", F.instr(F.lit(LETTERS), F.col("ref_base")))
    best = F.expr("""aggregate(sequence(1, 4), named_struct('i', 0, 'n', -1),
        (a, i) -> if(i != _r and element_at(array(n_a, n_c, n_g, n_t), i) > a.n,
                     named_struct('i', i, 'n', element_at(array(n_a, n_c, n_g, n_t), i)), a), a -> a.i)""")
    x = x.withColumn("_a", best).withColumn("alt", F.substring(F.lit(LETTERS), F.col("_a"), 1))
    for k, v in _gl("_r", "_a").items():
        x = x.withColumn(k, v.cast("bigint"))
    gq = F.round(10.0 * (F.col("gl_rr") - F.greatest("gl_ra", "gl_aa")) / 1e6, 0)
    x = x.withColumn("gq_ref", F.least(F.lit(MAX_GQ), F.greatest(F.lit(0), gq)).cast("int"))
    return x.withColumn("band", band_of(F.col("gq_ref")).cast("int"))


def ref_confidence(aln, ref_bins, sheet, contigs) -> DataFrame:
    r = ref_confidence_from_pileup(pileup_for(aln, ref_bins, sheet, contigs))
    return r.select("rg_id", "contig", "ref_pos", "ref_base", "alt", "depth", "gl_rr", "gl_ra", "gl_aa",
                    "gq_ref", "band")


def _first_of_runs(loci: pa.RecordBatch, *labels: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring positions of one read group with equal labels begin."""
    place = [loci.column(c).dictionary_encode().indices.fill_null(-1).to_numpy() for c in ("rg_id", "contig")]
    alike = [*place, numbers(loci, "ref_pos") - np.arange(len(loci)), *labels]
    return np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in alike], axis=0)))


def _block_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the loci that come one after the other, so that blocks and not loci are sorted and shuffled."""
    for loci in batches:
        if not len(loci):
            continue
        ref_pos = numbers(loci, "ref_pos")
        first = _first_of_runs(loci, numbers(loci, "band"), (ref_pos - 1) // CHUNK)
        own = {c: loci.column(c).take(pa.array(first)) for c in ("rg_id", "contig", "band", "ref_base")}
        last = np.append(first[1:], len(loci)) - 1
        least = [pa.array(np.minimum.reduceat(numbers(loci, c), first)) for c in ("depth", "gq_ref")]
        yield pa.record_batch([own["rg_id"], own["contig"], own["band"], pa.array(ref_pos[first]), pa.array(ref_pos[last]), *least, own["ref_base"]],
                              ["rg_id", "contig", "band", "start", "end", "min_dp", "min_gq", "ref"])


def blocks_from_confidence(r: DataFrame) -> DataFrame:
    """Runs of one band with their least depth and quality, and the reference base they start with."""
    pieces = r.select("rg_id", "contig", "ref_pos", "band", "depth", "gq_ref", "ref_base").mapInArrow(
        _block_pieces, "rg_id string, contig string, band int, start bigint, end bigint, min_dp int, min_gq int, ref string")
    runs = join_pieces(pieces.withColumn("first", F.struct("start", "ref")), ["rg_id", "contig"], "band", {"min_dp": "min", "min_gq": "min", "first": "min"})
    return runs.withColumn("ref", F.col("first.ref")).drop("first")


def reference_blocks(aln, ref_bins, sheet, contigs) -> DataFrame:
    r = ref_confidence_from_pileup(pileup_for(aln, ref_bins, sheet, contigs))
    b = blocks_from_confidence(r)
    return b.select("rg_id", "contig", "start", "end", "band", "min_dp", "min_gq")


PIECE = 100  # most positions that one row of equal activity stands for


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of equal activity among the loci that come one after the other; most loci have none at all."""
    for loci in batches:
        if len(loci):
            ref_pos = numbers(loci, "ref_pos")
            first = _first_of_runs(loci, numbers(loci, "raw"), ref_pos // PIECE)
            last = np.append(first[1:], len(loci)) - 1
            own = [loci.column(c).take(pa.array(first)) for c in ("rg_id", "contig", "raw")]
            yield pa.record_batch([*own, pa.array(ref_pos[first]), pa.array(ref_pos[last])], ["rg_id", "contig", "raw", "start", "end"])


def _smoothed(pieces: Iterator[pa.RecordBatch], half_width: int, chunk: int) -> Iterator[pa.RecordBatch]:
    """Loci of sorted `pieces` with the mean over their neighbours; a locus goes out once all its neighbours have come."""
    waiting, done = None, 0
    for batch in chain(pieces, [None]):
        if batch is not None:
            start = numbers(batch, "start")
            size = numbers(batch, "end") - start + 1
            row = pa.array(np.repeat(np.arange(len(batch)), size))
            ref_pos = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
            new = pa.record_batch([*(batch.column(c).take(row) for c in ("rg_id", "contig", "raw", "_chunk")), pa.array(ref_pos)],
                                  ["rg_id", "contig", "raw", "_chunk", "ref_pos"])
            waiting = new if waiting is None else pa.concat_batches([waiting, new])
        if waiting is None:
            continue
        n, ref_pos, raw, part = len(waiting), *(numbers(waiting, c) for c in ("ref_pos", "raw", "_chunk"))
        names = [waiting.column(c).dictionary_encode().indices.fill_null(-1).to_numpy() for c in ("rg_id", "contig")]
        group = np.cumsum(np.append(0, np.any([x[1:] != x[:-1] for x in (*names, part)], axis=0)))[:n]
        total, count = np.zeros(n), np.zeros(n)
        for step in range(-half_width, half_width + 1):
            at = np.arange(max(0, -step), min(n, n - step))
            near = at[(group[at + step] == group[at]) & (np.abs(ref_pos[at + step] - ref_pos[at]) <= half_width)]
            total[near] += raw[near + step]
            count[near] += 1
        ready = n if batch is None else max(done, n - half_width)
        out = done + np.flatnonzero((ref_pos // chunk == part)[done:ready])
        found = waiting.take(pa.array(out))
        yield pa.record_batch([*(found.column(c) for c in ("rg_id", "contig", "ref_pos", "raw")), pa.array(total[out] / count[out])],
                              ["rg_id", "contig", "ref_pos", "raw", "smoothed"])
        first = max(0, ready - half_width)
        waiting, done = waiting.slice(first), ready - first


def activity_from_pileup(p: DataFrame, half_width: int = 3, chunk: int = 1 << 20) -> DataFrame:
    """Raw activity = share of non-reference evidence (mismatching bases + deletions); smoothed as the
    mean raw activity of present loci within +-half_width.

    Stretches of equal activity are shuffled, not loci. They meet per fixed coordinate chunk; those near its border go to
    both chunks, so no task needs a whole contig.
    """
    counts = _counts_array()
    n_ref = F.coalesce(F.element_at(counts, F.instr(F.lit(LETTERS), F.col("ref_base"))), F.lit(0))
    ev = F.col("depth") + F.col("n_del")
    raw = F.when(ev > 0, (F.col("depth") - n_ref + F.col("n_del")) / ev).otherwise(F.lit(0.0))
    pieces = p.select("rg_id", "contig", "ref_pos", raw.alias("raw")).mapInArrow(
        _levels, "rg_id string, contig string, raw double, start bigint, end bigint")
    key = ["rg_id", "contig", "_chunk"]
    near = pieces.withColumn("_chunk", F.explode(F.sequence(F.floor((F.col("start") - half_width) / chunk), F.floor((F.col("end") + half_width) / chunk))))
    return near.repartition(*key).sortWithinPartitions(*key, "start").mapInArrow(
        lambda batches: _smoothed(batches, half_width, chunk), "rg_id string, contig string, ref_pos bigint, raw double, smoothed double")


def activity_profile(aln, ref_bins, sheet, contigs, half_width: int = 3) -> DataFrame:
    return activity_from_pileup(pileup_for(aln, ref_bins, sheet, contigs), half_width)


def regions_from_activity(a: DataFrame, contigs: DataFrame, min_activity: float = 0.1, pad: int = 25,
                          max_len: int = 300) -> DataFrame:
    """Runs of consecutive active loci, padded (inside the contig), merged when they touch, and cut
    into pieces of at most max_len."""
    act = a.filter(F.col("smoothed") >= min_activity).withColumn("_one", F.lit(1))
    runs = consecutive_runs(act, ["rg_id", "contig"], "ref_pos", "_one", {"n_active": ("sum", "_one")})
    lens = sized_broadcast(contigs.select("contig", F.col("length").alias("_len")))
    r = runs.join(lens, "contig", "left").select(
        "rg_id", "contig", F.greatest(F.col("start") - pad, F.lit(1)).alias("start"),
        F.least(F.col("end") + pad, F.coalesce("_len", F.col("end") + pad)).alias("end"), "n_active")
    w = Window.partitionBy("rg_id", "contig").orderBy("start", "end")
    prev_max = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    r = r.withColumn("_new", F.when(prev_max.isNull() | (F.col("start") > prev_max + 1), 1).otherwise(0))
    r = r.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    m = r.groupBy("rg_id", "contig", "_grp").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                                 F.sum("n_active").alias("n_active"))
    pieces = m.select("rg_id", "contig", "start", "end", "n_active",
                      F.explode(F.sequence(F.col("start"), F.col("end"), F.lit(max_len))).alias("p_start"))
    return pieces.select("rg_id", "contig", F.col("p_start").alias("start"),
                         F.least(F.col("p_start") + max_len - 1, F.col("end")).alias("end"),
                         F.col("start").alias("region_start"), F.col("end").alias("region_end"))


def active_regions(aln, ref_bins, sheet, contigs, min_activity: float = 0.1, pad: int = 25,
                   max_len: int = 300) -> DataFrame:
    a = activity_from_pileup(pileup_for(aln, ref_bins, sheet, contigs))
    return regions_from_activity(a, contigs, min_activity, pad, max_len)


def sample_of_read_group(sheet: DataFrame) -> DataFrame:
    u = units_of_sheet(sheet).select(strip_unicode("read_group_id").alias("rg_key"), "sample_uid")
    return u.groupBy("rg_key").agg(F.min("sample_uid").alias("sample"))


def gvcf_records(p: DataFrame, sheet: DataFrame, contigs: DataFrame) -> DataFrame:
    """Variant rows and reference blocks per sample, each with a <NON_REF> allele, in contig/position order.

    Candidate sites called 0/0 become one-locus reference records. `ad` has one value per allele and `pl` one per genotype
    in VCF order; genotypes with <NON_REF> count from the best of the called alleles, and not below 0.
    """
    calls = calls_from_likelihoods(likelihoods_from_pileup(p))
    counts = _counts_array()
    n_ref = F.element_at(counts, F.instr(F.lit(LETTERS), F.col("ref")))
    n_alt = F.element_at(counts, F.col("_a"))
    n_other = F.col("n_a") + F.col("n_c") + F.col("n_g") + F.col("n_t") - n_ref
    best = F.greatest("gl_rr", "gl_ra", "gl_aa")
    non_ref = [F.greatest(F.round(-10.0 * (F.col(g) - best) / 1e6, 0), F.lit(0)).cast("int") for g in ("gl_rn", "gl_an", "gl_nn")]
    var = calls.filter(F.col("gt") != "0/0").select(
        "rg_id", "contig", F.col("ref_pos").alias("start"), F.col("ref_pos").alias("end"), "ref",
        F.array(F.col("alt"), F.lit("<NON_REF>")).alias("alt"), "gt", F.col("depth").alias("dp"),
        F.array(n_ref, n_alt, n_other - n_alt).alias("ad"), "gq", F.col("depth").alias("min_dp"),
        F.concat("pl", F.array(*non_ref)).alias("pl"), "qual",
        F.lit(False).alias("is_block"))
    homref_sites = calls.filter(F.col("gt") == "0/0").select(
        "rg_id", "contig", F.col("ref_pos").alias("start"), F.col("ref_pos").alias("end"), "ref",
        F.array(F.lit("<NON_REF>")).alias("alt"), F.lit("0/0").alias("gt"), F.col("depth").alias("dp"),
        F.array(n_ref, n_other).alias("ad"), "gq", F.col("depth").alias("min_dp"), "pl",
        F.lit(None).cast("int").alias("qual"), F.lit(True).alias("is_block"))
    blocks = blocks_from_confidence(ref_confidence_from_pileup(p)).select(
        "rg_id", "contig", "start", "end", "ref", F.array(F.lit("<NON_REF>")).alias("alt"),
        F.lit("0/0").alias("gt"), F.col("min_dp").alias("dp"), F.lit(None).cast("array<int>").alias("ad"),
        F.col("min_gq").alias("gq"), "min_dp", F.array(F.lit(0), F.col("min_gq"), F.col("min_gq")).alias("pl"),
        F.lit(None).cast("int").alias("qual"), F.lit(True).alias("is_block"))
    recs = var.unionByName(homref_sites).unionByName(blocks)
    samples = sized_broadcast(sample_of_read_group(sheet))
    ords = sized_broadcast(contigs.select("contig", "ord"))
    recs = recs.withColumn("rg_key", strip_unicode("rg_id")).join(samples, "rg_key", "left").drop("rg_key")
    recs = recs.withColumn("sample", F.coalesce("sample", "rg_id")).join(ords, "contig", "left")
    return recs.select("sample", "rg_id", "contig", "ord", "start", "end", "ref", "alt", "gt", "dp", "ad", "gq",
                       "min_dp", "pl", "qual", "is_block")


def gvcf_assembly(aln, ref_bins, sheet, contigs) -> DataFrame:
    r = gvcf_records(pileup_for(aln, ref_bins, sheet, contigs), sheet, contigs)
    return r.orderBy("sample", F.asc_nulls_last("ord"), "start")


def vcf_line(r: DataFrame) -> DataFrame:
    """VCF data line (CHROM..SAMPLE, tab separated) of each GVCF record."""
    pl = F.array_join(F.transform("pl", lambda x: x.cast("string")), ",")
    ad = F.array_join(F.transform(F.coalesce("ad", F.array().cast("array<int>")), lambda x: x.cast("string")), ",")
    var_fmt = F.concat_ws(":", "gt", ad, F.col("dp").cast("string"), F.col("gq").cast("string"), pl)
    blk_fmt = F.concat_ws(":", "gt", F.col("dp").cast("string"), F.col("gq").cast("string"),
                          F.col("min_dp").cast("string"), pl)
    line = F.concat_ws(
        "\t", "contig", F.col("start").cast("string"), F.lit("."), F.coalesce("ref", F.lit("N")),
        F.array_join("alt", ","), F.coalesce(F.col("qual").cast("string"), F.lit(".")), F.lit("."),
        F.when(F.col("is_block"), F.concat(F.lit("END="), F.col("end").cast("string"))).otherwise(
            F.concat(F.lit("DP="), F.col("dp").cast("string"))),
        F.when(F.col("is_block"), F.lit("GT:DP:GQ:MIN_DP:PL")).otherwise(F.lit("GT:AD:DP:GQ:PL")),
        F.when(F.col("is_block"), blk_fmt).otherwise(var_fmt))
    return r.select("sample", "contig", "ord", "start", line.alias("line"))


def gvcf_text(aln, ref_bins, sheet, contigs) -> DataFrame:
    r = gvcf_records(pileup_for(aln, ref_bins, sheet, contigs), sheet, contigs)
    return vcf_line(r).orderBy("sample", F.asc_nulls_last("ord"), "start")


def write_gvcf_text(lines: DataFrame, path: str) -> None:
    """Gzip text per sample folder, range-partitioned on (contig order, start) and sorted inside files."""
    (lines.repartitionByRange("sample", F.asc_nulls_last("ord"), "start")
     .sortWithinPartitions("sample", F.asc_nulls_last("ord"), "start")
     .select("sample", "line").write.mode("overwrite").option("compression", "gzip")
     .partitionBy("sample").text(path))


def coverage_from_records(r: DataFrame) -> DataFrame:
    """Gaps and overlaps between neighbouring records of one sample and contig (window per contig
    over compressed records, not loci)."""
    w = Window.partitionBy("sample", "contig").orderBy("start", "end")
    x = r.withColumn("next_start", F.lead("start").over(w))
    x = x.filter(F.col("next_start").isNotNull() & (F.col("next_start") != F.col("end") + 1))
    return x.select("sample", "contig", F.col("end").alias("prev_end"), "next_start",
                    F.when(F.col("next_start") > F.col("end") + 1, "gap").otherwise("overlap").alias("kind"),
                    F.abs(F.col("next_start") - F.col("end") - 1).alias("size"))


def gvcf_coverage(aln, ref_bins, sheet, contigs) -> DataFrame:
    r = gvcf_records(pileup_for(aln, ref_bins, sheet, contigs), sheet, contigs)
    return coverage_from_records(r)


def contig_coverage(aln, ref_bins, sheet, contigs) -> DataFrame:
    p = pileup_for(aln, ref_bins, sheet, contigs)
    per = p.groupBy("rg_id", "contig").agg(
        F.count_if(F.col("depth") >= 1).alias("bases_covered"), F.sum("depth").alias("depth_sum"),
        F.count_if(F.col("depth") >= 10).alias("n10"))
    dictionary = contigs.select(F.collect_list(F.struct("contig", "length")).alias("all")).scalar()
    grid = p.select("rg_id").distinct().select("rg_id", F.explode(dictionary).alias("c")).select(
        "rg_id", F.col("c.contig").alias("contig"), F.col("c.length").alias("length"))
    j = grid.join(per, ["rg_id", "contig"], "left")
    return j.select("rg_id", "contig", "length",
                    F.coalesce("bases_covered", F.lit(0)).cast("bigint").alias("bases_covered"),
                    (F.coalesce("depth_sum", F.lit(0)) / F.col("length")).alias("mean_depth"),
                    (F.coalesce("n10", F.lit(0)) / F.col("length")).alias("share_10x"))


def known_site_concordance(aln, ref_bins, sheet, contigs, sites) -> DataFrame:
    c = calls_from_likelihoods(likelihoods_from_pileup(pileup_for(aln, ref_bins, sheet, contigs)))
    v = c.filter(F.col("gt") != "0/0").select("rg_id", "contig", "ref_pos", "alt")
    snp = sites.filter(F.col("source") == "dbsnp").select(
        "contig", F.col("pos").alias("ref_pos"), F.split("alt", ",").alias("alts")).groupBy("contig", "ref_pos") \
        .agg(F.flatten(F.collect_list("alts")).alias("alts"))
    j = v.join(snp, ["contig", "ref_pos"], "left")
    per = j.groupBy("rg_id").agg(
        F.count("*").alias("n_calls"), F.count_if(F.col("alts").isNotNull()).alias("n_known"),
        F.count_if(F.coalesce(F.array_contains("alts", F.col("alt")), F.lit(False))).alias("n_allele_match"))
    return per.withColumn("share_known", F.col("n_known") / F.col("n_calls"))


def start_downsampling(aln: DataFrame, n: int = 50, salts: int = 64) -> DataFrame:
    """At most n reads per (rg_id, contig, pos), the first by MD5 of 'qname/read_no', then qname.

    Two exact phases keep a crowded start position from landing in one task:
    top n inside each of `salts` hash slices of the group, then top n over the
    at most n * salts survivors.
    """
    from genoframe.operators.common import distinct_rows

    d = distinct_rows(aln).filter(S.is_primary() & S.is_mapped()).select("rg_id", "qname", "read_no", "contig",
                                                                         "pos")
    d = d.withColumn("_h", F.md5(F.concat("qname", F.lit("/"), F.col("read_no").cast("string"))))
    d = d.withColumn("_salt", F.pmod(F.xxhash64("qname", "read_no"), F.lit(salts)))
    order = [F.asc("_h"), F.asc("qname"), F.asc("read_no")]
    w1 = Window.partitionBy("rg_id", "contig", "pos", "_salt").orderBy(*order)
    d = d.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= n)
    w2 = Window.partitionBy("rg_id", "contig", "pos").orderBy(*order)
    d = d.withColumn("_r2", F.row_number().over(w2)).filter(F.col("_r2") <= n)
    return d.select("rg_id", "qname", "read_no", "contig", "pos")


# --- reference SQL (DuckDB) of the calling reports -----------------------------------------------------------

def _calling_sql_ctes() -> str:
    from genoframe.operators.bases import PLACED_SQL, _bases_sql_ctes
    from genoframe.operators.dups import _dup_sql_ctes

    dup_reads = (
        "SELECT r.rg_id, r.qname, r.read_no FROM r JOIN ranked k USING (rg_id, qname) WHERE r.mapped AND k.is_duplicate "
        "UNION SELECT rg_id, qname, read_no FROM frag_marks WHERE is_duplicate"
    )
    keep = (f"{PLACED_SQL} AND flag & 1536 = 0 AND mapq >= 20 AND (rg_id, qname, read_no) NOT IN ({dup_reads})")
    return (
        f"{_dup_sql_ctes()}, {_bases_sql_ctes(keep, spans=False)}, "
        "counted AS (SELECT * FROM obs WHERE qual >= 10), "
        "dels AS (SELECT pr.rg_id, pr.contig, pr.pos + x.r0 + x.j AS ref_pos FROM (SELECT *, unnest(range(len)) AS j "
        " FROM w WHERE op = 'D') x JOIN pr USING (rid)), "
        "loci AS (SELECT rg_id, contig, ref_pos FROM counted UNION SELECT rg_id, contig, ref_pos FROM dels), "
        "bagg AS (SELECT rg_id, contig, ref_pos, count(*) AS depth, "
        + ", ".join(f"count(*) FILTER (WHERE base = '{x}') AS n_{x.lower()}" for x in LETTERS)
        + ", count(*) FILTER (WHERE base NOT IN ('A','C','G','T')) AS n_n, "
        " count(*) FILTER (WHERE strand = '+') AS n_fwd, count(*) FILTER (WHERE strand = '-') AS n_rev, "
        " avg(qual) AS mean_q, sqrt(avg(CAST(mapq AS DOUBLE) * mapq)) AS rms_mapq FROM counted "
        " GROUP BY rg_id, contig, ref_pos), "
        "dagg AS (SELECT rg_id, contig, ref_pos, count(*) AS n_del FROM dels GROUP BY rg_id, contig, ref_pos), "
        "pile AS (SELECT l.rg_id, l.contig, l.ref_pos, upper(substring(g.cs, CAST(l.ref_pos AS INTEGER), 1)) AS ref_base, "
        " CAST(coalesce(b.depth, 0) AS INTEGER) AS depth, "
        + ", ".join(f"CAST(coalesce(b.n_{x}, 0) AS INTEGER) AS n_{x}" for x in ("a", "c", "g", "t", "n", "fwd", "rev"))
        + ", CAST(coalesce(d.n_del, 0) AS INTEGER) AS n_del, b.mean_q, b.rms_mapq FROM loci l "
        " LEFT JOIN bagg b USING (rg_id, contig, ref_pos) LEFT JOIN dagg d USING (rg_id, contig, ref_pos) "
        " LEFT JOIN genome g ON g.contig = l.contig), "
        "cand AS (SELECT rg_id, contig, ref_pos, ref_base, alt, CAST(n AS INTEGER) AS n, n / depth AS frac FROM ("
        + " UNION ALL ".join(f"SELECT *, '{x}' AS alt, n_{x.lower()} AS n FROM pile" for x in LETTERS)
        + ") WHERE ref_base IN ('A','C','G','T') AND alt <> ref_base AND n >= 2 AND n / depth >= 0.2), "
        "site AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rg_id, contig, ref_pos ORDER BY n DESC, alt) "
        " AS rk FROM cand) WHERE rk = 1), "
        "lik AS (SELECT c.rg_id, c.contig, c.ref_pos, s.ref_base AS ref, s.alt, "
        " power(10, -c.qual / 10.0) AS e, c.base FROM counted c JOIN site s USING (rg_id, contig, ref_pos) "
        " WHERE c.base IN ('A','C','G','T')), "
        "lp AS (SELECT *, CASE WHEN base = ref THEN 1 - e ELSE e / 3 END AS p_r, "
        " CASE WHEN base = alt THEN 1 - e ELSE e / 3 END AS p_a FROM lik), "
        "gl AS (SELECT rg_id, contig, ref_pos, ref, alt, "
        " CAST(sum(round(1e6 * log10(p_r))) AS BIGINT) AS gl_rr, "
        " CAST(sum(round(1e6 * log10((p_r + p_a) / 2))) AS BIGINT) AS gl_ra, "
        " CAST(sum(round(1e6 * log10(p_a))) AS BIGINT) AS gl_aa FROM lp GROUP BY rg_id, contig, ref_pos, ref, alt), "
        "pl AS (SELECT *, CAST(round(-10 * (gl_rr - greatest(gl_rr, gl_ra, gl_aa)) / 1e6) AS INTEGER) AS p0, "
        " CAST(round(-10 * (gl_ra - greatest(gl_rr, gl_ra, gl_aa)) / 1e6) AS INTEGER) AS p1, "
        " CAST(round(-10 * (gl_aa - greatest(gl_rr, gl_ra, gl_aa)) / 1e6) AS INTEGER) AS p2 FROM gl), "
        "calls AS (SELECT rg_id, contig, ref_pos, ref, alt, "
        " CASE WHEN p0 = 0 THEN '0/0' WHEN p1 = 0 THEN '0/1' ELSE '1/1' END AS gt, [p0, p1, p2] AS pl, "
        " CAST(least(list_sort([p0, p1, p2])[2], 99) AS INTEGER) AS gq, "
        " CASE WHEN p0 = 0 THEN 0 ELSE p0 END AS qual FROM pl)"
    )


LOCUS_PILEUP_SQL = (
    f"WITH {_calling_sql_ctes()} SELECT rg_id, contig, ref_pos, ref_base, depth, n_a, n_c, n_g, n_t, n_n, n_fwd, "
    "n_rev, n_del, mean_q, rms_mapq FROM pile"
)

ALLELE_CANDIDATES_SQL = f"WITH {_calling_sql_ctes()} SELECT rg_id, contig, ref_pos, alt, n, frac FROM cand"

GENOTYPE_LIKELIHOODS_SQL = f"WITH {_calling_sql_ctes()} SELECT * FROM gl"

GENOTYPE_CALLS_SQL = f"WITH {_calling_sql_ctes()} SELECT * FROM calls"

SITE_ANNOTATIONS_SQL = (
    f"WITH {_calling_sql_ctes()} SELECT c.rg_id, c.contig, c.ref_pos, p.depth AS dp, "
    "[CAST(CASE c.ref WHEN 'A' THEN p.n_a WHEN 'C' THEN p.n_c WHEN 'G' THEN p.n_g ELSE p.n_t END AS INTEGER), "
    " CAST(CASE c.alt WHEN 'A' THEN p.n_a WHEN 'C' THEN p.n_c WHEN 'G' THEN p.n_g ELSE p.n_t END AS INTEGER)] AS ad, "
    "p.rms_mapq AS mq, "
    "CAST((SELECT count(*) FROM counted k WHERE k.rg_id = c.rg_id AND k.contig = c.contig AND k.ref_pos = c.ref_pos "
    " AND k.base = c.alt AND k.strand = '+') AS INTEGER) AS alt_fwd, "
    "CAST((SELECT count(*) FROM counted k WHERE k.rg_id = c.rg_id AND k.contig = c.contig AND k.ref_pos = c.ref_pos "
    " AND k.base = c.alt AND k.strand = '-') AS INTEGER) AS alt_rev "
    "FROM calls c JOIN pile p USING (rg_id, contig, ref_pos) WHERE c.gt <> '0/0'"
)

CONTIG_COVERAGE_SQL = (
    f"WITH {_calling_sql_ctes()}, per AS (SELECT rg_id, contig, count(*) FILTER (WHERE depth >= 1) AS cov, "
    " sum(depth) AS ds, count(*) FILTER (WHERE depth >= 10) AS n10 FROM pile GROUP BY rg_id, contig), "
    "grid AS (SELECT r.rg_id, c.contig, c.length FROM (SELECT DISTINCT rg_id FROM pile) r, contigs c) "
    "SELECT g.rg_id, g.contig, g.length, CAST(coalesce(p.cov, 0) AS BIGINT) AS bases_covered, "
    "coalesce(p.ds, 0) / g.length AS mean_depth, coalesce(p.n10, 0) / g.length AS share_10x "
    "FROM grid g LEFT JOIN per p USING (rg_id, contig)"
)

KNOWN_SITE_CONCORDANCE_SQL = (
    f"WITH {_calling_sql_ctes()}, v AS (SELECT c.*, "
    " EXISTS (SELECT 1 FROM known_sites k WHERE k.source = 'dbsnp' AND k.contig = c.contig AND k.pos = c.ref_pos) "
    "  AS known, "
    " EXISTS (SELECT 1 FROM known_sites k WHERE k.source = 'dbsnp' AND k.contig = c.contig AND k.pos = c.ref_pos "
    "  AND list_contains(string_split(k.alt, ','), c.alt)) AS allele_match FROM calls c WHERE c.gt <> '0/0') "
    "SELECT rg_id, count(*) AS n_calls, count(*) FILTER (WHERE known) AS n_known, "
    "count(*) FILTER (WHERE allele_match) AS n_allele_match, count(*) FILTER (WHERE known) / count(*) AS share_known "
    "FROM v GROUP BY rg_id"
)

REFERENCE_BLOCKS_SQL = (
    f"WITH {_calling_sql_ctes()}, "
    "homref AS (SELECT p.* FROM pile p WHERE p.ref_base IN ('A','C','G','T') AND NOT EXISTS (SELECT 1 FROM cand c "
    " WHERE c.rg_id = p.rg_id AND c.contig = p.contig AND c.ref_pos = p.ref_pos)), "
    "other AS (SELECT rg_id, contig, ref_pos, ref_base, depth, alt FROM (SELECT *, row_number() OVER (PARTITION BY "
    " rg_id, contig, ref_pos ORDER BY n DESC, alt) AS rk FROM ("
    + " UNION ALL ".join(f"SELECT *, '{x}' AS alt, n_{x.lower()} AS n FROM homref" for x in LETTERS)
    + ") WHERE alt <> ref_base) WHERE rk = 1), "
    "hl AS (SELECT o.rg_id, o.contig, o.ref_pos, o.depth, power(10, -k.qual / 10.0) AS e, k.base, o.ref_base AS ref, "
    " o.alt FROM other o LEFT JOIN counted k ON k.rg_id = o.rg_id AND k.contig = o.contig AND k.ref_pos = o.ref_pos "
    " AND k.base IN ('A','C','G','T')), "
    "hp AS (SELECT *, CASE WHEN base = ref THEN 1 - e ELSE e / 3 END AS p_r, "
    " CASE WHEN base = alt THEN 1 - e ELSE e / 3 END AS p_a FROM hl), "
    "hg AS (SELECT rg_id, contig, ref_pos, min(depth) AS depth, coalesce(sum(round(1e6 * log10(p_r))), 0) AS gl_rr, "
    " coalesce(sum(round(1e6 * log10((p_r + p_a) / 2))), 0) AS gl_ra, coalesce(sum(round(1e6 * log10(p_a))), 0) "
    " AS gl_aa FROM hp GROUP BY rg_id, contig, ref_pos), "
    "gq AS (SELECT *, CAST(least(99, greatest(0, floor(10 * (gl_rr - greatest(gl_ra, gl_aa)) / 1e6 + 0.5))) "
    " AS INTEGER) AS gq_ref FROM hg), "
    "bd AS (SELECT *, CASE "
    + " ".join(f"WHEN gq_ref >= {b} THEN {b}" for b in sorted(GQ_BANDS, reverse=True))
    + f" ELSE {GQ_BANDS[0]} END AS band FROM gq), "
    "isl AS (SELECT *, ref_pos - row_number() OVER (PARTITION BY rg_id, contig, band ORDER BY ref_pos) AS grp FROM bd) "
    "SELECT rg_id, contig, min(ref_pos) AS start, max(ref_pos) AS \"end\", band, min(depth) AS min_dp, "
    "min(gq_ref) AS min_gq FROM isl GROUP BY rg_id, contig, band, grp"
)
