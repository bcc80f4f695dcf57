"""Reference genome access: bases under reads, known-site masks, k-mer index and seeding.

The reference is stored as fixed-size bins. Each bin is joined once with its
successor ("extended bin"), so one equi-join on (contig, bin) gives a read its
reference bases and its known-site mask; no per-base shuffle and no interval
join is needed. Spans that reach further are put together from their bins, once
per distinct span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions.cigar import with_spans
from genoframe.functions.seq import revcomp
from genoframe.operators.common import distinct_rows, sized_broadcast

BIN = 1000


def known_positions(sites: DataFrame) -> DataFrame:
    """Distinct (contig, p) covered by any known-site interval [pos, end]."""
    return (sites.filter(F.col("end") >= F.col("pos"))
            .select("contig", F.explode(F.sequence("pos", "end")).alias("p")).distinct())


def masks_by_bin(sites: DataFrame, bin_size: int = BIN) -> DataFrame:
    """(contig, bin, offs): sorted 1-based offsets inside the bin that lie on a known site."""
    pos = known_positions(sites).filter(F.col("p") >= 1)
    pos = pos.withColumn("bin", F.floor((F.col("p") - 1) / bin_size).cast("bigint"))
    return pos.groupBy("contig", "bin").agg(
        F.array_sort(F.collect_list((F.col("p") - F.col("bin") * bin_size).cast("int"))).alias("offs"))


def _mask_string(n: str, offs: str) -> F.Column:
    """'0'/'1' string of length n with '1' at the sorted 1-based offsets."""
    return F.expr(
        f"""coalesce(aggregate({offs}, named_struct('s', '', 'l', 0),
              (a, o) -> if(o > {n} or o <= a.l, a, named_struct('s', concat(a.s, repeat('0', o - a.l - 1), '1'), 'l', o)),
              a -> concat(a.s, repeat('0', {n} - a.l))), repeat('0', {n}))""")


def extended_bins(ref_bins: DataFrame, sites: DataFrame | None = None, bin_size: int = BIN) -> DataFrame:
    """(contig, bin, ext_seq[, ext_mask]): the bin followed by the whole next bin of the contig."""
    b = ref_bins.select("contig", "bin", "seq").dropDuplicates(["contig", "bin"])
    if sites is not None:
        m = masks_by_bin(sites, bin_size)
        b = b.join(m, ["contig", "bin"], "left").withColumn("mask", _mask_string("length(seq)", "offs")).drop("offs")
    nxt_cols = [F.col("contig"), (F.col("bin") - 1).alias("bin"), F.col("seq").alias("next_seq")]
    if sites is not None:
        nxt_cols.append(F.col("mask").alias("next_mask"))
    nxt = b.select(*nxt_cols)
    e = b.join(nxt, ["contig", "bin"], "left")
    out = [F.col("contig"), F.col("bin"), F.concat("seq", F.coalesce("next_seq", F.lit(""))).alias("ext_seq")]
    if sites is not None:
        out.append(F.concat("mask", F.coalesce("next_mask", F.lit(""))).alias("ext_mask"))
    return e.select(*out)


def attach_reference(reads: DataFrame, ref_bins: DataFrame, sites: DataFrame | None = None,
                     bin_size: int = BIN) -> DataFrame:
    """Add `ref_seq` (case kept, bases pos..end cut at the contig end) and, with sites, `mask_seq`.

    `reads` needs contig, pos and end. Every row is kept; rows without a contig, position or end get nulls.
    """
    start = F.when(F.col("pos").isNotNull(), F.greatest("pos", F.lit(1)))
    first = F.floor((F.col("_start") - 1) / bin_size)
    r = reads.withColumn("_start", start).withColumn("_len", (F.col("end") - F.col("_start") + 1).cast("int"))
    names = {"ext_seq": "ref_seq"} if sites is None else {"ext_seq": "ref_seq", "ext_mask": "mask_seq"}
    ext = extended_bins(ref_bins, sites, bin_size).withColumnRenamed("bin", "_bin")
    r = r.withColumn("_bin", first.cast("bigint")).withColumn("_off", (F.col("_start") - F.col("_bin") * bin_size).cast("int"))
    # Few reads, if any, span more than two bins. They are joined apart, so that no other read moves a second time.
    long = F.coalesce(F.col("_len") > bin_size + 1, F.lit(False))
    near = r.where(~long).join(ext, ["contig", "_bin"], "left").select(
        *reads.columns, *[F.substring(e, F.col("_off"), F.col("_len")).alias(name) for e, name in names.items()])

    spans = r.where(long).select("contig", "_start", "end").distinct()
    pieces = spans.select("*", F.explode(F.sequence(first, F.floor((F.col("end") - 1) / bin_size))).alias("_bin")).join(
        ext, ["contig", "_bin"])
    lo = F.greatest(F.col("_start") - F.col("_bin") * bin_size, F.lit(1)).cast("int")
    hi = F.least(F.col("end") - F.col("_bin") * bin_size, F.lit(bin_size)).cast("int")
    pieces = pieces.groupBy("contig", "_start", "end").agg(*[
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_bin", F.substring(e, lo, hi - lo + 1).alias("s")))),
                                 lambda p: p["s"]), "").alias(name) for e, name in names.items()])
    return near.unionByName(r.where(long).join(pieces, ["contig", "_start", "end"], "left").select(*reads.columns, *names.values()))


def reference_bases(aln: DataFrame, ref_bins: DataFrame) -> DataFrame:
    """Reference bases under each distinct mapped row with a CIGAR; null for rows without contig or position."""
    d = distinct_rows(aln).filter((F.col("flag").bitwiseAND(4) == 0) & F.col("cigar").isNotNull())
    d = with_spans(d).select("rg_id", "qname", "read_no", "flag", "contig", "pos", "end")
    return attach_reference(d, ref_bins).select("rg_id", "qname", "read_no", "flag", "pos", "ref_seq")


def known_sites_union(sites: DataFrame) -> DataFrame:
    return sites.groupBy("contig", "pos", "end", "ref", "alt").agg(
        F.array_sort(F.collect_set("source")).alias("sources")
    ).withColumn("n_sources", F.size("sources"))


def kmer_index(ref_bins: DataFrame, k: int = 19, max_occ: int = 500, bin_size: int = BIN) -> DataFrame:
    """Forward-strand k-mers of the reference without N; k-mers seen more than max_occ times dropped.

    The occurrence count is a partial (map-side) aggregate, so a hot k-mer does
    not land whole in one task; the drop is an anti-join that AQE may split on skew.
    """
    ext = extended_bins(ref_bins, None, bin_size)
    b = ref_bins.select("contig", "bin", F.length("seq").alias("n")).dropDuplicates(["contig", "bin"])
    e = ext.join(b, ["contig", "bin"])
    w = e.select("contig", "bin", "ext_seq", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
    w = w.select("contig", (F.col("bin") * bin_size + F.col("i")).alias("pos"),
                 F.upper(F.expr(f"substring(ext_seq, i, {k})")).alias("kmer"))
    w = w.filter((F.length("kmer") == k) & ~F.col("kmer").contains("N"))
    counts = w.groupBy("kmer").agg(F.count("*").alias("occ"))
    frequent = counts.filter(F.col("occ") > max_occ).select("kmer")
    return w.join(frequent, "kmer", "left_anti").select("kmer", "contig", "pos")


def read_kmers(reads: DataFrame, k: int = 19) -> DataFrame:
    """Both-strand k-mers of each read with their 0-based offset in the strand's sequence."""
    s = reads.select("rg_id", "qname", "read_no",
                     F.explode(F.array(F.struct(F.lit("+").alias("strand"), F.upper("seq").alias("s")),
                                       F.struct(F.lit("-").alias("strand"), revcomp(F.upper("seq")).alias("s"))))
                     .alias("x"))
    s = s.select("rg_id", "qname", "read_no", "x.strand", "x.s")
    s = s.filter(F.length("s") >= k).select(
        "rg_id", "qname", "read_no", "strand", "s",
        F.explode(F.sequence(F.lit(0), F.length("s") - k)).alias("o"))
    s = s.select("rg_id", "qname", "read_no", "strand", "o", F.expr(f"substring(s, o + 1, {k})").alias("kmer"))
    return s.filter(~F.col("kmer").contains("N"))


def seed_hits(reads: DataFrame, index: DataFrame, k: int = 19) -> DataFrame:
    """Votes per (read, contig, strand, diagonal start) from exact k-mer matches.

    Both sides hold many more rows than the tables they come from, whose size is all the planner knows: neither is to be
    broadcast.
    """
    km = read_kmers(reads, k)
    j = km.join(index.hint("merge"), "kmer")
    return j.groupBy("rg_id", "qname", "read_no", "contig", "strand",
                     (F.col("pos") - F.col("o")).alias("start")).agg(F.count("*").alias("votes"))


def best_alignment(hits: DataFrame, reads: DataFrame, contigs: DataFrame, max_mapq: int = 60) -> DataFrame:
    """Best diagonal per read by votes; mapping quality from the runner-up gap; the rest secondary.

    Placements running past a contig end are soft-clipped there. A window per
    read ranks its placements; a read's placement count is bounded by its
    k-mers times the index occurrence cap.
    """
    lens = sized_broadcast(contigs.select("contig", F.col("length").alias("c_len"), "ord"))
    w = Window.partitionBy("rg_id", "qname", "read_no").orderBy(
        F.desc("votes"), F.asc("ord"), F.asc("strand"), F.asc("start"))
    h = hits.join(lens, "contig", "left").withColumn("rank", F.row_number().over(w))
    h = h.withColumn("second", F.coalesce(F.nth_value("votes", 2).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(0)))
    h = h.join(reads.select("rg_id", "qname", "read_no", F.length("seq").alias("rlen")),
               ["rg_id", "qname", "read_no"])
    lead = F.greatest(F.lit(1) - F.col("start"), F.lit(0))
    trail = F.greatest(F.col("start") + F.col("rlen") - 1 - F.col("c_len"), F.lit(0))
    m = F.col("rlen") - lead - trail
    cigar = F.concat(F.when(lead > 0, F.concat(lead.cast("string"), F.lit("S"))).otherwise(F.lit("")),
                     m.cast("string"), F.lit("M"),
                     F.when(trail > 0, F.concat(trail.cast("string"), F.lit("S"))).otherwise(F.lit("")))
    mapq = F.when(F.col("rank") > 1, F.lit(0)).otherwise(
        F.least(F.lit(max_mapq), F.round(max_mapq * (F.col("votes") - F.col("second")) / F.col("votes")))
    ).cast("int")
    return h.filter(m > 0).select(
        "rg_id", "qname", "read_no", "contig", "strand", F.greatest(F.col("start"), F.lit(1)).alias("pos"),
        cigar.alias("cigar"), mapq.alias("mapq"), "votes", (F.col("rank") > 1).alias("secondary"))


# --- reference SQL (DuckDB) of the k-mer index ------------------------------------------------------------------

_KMER_CTE = (
    "genome AS (SELECT contig, upper(string_agg(seq, '' ORDER BY bin)) AS cs FROM (SELECT DISTINCT contig, bin, "
    " seq FROM ref_bins) GROUP BY contig), "
    "w AS (SELECT contig, p, substring(cs, CAST(p AS INTEGER), 19) AS kmer FROM (SELECT contig, cs, "
    " unnest(range(1, length(cs) - 17)) AS p FROM genome)), "
    "ok AS (SELECT * FROM w WHERE strpos(kmer, 'N') = 0), "
    "c AS (SELECT kmer, count(*) AS n FROM ok GROUP BY kmer), "
    "idx AS (SELECT kmer, contig, CAST(p AS BIGINT) AS pos FROM ok JOIN c USING (kmer) WHERE n <= 500)"
)

KMER_INDEX_SQL = f"WITH {_KMER_CTE} SELECT * FROM idx"


def _seed_hits_sql() -> str:
    from genoframe.operators.reads import _unmapped_reads_sql

    return (
        _unmapped_reads_sql()
        + f", rd AS (SELECT * FROM o2 WHERE rk = 1), {_KMER_CTE}, "
        "sr AS (SELECT rg_id, qname, read_no, '+' AS strand, seq AS sq FROM rd UNION ALL "
        " SELECT rg_id, qname, read_no, '-', reverse(translate(seq, 'ACGTacgt', 'TGCAtgca')) FROM rd), "
        "rkm AS (SELECT rg_id, qname, read_no, strand, o, substring(sq, CAST(o AS INTEGER) + 1, 19) AS kmer "
        " FROM (SELECT *, unnest(range(0, length(sq) - 18)) AS o FROM sr)), "
        "hits AS (SELECT r.rg_id, r.qname, r.read_no, i.contig, r.strand, i.pos - r.o AS start FROM rkm r "
        " JOIN idx i ON r.kmer = i.kmer WHERE strpos(r.kmer, 'N') = 0) "
        "SELECT rg_id, qname, read_no, contig, strand, CAST(start AS BIGINT) AS start, count(*) AS votes FROM hits "
        "GROUP BY rg_id, qname, read_no, contig, strand, start"
    )


SEED_HITS_SQL = _seed_hits_sql()
