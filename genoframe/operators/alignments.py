"""Per-alignment operators: CIGAR spans, 5' ends, filters, mate fields, pairs and table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions import seq as S
from genoframe.functions.cigar import MATCH_OPS, count_ops, with_spans
from genoframe.functions.ids import strip_unicode
from genoframe.operators.common import distinct_rows, sheet_rows, sized_broadcast

KEY5 = ["rg_id", "qname", "read_no", "flag", "pos"]


def cigar_spans(aln: DataFrame) -> DataFrame:
    """CIGAR parsed into ops with reference/read spans, edge clips and end, per distinct row."""
    d = distinct_rows(aln).filter(F.col("cigar").isNotNull())
    return with_spans(d).select(*KEY5, "ops", "ref_span", "query_span", "leading_clip", "trailing_clip", "end")


def five_prime_expr() -> F.Column:
    """Unclipped 5' end: start minus leading clip forward, end plus trailing clip reverse."""
    return F.when(S.has("flag", S.REVERSE), F.col("end") + F.col("trailing_clip")).otherwise(
        F.col("pos") - F.col("leading_clip"))


def with_five_prime(df: DataFrame) -> DataFrame:
    out = with_spans(df) if "ops" not in df.columns else df
    return (out.withColumn("strand", F.when(S.has("flag", S.REVERSE), "-").otherwise("+"))
            .withColumn("five_prime", five_prime_expr()))


def unclipped_five_prime(aln: DataFrame) -> DataFrame:
    d = distinct_rows(aln).filter(S.is_mapped())
    return with_five_prime(d).select("rg_id", "qname", "read_no", "flag", "contig", "strand", "five_prime")


def region_query(aln: DataFrame, contig: str, start: int, end: int) -> DataFrame:
    """Mapped rows on `contig` overlapping [start, end]; contig and pos bounds reach the Parquet scan."""
    cand = aln.filter((F.col("contig") == contig) & (F.col("pos") <= end) & S.is_mapped()
                      & F.col("cigar").isNotNull())
    d = with_spans(distinct_rows(cand))
    return d.filter(F.col("end") >= start).select(
        "rg_id", "qname", "read_no", "flag", "contig", "pos", "mapq", "cigar")


def indel_limit(aln: DataFrame, n: int = -1) -> DataFrame:
    """Rows whose CIGAR has more than n insertion/deletion ops; n < 0 means no limit (no rows)."""
    d = with_spans(distinct_rows(aln).filter(F.col("cigar").isNotNull()))
    d = d.withColumn("n_indel_ops", count_ops("ops", "('I','D')"))
    if n < 0:
        return d.filter(F.lit(False)).select(*KEY5, "n_indel_ops")
    return d.filter(F.col("n_indel_ops") > n).select(*KEY5, "n_indel_ops")


MIN_UNCLIPPED = 32
ALIGNED_BASES = f"aggregate(ops, 0, (a, o) -> a + if(o.op in {MATCH_OPS}, o.len, 0))"


def contaminant_unmapping(aln: DataFrame, min_unclipped: int = MIN_UNCLIPPED) -> DataFrame:
    """Primary mapped rows with fewer than min_unclipped aligned (M) bases, with the flag they get."""
    d = distinct_rows(aln).filter(S.is_primary() & S.is_mapped() & F.col("cigar").isNotNull())
    d = with_spans(d).withColumn("aligned", F.expr(ALIGNED_BASES))
    keep_bits = ~(S.PROPER_PAIR | S.REVERSE)
    return d.filter(F.col("aligned") < min_unclipped).select(
        "rg_id", "qname", "read_no", "aligned",
        F.col("contig").alias("old_contig"), F.col("pos").alias("old_pos"), F.col("cigar").alias("old_cigar"),
        (F.col("flag").bitwiseOR(F.lit(S.UNMAPPED)).bitwiseAND(F.lit(keep_bits))).alias("new_flag"),
    )


def retained_tags(aln: DataFrame, keep=("X0",)) -> DataFrame:
    """Only the named aligner tags of each row (exact key match) and how many others were dropped."""
    keep_sql = ", ".join(f"'{k}'" for k in keep)
    d = distinct_rows(aln)
    tags = F.expr("coalesce(tags, map())")
    kept = F.expr(f"map_filter(coalesce(tags, map()), (k, v) -> k in ({keep_sql}))")
    return d.select(*KEY5, kept.alias("kept"), (F.size(tags) - F.size(kept)).cast("int").alias("n_dropped"))


REASONS = [
    ("unmapped", S.UNMAPPED), ("secondary", S.SECONDARY), ("supplementary", S.SUPPLEMENTARY),
    ("qc_fail", S.QC_FAIL), ("duplicate", S.DUPLICATE),
]


def filter_reason(min_mapq: int = 20) -> F.Column:
    """First read filter that removes a row, or 'kept'."""
    expr = None
    for name, bit in REASONS:
        cond = S.has("flag", bit)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.when(F.col("mapq") < min_mapq, "low_mapq").otherwise("kept")


def read_filters(aln: DataFrame, min_mapq: int = 20) -> DataFrame:
    d = distinct_rows(aln)
    return d.groupBy("rg_id", filter_reason(min_mapq).alias("reason")).agg(F.count("*").alias("n"))


def alignment_stats(aln: DataFrame) -> DataFrame:
    d = distinct_rows(aln)
    prim = S.is_primary()
    g = d.groupBy("rg_id", "contig").agg(
        F.count("*").alias("records"),
        F.count_if(prim).alias("primary"),
        F.count_if(S.has("flag", S.SECONDARY)).alias("secondary"),
        F.count_if(S.has("flag", S.SUPPLEMENTARY)).alias("supplementary"),
        F.count_if(S.has("flag", S.UNMAPPED)).alias("unmapped"),
        F.count_if(S.has("flag", S.MATE_UNMAPPED) & S.is_mapped()).alias("mate_unmapped"),
        F.count_if(S.has("flag", S.QC_FAIL)).alias("qc_fail"),
        F.avg(F.when(prim & S.is_mapped(), F.col("mapq"))).alias("mean_mapq"),
    )
    w = Window.partitionBy("rg_id")
    return g.withColumn("reads_share", F.try_divide(F.col("primary"), F.sum("primary").over(w)))


def is_placed() -> F.Column:
    """Mapped with contig, position and CIGAR."""
    return S.is_mapped() & F.col("contig").isNotNull() & F.col("pos").isNotNull() & F.col("cigar").isNotNull()


READ_COLS = ["rg_id", "qname", "read_no", "flag", "contig", "pos", "mapq", "cigar", "qual"]


def one_row_per_read(aln: DataFrame) -> DataFrame:
    """The primary row that stands for each read, with the columns that pairs and duplicates need.

    Of several different primary rows a placed one comes first, then the smallest flag, contig, position, CIGAR and
    qualities, nulls last. Rows meet on (rg_id, qname), which later windows and groupings over templates reuse.
    """
    order = [F.when(is_placed(), 0).otherwise(1), "flag", *[F.asc_nulls_last(c) for c in ("contig", "pos", "cigar", "qual")]]
    w = Window.partitionBy("rg_id", "qname", "read_no").orderBy(*order)
    d = aln.select(*READ_COLS).filter(S.is_primary()).repartition("rg_id", "qname")
    return d.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def _primary_with_spans(aln: DataFrame) -> DataFrame:
    return with_five_prime(one_row_per_read(aln))


def _mate_side(df: DataFrame) -> DataFrame:
    """Attach the other read of the template (window on the (rg_id, qname) partitioning)."""
    w = Window.partitionBy("rg_id", "qname")
    info = F.struct(
        S.is_mapped().alias("mapped"), F.col("contig").alias("contig"), F.col("pos").alias("pos"),
        F.col("end").alias("end"), S.has("flag", S.REVERSE).alias("reverse"), F.col("cigar").alias("cigar"),
        F.col("five_prime").alias("five_prime"), F.col("mapq").alias("mapq"), F.col("flag").alias("flag"),
    )
    return (df.withColumn("_r1", F.max(F.when(F.col("read_no") == 1, info)).over(w))
            .withColumn("_r2", F.max(F.when(F.col("read_no") == 2, info)).over(w))
            .withColumn("mate", F.when(F.col("read_no") == 1, F.col("_r2")).otherwise(F.col("_r1")))
            .drop("_r1", "_r2"))


def mate_info(aln: DataFrame) -> DataFrame:
    d = _mate_side(_primary_with_spans(aln))
    mate_ok = F.col("mate.mapped").isNotNull() & F.col("mate.mapped")
    both_same = (S.is_mapped() & mate_ok & (F.col("contig") == F.col("mate.contig"))
                 & F.col("end").isNotNull() & F.col("mate.end").isNotNull())
    span = F.greatest("end", "mate.end") - F.least("pos", "mate.pos") + 1
    left = (F.col("pos") < F.col("mate.pos")) | ((F.col("pos") == F.col("mate.pos")) & (F.col("read_no") == 1))
    return d.select(
        "rg_id", "qname", "read_no",
        F.when(mate_ok, F.col("mate.contig")).alias("mate_contig"),
        F.when(mate_ok, F.col("mate.pos")).alias("mate_pos"),
        F.when(mate_ok, F.col("mate.reverse")).alias("mate_reverse"),
        F.when(mate_ok, F.col("mate.cigar")).alias("mate_cigar"),
        F.coalesce(F.when(both_same, F.when(left, span).otherwise(-span)), F.lit(0)).cast("bigint").alias("tlen"),
    )


def _template_pairs(aln: DataFrame) -> DataFrame:
    """One row per template holding read 1 and read 2 (primary) as structs."""
    d = _primary_with_spans(aln)
    info = F.struct(
        S.is_mapped().alias("mapped"), "contig", "pos", "end", S.has("flag", S.REVERSE).alias("reverse"),
        "five_prime", "mapq", "flag",
    )
    return d.groupBy("rg_id", "qname").agg(
        F.max(F.when(F.col("read_no") == 1, info)).alias("r1"),
        F.max(F.when(F.col("read_no") == 2, info)).alias("r2"),
    )


def _orientation(t: DataFrame) -> DataFrame:
    fwd = F.when(F.col("r1.reverse"), F.col("r2.five_prime")).otherwise(F.col("r1.five_prime"))
    rev = F.when(F.col("r1.reverse"), F.col("r1.five_prime")).otherwise(F.col("r2.five_prime"))
    orient = (F.when(F.col("r1.reverse") == F.col("r2.reverse"), "TANDEM")
              .when(fwd <= rev, "FR").when(fwd > rev, "RF"))
    both = (F.col("r1.mapped") & F.col("r2.mapped") & (F.col("r1.contig") == F.col("r2.contig")))
    return t.withColumn("orientation", F.when(F.coalesce(both, F.lit(False)), orient))


def pair_orientation(aln: DataFrame) -> DataFrame:
    t = _orientation(_template_pairs(aln))
    return t.filter(F.col("orientation").isNotNull()).select(
        "rg_id", "qname", F.col("r1.contig").alias("contig"), "orientation")


def _fr_tlen_values(aln: DataFrame, min_mapq: int = 20) -> DataFrame:
    t = _orientation(_template_pairs(aln)).filter(
        (F.col("orientation") == "FR") & (F.col("r1.mapq") >= min_mapq) & (F.col("r2.mapq") >= min_mapq))
    span = F.greatest("r1.end", "r2.end") - F.least("r1.pos", "r2.pos") + 1
    return t.select("rg_id", "qname", span.cast("bigint").alias("isize"))


def insert_size_stats(aln: DataFrame, min_mapq: int = 20) -> DataFrame:
    """Exact quartiles: Spark's percentile keeps one counter per distinct value, bounded by insert sizes."""
    v = _fr_tlen_values(aln, min_mapq)
    return v.groupBy("rg_id").agg(
        F.count("*").alias("n"), F.avg("isize").alias("mean"), F.stddev_samp("isize").alias("sd"),
        F.percentile("isize", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select("rg_id", "n", "mean", "sd", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))


def insert_size_approx(aln: DataFrame, min_mapq: int = 20, accuracy: int = 10000) -> DataFrame:
    """Quantile sketch (rank error <= n/accuracy) for inputs too large for exact counting."""
    v = _fr_tlen_values(aln, min_mapq)
    return v.groupBy("rg_id").agg(
        F.count("*").alias("n"), F.avg("isize").alias("mean"),
        F.percentile_approx("isize", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select("rg_id", "n", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))


def proper_pairs(aln: DataFrame, min_mapq: int = 20, fence: float = 3.0) -> DataFrame:
    stats = insert_size_stats(aln, min_mapq).select(
        "rg_id", (F.col("q1") - fence * (F.col("q3") - F.col("q1"))).alias("low"),
        (F.col("q3") + fence * (F.col("q3") - F.col("q1"))).alias("high"))
    t = _orientation(_template_pairs(aln))
    span = (F.greatest("r1.end", "r2.end") - F.least("r1.pos", "r2.pos") + 1)
    t = t.join(F.broadcast(stats), "rg_id", "left")  # one row per read group
    proper = ((F.col("orientation") == "FR") & (span >= F.col("low")) & (span <= F.col("high")))
    return t.select("rg_id", "qname", F.coalesce(proper, F.lit(False)).alias("proper"),
                    F.coalesce(S.has("r1.flag", S.PROPER_PAIR), F.lit(False)).alias("stored_proper"))


def with_pair_flags(aln: DataFrame, min_mapq: int = 20, fence: float = 3.0) -> DataFrame:
    """`aln` with the proper-pair bit of its rows set by `proper_pairs`, as an aligner reports it."""
    proper = proper_pairs(aln, min_mapq, fence).filter("proper").select("rg_id", "qname", F.lit(S.PROPER_PAIR).alias("_bit"))
    j = aln.join(proper, ["rg_id", "qname"], "left")
    bit = F.when(S.is_mapped(), F.coalesce("_bit", F.lit(0))).otherwise(0)
    flag = F.col("flag").bitwiseAND(F.lit(~S.PROPER_PAIR)).bitwiseOR(bit)
    return j.withColumn("flag", flag.cast("int")).select(*aln.columns)


def primary_most_distant(aln: DataFrame, contigs: DataFrame) -> DataFrame:
    """Choose the read-1/read-2 placement pair with the greatest outer span per template.

    Candidates of a template are gathered per read into two arrays and scored in
    one row by a nested fold, so no pair rows are emitted; a template's
    candidate count is what the aligner reports for it.
    """
    d = distinct_rows(aln).filter(S.is_mapped() & S.lacks("flag", S.SUPPLEMENTARY) & F.col("cigar").isNotNull())
    d = with_spans(d)
    ords = sized_broadcast(contigs.select("contig", "ord"))
    d = d.join(ords, "contig", "left")
    cand = F.struct(F.col("contig").alias("c"), F.coalesce("ord", F.lit(1 << 30)).alias("o"),
                    F.col("pos").alias("p"), F.col("end").alias("e"), F.col("mapq").alias("m"))
    t = d.groupBy("rg_id", "qname").agg(
        F.collect_list(F.when(F.col("read_no") == 1, cand)).alias("a"),
        F.collect_list(F.when(F.col("read_no") == 2, cand)).alias("b"),
    ).filter((F.size("a") > 0) & (F.size("b") > 0))
    far = 1 << 62
    # score: (distance, mapq sum, -ord1, -pos1, -pos2); the largest struct wins
    score = f"""aggregate(a, cast(null as struct<d:bigint,ms:int,no:int,np:bigint,nq:bigint,
        c1:string,p1:bigint,c2:string,p2:bigint>),
      (best, x) -> aggregate(b, best, (acc, y) -> greatest(acc, named_struct(
          'd', if(x.c = y.c, greatest(x.e, y.e) - least(x.p, y.p) + 1, {far}L),
          'ms', x.m + y.m, 'no', -x.o, 'np', -x.p, 'nq', -y.p,
          'c1', x.c, 'p1', x.p, 'c2', y.c, 'p2', y.p))))"""
    t = t.withColumn("best", F.expr(score))
    return t.select("rg_id", "qname", F.col("best.c1").alias("r1_contig"), F.col("best.p1").alias("r1_pos"),
                    F.col("best.c2").alias("r2_contig"), F.col("best.p2").alias("r2_pos"),
                    F.col("best.d").alias("distance"))


def with_contig_order(aln: DataFrame, contigs: DataFrame) -> DataFrame:
    ords = sized_broadcast(contigs.select("contig", "ord"))
    return aln.join(ords, "contig", "left")


def coordinate_order_cols():
    # rows without a position are spread by a hash so the unplaced block splits across ranges
    return [F.asc_nulls_last("ord"), F.asc_nulls_last("pos"), F.xxhash64("rg_id", "qname", "read_no", "flag")]


def coordinate_sort(aln: DataFrame, contigs: DataFrame) -> DataFrame:
    """Rows in dictionary order then position, unplaced rows last (range partitioned, sorted)."""
    d = with_contig_order(aln, contigs)
    return d.orderBy(*coordinate_order_cols()).select("rg_id", "qname", "read_no", "flag", "contig", "pos", "ord")


def write_sorted(df: DataFrame, contigs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table range-partitioned on (ord, pos) and sorted within partitions."""
    d = with_contig_order(df, contigs) if "ord" not in df.columns else df
    (d.repartitionByRange(*coordinate_order_cols()).sortWithinPartitions(*coordinate_order_cols())
     .write.mode(mode).parquet(path))


def sort_check(aln: DataFrame, contigs: DataFrame) -> DataFrame:
    """Rows out of coordinate order in a stored table, in file order (file name, row index).

    Each file is checked by one window; file borders are checked on a table of
    one first and one last key per file.
    """
    d = aln.select("contig", "pos", F.col("_metadata.file_name").alias("file"),
                   F.col("_metadata.row_index").alias("row"))
    d = with_contig_order(d, contigs).withColumn(
        "k_ord", F.coalesce("ord", F.lit(1 << 30))).withColumn("k_pos", F.coalesce("pos", F.lit(1 << 62)))
    w = Window.partitionBy("file").orderBy("row")
    key = F.struct("k_ord", "k_pos")
    inside = d.withColumn("_bad", (F.lag(key).over(w) > key).cast("int")).groupBy("file").agg(
        F.sum("_bad").alias("bad"), F.count("*").alias("n"),
        F.min_by(key, "row").alias("first"), F.max_by(key, "row").alias("last"))
    w2 = Window.orderBy("file")  # one row per file
    edges = inside.withColumn("_edge", F.coalesce((F.lag("last").over(w2) > F.col("first")).cast("int"), F.lit(0)))
    return edges.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                     F.coalesce(F.sum(F.coalesce("bad", F.lit(0)) + F.col("_edge")), F.lit(0)).cast("bigint")
                     .alias("n_out_of_order"),
                     F.count("*").alias("n_files"))


DIGEST_COLS = ["rg_id", "qname", "read_no", "flag", "contig", "pos", "mapq", "cigar", "mate_contig",
               "mate_pos", "tlen", "seq", "qual", "mate_cigar", "nm", "md", "uq"]


def row_text(df: DataFrame) -> F.Column:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in DIGEST_COLS]
    tags = F.expr("array_join(transform(array_sort(map_entries(tags)), e -> concat(e.key, '=', e.value)), ';')")
    return F.concat_ws("\t", *parts, F.coalesce(tags, F.lit("")))


def dataset_digest(aln: DataFrame) -> DataFrame:
    """Order-free digest: sum of 60-bit MD5 prefixes modulo 2^60, and the row count."""
    h = S.md5_prefix_int(row_text(aln)).cast("decimal(20,0)")
    return aln.select(h.alias("h")).agg(
        F.count("*").alias("n_rows"),
        F.coalesce(F.pmod(F.sum("h"), F.lit(1 << 60).cast("decimal(20,0)")), F.lit(0)).cast("bigint").alias("digest"))


def dataset_validation(aln: DataFrame, sheet: DataFrame, contigs: DataFrame) -> DataFrame:
    rgs = sized_broadcast(sheet_rows(sheet).select(strip_unicode("read_group_id").alias("rg_key")).distinct()
                          .withColumn("rg_known", F.lit(True)))
    lens = sized_broadcast(contigs.select("contig", F.col("length").alias("c_len"), F.lit(True).alias("c_known")))
    d = with_spans(aln.withColumn("rg_key", strip_unicode("rg_id")))
    d = d.join(rgs, "rg_key", "left").join(lens, "contig", "left")
    outside = F.col("contig").isNotNull() & (
        F.col("c_known").isNull() | (F.col("pos") < 1) | (F.col("end") > F.col("c_len")))
    agg = d.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("rg_known").isNull()).alias("unknown_read_group"),
        F.count_if((F.col("flag") < 0) | (F.col("flag") > 4095)).alias("bad_flag"),
        F.count_if(S.lacks("flag", S.UNMAPPED) & F.col("cigar").isNull()).alias("mapped_without_cigar"),
        F.count_if(F.length("seq") != F.length("qual")).alias("seq_qual_length"),
        F.count_if(F.col("cigar").isNotNull() & (F.col("query_span") != F.length("seq"))).alias("cigar_length"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("outside_contig"),
    )
    rules = ["empty", "unknown_read_group", "bad_flag", "mapped_without_cigar", "seq_qual_length",
             "cigar_length", "outside_contig"]
    vals = [F.when(F.col("n") == 0, 1).otherwise(0)] + [F.col(r) for r in rules[1:]]
    arr = F.array(*[F.struct(F.lit(r).alias("rule"), v.cast("bigint").alias("bad_rows")) for r, v in zip(rules, vals)])
    per_rule = agg.select(F.inline(arr))
    copies = _row_copies(aln).agg(
        F.lit("repeated_row").alias("rule"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("bad_rows"))
    return per_rule.unionByName(copies)


def _row_copies(df: DataFrame) -> DataFrame:
    """Copies of each distinct whole row (map columns compared by sorted entries)."""
    maps = [f.name for f in df.schema.fields if f.dataType.typeName() == "map"]
    out = df
    for m in maps:
        out = out.withColumn(m, F.array_sort(F.map_entries(m)))
    return out.groupBy(*out.columns).agg(F.count("*").alias("copies"))


# --- reference SQL (DuckDB) of the per-alignment reports --------------------------------------------------

# Distinct rows with the CIGAR parsed (ops null without a cigar), spans, clips, end, strand and 5' end.
ALN_SPANS_CTE = (
    "d AS (SELECT DISTINCT * FROM alignments), "
    "s0 AS (SELECT *, CASE WHEN cigar IS NOT NULL THEN list_transform("
    " regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]'), "
    " lambda t: {'len': CAST(regexp_extract(t, '^[0-9]+') AS INTEGER), 'op': right(t, 1)}) END AS ops FROM d), "
    "sp AS (SELECT *, "
    " CASE WHEN ops IS NOT NULL THEN CAST(coalesce(list_sum(list_transform(ops, lambda o: CASE WHEN o.op IN "
    "  ('M','D','N','=','X') THEN o.len ELSE 0 END)), 0) AS INTEGER) END AS ref_span, "
    " CASE WHEN ops IS NOT NULL THEN CAST(coalesce(list_sum(list_transform(ops, lambda o: CASE WHEN o.op IN "
    "  ('M','I','S','=','X') THEN o.len ELSE 0 END)), 0) AS INTEGER) END AS query_span, "
    " CASE WHEN ops IS NULL THEN NULL WHEN ops[1].op IN ('S','H') THEN ops[1].len ELSE 0 END AS leading_clip, "
    " CASE WHEN ops IS NULL THEN NULL WHEN ops[-1].op IN ('S','H') THEN ops[-1].len ELSE 0 END AS trailing_clip "
    " FROM s0), "
    "sp2 AS (SELECT *, pos + ref_span - 1 AS \"end\", CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END AS strand "
    " FROM sp), "
    "a AS (SELECT *, CASE WHEN flag & 16 <> 0 THEN \"end\" + trailing_clip ELSE pos - leading_clip END "
    " AS five_prime FROM sp2)"
)

CIGAR_SPANS_SQL = (
    f"WITH {ALN_SPANS_CTE} SELECT rg_id, qname, read_no, flag, pos, ops, ref_span, query_span, leading_clip, "
    "trailing_clip, \"end\" FROM a WHERE cigar IS NOT NULL"
)

UNCLIPPED_FIVE_PRIME_SQL = (
    f"WITH {ALN_SPANS_CTE} SELECT rg_id, qname, read_no, flag, contig, strand, five_prime FROM a "
    "WHERE flag & 4 = 0"
)

REGION_QUERY_SQL = (
    f"WITH {ALN_SPANS_CTE} SELECT rg_id, qname, read_no, flag, contig, pos, mapq, cigar FROM a "
    "WHERE flag & 4 = 0 AND cigar IS NOT NULL AND contig = 'chr1' AND pos <= 5000 AND \"end\" >= 1"
)

INDEL_LIMIT_SQL = (
    f"WITH {ALN_SPANS_CTE} SELECT rg_id, qname, read_no, flag, pos, "
    "CAST(len(list_filter(ops, lambda o: o.op IN ('I','D'))) AS INTEGER) AS n_indel_ops FROM a "
    "WHERE cigar IS NOT NULL AND -1 >= 0 AND len(list_filter(ops, lambda o: o.op IN ('I','D'))) > -1"
)

CONTAMINANT_UNMAPPING_SQL = (
    f"WITH {ALN_SPANS_CTE}, m AS (SELECT *, CAST(coalesce(list_sum(list_transform(ops, lambda o: CASE WHEN o.op IN "
    " ('M','=','X') THEN o.len ELSE 0 END)), 0) AS INTEGER) AS aligned FROM a "
    " WHERE flag & 4 = 0 AND flag & 256 = 0 AND flag & 2048 = 0 AND cigar IS NOT NULL) "
    "SELECT rg_id, qname, read_no, aligned, contig AS old_contig, pos AS old_pos, cigar AS old_cigar, "
    "CAST(((flag | 4) & ~2) & ~16 AS INTEGER) AS new_flag FROM m WHERE aligned < 32"
)

RETAINED_TAGS_SQL = (
    f"WITH {ALN_SPANS_CTE}, k AS (SELECT *, map_from_entries(list_filter(map_entries(coalesce(tags, MAP {{}})), "
    " lambda e: e.key IN ('X0'))) AS kept FROM d) "
    "SELECT rg_id, qname, read_no, flag, pos, kept, "
    "CAST(cardinality(coalesce(tags, MAP {}) ) - cardinality(kept) AS INTEGER) AS n_dropped FROM k"
)

READ_FILTERS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM alignments), r AS (SELECT rg_id, CASE "
    " WHEN flag & 4 <> 0 THEN 'unmapped' WHEN flag & 256 <> 0 THEN 'secondary' "
    " WHEN flag & 2048 <> 0 THEN 'supplementary' WHEN flag & 512 <> 0 THEN 'qc_fail' "
    " WHEN flag & 1024 <> 0 THEN 'duplicate' WHEN mapq < 20 THEN 'low_mapq' ELSE 'kept' END AS reason FROM d) "
    "SELECT rg_id, reason, count(*) AS n FROM r GROUP BY rg_id, reason"
)

ALIGNMENT_STATS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM alignments), g AS (SELECT rg_id, contig, count(*) AS records, "
    " count(*) FILTER (WHERE flag & 2304 = 0) AS \"primary\", count(*) FILTER (WHERE flag & 256 <> 0) AS secondary, "
    " count(*) FILTER (WHERE flag & 2048 <> 0) AS supplementary, count(*) FILTER (WHERE flag & 4 <> 0) AS unmapped, "
    " count(*) FILTER (WHERE flag & 8 <> 0 AND flag & 4 = 0) AS mate_unmapped, "
    " count(*) FILTER (WHERE flag & 512 <> 0) AS qc_fail, "
    " avg(mapq) FILTER (WHERE flag & 2304 = 0 AND flag & 4 = 0) AS mean_mapq FROM d GROUP BY rg_id, contig) "
    "SELECT *, \"primary\" / sum(\"primary\") OVER (PARTITION BY rg_id) AS reads_share FROM g"
)

# The primary row that stands for each read.
READ_ROWS_CTE = (
    "p AS (SELECT * FROM a WHERE flag & 2304 = 0 QUALIFY row_number() OVER (PARTITION BY rg_id, qname, read_no ORDER BY "
    " flag & 4 = 0 AND contig IS NOT NULL AND pos IS NOT NULL AND cigar IS NOT NULL DESC, flag, contig NULLS LAST, "
    " pos NULLS LAST, cigar NULLS LAST, qual NULLS LAST) = 1)"
)

# Reads of each template side by side: r1 and r2 (each null when absent).
_TEMPLATE_CTE = (
    f"{READ_ROWS_CTE}, "
    "t AS (SELECT coalesce(r1.rg_id, r2.rg_id) AS rg_id, coalesce(r1.qname, r2.qname) AS qname, "
    " r1.flag & 4 = 0 AS m1, r2.flag & 4 = 0 AS m2, r1.contig AS c1, r2.contig AS c2, r1.pos AS p1, r2.pos AS p2, "
    " r1.\"end\" AS e1, r2.\"end\" AS e2, r1.strand AS s1, r2.strand AS s2, r1.five_prime AS f1, "
    " r2.five_prime AS f2, r1.mapq AS q1, r2.mapq AS q2, r1.flag AS flag1 "
    " FROM (SELECT * FROM p WHERE read_no = 1) r1 FULL JOIN (SELECT * FROM p WHERE read_no = 2) r2 "
    " ON r1.rg_id = r2.rg_id AND r1.qname = r2.qname), "
    "tp AS (SELECT *, CASE WHEN coalesce(m1 AND m2 AND c1 = c2, false) THEN greatest(e1, e2) - least(p1, p2) + 1 "
    " ELSE 0 END AS span, CASE WHEN NOT coalesce(m1 AND m2 AND c1 = c2, false) THEN NULL WHEN s1 = s2 THEN 'TANDEM' "
    " WHEN (CASE WHEN s1 = '+' THEN f1 ELSE f2 END) <= (CASE WHEN s1 = '+' THEN f2 ELSE f1 END) THEN 'FR' "
    " WHEN f1 IS NOT NULL AND f2 IS NOT NULL THEN 'RF' END AS orientation FROM t)"
)

PAIR_ORIENTATION_SQL = (
    f"WITH {ALN_SPANS_CTE}, {_TEMPLATE_CTE} SELECT rg_id, qname, c1 AS contig, orientation FROM tp "
    "WHERE orientation IS NOT NULL"
)

MATE_INFO_SQL = (
    f"WITH {ALN_SPANS_CTE}, {READ_ROWS_CTE} "
    "SELECT x.rg_id, x.qname, x.read_no, "
    "CASE WHEN y.flag & 4 = 0 THEN y.contig END AS mate_contig, CASE WHEN y.flag & 4 = 0 THEN y.pos END AS mate_pos, "
    "CASE WHEN y.flag & 4 = 0 THEN y.flag & 16 <> 0 END AS mate_reverse, "
    "CASE WHEN y.flag & 4 = 0 THEN y.cigar END AS mate_cigar, "
    "CASE WHEN x.flag & 4 = 0 AND y.flag & 4 = 0 AND x.contig = y.contig AND x.\"end\" IS NOT NULL AND y.\"end\" IS NOT NULL "
    " THEN (greatest(x.\"end\", y.\"end\") - least(x.pos, y.pos) + 1) * "
    " CASE WHEN x.pos < y.pos OR (x.pos = y.pos AND x.read_no = 1) THEN 1 ELSE -1 END ELSE 0 END AS tlen "
    "FROM p x LEFT JOIN p y ON x.rg_id = y.rg_id AND x.qname = y.qname AND x.read_no <> y.read_no"
)

_FR_VALUES_CTE = "v AS (SELECT rg_id, abs(span) AS x FROM tp WHERE orientation = 'FR' AND q1 >= 20 AND q2 >= 20)"

INSERT_SIZE_STATS_SQL = (
    f"WITH {ALN_SPANS_CTE}, {_TEMPLATE_CTE}, {_FR_VALUES_CTE} "
    "SELECT rg_id, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd, quantile_cont(x, 0.25) AS q1, "
    "quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY rg_id"
)

PROPER_PAIRS_SQL = (
    f"WITH {ALN_SPANS_CTE}, {_TEMPLATE_CTE}, {_FR_VALUES_CTE}, "
    "f AS (SELECT rg_id, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY rg_id) "
    "SELECT tp.rg_id, tp.qname, coalesce(tp.orientation = 'FR' AND abs(tp.span) BETWEEN f.q1 - 3 * (f.q3 - f.q1) "
    " AND f.q3 + 3 * (f.q3 - f.q1), false) AS proper, coalesce(tp.flag1 & 2 <> 0, false) AS stored_proper "
    "FROM tp LEFT JOIN f ON tp.rg_id = f.rg_id"
)

KNOWN_SITES_UNION_SQL = (
    "SELECT contig, pos, \"end\", ref, alt, list_sort(list(DISTINCT source)) AS sources, "
    "CAST(count(DISTINCT source) AS INTEGER) AS n_sources FROM known_sites GROUP BY contig, pos, \"end\", ref, alt"
)

START_DOWNSAMPLING_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM alignments), r AS (SELECT rg_id, qname, read_no, contig, pos, "
    " row_number() OVER (PARTITION BY rg_id, contig, pos ORDER BY md5(qname || '/' || read_no), qname) AS rn "
    " FROM d WHERE flag & 2304 = 0 AND flag & 4 = 0) "
    "SELECT rg_id, qname, read_no, contig, pos FROM r WHERE rn <= 50"
)

DATASET_DIGEST_SQL = (
    "WITH t AS (SELECT concat_ws(chr(9), "
    + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '\\N')" for c in DIGEST_COLS)
    + ", coalesce(array_to_string(list_transform(list_sort(map_entries(tags)), lambda e: e.key || '=' || e.value), "
    "';'), '')) AS txt FROM alignments) "
    "SELECT count(*) AS n_rows, CAST(coalesce(sum(CAST(('0x' || left(md5(txt), 15)) AS BIGINT)), 0) "
    "% 1152921504606846976 AS BIGINT) AS digest FROM t"
)

PRIMARY_MOST_DISTANT_SQL = (
    f"WITH {ALN_SPANS_CTE}, c AS (SELECT a.*, coalesce(k.ord, 1073741824) AS o FROM a LEFT JOIN contigs k "
    " ON a.contig = k.contig WHERE a.flag & 4 = 0 AND a.flag & 2048 = 0 AND a.cigar IS NOT NULL), "
    "p AS (SELECT x.rg_id, x.qname, x.contig AS r1_contig, x.pos AS r1_pos, y.contig AS r2_contig, y.pos AS r2_pos, "
    " CASE WHEN x.contig = y.contig THEN greatest(x.\"end\", y.\"end\") - least(x.pos, y.pos) + 1 "
    "  ELSE 4611686018427387904 END AS distance, x.mapq + y.mapq AS ms, x.o AS o1 "
    " FROM c x JOIN c y ON x.rg_id = y.rg_id AND x.qname = y.qname AND x.read_no = 1 AND y.read_no = 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY rg_id, qname ORDER BY distance DESC, ms DESC, o1, r1_pos, r2_pos) "
    " AS rk FROM p) "
    "SELECT rg_id, qname, r1_contig, r1_pos, r2_contig, r2_pos, CAST(distance AS BIGINT) AS distance FROM r WHERE rk = 1"
)


def _dataset_validation_sql() -> str:
    from genoframe.functions.ids import EDGE_SPACE
    from genoframe.operators.meta import _sql_blank

    span = ("coalesce(list_sum(list_transform(regexp_extract_all(cigar, '[0-9]+[{ops}]'), "
            "lambda t: CAST(regexp_extract(t, '^[0-9]+') AS INTEGER))), 0)")
    return (
        f"WITH rgs AS (SELECT DISTINCT regexp_replace(read_group_id, '{EDGE_SPACE}', '', 'g') AS k FROM "
        f" (SELECT {_sql_blank('read_group_id')} FROM sample_sheet)), "
        f"x AS (SELECT al.*, {span.format(ops='MIS=X')} AS qs, al.pos + {span.format(ops='MDN=X')} - 1 AS e, "
        " c.length AS clen, c.contig IS NOT NULL AS known FROM alignments al LEFT JOIN contigs c ON al.contig = c.contig), "
        "n AS (SELECT count(*) AS n, "
        f" count(*) FILTER (WHERE regexp_replace(rg_id, '{EDGE_SPACE}', '', 'g') NOT IN (SELECT k FROM rgs) "
        "  OR rg_id IS NULL) AS unknown_read_group, "
        " count(*) FILTER (WHERE flag < 0 OR flag > 4095) AS bad_flag, "
        " count(*) FILTER (WHERE flag & 4 = 0 AND cigar IS NULL) AS mapped_without_cigar, "
        " count(*) FILTER (WHERE length(seq) <> length(qual)) AS seq_qual_length, "
        " count(*) FILTER (WHERE cigar IS NOT NULL AND qs <> length(seq)) AS cigar_length, "
        " count(*) FILTER (WHERE contig IS NOT NULL AND coalesce(NOT known OR pos < 1 OR e > clen, false)) "
        "  AS outside_contig FROM x) "
        "SELECT 'empty' AS rule, CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS bad_rows FROM n "
        + "".join(f"UNION ALL SELECT '{r}', CAST({r} AS BIGINT) FROM n " for r in (
            "unknown_read_group", "bad_flag", "mapped_without_cigar", "seq_qual_length", "cigar_length",
            "outside_contig"))
        + "UNION ALL SELECT 'repeated_row', CAST((SELECT count(*) FROM alignments) - "
        "(SELECT count(*) FROM (SELECT DISTINCT * FROM alignments)) AS BIGINT)"
    )


DATASET_VALIDATION_SQL = _dataset_validation_sql()
