"""Duplicate marking per library, with metrics, set-size histogram and optical duplicates.

A duplicate set can be very large (one fragment end may hold a large share of
all reads). Set winners are therefore found with aggregates (partial, map-side
combined) and joined back, never with a window over the set; optical
neighbours are counted from distinct (set, tile, row) values, again by
aggregation and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions import seq as S
from genoframe.functions.ids import EDGE_SPACE
from genoframe.operators.alignments import READ_COLS, is_placed, with_five_prime
from genoframe.operators.common import distinct_rows, sized_broadcast, stage, stored, with_library

# Read names carry the tile (flowcell, lane, column) and the row inside it.
OPTICAL_NAME_PATTERN = r"^(.*L[0-9]+C[0-9]+)R([0-9]+)[0-9]{7}$"
MIN_SCORE_QUAL = 15
BIG_ORD = 1 << 30


def _reads(aln: DataFrame, sheet: DataFrame, contigs: DataFrame, by_quality: bool) -> DataFrame:
    """The table of `primary_reads`, with `unsure` for reads whose rows have different qualities.

    Of rows that only differ in their qualities the one with the smallest counts. With `by_quality` qualities move with the
    reads to find it; without, such reads are marked and an arbitrary one counts.
    """
    rows = with_five_prime(aln.select(*READ_COLS).where(S.is_primary())).select(
        "rg_id", "qname", "read_no", "flag", "contig", "pos", "end", "cigar", "strand", "five_prime",
        F.coalesce(is_placed(), F.lit(False)).alias("mapped"), F.expr(S.quality_sum_expr("qual", MIN_SCORE_QUAL)).alias("score"),
        F.col("qual") if by_quality else F.xxhash64("qual").alias("qual"))
    order = [F.desc("mapped"), "flag", *[F.asc_nulls_last(c) for c in ("contig", "pos", "cigar", *(["qual"] if by_quality else []))]]
    read, template = Window.partitionBy("rg_id", "qname", "read_no"), Window.partitionBy("rg_id", "qname")
    d = rows.repartition("rg_id", "qname").select(
        "*", F.row_number().over(read.orderBy(*order)).alias("_rank"), (F.min("qual").over(read) != F.max("qual").over(read)).alias("unsure"),
        F.collect_set(F.when(F.col("mapped"), F.struct("contig", "pos", "end"))).over(read).alias("places")).where("_rank = 1")
    d = with_library(d, sheet).join(sized_broadcast(contigs.select("contig", "ord")), "contig", "left")
    end = F.struct("mapped", "contig", "ord", "five_prime", "strand", "score", "flag")
    d = d.select("*", *[F.max(F.when(F.col("read_no") == n, end)).over(template).alias(f"r{n}") for n in (1, 2)],
                 F.collect_list(F.when(F.col("mapped"), F.struct("read_no", "places"))).over(template).alias("ends"),
                 (F.row_number().over(template.orderBy("read_no")) == 1).alias("_first"), F.max("unsure").over(template).alias("_unsure"))
    return d.select(
        "rg_id", "qname", "read_no", "flag", "library", "contig", "ord", "strand", "five_prime", "score", "mapped", "places",
        F.when(F.col("read_no") == 1, F.col("r2.mapped")).otherwise(F.col("r1.mapped")).alias("mate_mapped"),
        F.when(F.col("_first"), F.struct("r1", "r2", "ends")).alias("template"), F.col("_unsure").alias("unsure"))


def primary_reads(aln: DataFrame, sheet: DataFrame, contigs: DataFrame) -> DataFrame:
    """One row per read with library, contig order, strand, 5' end, quality score and whether its mate is mapped.

    A read without contig, position or CIGAR counts as unmapped; `mate_mapped` is null when there is no mate. `places` has
    contig, position and end of all primary rows of the read. One read of each template also carries the ends of both reads
    and the places of all, so that templates need no further grouping. Which row stands for a read: see `one_row_per_read`.
    """
    reads = stored(_reads(aln, sheet, contigs, by_quality=False), "primary-reads")
    unsure = reads.where("unsure").select("rg_id", "qname").distinct()
    if not unsure.isEmpty():
        # Only reads that have rows of different qualities are looked up again.
        unsure = sized_broadcast(unsure)
        again = _reads(aln.join(unsure, ["rg_id", "qname"], "left_semi"), sheet, contigs, by_quality=True)
        reads = reads.where("not coalesce(unsure, false)").unionByName(stage(again))
    return reads.drop("unsure")


def _templates(reads: DataFrame) -> DataFrame:
    """One row per template: read-1 and read-2 end structs, and the places of its mapped reads."""
    return reads.where("template is not null").select("rg_id", "qname", "library", "template.r1", "template.r2", "template.ends")


def pair_signatures(reads: DataFrame, group_col: str = "library") -> DataFrame:
    """Both-mapped pairs with their signature (group, both ends ordered by contig order then position)."""
    t = _templates(reads) if group_col == "library" else _templates(reads).withColumn("library", F.col("rg_id"))
    t = t.filter(F.col("r1.mapped") & F.col("r2.mapped"))
    e1 = F.struct(F.coalesce("r1.ord", F.lit(BIG_ORD)).alias("o"), F.col("r1.five_prime").alias("p"),
                  F.col("r1.strand").alias("s"), F.col("r1.contig").alias("c"))
    e2 = F.struct(F.coalesce("r2.ord", F.lit(BIG_ORD)).alias("o"), F.col("r2.five_prime").alias("p"),
                  F.col("r2.strand").alias("s"), F.col("r2.contig").alias("c"))
    return t.select(
        "rg_id", "qname", F.col("library").alias("lib"),
        F.least(e1, e2).alias("lo"), F.greatest(e1, e2).alias("hi"),
        (F.col("r1.score") + F.col("r2.score")).alias("score"), "ends",
    ).withColumn("sig", F.struct(F.col("lib"), F.col("lo"), F.col("hi")))


def _set_winners(pairs: DataFrame) -> DataFrame:
    """Per signature: its size and the winner (highest score, then smaller qname, then rg_id)."""
    return pairs.groupBy("sig").agg(
        F.count("*").alias("set_size"),
        F.min_by(F.struct("rg_id", "qname"), F.struct(-F.col("score"), "qname", "rg_id")).alias("winner"),
    )


def marked_pairs(reads: DataFrame, group_col: str = "library") -> DataFrame:
    """Both-mapped pairs with set_size and is_duplicate."""
    pairs = pair_signatures(reads, group_col)
    win = _set_winners(pairs)
    j = pairs.join(win, "sig")
    return j.withColumn("is_duplicate",
                        ~((F.col("winner.rg_id") == F.col("rg_id")) & (F.col("winner.qname") == F.col("qname"))))


def _fragments(reads: DataFrame) -> DataFrame:
    """Mapped reads whose mate is unmapped or absent."""
    return reads.filter(F.col("mapped") & ~F.coalesce("mate_mapped", F.lit(False)))


def fragment_duplicates(aln: DataFrame, sheet: DataFrame, contigs: DataFrame) -> DataFrame:
    reads = primary_reads(aln, sheet, contigs)
    return _fragment_marks(reads).select("rg_id", "qname", "read_no", "is_duplicate")


def _fragment_marks(reads: DataFrame) -> DataFrame:
    frags = _fragments(reads)
    key = ["library", "contig", "five_prime", "strand"]
    pairs = pair_signatures(reads)
    pair_ends = pairs.select(F.col("lib").alias("library"), F.col("lo.c").alias("contig"),
                             F.col("lo.p").alias("five_prime"), F.col("lo.s").alias("strand")).unionByName(
        pairs.select(F.col("lib").alias("library"), F.col("hi.c").alias("contig"),
                     F.col("hi.p").alias("five_prime"), F.col("hi.s").alias("strand"))
    ).distinct().withColumn("pair_end", F.lit(True))
    # null library keys are compared null-safely
    f = frags.join(pair_ends, [frags[c].eqNullSafe(pair_ends[c]) for c in key], "left").select(
        frags["*"], F.coalesce(pair_ends["pair_end"], F.lit(False)).alias("pair_end"))
    best = frags.groupBy(*key).agg(
        F.min_by(F.struct("rg_id", "qname", "read_no"), F.struct(-F.col("score"), "rg_id", "qname", "read_no"))
        .alias("keep"))
    f = f.join(best, [f[c].eqNullSafe(best[c]) for c in key], "left").select(f["*"], best["keep"])
    is_dup = F.col("pair_end") | ~((F.col("keep.rg_id") == F.col("rg_id")) & (F.col("keep.qname") == F.col("qname"))
                                   & (F.col("keep.read_no") == F.col("read_no")))
    return f.withColumn("is_duplicate", is_dup)


def _marks(reads: DataFrame) -> DataFrame:
    """(rg_id, qname, read_no, places, is_duplicate) of mapped reads, pairs and fragments alike."""
    pairs = marked_pairs(reads).select("rg_id", "qname", F.inline("ends"), "is_duplicate")
    return pairs.unionByName(_fragment_marks(reads).select("rg_id", "qname", "read_no", "places", "is_duplicate"))


def flags_of_reads(reads: DataFrame) -> DataFrame:
    """The `duplicate_flags` of `primary_reads`."""
    marked = _marks(reads).select("rg_id", "qname", "read_no", "is_duplicate")
    # Every read counts once as no duplicate: that settles those without a mark and changes nothing for the others.
    return marked.unionByName(reads.select("rg_id", "qname", "read_no", F.lit(False).alias("is_duplicate"))) \
        .groupBy("rg_id", "qname", "read_no").agg(F.max("is_duplicate").alias("is_duplicate"))


def places_of_duplicates(reads: DataFrame) -> DataFrame:
    """(rg_id, qname, read_no, contig, pos, end): where the rows of duplicates among `primary_reads` lie."""
    return _marks(reads).where("is_duplicate").select("rg_id", "qname", "read_no", F.inline("places"))


def duplicate_flags(aln: DataFrame, sheet: DataFrame, contigs: DataFrame) -> DataFrame:
    """One row per primary read: rg_id, qname, read_no, is_duplicate (pairs and fragments)."""
    return flags_of_reads(primary_reads(aln, sheet, contigs))


def duplicate_marking(aln: DataFrame, sheet: DataFrame, contigs: DataFrame) -> DataFrame:
    return duplicate_flags(aln, sheet, contigs)


def mark_table(aln: DataFrame, sheet: DataFrame, contigs: DataFrame) -> DataFrame:
    """Distinct alignment rows with 0x400 set on duplicates; secondary rows follow their read."""
    flags = duplicate_flags(aln, sheet, contigs)
    d = distinct_rows(aln)
    j = d.join(flags, ["rg_id", "qname", "read_no"], "left")
    newflag = F.when(F.coalesce("is_duplicate", F.lit(False)), F.col("flag").bitwiseOR(F.lit(S.DUPLICATE))) \
        .otherwise(F.col("flag").bitwiseAND(F.lit(~S.DUPLICATE & 0xFFFF)))
    return j.withColumn("flag", newflag).select(*d.columns)


def optical_by_set(pairs: DataFrame, distance: int = 3) -> DataFrame:
    """Per signature set: optical duplicate count (members minus neighbour groups per tile).

    Rows of one tile sorted: a member links to the previous one when the row gap
    is at most `distance`. Counted from distinct (set, tile, row) values: copies of
    a row link to each other, and a distinct row links back when any distinct row
    lies within `distance` below it (equi-join on shifted rows).
    """
    p = pairs.withColumn("tile", F.regexp_extract("qname", OPTICAL_NAME_PATTERN, 1)) \
        .withColumn("row_s", F.regexp_extract("qname", OPTICAL_NAME_PATTERN, 2))
    p = p.filter(F.col("tile") != "").withColumn("row", F.col("row_s").cast("bigint"))
    vals = p.groupBy("sig", "tile", "row").agg(F.count("*").alias("copies"))
    shifted = vals.select("sig", "tile", F.explode(F.sequence(F.col("row") + 1, F.col("row") + distance)).alias("row")) \
        .distinct().withColumn("near_below", F.lit(1))
    v = vals.join(shifted, ["sig", "tile", "row"], "left")
    per = v.groupBy("sig").agg(
        (F.sum(F.col("copies") - 1) + F.sum(F.coalesce("near_below", F.lit(0)))).alias("optical"))
    return per


def optical_duplicates(aln: DataFrame, sheet: DataFrame, contigs: DataFrame, distance: int = 3) -> DataFrame:
    reads = primary_reads(aln, sheet, contigs)
    pairs = pair_signatures(reads)
    per = optical_by_set(pairs, distance)
    libs = pairs.select("lib").distinct()
    o = per.select(F.col("sig.lib").alias("lib"), "optical").groupBy("lib").agg(
        F.count_if(F.col("optical") > 0).alias("n_sets_with_optical"),
        F.sum("optical").cast("bigint").alias("optical_pair_dups"))
    return libs.join(o, [libs["lib"].eqNullSafe(o["lib"])], "left").select(
        libs["lib"].alias("library"), F.coalesce("n_sets_with_optical", F.lit(0)).cast("bigint").alias("n_sets_with_optical"),
        F.coalesce("optical_pair_dups", F.lit(0)).cast("bigint").alias("optical_pair_dups"))


def dup_histogram(aln: DataFrame, sheet: DataFrame, contigs: DataFrame) -> DataFrame:
    reads = primary_reads(aln, sheet, contigs)
    pairs = pair_signatures(reads)
    sets = pairs.groupBy("sig").agg(F.count("*").cast("int").alias("set_size"))
    return sets.groupBy(F.col("sig.lib").alias("library"), "set_size").agg(F.count("*").alias("n_sets"))


def dup_metrics(aln: DataFrame, sheet: DataFrame, contigs: DataFrame, distance: int = 3) -> DataFrame:
    d = with_library(distinct_rows(aln), sheet)
    base = d.groupBy("library").agg(F.count_if(~S.is_primary()).alias("secondary_supplementary"))
    reads = primary_reads(aln, sheet, contigs)
    unmapped = reads.groupBy("library").agg(F.count_if(~F.col("mapped")).alias("unmapped"))
    pairs = marked_pairs(reads)
    p = pairs.groupBy(F.col("lib").alias("library")).agg(
        F.count("*").alias("pairs_examined"), F.count_if("is_duplicate").alias("pair_dups"))
    frag = _fragment_marks(reads).groupBy("library").agg(
        F.count("*").alias("unpaired_examined"), F.count_if("is_duplicate").alias("unpaired_dups"))
    opt = optical_by_set(pair_signatures(reads), distance).groupBy(F.col("sig.lib").alias("library")).agg(
        F.sum("optical").alias("optical_pair_dups"))
    cnt = ["unpaired_examined", "pairs_examined", "secondary_supplementary", "unmapped", "unpaired_dups",
           "pair_dups", "optical_pair_dups"]
    out = _merge_counts([base, unmapped, p, frag, opt], "library", cnt)
    denom = F.col("unpaired_examined") + 2 * F.col("pairs_examined")
    return out.withColumn("percent_duplication", F.when(
        denom > 0, (F.col("unpaired_dups") + 2 * F.col("pair_dups")) / denom))


def estimate_library_size(steps: int = 200) -> F.Column:
    """X with C/X = 1 - exp(-N/X), X >= C, from columns _N and _C (Lander-Waterman).

    f(X) = C/X - 1 + exp(-N/X) is positive at X = C and negative for large X when
    N > C; geometric bisection on [C, C * 1e15] pins the root far below 1e-6 relative.
    """
    mid = "sqrt(a.lo * a.hi)"
    f = f"(_C / {mid} - 1 + exp(-_N / {mid}))"
    return F.expr(f"""aggregate(sequence(1, {steps}), named_struct('lo', _C, 'hi', _C * 1e15),
        (a, i) -> if({f} > 0, named_struct('lo', {mid}, 'hi', a.hi), named_struct('lo', a.lo, 'hi', {mid})),
        a -> sqrt(a.lo * a.hi))""")


def library_size(aln: DataFrame, sheet: DataFrame, contigs: DataFrame) -> DataFrame:
    m = dup_metrics(aln, sheet, contigs)
    m = m.select("library", (F.col("pairs_examined") - F.col("optical_pair_dups")).alias("pairs"),
                 (F.col("pairs_examined") - F.col("pair_dups")).alias("unique_pairs"))
    m = m.withColumn("_N", F.col("pairs").cast("double")).withColumn("_C", F.col("unique_pairs").cast("double"))
    ok = (F.col("_C") > 0) & (F.col("_N") > F.col("_C"))
    return m.withColumn("estimated_size", F.when(ok, estimate_library_size())) \
        .select("library", "pairs", "unique_pairs", "estimated_size")


def duplicates_across_groups(aln: DataFrame, sheet: DataFrame, contigs: DataFrame) -> DataFrame:
    reads = primary_reads(aln, sheet, contigs)
    lib_pairs = marked_pairs(reads)
    multi = lib_pairs.groupBy("sig").agg(F.countDistinct("rg_id").alias("n_rg")).groupBy(
        F.col("sig.lib").alias("library")).agg(F.count_if(F.col("n_rg") >= 2).alias("n_sets_multi_group"))
    dl = lib_pairs.groupBy(F.col("lib").alias("library")).agg(F.count_if("is_duplicate").alias("dups_library"))
    lib_of_rg = reads.select("rg_id", "library").distinct()
    grp = marked_pairs(reads, group_col="rg_id").join(lib_of_rg, "rg_id").groupBy("library").agg(
        F.count_if("is_duplicate").alias("dups_group"))
    return _merge_counts([multi, dl, grp], "library", ["n_sets_multi_group", "dups_library", "dups_group"])


def _merge_counts(tables: list[DataFrame], key: str, cols: list[str]) -> DataFrame:
    """Outer-merge per-key count tables by union and sum (null keys group together, no join)."""
    out = None
    for t in tables:
        t = t.select(key, *[F.col(c).cast("bigint").alias(c) for c in cols if c in t.columns])
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out.groupBy(key).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# --- reference SQL (DuckDB) of the duplicate reports ------------------------------------------------------

def _dup_sql_ctes(group: str = "library", spans: bool = True) -> str:
    from genoframe.operators.alignments import ALN_SPANS_CTE, READ_ROWS_CTE
    from genoframe.operators.meta import _EDGE, _sql_blank

    return (
        (f"{ALN_SPANS_CTE}, " if spans else "")
        + f"{READ_ROWS_CTE}, libs AS (SELECT regexp_replace(read_group_id, '{_EDGE}', '', 'g') AS rg_key, min(library_name) AS library "
        " FROM (SELECT DISTINCT " + _sql_blank("read_group_id") + ", " + _sql_blank("library_name")
        + " FROM sample_sheet) GROUP BY 1), "
        "r AS (SELECT a.rg_id, a.qname, a.read_no, a.flag, a.contig, a.five_prime, a.strand, l.library, c.ord, "
        " a.flag & 4 = 0 AND a.contig IS NOT NULL AND a.pos IS NOT NULL AND a.cigar IS NOT NULL AS mapped, "
        " coalesce(list_sum(list_filter(list_transform(string_split(a.qual, ''), lambda ch: ord(ch) - 33), "
        f"  lambda q: q >= {MIN_SCORE_QUAL})), 0) AS score "
        f" FROM p a LEFT JOIN libs l ON regexp_replace(a.rg_id, '{_EDGE}', '', 'g') = l.rg_key "
        " LEFT JOIN contigs c ON a.contig = c.contig), "
        "t AS (SELECT coalesce(x.rg_id, y.rg_id) AS rg_id, coalesce(x.qname, y.qname) AS qname, "
        f" coalesce(x.library, y.library) AS library, x.mapped AS m1, y.mapped AS m2, "
        " {'o': coalesce(x.ord, 1073741824), 'p': x.five_prime, 's': x.strand, 'c': x.contig} AS e1, "
        " {'o': coalesce(y.ord, 1073741824), 'p': y.five_prime, 's': y.strand, 'c': y.contig} AS e2, "
        " x.score + y.score AS score "
        " FROM (SELECT * FROM r WHERE read_no = 1) x FULL JOIN (SELECT * FROM r WHERE read_no = 2) y "
        " ON x.rg_id = y.rg_id AND x.qname = y.qname), "
        f"pairs AS (SELECT rg_id, qname, library, {group} AS grp, least(e1, e2) AS lo, greatest(e1, e2) AS hi, score "
        " FROM t WHERE m1 AND m2), "
        "ranked AS (SELECT *, count(*) OVER (PARTITION BY grp, lo, hi) AS set_size, "
        " row_number() OVER (PARTITION BY grp, lo, hi ORDER BY score DESC, qname, rg_id) > 1 AS is_duplicate "
        " FROM pairs), "
        "frags AS (SELECT r.* FROM r WHERE r.mapped AND NOT EXISTS (SELECT 1 FROM r m "
        " WHERE m.rg_id = r.rg_id AND m.qname = r.qname AND m.read_no <> r.read_no AND m.mapped)), "
        "pair_ends AS (SELECT DISTINCT library, lo.c AS contig, lo.p AS five_prime, lo.s AS strand FROM pairs "
        " UNION SELECT DISTINCT library, hi.c, hi.p, hi.s FROM pairs), "
        "frag_marks AS (SELECT f.rg_id, f.qname, f.read_no, f.library, EXISTS (SELECT 1 FROM pair_ends e WHERE "
        " e.library IS NOT DISTINCT FROM f.library AND e.contig = f.contig AND e.five_prime = f.five_prime "
        " AND e.strand = f.strand) OR row_number() OVER (PARTITION BY f.library, f.contig, f.five_prime, f.strand "
        " ORDER BY f.score DESC, f.rg_id, f.qname, f.read_no) > 1 AS is_duplicate FROM frags f), "
        "optical_sets AS (SELECT grp, lo, hi, count(*) - count(*) FILTER (WHERE brk) AS optical FROM ("
        " SELECT grp, lo, hi, tile, coalesce(rw - lag(rw) OVER (PARTITION BY grp, lo, hi, tile ORDER BY rw) > 3, true)"
        "  AS brk FROM (SELECT grp, lo, hi, "
        f"  regexp_extract(qname, '{OPTICAL_NAME_PATTERN}', 1) AS tile, "
        f"  CAST(nullif(regexp_extract(qname, '{OPTICAL_NAME_PATTERN}', 2), '') AS BIGINT) AS rw FROM pairs) "
        "  WHERE tile <> '') GROUP BY grp, lo, hi)"
    )


DUPLICATE_MARKING_SQL = (
    f"WITH {_dup_sql_ctes()}, marks AS ("
    " SELECT r.rg_id, r.qname, r.read_no, k.is_duplicate FROM r JOIN ranked k USING (rg_id, qname) WHERE r.mapped "
    " UNION ALL SELECT rg_id, qname, read_no, is_duplicate FROM frag_marks) "
    "SELECT r.rg_id, r.qname, r.read_no, coalesce(bool_or(m.is_duplicate), false) AS is_duplicate FROM r "
    "LEFT JOIN marks m USING (rg_id, qname, read_no) GROUP BY r.rg_id, r.qname, r.read_no"
)

FRAGMENT_DUPLICATES_SQL = f"WITH {_dup_sql_ctes()} SELECT rg_id, qname, read_no, is_duplicate FROM frag_marks"

DUP_HISTOGRAM_SQL = (
    f"WITH {_dup_sql_ctes()}, sets AS (SELECT grp, lo, hi, CAST(count(*) AS INTEGER) AS set_size FROM pairs "
    " GROUP BY grp, lo, hi) SELECT grp AS library, set_size, count(*) AS n_sets FROM sets GROUP BY grp, set_size"
)

OPTICAL_DUPLICATES_SQL = (
    f"WITH {_dup_sql_ctes()}, l AS (SELECT DISTINCT library FROM pairs) "
    "SELECT l.library, count(o.grp) FILTER (WHERE o.optical > 0) AS n_sets_with_optical, "
    "CAST(coalesce(sum(o.optical), 0) AS BIGINT) AS optical_pair_dups "
    "FROM l LEFT JOIN optical_sets o ON o.grp IS NOT DISTINCT FROM l.library GROUP BY l.library"
)

DUP_METRICS_SQL = (
    f"WITH {_dup_sql_ctes()}, "
    f"allrows AS (SELECT d.flag, l.library FROM d LEFT JOIN libs l "
    f" ON regexp_replace(d.rg_id, '{EDGE_SPACE}', '', 'g') = l.rg_key), "
    "u AS ("
    " SELECT library, 0 AS ue, 0 AS pe, CAST(count(*) FILTER (WHERE flag & 2304 <> 0) AS BIGINT) AS ss, "
    "  0 AS um, 0 AS ud, 0 AS pd, 0 AS od FROM allrows GROUP BY library "
    " UNION ALL SELECT library, 0, 0, 0, count(*) FILTER (WHERE NOT mapped), 0, 0, 0 FROM r GROUP BY library "
    " UNION ALL SELECT library, 0, count(*), 0, 0, 0, count(*) FILTER (WHERE is_duplicate), 0 FROM ranked "
    "  GROUP BY library "
    " UNION ALL SELECT library, count(*), 0, 0, 0, count(*) FILTER (WHERE is_duplicate), 0, 0 FROM frag_marks "
    "  GROUP BY library "
    " UNION ALL SELECT grp, 0, 0, 0, 0, 0, 0, sum(optical) FROM optical_sets GROUP BY grp), "
    "m AS (SELECT library, CAST(sum(ue) AS BIGINT) AS unpaired_examined, CAST(sum(pe) AS BIGINT) AS pairs_examined, "
    " CAST(sum(ss) AS BIGINT) AS secondary_supplementary, CAST(sum(um) AS BIGINT) AS unmapped, "
    " CAST(sum(ud) AS BIGINT) AS unpaired_dups, CAST(sum(pd) AS BIGINT) AS pair_dups, "
    " CAST(sum(od) AS BIGINT) AS optical_pair_dups FROM u GROUP BY library) "
    "SELECT *, CASE WHEN unpaired_examined + 2 * pairs_examined > 0 THEN (unpaired_dups + 2 * pair_dups) / "
    " (unpaired_examined + 2 * pairs_examined) END AS percent_duplication FROM m"
)

DUPLICATES_ACROSS_GROUPS_SQL = (
    f"WITH {_dup_sql_ctes()}, "
    "multi AS (SELECT grp AS library, count(*) FILTER (WHERE n_rg >= 2) AS n FROM (SELECT grp, lo, hi, "
    " count(DISTINCT rg_id) AS n_rg FROM pairs GROUP BY grp, lo, hi) GROUP BY grp), "
    "dl AS (SELECT library, count(*) FILTER (WHERE is_duplicate) AS n FROM ranked GROUP BY library), "
    "g AS (SELECT library, rg_id, lo, hi, score, qname FROM pairs), "
    "gr AS (SELECT library, row_number() OVER (PARTITION BY rg_id, lo, hi ORDER BY score DESC, qname) > 1 AS dup "
    " FROM g), "
    "dg AS (SELECT library, count(*) FILTER (WHERE dup) AS n FROM gr GROUP BY library), "
    "u AS (SELECT library, n AS a, 0 AS b, 0 AS c FROM multi UNION ALL SELECT library, 0, n, 0 FROM dl "
    " UNION ALL SELECT library, 0, 0, n FROM dg) "
    "SELECT library, CAST(sum(a) AS BIGINT) AS n_sets_multi_group, CAST(sum(b) AS BIGINT) AS dups_library, "
    "CAST(sum(c) AS BIGINT) AS dups_group FROM u GROUP BY library"
)
