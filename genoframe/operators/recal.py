"""Base quality recalibration: covariate tables, empirical qualities, quantization and apply.

Bases are counted inside batches of reads at (read group, quality, cycle,
context) granularity; that compact table (bounded by read groups x qualities x
cycles x contexts, independent of coverage) feeds every report table through
grouping sets, so the per-base rows never cross the network.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.functions import seq as S
from genoframe.functions.cigar import walk_expr
from genoframe.operators.bases import explode_bases, reads_with_reference
from genoframe.operators.common import distinct_rows, stage
from genoframe.operators.pileup import PARTS, UPPER, Text, aligned, numbers

RECAL_EXCLUDE = S.UNMAPPED | S.SECONDARY | S.QC_FAIL | S.DUPLICATE | S.SUPPLEMENTARY
MIN_BASE_Q = 6
MAX_EMPIRICAL_Q = 60
QUALITIES = 94  # printable Phred+33 characters


def recal_reads(aln: DataFrame, ref_bins: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct primary, mapped, non-duplicate, vendor-passed rows with reference bases and site mask."""
    reads = reads_with_reference(aln, ref_bins, sites)
    return reads.filter(S.lacks("flag", RECAL_EXCLUDE))


COMPLEMENT = np.arange(256, dtype=np.uint8)
COMPLEMENT[[ord(x) for x in "ACGT"]] = [ord(x) for x in "TGCA"]
LETTER_NUMBER = np.full(256, -1)  # 0 to 3 for A, C, G, T; the complement of n is 3 - n
for _i, _letter in enumerate("ACGT"):
    LETTER_NUMBER[[ord(_letter), ord(_letter.lower())]] = _i
MOST_CYCLES = 1 << 24
SLICES = 16  # parts of a read group that are counted apart, so that one large group keeps many tasks busy


def _count(reads: pa.RecordBatch, min_q: int) -> pa.RecordBatch:
    """(rg_id, qual, cycle, context, obs, errors) of the bases that are not N on either side, off known sites and of quality `min_q` or more."""
    row, o, ref_pos, deleted = aligned(reads)
    bases, reference = Text(reads.column("seq")), Text(reads.column("ref_seq"))
    at = ref_pos - np.maximum(numbers(reads, "pos")[row], 1)
    quality = Text(reads.column("qual")).at(row, o).astype(np.int64) - 33
    base, ref_base = UPPER[bases.at(row, o)], UPPER[reference.at(row, at)]
    good = ~deleted & (quality >= min_q) & (base != ord("N")) & bases.known[row] & (ref_base != ord("N")) & reference.known[row] & (ref_pos >= 1)
    good &= Text(reads.column("mask_seq")).at(row, at) != ord("1")
    row, o, quality, base, wrong = row[good], o[good], quality[good], base[good], (base != ref_base)[good]

    reverse = (numbers(reads, "flag")[row] & S.REVERSE) != 0
    before = UPPER[bases.at(row, np.where(reverse, o + 1, o - 1))]
    pair = np.where(reverse, COMPLEMENT[before], before).astype(np.int64) << 8 | np.where(reverse, COMPLEMENT[base], base)
    pair[before == 0] = 0
    cycle = np.where(reverse, bases.size[row] - o, o + 1) * np.where(numbers(reads, "read_no")[row] == 2, -1, 1)
    unit = reads.column("rg_id").dictionary_encode()
    key = ((unit.indices.to_numpy()[row].astype(np.int64) * 2 * MOST_CYCLES + cycle + MOST_CYCLES) << 8 | quality) << 16 | pair
    key, kind, obs = np.unique(key, return_inverse=True, return_counts=True)
    pairs, context = np.unique(key & 0xFFFF, return_inverse=True)
    names = pa.array([chr(p >> 8) + chr(p & 255) if p else None for p in pairs.tolist()], pa.string())
    place = key >> 24
    return pa.record_batch(
        [unit.dictionary.take(pa.array(place // (2 * MOST_CYCLES))), pa.array((key >> 16 & 255).astype(np.int32)),
         pa.array((place % (2 * MOST_CYCLES) - MOST_CYCLES).astype(np.int32)), names.take(pa.array(context)), pa.array(obs.astype(np.int64)),
         pa.array(np.bincount(kind, wrong, len(key)).astype(np.int64))], ["rg_id", "qual", "cycle", "context", "obs", "errors"])


def covariate_counts(aln: DataFrame, ref_bins: DataFrame, sites: DataFrame, min_q: int = MIN_BASE_Q) -> DataFrame:
    """(rg_id, qual, cycle, context, obs, errors): the compact table all reports derive from.

    Reads of one group are counted together, so that each task holds and sends the covariates of few groups.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _count(batch, min_q)

    reads = recal_reads(aln, ref_bins, sites).select(
        "rg_id", "read_no", "flag", "pos", "seq", "qual", "ref_seq", "mask_seq", F.expr(PARTS).alias("parts"), F.pmod(F.xxhash64("qname"), F.lit(SLICES)).alias("_slice"))
    found = reads.repartition("rg_id", "_slice").sortWithinPartitions("rg_id").drop("_slice").mapInArrow(
        count, "rg_id string, qual int, cycle int, context string, obs bigint, errors bigint")
    return stage(found.groupBy("rg_id", "qual", "cycle", "context").agg(F.sum("obs").alias("obs"), F.sum("errors").alias("errors")))


def tables_from_counts(c: DataFrame) -> DataFrame:
    """Report rows (table, rg_id, qual, covariate, value, obs, errors) via grouping sets."""
    g = c.groupingSets(
        [["rg_id"], ["rg_id", "qual"], ["rg_id", "qual", "cycle"], ["rg_id", "qual", "context"]],
        "rg_id", "qual", "cycle", "context",
    ).agg(F.sum("obs").alias("obs"), F.sum("errors").alias("errors"),
          F.grouping_id().alias("_gid"))
    # grouping_id bits (rg_id, qual, cycle, context): 7 -> rg, 3 -> qual, 1 -> cycle, 2 -> context
    table = (F.when(F.col("_gid") == 7, "rg").when(F.col("_gid") == 3, "qual")
             .when(F.col("_gid") == 1, "cycle").otherwise("context"))
    cov = F.when(F.col("_gid") == 1, "cycle").when(F.col("_gid") == 2, "context")
    value = F.when(F.col("_gid") == 1, F.col("cycle").cast("string")).when(F.col("_gid") == 2, F.col("context"))
    return g.select(table.alias("table"), "rg_id", F.when(F.col("_gid") != 7, F.col("qual")).alias("qual"),
                    cov.alias("covariate"), value.alias("value"),
                    F.col("obs").cast("bigint").alias("obs"), F.col("errors").cast("bigint").alias("errors"))


def recalibration_tables(aln: DataFrame, ref_bins: DataFrame, sites: DataFrame) -> DataFrame:
    return tables_from_counts(covariate_counts(aln, ref_bins, sites))


def empirical_q(obs: F.Column, errors: F.Column, cap: int = MAX_EMPIRICAL_Q) -> F.Column:
    """-10 log10((errors + 1) / (obs + 2)), at most `cap` (Laplace-smoothed error rate)."""
    return F.least(F.lit(float(cap)), -10.0 * F.log10((errors + 1.0) / (obs + 2.0)))


def empirical_quality(aln: DataFrame, ref_bins: DataFrame, sites: DataFrame) -> DataFrame:
    t = recalibration_tables(aln, ref_bins, sites)
    q = empirical_q(F.col("obs"), F.col("errors"))
    return t.select("table", "rg_id", "qual", "covariate", "value", q.alias("empirical_q"),
                    F.round(q, 0).cast("int").alias("empirical_q_int"))


def quality_quantize(aln: DataFrame, ref_bins: DataFrame, sites: DataFrame, levels: int = 16) -> DataFrame:
    """Histogram of reported qualities cut into `levels` equal-mass bins; each bin maps to its mean quality."""
    t = recalibration_tables(aln, ref_bins, sites).filter(F.col("table") == "qual")
    h = t.groupBy("qual").agg(F.sum("obs").cast("bigint").alias("obs"))
    w = Window.orderBy("qual")  # one row per quality value (at most 94 rows)
    before = F.coalesce(F.sum("obs").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("obs").over(Window.partitionBy())
    h = h.withColumn("bin", F.least(F.floor(levels * before / total), F.lit(levels - 1)).cast("int"))
    wb = Window.partitionBy("bin")
    level = F.round(F.sum(F.col("qual") * F.col("obs")).over(wb) / F.sum("obs").over(wb), 0).cast("int")
    return h.withColumn("level", level).select("qual", "obs", "bin", "level")


def indel_observations(aln: DataFrame, ref_bins: DataFrame, sites: DataFrame) -> DataFrame:
    """I and D events per (rg_id, type, cycle of the read base before the event), off known sites,
    against opportunities = aligned bases at that cycle."""
    reads = recal_reads(aln, ref_bins, sites)
    walk = F.expr(walk_expr("ops"))
    ev = reads.withColumn("_w", walk).select(
        "rg_id", "read_no", "flag", "pos", "seq", "mask_seq",
        F.explode(F.expr("filter(_w, w -> w.op in ('I', 'D') and w.q >= 1)")).alias("e"))
    o = F.col("e.q") - 1
    n = F.length("seq")
    rev = S.has("flag", S.REVERSE)
    cyc = F.when(rev, n - o).otherwise(o + 1)
    cyc = F.when(F.col("read_no") == 2, -cyc).otherwise(cyc).cast("int")
    anchor = F.col("pos") + F.col("e.r") - 1
    ridx = (anchor - F.greatest(F.col("pos"), F.lit(1)) + 1).cast("int")
    ev = ev.withColumn("_ridx", ridx).withColumn("cycle", cyc)
    ev = ev.filter(~F.coalesce(F.expr("_ridx >= 1 and substring(mask_seq, _ridx, 1) = '1'"), F.lit(False)))
    events = ev.groupBy("rg_id", F.col("e.op").alias("type"), "cycle").agg(F.count("*").alias("events"))
    opp = explode_bases(reads).groupBy("rg_id", "cycle").agg(F.count("*").alias("opportunities"))
    types = opp.select("rg_id", "cycle", F.explode(F.array(F.lit("I"), F.lit("D"))).alias("type"), "opportunities")
    out = types.join(events, ["rg_id", "type", "cycle"], "full")
    return out.select("rg_id", "type", "cycle", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                      F.coalesce("opportunities", F.lit(0)).cast("bigint").alias("opportunities"))


def quality_shifts(c: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Shifts (rg_id, qual, shift_rg, shift_qual), (rg_id, qual, cycle, shift_cycle), (rg_id, qual, context, shift_context).

    Each shift is an empirical quality minus what the coarser level predicts,
    in the hierarchical manner of published base recalibration. Contexts with an N have none.
    """
    rg = c.groupBy("rg_id").agg((empirical_q(F.sum("obs"), F.sum("errors"))
                                 - F.sum(F.col("qual") * F.col("obs")) / F.sum("obs")).alias("shift_rg"))
    by_qual = c.groupBy("rg_id", "qual").agg(empirical_q(F.sum("obs"), F.sum("errors")).alias("_q"))

    def finer(covariate: str) -> DataFrame:
        known = F.col("context").rlike("^[ACGT]{2}$") if covariate == "context" else F.lit(True)
        found = c.filter(known).groupBy("rg_id", "qual", covariate).agg(
            empirical_q(F.sum("obs"), F.sum("errors")).alias("_e"))
        return found.join(by_qual, ["rg_id", "qual"]).select(
            "rg_id", "qual", covariate, (F.col("_e") - F.col("_q")).alias(f"shift_{covariate}"))

    q = by_qual.join(rg, "rg_id").select(
        "rg_id", "qual", "shift_rg", (F.col("_q") - F.col("qual") - F.col("shift_rg")).alias("shift_qual"))
    return q, finer("cycle"), finer("context")


def recal_lookup_from_counts(c: DataFrame) -> DataFrame:
    """Final quality of every counted (rg_id, qual, cycle, context): the quality plus its four shifts, 0 where absent."""
    q, cycle, context = quality_shifts(c)
    j = (c.select("rg_id", "qual", "cycle", "context").distinct().join(q, ["rg_id", "qual"])
         .join(cycle, ["rg_id", "qual", "cycle"], "left").join(context, ["rg_id", "qual", "context"], "left")
         .fillna(0.0, ["shift_cycle", "shift_context"]))
    shifts = ["shift_rg", "shift_qual", "shift_cycle", "shift_context"]
    new_q = F.col("qual") + F.col("shift_rg") + F.col("shift_qual") + F.col("shift_cycle") + F.col("shift_context")
    return j.select("rg_id", "qual", "cycle", "context", *[F.round(s, 4).alias(s) for s in shifts],
                    F.least(F.greatest(F.round(new_q, 0), F.lit(1.0)), F.lit(float(MAX_EMPIRICAL_Q)))
                    .cast("int").alias("new_qual"))


def recal_lookup(aln: DataFrame, ref_bins: DataFrame, sites: DataFrame) -> DataFrame:
    return recal_lookup_from_counts(covariate_counts(aln, ref_bins, sites))


def shift_arrays(c: DataFrame) -> DataFrame:
    """One row per read group with its shifts as arrays, of a size set by qualities, cycles and contexts only.

    by_qual[q] is the shift of the read group and of quality q together. by_cycle holds `cycles` values for read 1 and as
    many for read 2 of each quality, by_context sixteen of each quality. Combinations that were not counted are 0.
    """
    q, cycle, context = quality_shifts(c)
    rows = (q.unionByName(cycle, allowMissingColumns=True).unionByName(context, allowMissingColumns=True)
            .select("rg_id", "qual", "cycle", (4 * F.instr(F.lit("ACGT"), F.substring("context", 1, 1))
                                               + F.instr(F.lit("ACGT"), F.substring("context", 2, 1)) - 5).alias("context"),
                    "shift_rg", "shift_qual", "shift_cycle", "shift_context"))

    def fill(table: pa.Table) -> pa.Table:
        column = {name: table[name].to_numpy() for name in table.column_names if name != "rg_id"}
        cycles = int(np.nanmax(np.abs(column["cycle"]), initial=1))
        by_cycle, by_context = np.zeros((QUALITIES, 2, cycles)), np.zeros((QUALITIES, 16))
        qual = column["qual"].astype(int)
        whole, at, pair = (~np.isnan(column[f"shift_{name}"]) for name in ("qual", "cycle", "context"))
        by_qual = np.full(QUALITIES, column["shift_rg"][whole][0])
        by_qual[qual[whole]] += column["shift_qual"][whole]
        place = column["cycle"][at].astype(int)
        by_cycle[qual[at], (place < 0).astype(int), np.abs(place) - 1] = column["shift_cycle"][at]
        by_context[qual[pair], column["context"][pair].astype(int)] = column["shift_context"][pair]
        return pa.table({"rg_id": table["rg_id"][:1], "cycles": [cycles], "by_qual": [by_qual], "by_cycle": [by_cycle.ravel()],
                         "by_context": [by_context.ravel()]})

    return rows.groupBy("rg_id").applyInArrow(
        fill, "rg_id string, cycles long, by_qual array<double>, by_cycle array<double>, by_context array<double>")


def _recalibrated(shifts: dict[str, tuple], preserve_below: int, rg_id: pa.Array, read_no: pa.Array, flag: pa.Array, seq: pa.Array,
                  qual: pa.Array) -> pa.Array:
    """New Phred+33 strings of a batch of reads. `shifts` has the values of `shift_arrays` by read group."""
    bases, quals = Text(seq), Text(qual)
    names = rg_id.dictionary_encode()
    groups = [shifts.get(name) for name in names.dictionary.to_pylist()]
    group = names.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    covered = np.array([g is not None for g in groups] + [False])[group]
    covered &= bases.known & quals.known & (bases.size == quals.size) & (quals.size > 0)
    if not covered.any():
        return qual
    size = np.where(covered, quals.size, 0)
    row = np.repeat(np.arange(len(size)), size)
    o = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    old = quals.at(row, o).astype(np.int64) - 33
    reverse = (flag.fill_null(0).to_numpy()[row] & S.REVERSE) != 0
    base = LETTER_NUMBER[bases.at(row, o)]
    before = LETTER_NUMBER[bases.at(row, np.where(reverse, o + 1, o - 1))]
    pair = np.where(reverse, 15 - 4 * before - base, 4 * before + base)
    cycle = np.where(reverse, size[row] - o, o + 1)
    second = (read_no.fill_null(0).to_numpy()[row] == 2).astype(np.int64)

    new = old.astype(float)
    for g in np.unique(group[covered]):
        cycles, by_qual, by_cycle, by_context = groups[g]
        own = np.flatnonzero((group[row] == g) & (old >= preserve_below) & (old < QUALITIES))
        q = old[own]
        new[own] += by_qual[q]
        counted = cycle[own] <= cycles
        new[own[counted]] += by_cycle[(2 * q[counted] + second[own[counted]]) * cycles + cycle[own[counted]] - 1]
        paired = (base[own] >= 0) & (before[own] >= 0)
        new[own[paired]] += by_context[16 * q[paired] + pair[own[paired]]]
    whole = np.floor(new)
    new = np.clip(np.where(new - whole >= 0.5, whole + 1, whole), 1, MAX_EMPIRICAL_Q)
    text = np.where(old < preserve_below, old, new).astype(np.uint8) + 33
    ends = np.append(0, np.cumsum(size))
    made = pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text.astype(np.uint8))])
    return pc.if_else(pa.array(covered), made.cast(qual.type), qual)


def apply_recalibration(reads: DataFrame, counts: DataFrame, preserve_below: int = MIN_BASE_Q) -> DataFrame:
    """Reads with `new_qual_str`, the recalibrated Phred+33 string, made in batches of reads where they lie.

    Every base (clips and insertions included) gets the shifts of its read group, quality, cycle and context. Qualities
    under `preserve_below`, reads of a group without counts, and reads without one quality per base keep what they have.
    """
    # One row per read group, about 200 KB each.
    arrays = shift_arrays(counts).where("rg_id is not null").toArrow()
    shifts = reads.sparkSession.sparkContext.broadcast({
        name.as_py(): (cycles.as_py(), *(v.values.to_numpy() for v in values)) for name, cycles, *values in zip(*arrays.columns, strict=True)})

    @F.arrow_udf("string")
    def recalibrated(rg_id: pa.Array, read_no: pa.Array, flag: pa.Array, seq: pa.Array, qual: pa.Array) -> pa.Array:
        return _recalibrated(shifts.value, preserve_below, rg_id, read_no, flag, seq, qual)

    return reads.withColumn("new_qual_str", recalibrated("rg_id", "read_no", "flag", "seq", "qual"))


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(rg_id, old_qual, new_qual, n_bases) of each batch of reads."""
    for reads in batches:
        if not len(reads):
            continue
        old, new = Text(reads.column("qual")), Text(reads.column("new_qual_str"))
        row = np.repeat(np.arange(len(reads)), old.size)
        o = np.arange(len(row)) - np.repeat(np.cumsum(old.size) - old.size, old.size)
        unit = reads.column("rg_id").dictionary_encode()
        group = unit.indices.fill_null(len(unit.dictionary)).to_numpy(zero_copy_only=False).astype(np.int64)
        key, n = np.unique(group[row] << 16 | old.at(row, o).astype(np.int64) << 8 | new.at(row, o), return_counts=True)
        names = pa.array([*unit.dictionary.to_pylist(), None], pa.string())
        yield pa.record_batch([names.take(pa.array(key >> 16)), pa.array(((key >> 8 & 255) - 33).astype(np.int32)),
                               pa.array(((key & 255) - 33).astype(np.int32)), pa.array(n.astype(np.int64))], ["rg_id", "old_qual", "new_qual", "n_bases"])


def recal_effect(aln: DataFrame, ref_bins: DataFrame, sites: DataFrame) -> DataFrame:
    """Bases by (rg_id, old quality, new quality) after rewriting the reads that were counted."""
    reads = distinct_rows(aln).filter(S.lacks("flag", RECAL_EXCLUDE)).select("rg_id", "read_no", "flag", "seq", "qual")
    new = apply_recalibration(reads, covariate_counts(aln, ref_bins, sites)).filter(F.length("qual") > 0)
    found = new.select("rg_id", "qual", "new_qual_str").mapInArrow(_changes, "rg_id string, old_qual int, new_qual int, n_bases bigint")
    return found.groupBy("rg_id", "old_qual", "new_qual").agg(F.sum("n_bases").alias("n_bases"))


# --- reference SQL (DuckDB) of the recalibration reports -------------------------------------------------------

def _recal_sql_ctes() -> str:
    from genoframe.operators.bases import PLACED_SQL, _bases_sql_ctes

    return (
        f"{_bases_sql_ctes(f'AND flag & 1536 = 0 {PLACED_SQL}')}, "
        "kp AS (SELECT DISTINCT contig, unnest(range(pos, \"end\" + 1)) AS p FROM known_sites WHERE \"end\" >= pos), "
        f"rb AS (SELECT o.* FROM obs o WHERE o.base <> 'N' AND o.ref_base <> 'N' AND o.ref_base IS NOT NULL "
        f" AND o.qual >= {MIN_BASE_Q} AND NOT EXISTS (SELECT 1 FROM kp WHERE kp.contig = o.contig AND kp.p = o.ref_pos)), "
        "tabs AS (SELECT CASE WHEN grouping(qual) = 1 THEN 'rg' WHEN grouping(cycle) = 0 THEN 'cycle' "
        "  WHEN grouping(context) = 0 THEN 'context' ELSE 'qual' END AS \"table\", rg_id, "
        " CAST(qual AS INTEGER) AS qual, CASE WHEN grouping(cycle) = 0 THEN 'cycle' "
        "  WHEN grouping(context) = 0 THEN 'context' END AS covariate, "
        " CASE WHEN grouping(cycle) = 0 THEN CAST(cycle AS VARCHAR) WHEN grouping(context) = 0 THEN context END AS value, "
        " count(*) AS obs, count(*) FILTER (WHERE base <> ref_base) AS errors FROM rb "
        " GROUP BY GROUPING SETS ((rg_id), (rg_id, qual), (rg_id, qual, cycle), (rg_id, qual, context)))"
    )


RECALIBRATION_TABLES_SQL = f"WITH {_recal_sql_ctes()} SELECT * FROM tabs"

EMPIRICAL_QUALITY_SQL = (
    f"WITH {_recal_sql_ctes()}, e AS (SELECT *, least({float(MAX_EMPIRICAL_Q)}, "
    " -10 * log10((errors + 1.0) / (obs + 2.0))) AS empirical_q FROM tabs) "
    "SELECT \"table\", rg_id, qual, covariate, value, empirical_q, "
    "CAST(floor(empirical_q + 0.5) AS INTEGER) AS empirical_q_int FROM e"
)

QUALITY_QUANTIZE_SQL = (
    f"WITH {_recal_sql_ctes()}, h AS (SELECT qual, CAST(sum(obs) AS BIGINT) AS obs FROM tabs "
    " WHERE \"table\" = 'qual' GROUP BY qual), "
    "b AS (SELECT qual, obs, CAST(least(floor(16 * coalesce(sum(obs) OVER (ORDER BY qual ROWS BETWEEN UNBOUNDED "
    " PRECEDING AND 1 PRECEDING), 0) / sum(obs) OVER ()), 15) AS INTEGER) AS bin FROM h) "
    "SELECT qual, obs, bin, CAST(floor(sum(qual * obs) OVER (PARTITION BY bin) / sum(obs) OVER (PARTITION BY bin) "
    " + 0.5) AS INTEGER) AS level FROM b"
)

INDEL_OBSERVATIONS_SQL = (
    f"WITH {_recal_sql_ctes()}, "
    "ev AS (SELECT pr.rg_id, w.op AS type, CAST((CASE WHEN pr.read_no = 2 THEN -1 ELSE 1 END) * (CASE WHEN "
    " pr.flag & 16 <> 0 THEN length(pr.seq) - (w.q0 - 1) ELSE w.q0 END) AS INTEGER) AS cycle, pr.contig, "
    " pr.pos + w.r0 - 1 AS anchor, pr.pos FROM w JOIN pr USING (rid) WHERE w.op IN ('I', 'D') AND w.q0 >= 1), "
    "evk AS (SELECT * FROM ev WHERE NOT (anchor >= greatest(pos, 1) AND EXISTS (SELECT 1 FROM kp "
    " WHERE kp.contig = ev.contig AND kp.p = ev.anchor))), "
    "events AS (SELECT rg_id, type, cycle, count(*) AS events FROM evk GROUP BY rg_id, type, cycle), "
    "opp AS (SELECT rg_id, cycle, count(*) AS opportunities FROM obs GROUP BY rg_id, cycle), "
    "types AS (SELECT rg_id, t.type, cycle, opportunities FROM opp, (VALUES ('I'), ('D')) t(type)) "
    "SELECT coalesce(t.rg_id, e.rg_id) AS rg_id, coalesce(t.type, e.type) AS type, coalesce(t.cycle, e.cycle) AS cycle, "
    "CAST(coalesce(e.events, 0) AS BIGINT) AS events, CAST(coalesce(t.opportunities, 0) AS BIGINT) AS opportunities "
    "FROM types t FULL JOIN events e ON t.rg_id = e.rg_id AND t.type = e.type AND t.cycle = e.cycle"
)
