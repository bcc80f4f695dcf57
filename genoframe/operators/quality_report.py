"""One row of quality figures per read group, from its reads to its last run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions import seq as S
from genoframe.functions.ids import strip_unicode
from genoframe.operators.alignments import INSERT_SIZE_STATS_SQL, insert_size_stats
from genoframe.operators.call import GENOTYPE_CALLS_SQL, LOCUS_PILEUP_SQL, calls_from_likelihoods, likelihoods_from_pileup, pileup_for
from genoframe.operators.common import units_of_sheet
from genoframe.operators.dups import DUPLICATE_MARKING_SQL, flags_of_reads, primary_reads
from genoframe.operators.meta import UNIT_IDS_SQL
from genoframe.operators.runs import LATEST_STATUS_SQL, latest_status


def call_figures(calls: DataFrame) -> DataFrame:
    """(rg_id, n_variants, ti_tv, het_hom) from genotype calls."""
    swap = F.concat("ref", "alt").isin("AG", "GA", "CT", "TC")
    return calls.where("gt != '0/0'").groupBy("rg_id").agg(
        F.count("*").alias("n_variants"), F.try_divide(F.count_if(swap), F.count_if(~swap)).alias("ti_tv"),
        F.try_divide(F.count_if(F.col("gt") == "0/1"), F.count_if(F.col("gt") == "1/1")).alias("het_hom"))


def cohort_qc_report(aln: DataFrame, ref_bins: DataFrame, sheet: DataFrame, contigs: DataFrame, log: DataFrame) -> DataFrame:
    """(rg_id, sample_uid, n_reads, mapped_share, duplicate_share, mean_depth, median_insert, n_variants, ti_tv, het_hom,
    status) of every read group of `aln`, whatever it lacks.

    Counts, shares and depth are 0 without reads or calls; a ratio without a divisor and the other columns are null.
    """
    marked = primary_reads(aln, sheet, contigs)
    flags = flags_of_reads(marked)
    pileup = pileup_for(aln, ref_bins, sheet, contigs, reads=marked)
    reads = aln.where(S.is_primary()).groupBy("rg_id", "qname", "read_no").agg(F.max(S.is_mapped()).alias("mapped"))
    reads = reads.groupBy("rg_id").agg(F.count("*").alias("n_reads"), F.count_if("mapped").alias("n_mapped"))
    copies = flags.groupBy("rg_id").agg(F.count_if("is_duplicate").alias("n_copies"))
    depth = pileup.groupBy("rg_id").agg(F.sum("depth").alias("depth"))
    inserts = insert_size_stats(aln).select("rg_id", F.col("median").alias("median_insert"))
    units = units_of_sheet(sheet).groupBy(strip_unicode("read_group_id").alias("_key")).agg(F.min("sample_uid").alias("sample_uid"))
    x = aln.select("rg_id").distinct().withColumn("_key", strip_unicode("rg_id")).join(units, "_key", "left")
    for part in (reads, copies, depth, inserts, call_figures(calls_from_likelihoods(likelihoods_from_pileup(pileup)))):
        x = x.join(part, "rg_id", "left")
    x = x.join(latest_status(log).select("sample_uid", "status"), "sample_uid", "left")
    genome = contigs.select(F.sum("length")).scalar()

    def share(part: str, of: F.Column) -> F.Column:
        return F.coalesce(F.try_divide(F.col(part), of), F.lit(0.0)).cast("double").alias({"n_mapped": "mapped_share", "n_copies": "duplicate_share"}.get(part, "mean_depth"))

    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_reads", "n_variants")}
    return x.select("rg_id", "sample_uid", counts["n_reads"], share("n_mapped", F.col("n_reads")), share("n_copies", F.col("n_reads")),
                    share("depth", genome), "median_insert", counts["n_variants"], "ti_tv", "het_hom", "status")


# Reference SQL (DuckDB): the report put together from those of its parts.
COHORT_QC_REPORT_SQL = f"""
WITH marks AS ({DUPLICATE_MARKING_SQL}), pileup AS ({LOCUS_PILEUP_SQL}), calls AS ({GENOTYPE_CALLS_SQL}),
inserts AS ({INSERT_SIZE_STATS_SQL}), ids AS ({UNIT_IDS_SQL}), last AS ({LATEST_STATUS_SQL}),
g AS (SELECT DISTINCT rg_id FROM alignments),
u AS (SELECT g.rg_id, min(ids.sample_uid) AS sample_uid FROM g LEFT JOIN ids ON trim(ids.read_group_id) = trim(g.rg_id) GROUP BY g.rg_id),
r AS (SELECT rg_id, count(*) AS n, avg(CAST(m AS INTEGER)) AS mapped FROM (SELECT rg_id, qname, read_no, bool_or(flag & 4 = 0) AS m
  FROM alignments WHERE flag & 2304 = 0 GROUP BY ALL) GROUP BY rg_id),
m AS (SELECT rg_id, count(*) FILTER (WHERE is_duplicate) AS n FROM marks GROUP BY rg_id),
d AS (SELECT rg_id, sum(depth) / (SELECT sum(length) FROM contigs) AS depth FROM pileup GROUP BY rg_id),
v AS (SELECT rg_id, count(*) AS n, count(*) FILTER (WHERE ref || alt IN ('AG', 'GA', 'CT', 'TC')) AS ti,
  count(*) FILTER (WHERE gt = '0/1') AS het, count(*) FILTER (WHERE gt = '1/1') AS hom FROM calls WHERE gt <> '0/0' GROUP BY rg_id)
SELECT u.rg_id, u.sample_uid, coalesce(r.n, 0) AS n_reads, coalesce(r.mapped, 0) AS mapped_share, coalesce(m.n / r.n, 0) AS duplicate_share,
  coalesce(d.depth, 0) AS mean_depth, inserts.median AS median_insert, coalesce(v.n, 0) AS n_variants,
  v.ti / nullif(v.n - v.ti, 0) AS ti_tv, v.het / nullif(v.hom, 0) AS het_hom, last.status
FROM u LEFT JOIN r USING (rg_id) LEFT JOIN m USING (rg_id) LEFT JOIN d USING (rg_id) LEFT JOIN v USING (rg_id)
LEFT JOIN inserts USING (rg_id) LEFT JOIN last ON last.sample_uid = u.sample_uid
"""
