"""The per-unit workflow as Spark jobs: inputs, unmapped reads, alignment, merge, duplicates,
tags, recalibration and GVCF calling, with the checks each step makes on its output.

Steps hand over DataFrames inside one job. Tables are written (and read back,
cutting lineage) only at the two global barriers: after duplicate marking and
after the recalibration report. Written tables are range-partitioned on
(contig order, position) and sorted inside partitions, so a region lookup
prunes files and row groups instead of using an index file.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genoframe.functions import seq as S
from genoframe.operators import alignments as A
from genoframe.operators import bases as B
from genoframe.operators import call as C
from genoframe.operators import dups as D
from genoframe.operators import meta as M
from genoframe.operators import reads as RD
from genoframe.operators import recal as RC
from genoframe.operators import reference as R
from genoframe.functions.cigar import with_spans
from genoframe.operators.common import distinct_rows, stage
from genoframe.session import scratch_path
from genoframe.sources.tables import Tables

# Tool and resource settings every run configuration carries (builder defaults).
RUN_SETTINGS = {
    "gatk_path": "gatk", "bwa_mem2_path": "bwa-mem2", "samtools_path": "samtools", "compression_level": 5,
    "align_threads": 16, "markdup_threads": 16, "haplotypecaller_threads": 16,
    "fastq_to_sam_mem_gb": 4, "align_mem_gb": 14, "merge_mem_gb": 4, "markdup_mem_gb": 16,
    "fixtags_mem_gb": 16, "bqsr_mem_gb": 8, "apply_bqsr_mem_gb": 8, "haplotypecaller_mem_gb": 40,
}
# Run-configuration names of the fourteen bundle files, by bundle label.
BUNDLE_KEYS = {
    "fasta": "ref_fasta", "fasta_index": "ref_fasta_index", "dict": "ref_dict", "index_0123": "ref_0123",
    "amb": "ref_amb", "ann": "ref_ann", "bwt": "ref_bwt2bit64", "pac": "ref_pac", "dbsnp": "dbsnp_vcf",
    "dbsnp_index": "dbsnp_vcf_index", "mills": "mills_vcf", "mills_index": "mills_vcf_index",
    "known_indels": "known_indels_vcf", "known_indels_index": "known_indels_vcf_index",
}


class StepCheckError(RuntimeError):
    """A step's output failed its post-check."""


def _require(cond: bool, msg: str) -> None:
    if not cond:
        raise StepCheckError(msg)


# --- step 0: run inputs ------------------------------------------------------------------

def build_run_inputs(spark: SparkSession, sheet: DataFrame, inventory: DataFrame, out: str,
                     prefix: str, bundle: dict | None = None, settings: dict | None = None) -> DataFrame:
    """Check columns, bundle and read files over all rows; write configurations, manifest and quarantine.

    Fails on a missing required column or a missing bundle file. Rejected rows
    go to `out/quarantine` with their reason; one JSON configuration per
    accepted unit goes to `out/configs/sample_uid=<uid>/`; the manifest is a
    tab-separated file with header under `out/manifest`.
    """
    M.check_columns(sheet)
    gaps = M.bundle_gaps(inventory, bundle)
    missing = [r.path for r in gaps.collect()]  # of fourteen files at most
    if missing:
        raise FileNotFoundError(f"reference bundle files absent: {missing}")
    screened = M.screened_rows(sheet, inventory)
    screened.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    man = M.manifest(sheet, inventory, out)
    accepted = screened.filter(F.col("reject_reason").isNull())
    fixed = dict(RUN_SETTINGS, **(settings or {}))
    paths = {BUNDLE_KEYS[r.label]: r.path for r in M.bundle_paths(spark, bundle).collect()}  # fourteen rows
    named = [("sample_name", F.col("sample_name_clean")), ("sample_uid", F.col("sample_uid"))]
    named += [(c, F.col(c)) for c in
              ("fq1", "fq2", "read_group_id", "library_name", "platform_unit", "platform_name", "sequencing_center")]
    named += [(k, F.lit(v)) for k, v in {**fixed, **paths}.items()]
    cols = [col.alias(f"{prefix}.{name}") for name, col in sorted(named, key=lambda x: x[0])]
    cfg = accepted.withColumn("sample_name_clean", M.clean_id("sample_name")).select(
        "sample_uid", F.to_json(F.struct(*cols)).alias("config"))
    cfg.write.mode("overwrite").partitionBy("sample_uid").text(f"{out}/configs")
    man.select("sample_name", "read_group_id", "sample_uid", "fq1", "fq2", "inputs_json").coalesce(1) \
        .write.mode("overwrite").option("header", True).option("sep", "\t").csv(f"{out}/manifest")
    return man


# --- step 1: unmapped reads -------------------------------------------------------------

def unmapped_reads_step(lines: DataFrame, sheet: DataFrame, out: str) -> DataFrame:
    """The unmapped read table, written and checked; one-sided names and cut records are reported beside it."""
    reads = RD.unmapped_reads(lines, sheet)
    reads.write.mode("overwrite").partitionBy("sample_uid").parquet(f"{out}/unmapped")
    RD.read_pairs(lines, sheet).filter(F.col("status") != "paired").write.mode("overwrite").parquet(
        f"{out}/unpaired_names")
    RD.cut_records(lines).write.mode("overwrite").parquet(f"{out}/cut_records")
    written = reads.sparkSession.read.schema(reads.schema).parquet(f"{out}/unmapped")
    stats = written.agg(F.count("*").alias("n"),
                        F.count_if(F.col("sample").isNull() | F.col("library").isNull()).alias("no_rg")).first()
    _require(stats.n > 0, "unmapped read table is empty")
    _require(stats.no_rg == 0, "unmapped reads without read-group fields")
    return written


# --- step 2: alignment -------------------------------------------------------------------

def align_reads(reads: DataFrame, ref_bins: DataFrame, contigs: DataFrame, k: int = 19) -> DataFrame:
    """Unmerged alignment rows: best seed placement per read, other placements secondary, unplaced
    reads unmapped; seq and qual in reference orientation."""
    index = R.kmer_index(ref_bins, k)
    hits = R.seed_hits(reads, index, k)
    best = R.best_alignment(hits, reads, contigs)
    r = reads.select("rg_id", "qname", "read_no", "seq", "qual")
    j = r.join(best, ["rg_id", "qname", "read_no"], "left")
    rev = F.coalesce(F.col("strand") == "-", F.lit(False))
    base = F.when(F.col("read_no") == 1, S.PAIRED | S.READ1).otherwise(S.PAIRED | S.READ2)
    flag = base + F.when(F.col("contig").isNull(), S.UNMAPPED).otherwise(0) + F.when(rev, S.REVERSE).otherwise(0) \
        + F.when(F.coalesce("secondary", F.lit(False)), S.SECONDARY).otherwise(0)
    return j.select(
        "rg_id", "qname", "read_no", flag.cast("int").alias("flag"), "contig", "pos",
        F.coalesce("mapq", F.lit(0)).alias("mapq"), "cigar",
        F.when(rev, S.revcomp("seq")).otherwise(F.col("seq")).alias("seq"),
        F.when(rev, F.reverse("qual")).otherwise(F.col("qual")).alias("qual"),
        F.when(F.col("votes").isNotNull(), F.create_map(F.lit("AS"), F.col("votes").cast("string")))
        .otherwise(F.create_map().cast("map<string,string>")).alias("tags"))


def read_alignment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.with_pair_flags(stage(align_reads(RD.unmapped_reads(t.fastq_lines, t.sample_sheet), t.ref_bins, t.contigs)))


# --- step 3: merge ----------------------------------------------------------------------------

def merge_alignments(reads: DataFrame, aln: DataFrame, contigs: DataFrame, min_unclipped: int = A.MIN_UNCLIPPED) -> DataFrame:
    """Every read keeps a row; aligned fields from the chosen placement; mate fields recomputed.

    The primary placement of a template is the mate pair with the greatest
    outer span; a template with placements of one read only keeps that read's best one. The read's own bases and
    qualities are kept (reverse-complemented on the reverse strand). A read that is clipped at both ends to fewer than
    `min_unclipped` aligned bases counts as foreign and is unmapped; tag PA keeps its placement as contig, position, strand, CIGAR and quality. The aligner's
    proper-pair bit stays where both reads are mapped.
    """
    choice = A.primary_most_distant(aln, contigs)
    cand = distinct_rows(aln).filter(S.lacks("flag", S.SUPPLEMENTARY) & S.is_mapped()).select(
        F.trim("rg_id").alias("_rg"), "qname", "read_no", F.col("flag").alias("_aflag"), "contig", "pos", "mapq",
        "cigar", "tags")
    ch = choice.select(F.trim("rg_id").alias("_rg"), "qname", "r1_contig", "r1_pos", "r2_contig", "r2_pos")
    picked = cand.join(ch, ["_rg", "qname"], "left").filter(
        (F.col("r1_contig").isNull() | F.col("r2_contig").isNull())
        | ((F.col("read_no") == 1) & (F.col("contig") == F.col("r1_contig")) & (F.col("pos") == F.col("r1_pos")))
        | ((F.col("read_no") == 2) & (F.col("contig") == F.col("r2_contig")) & (F.col("pos") == F.col("r2_pos"))))
    best = Window.partitionBy("_rg", "qname", "read_no").orderBy(
        S.has("_aflag", S.SECONDARY), F.desc("mapq"), "contig", "pos", "cigar", "_aflag")
    picked = picked.withColumn("_place", F.row_number().over(best)).filter(F.col("_place") == 1).drop(
        "_place", "r1_contig", "r1_pos", "r2_contig", "r2_pos")
    placed = ("contig", "pos", "mapq", "cigar")
    strand = F.when(S.has("_aflag", S.REVERSE), "-").otherwise("+")
    clipped = (F.col("leading_clip") > 0) & (F.col("trailing_clip") > 0)
    foreign = F.coalesce(clipped & (F.expr(A.ALIGNED_BASES) < min_unclipped), F.lit(False))
    picked = with_spans(picked).withColumn("_old", F.when(foreign, F.concat_ws(",", "contig", "pos", strand, "cigar", "mapq")))
    picked = picked.select("_rg", "qname", "read_no", "_aflag", "tags", "_old", *[F.when(F.col("_old").isNull(), F.col(c)).alias(c) for c in placed])
    r = reads.withColumn("_rg", F.trim("rg_id"))
    j = r.join(picked, ["_rg", "qname", "read_no"], "left")
    aligned = F.col("contig").isNotNull()
    rev = aligned & F.coalesce(S.has("_aflag", S.REVERSE), F.lit(False))
    base = F.when(F.col("read_no") == 1, S.PAIRED | S.READ1).otherwise(S.PAIRED | S.READ2)
    flag = base + F.when(aligned, 0).otherwise(S.UNMAPPED) + F.when(rev, S.REVERSE).otherwise(0) \
        + F.when(F.col("pf"), 0).otherwise(S.QC_FAIL)
    merged = j.select(
        "rg_id", "qname", "read_no", flag.cast("int").alias("flag"), "contig", "pos",
        F.when(aligned, F.col("mapq")).otherwise(F.lit(0)).alias("mapq"), "cigar",
        F.when(rev, S.revcomp("seq")).otherwise(F.col("seq")).alias("seq"),
        F.when(rev, F.reverse("qual")).otherwise(F.col("qual")).alias("qual"),
        F.map_filter(F.map_concat(F.map_filter(F.coalesce("tags", F.create_map().cast("map<string,string>")), lambda k, v: k == F.lit("X0")),
                                  F.create_map(F.lit("PA"), "_old")), lambda k, v: v.isNotNull()).alias("tags"),
        (aligned & S.has("_aflag", S.PROPER_PAIR)).alias("_proper"))
    merged = merged.withColumn("tlen", F.lit(0).cast("bigint"))
    mates = A.mate_info(merged)
    out = merged.drop("tlen").join(mates, ["rg_id", "qname", "read_no"], "left")
    mate_bits = F.when(F.col("mate_contig").isNull(), S.MATE_UNMAPPED).otherwise(0) + \
        F.when(F.coalesce("mate_reverse", F.lit(False)), S.MATE_REVERSE).otherwise(0) + \
        F.when(F.col("_proper") & F.col("mate_contig").isNotNull(), S.PROPER_PAIR).otherwise(0)
    return out.withColumn("flag", (F.col("flag") + mate_bits).cast("int")).drop("mate_reverse", "_proper")


def alignment_merge(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    reads = RD.unmapped_reads(t.fastq_lines, t.sample_sheet)
    return merge_alignments(reads, t.alignments, t.contigs)


# --- step 4: duplicates (barrier) ---------------------------------------------------------------

def mark_duplicates_step(aln: DataFrame, sheet: DataFrame, contigs: DataFrame, out: str) -> DataFrame:
    """Write the marked, coordinate-sorted table, per-library metrics and the set-size histogram."""
    marked = D.mark_table(aln, sheet, contigs)
    A.write_sorted(marked, contigs, f"{out}/marked")
    D.dup_metrics(aln, sheet, contigs).write.mode("overwrite").parquet(f"{out}/dup_metrics")
    D.dup_histogram(aln, sheet, contigs).write.mode("overwrite").parquet(f"{out}/dup_histogram")
    table = aln.sparkSession.read.parquet(f"{out}/marked").drop("ord")
    _require(table.limit(1).count() == 1, "marked table is empty")
    return table


# --- step 5: tags -------------------------------------------------------------------------------

def fix_tags_step(aln: DataFrame, ref_bins: DataFrame, contigs: DataFrame, out: str) -> DataFrame:
    """Write the table with recomputed NM/MD/UQ in coordinate order; check the row count is kept."""
    fixed = B.fixed_alignments(aln, ref_bins)
    A.write_sorted(fixed, contigs, f"{out}/fixed")
    table = aln.sparkSession.read.parquet(f"{out}/fixed").drop("ord")
    n_in, n_out = distinct_rows(aln).count(), table.count()
    _require(n_in == n_out, f"tag fixing changed the row count: {n_in} -> {n_out}")
    return table


# --- steps 6-7: recalibration (barrier) ------------------------------------------------------------

def recalibration_report_step(aln: DataFrame, ref_bins: DataFrame, sites: DataFrame, out: str) -> DataFrame:
    """Write the recalibration report (the compact covariate counts and the report tables)."""
    counts = RC.covariate_counts(aln, ref_bins, sites)
    counts.write.mode("overwrite").parquet(f"{out}/recal_counts")
    counts = aln.sparkSession.read.parquet(f"{out}/recal_counts")
    RC.tables_from_counts(counts).write.mode("overwrite").parquet(f"{out}/recal_report")
    _require(counts.limit(1).count() == 1, "recalibration report is empty")
    return counts


def recalibrated_alignments(aln: DataFrame, counts: DataFrame) -> DataFrame:
    """Every distinct row with its qualities rewritten by the report's shifts."""
    applied = RC.apply_recalibration(distinct_rows(aln), counts)
    return applied.withColumn("qual", F.col("new_qual_str")).drop("new_qual_str")


def apply_recalibration_step(aln: DataFrame, counts: DataFrame, out: str) -> None:
    recalibrated_alignments(aln, counts).write.mode("overwrite").partitionBy("rg_id").parquet(f"{out}/recalibrated")


def recalibration_apply(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    counts = RC.covariate_counts(t.alignments, t.ref_bins, t.known_sites)
    return recalibrated_alignments(t.alignments, counts).select("rg_id", "qname", "read_no", "flag", "pos", "qual")


# --- step 8: calling ---------------------------------------------------------------------------------

def call_step(aln: DataFrame, ref_bins: DataFrame, sheet: DataFrame, contigs: DataFrame, out: str) -> None:
    """Write sorted GVCF records (for region lookup) and gzip VCF text per sample; check both."""
    recs = C.gvcf_records(C.pileup_for(aln, ref_bins, sheet, contigs), sheet, contigs)
    (recs.repartitionByRange("sample", F.asc_nulls_last("ord"), "start")
     .sortWithinPartitions("sample", F.asc_nulls_last("ord"), "start")
     .write.mode("overwrite").partitionBy("sample").parquet(f"{out}/gvcf_records"))
    written = aln.sparkSession.read.schema(recs.schema).parquet(f"{out}/gvcf_records")
    C.write_gvcf_text(C.vcf_line(written), f"{out}/gvcf")
    _require(written.limit(1).count() == 1, "GVCF is empty")


def gvcf_calling(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    recs = C.gvcf_records(C.pileup_for(t.alignments, t.ref_bins, t.sample_sheet, t.contigs), t.sample_sheet,
                          t.contigs)
    return C.vcf_line(recs)


def gvcf_region(spark: SparkSession, records_path: str, sample: str, contig: str, start: int, end: int):
    """Records of one sample overlapping a region: partition and row-group pruning on the sorted table."""
    r = spark.read.parquet(records_path)
    return r.filter((F.col("sample") == sample) & (F.col("contig") == contig) & (F.col("start") <= end)
                    & (F.col("end") >= start))


# --- the whole unit -------------------------------------------------------------------------------------

def run_units(spark: SparkSession, folder: str, out: str) -> dict:
    """Run every unit with read files from FASTQ text to GVCF, writing each step's table under `out`.

    All units run in one job, partitioned by unit and position. Aligned and merged
    reads are written before duplicate marking so the aligner runs once; the
    later barriers are those of the steps themselves.
    """
    t = Tables(spark, folder)
    reads = unmapped_reads_step(t.fastq_lines, t.sample_sheet, out)
    align_reads(reads, t.ref_bins, t.contigs).write.mode("overwrite").parquet(f"{out}/aligned")
    aligned = A.with_pair_flags(spark.read.parquet(f"{out}/aligned"))
    merge_alignments(reads, aligned, t.contigs).write.mode("overwrite").parquet(f"{out}/merged")
    merged = spark.read.parquet(f"{out}/merged")
    marked = mark_duplicates_step(merged, t.sample_sheet, t.contigs, out)
    fixed = fix_tags_step(marked, t.ref_bins, t.contigs, out)
    counts = recalibration_report_step(fixed, t.ref_bins, t.known_sites, out)
    apply_recalibration_step(fixed, counts, out)
    recal = spark.read.schema(fixed.schema).parquet(f"{out}/recalibrated")
    call_step(recal, t.ref_bins, t.sample_sheet, t.contigs, out)
    return {"out": out}


def stage_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per read group, the row count of every stage table a workflow run wrote under `out`."""
    r = spark.read
    stages = [
        ("unmapped_reads", r.parquet(f"{out}/unmapped")),
        ("aligned_records", r.parquet(f"{out}/aligned").filter(S.is_mapped())),
        ("merged_mapped_reads", r.parquet(f"{out}/merged").filter(S.is_mapped())),
        ("duplicate_reads", r.parquet(f"{out}/marked").filter(S.has("flag", S.DUPLICATE) & S.is_primary())),
        ("recalibration_bases", r.parquet(f"{out}/recal_counts").withColumnRenamed("obs", "_w")),
        ("gvcf_records", r.parquet(f"{out}/gvcf_records")),
    ]
    parts = []
    for name, df in stages:
        w = F.col("_w") if "_w" in df.columns else F.lit(1)
        parts.append(df.groupBy("rg_id").agg(F.sum(w).cast("bigint").alias("n")).withColumn("stage", F.lit(name)))
    outdf = parts[0]
    for p in parts[1:]:
        outdf = outdf.unionByName(p)
    return outdf.select("rg_id", "stage", "n")


def unit_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole workflow for every unit and report per unit the row count of each stage table."""
    out = scratch_path(spark, "unit-workflow")
    run_units(spark, folder, out)
    return stage_counts(spark, out)
