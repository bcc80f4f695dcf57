"""Jobs: one function per report, each taking (spark, folder) and returning a DataFrame.

`folder` holds the input tables as `<name>.parquet` (see `sources.tables`).
Every job reads whole tables and leaves planning to Catalyst; none collects
data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoframe.operators import alignments as A
from genoframe.operators import bases as B
from genoframe.operators import call as C
from genoframe.operators import cohort as CO
from genoframe.operators import callable as CA
from genoframe.operators import dups as D
from genoframe.operators import exports as E
from genoframe.operators import foreign as FO
from genoframe.operators import indels as I
from genoframe.operators import meta as M
from genoframe.operators import phasing as P
from genoframe.operators import quality_report as Q
from genoframe.operators import reads as RD
from genoframe.operators import recal as RC
from genoframe.operators import reference as R
from genoframe.operators import runs as RU
from genoframe.session import scratch_path
from genoframe.sources.tables import Tables

# Default region for the region lookup job: the start of the first dictionary contig.
REGION = ("chr1", 1, 5000)


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# --- reference, bases, tags -------------------------------------------------

def reference_bases(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return R.reference_bases(t.alignments, t.ref_bins)


def base_observations(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return B.base_observations(t.alignments, t.ref_bins)


def known_site_masking(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return B.known_site_masking(t.alignments, t.ref_bins, t.known_sites)


def stale_tags(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return B.stale_tags(t.alignments, t.ref_bins)


def tag_fixing(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return B.tag_values(t.alignments, t.ref_bins)


def known_sites_union(spark, folder) -> DataFrame:
    return R.known_sites_union(_t(spark, folder).known_sites)


def kmer_index(spark, folder) -> DataFrame:
    return R.kmer_index(_t(spark, folder).ref_bins)


def seed_hits(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    reads = RD.unmapped_reads(t.fastq_lines, t.sample_sheet)
    return R.seed_hits(reads, R.kmer_index(t.ref_bins))


def best_alignment(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    reads = RD.unmapped_reads(t.fastq_lines, t.sample_sheet)
    hits = R.seed_hits(reads, R.kmer_index(t.ref_bins))
    return R.best_alignment(hits, reads, t.contigs)


# --- recalibration ------------------------------------------------------------

def recalibration_tables(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RC.recalibration_tables(t.alignments, t.ref_bins, t.known_sites)


def indel_observations(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RC.indel_observations(t.alignments, t.ref_bins, t.known_sites)


def empirical_quality(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RC.empirical_quality(t.alignments, t.ref_bins, t.known_sites)


def quality_quantize(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RC.quality_quantize(t.alignments, t.ref_bins, t.known_sites)


def recal_lookup(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RC.recal_lookup(t.alignments, t.ref_bins, t.known_sites)


def recal_effect(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RC.recal_effect(t.alignments, t.ref_bins, t.known_sites)


# --- alignment-level -----------------------------------------------------------

def region_query(spark, folder) -> DataFrame:
    return A.region_query(_t(spark, folder).alignments, *REGION)


def cigar_spans(spark, folder) -> DataFrame:
    return A.cigar_spans(_t(spark, folder).alignments)


def unclipped_five_prime(spark, folder) -> DataFrame:
    return A.unclipped_five_prime(_t(spark, folder).alignments)


def indel_limit(spark, folder) -> DataFrame:
    return A.indel_limit(_t(spark, folder).alignments, -1)


def retained_tags(spark, folder) -> DataFrame:
    return A.retained_tags(_t(spark, folder).alignments, ("X0",))


def contaminant_unmapping(spark, folder) -> DataFrame:
    return A.contaminant_unmapping(_t(spark, folder).alignments, 32)


def read_filters(spark, folder) -> DataFrame:
    return A.read_filters(_t(spark, folder).alignments, 20)


def pair_orientation(spark, folder) -> DataFrame:
    return A.pair_orientation(_t(spark, folder).alignments)


def mate_info(spark, folder) -> DataFrame:
    return A.mate_info(_t(spark, folder).alignments)


def primary_most_distant(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return A.primary_most_distant(t.alignments, t.contigs)


def insert_size_stats(spark, folder) -> DataFrame:
    return A.insert_size_stats(_t(spark, folder).alignments)


def insert_size_approx(spark, folder) -> DataFrame:
    return A.insert_size_approx(_t(spark, folder).alignments)


def proper_pairs(spark, folder) -> DataFrame:
    return A.proper_pairs(_t(spark, folder).alignments)


def alignment_stats(spark, folder) -> DataFrame:
    return A.alignment_stats(_t(spark, folder).alignments)


def coordinate_sort(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return A.coordinate_sort(t.alignments, t.contigs)


def sort_check(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return A.sort_check(t.alignments, t.contigs)


def dataset_digest(spark, folder) -> DataFrame:
    return A.dataset_digest(_t(spark, folder).alignments)


def dataset_validation(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return A.dataset_validation(t.alignments, t.sample_sheet, t.contigs)


# --- duplicates -----------------------------------------------------------------

def duplicate_marking(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return D.duplicate_marking(t.alignments, t.sample_sheet, t.contigs)


def fragment_duplicates(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return D.fragment_duplicates(t.alignments, t.sample_sheet, t.contigs)


def optical_duplicates(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return D.optical_duplicates(t.alignments, t.sample_sheet, t.contigs)


def dup_metrics(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return D.dup_metrics(t.alignments, t.sample_sheet, t.contigs)


def dup_histogram(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return D.dup_histogram(t.alignments, t.sample_sheet, t.contigs)


def library_size(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return D.library_size(t.alignments, t.sample_sheet, t.contigs)


def duplicates_across_groups(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return D.duplicates_across_groups(t.alignments, t.sample_sheet, t.contigs)


# --- calling ---------------------------------------------------------------------

def _calling_args(spark, folder):
    t = _t(spark, folder)
    return t.alignments, t.ref_bins, t.sample_sheet, t.contigs


def locus_pileup(spark, folder) -> DataFrame:
    return C.locus_pileup(*_calling_args(spark, folder))


def allele_candidates(spark, folder) -> DataFrame:
    return C.allele_candidates(*_calling_args(spark, folder))


def genotype_likelihoods(spark, folder) -> DataFrame:
    return C.genotype_likelihoods(*_calling_args(spark, folder))


def genotype_calls(spark, folder) -> DataFrame:
    return C.genotype_calls(*_calling_args(spark, folder))


def site_annotations(spark, folder) -> DataFrame:
    return C.site_annotations(*_calling_args(spark, folder))


def start_downsampling(spark, folder) -> DataFrame:
    return C.start_downsampling(_t(spark, folder).alignments, 50)


def activity_profile(spark, folder) -> DataFrame:
    return C.activity_profile(*_calling_args(spark, folder))


def active_regions(spark, folder) -> DataFrame:
    return C.active_regions(*_calling_args(spark, folder))


def reference_blocks(spark, folder) -> DataFrame:
    return C.reference_blocks(*_calling_args(spark, folder))


def ref_confidence(spark, folder) -> DataFrame:
    return C.ref_confidence(*_calling_args(spark, folder))


def gvcf_assembly(spark, folder) -> DataFrame:
    return C.gvcf_assembly(*_calling_args(spark, folder))


def gvcf_text(spark, folder) -> DataFrame:
    return C.gvcf_text(*_calling_args(spark, folder))


def gvcf_coverage(spark, folder) -> DataFrame:
    return C.gvcf_coverage(*_calling_args(spark, folder))


def contig_coverage(spark, folder) -> DataFrame:
    return C.contig_coverage(*_calling_args(spark, folder))


def known_site_concordance(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return C.known_site_concordance(t.alignments, t.ref_bins, t.sample_sheet, t.contigs, t.known_sites)


def joint_genotyping(spark, folder) -> DataFrame:
    return CO.joint_genotyping(*_calling_args(spark, folder))


def sample_identity(spark, folder) -> DataFrame:
    return CO.sample_identity(*_calling_args(spark, folder))


def variant_phasing(spark, folder) -> DataFrame:
    return P.variant_phasing(*_calling_args(spark, folder))


def callable_regions(spark, folder) -> DataFrame:
    return CA.callable_regions(*_calling_args(spark, folder))


def contamination_estimate(spark, folder) -> DataFrame:
    return FO.contamination_estimate(*_calling_args(spark, folder), _t(spark, folder).known_sites)


def cohort_qc_report(spark, folder) -> DataFrame:
    return Q.cohort_qc_report(*_calling_args(spark, folder), _t(spark, folder).run_status)


def indel_calls(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return I.indel_calls(t.indel_alignments, t.ref_bins)


# --- files for other tools ------------------------------------------------------------

def cohort_vcf(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return E.cohort_vcf(C.pileup_for(*_calling_args(spark, folder)), t.contigs, t.known_sites, scratch_path(spark, "cohort-vcf"))


def sam_export(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return E.sam_export(t.alignments, t.contigs, t.sample_sheet, t.program_records, scratch_path(spark, "sam"))


def reference_bundle_build(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return E.reference_bundle(t.contigs, t.ref_bins, scratch_path(spark, "reference"))


# --- sheet and run inputs -------------------------------------------------------------

def sheet_rows(spark, folder) -> DataFrame:
    return M.sheet_table(_t(spark, folder).sample_sheet)


def unit_ids(spark, folder) -> DataFrame:
    return M.unit_ids(_t(spark, folder).sample_sheet)


def run_config(spark, folder) -> DataFrame:
    return M.run_config(_t(spark, folder).sample_sheet)


def missing_inputs(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return M.missing_inputs(t.sample_sheet, t.file_inventory)


def bundle_gaps(spark, folder) -> DataFrame:
    return M.bundle_gaps(_t(spark, folder).file_inventory)


def uid_collisions(spark, folder) -> DataFrame:
    return M.uid_collisions(_t(spark, folder).sample_sheet)


def manifest_rows(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return M.manifest_rows(t.sample_sheet, t.file_inventory)


def run_inputs_build(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return M.manifest(t.sample_sheet, t.file_inventory)


def worklist(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return M.worklist(t.sample_sheet, t.file_inventory)


def pending_units(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return M.pending_units(t.sample_sheet, t.file_inventory)


def cohort_submission(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return M.submission_decisions(t.sample_sheet, t.file_inventory)


# --- FASTQ and unmapped reads ----------------------------------------------------------

def fastq_records(spark, folder) -> DataFrame:
    return RD.fastq_records(_t(spark, folder).fastq_lines)


def quality_encoding(spark, folder) -> DataFrame:
    return RD.quality_encoding(_t(spark, folder).fastq_lines)


def read_pairs(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RD.read_pairs(t.fastq_lines, t.sample_sheet)


def unmapped_reads_build(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RD.unmapped_reads_build(t.fastq_lines, t.sample_sheet)


def read_quality_profile(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RD.quality_profile(t.fastq_lines.unionByName(t.fastq_more), t.sample_sheet)


def fastq_interleave(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RD.fastq_interleave(t.fastq_lines, t.sample_sheet, True)


def merge_join(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RD.merge_join(t.fastq_lines, t.sample_sheet, t.alignments)


# --- run tracking ------------------------------------------------------------------------

def latest_status(spark, folder) -> DataFrame:
    return RU.latest_status(_t(spark, folder).run_status)


def run_durations(spark, folder) -> DataFrame:
    return RU.run_durations(_t(spark, folder).run_status)


def stuck_units(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RU.stuck_units(t.file_inventory, t.run_status)


def time_log_parse(spark, folder) -> DataFrame:
    return RU.parse_time_logs(_t(spark, folder).time_logs)


def step_report(spark, folder) -> DataFrame:
    return RU.step_report(_t(spark, folder).time_logs)


def failed_steps(spark, folder) -> DataFrame:
    return RU.failed_steps(_t(spark, folder).time_logs)


def run_audit(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return RU.run_audit(t.run_status, t.file_inventory, t.program_records)


def provenance_chain(spark, folder) -> DataFrame:
    return RU.provenance_chain(_t(spark, folder).program_records)


def status_stream_latest(spark, folder) -> DataFrame:
    from genoframe.streaming.status import status_stream_latest as run

    # A pattern that only the table's own name fits: a stream takes one file or a folder of files in this form alone.
    return run(spark, f"{folder}/run_status.parque[t]", scratch_path(spark, "status-stream"))
