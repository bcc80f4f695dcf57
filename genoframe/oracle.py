"""Reference SQL (DuckDB dialect) of the reports whose result plain SQL can state.

Each statement reads the input tables as views named after them and is kept
beside the code it checks; this module only gathers them by report name.
"""

from genoframe.operators import alignments, call, dups, meta, quality_report, recal, reference, runs

ORACLE_SQL: dict[str, str] = {
    "sheet_rows": meta.SHEET_ROWS_SQL,
    "unit_ids": meta.UNIT_IDS_SQL,
    "run_config": meta.RUN_CONFIG_SQL,
    "missing_inputs": meta.MISSING_INPUTS_SQL,
    "bundle_gaps": meta.BUNDLE_GAPS_SQL,
    "uid_collisions": meta.UID_COLLISIONS_SQL,
    "run_inputs_build": meta.RUN_INPUTS_BUILD_SQL,
    "manifest_rows": meta.MANIFEST_ROWS_SQL,
    "worklist": meta.WORKLIST_SQL,
    "pending_units": meta.PENDING_UNITS_SQL,
    "latest_status": runs.LATEST_STATUS_SQL,
    "status_stream_latest": runs.LATEST_STATUS_SQL,
    "run_durations": runs.RUN_DURATIONS_SQL,
    "stuck_units": runs.STUCK_UNITS_SQL,
    "time_log_parse": runs.TIME_LOG_PARSE_SQL,
    "step_report": runs.STEP_REPORT_SQL,
    "failed_steps": runs.FAILED_STEPS_SQL,
    "provenance_chain": runs.PROVENANCE_CHAIN_SQL,
    "run_audit": runs.RUN_AUDIT_SQL,
    "cohort_qc_report": quality_report.COHORT_QC_REPORT_SQL,
    "cigar_spans": alignments.CIGAR_SPANS_SQL,
    "unclipped_five_prime": alignments.UNCLIPPED_FIVE_PRIME_SQL,
    "region_query": alignments.REGION_QUERY_SQL,
    "indel_limit": alignments.INDEL_LIMIT_SQL,
    "contaminant_unmapping": alignments.CONTAMINANT_UNMAPPING_SQL,
    "retained_tags": alignments.RETAINED_TAGS_SQL,
    "read_filters": alignments.READ_FILTERS_SQL,
    "alignment_stats": alignments.ALIGNMENT_STATS_SQL,
    "pair_orientation": alignments.PAIR_ORIENTATION_SQL,
    "mate_info": alignments.MATE_INFO_SQL,
    "insert_size_stats": alignments.INSERT_SIZE_STATS_SQL,
    "proper_pairs": alignments.PROPER_PAIRS_SQL,
    "known_sites_union": alignments.KNOWN_SITES_UNION_SQL,
    "start_downsampling": alignments.START_DOWNSAMPLING_SQL,
    "duplicate_marking": dups.DUPLICATE_MARKING_SQL,
    "fragment_duplicates": dups.FRAGMENT_DUPLICATES_SQL,
    "dup_histogram": dups.DUP_HISTOGRAM_SQL,
    "optical_duplicates": dups.OPTICAL_DUPLICATES_SQL,
    "dup_metrics": dups.DUP_METRICS_SQL,
    "duplicates_across_groups": dups.DUPLICATES_ACROSS_GROUPS_SQL,
    "locus_pileup": call.LOCUS_PILEUP_SQL,
    "allele_candidates": call.ALLELE_CANDIDATES_SQL,
    "genotype_likelihoods": call.GENOTYPE_LIKELIHOODS_SQL,
    "genotype_calls": call.GENOTYPE_CALLS_SQL,
    "site_annotations": call.SITE_ANNOTATIONS_SQL,
    "recalibration_tables": recal.RECALIBRATION_TABLES_SQL,
    "empirical_quality": recal.EMPIRICAL_QUALITY_SQL,
    "quality_quantize": recal.QUALITY_QUANTIZE_SQL,
    "contig_coverage": call.CONTIG_COVERAGE_SQL,
    "known_site_concordance": call.KNOWN_SITE_CONCORDANCE_SQL,
    "dataset_digest": alignments.DATASET_DIGEST_SQL,
    "kmer_index": reference.KMER_INDEX_SQL,
    "reference_blocks": call.REFERENCE_BLOCKS_SQL,
    "primary_most_distant": alignments.PRIMARY_MOST_DISTANT_SQL,
    "dataset_validation": alignments.DATASET_VALIDATION_SQL,
    "indel_observations": recal.INDEL_OBSERVATIONS_SQL,
    "seed_hits": reference.SEED_HITS_SQL,
}
