"""Duplicate flags for reads of every kind, without looking marked reads up again."""

from genoframe.operators import dups
from genoframe.sources.tables import load


def test_flags_need_no_second_look_at_marked_reads(spark, sf0001):
    aln, sheet, contigs = (load(spark, sf0001, t) for t in ("alignments", "sample_sheet", "contigs"))
    flags = dups.duplicate_flags(aln, sheet, contigs)
    assert "LeftAnti" not in flags._jdf.queryExecution().executedPlan().toString()
    reads = aln.where("flag & 2304 = 0").select("rg_id", "qname", "read_no").distinct()
    assert flags.count() == reads.count()
    assert flags.where("is_duplicate is null").count() == 0
