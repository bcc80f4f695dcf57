"""Finding where reads lie by their k-mers."""

from genoframe.operators import reference


def test_kmers_are_not_broadcast(spark):
    reads = spark.createDataFrame([("g", "q", 1, "ACGTACGTACGTACGTACGTAC")], "rg_id string, qname string, read_no int, seq string")
    index = spark.createDataFrame([("ACGTACGTACGTACGTACG", "chr1", 5)], "kmer string, contig string, pos bigint")
    hits = reference.seed_hits(reads, index)
    assert "BroadcastHashJoin" not in hits._jdf.queryExecution().executedPlan().toString()
    assert {(r.contig, r.start) for r in hits.collect() if r.strand == "+"} == {("chr1", 5)}
