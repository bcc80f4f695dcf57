"""Phase of neighbouring heterozygous sites, from the templates that cover both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.operators.bases import bases_at
from genoframe.operators.call import calling_reads, calls_from_likelihoods, likelihoods_from_pileup, wide_pileup
from genoframe.operators.common import chunk_of, stage, stored

PLACE = ["rg_id", "contig"]


def with_site_before(sites: DataFrame) -> DataFrame:
    """`sites` with `before`, the position of the contig's previous site; null at its first one.

    Windows run inside chunks; a chunk's first site looks the position up among the last ones of earlier chunks.
    """
    placed = sites.withColumn("_chunk", chunk_of("ref_pos"))
    last = placed.groupBy(*PLACE, "_chunk").agg(F.max("ref_pos").alias("_last"))
    last = last.select(*PLACE, "_chunk", F.lag("_last").over(Window.partitionBy(*PLACE).orderBy("_chunk")).alias("_carried"))
    inside = F.lag("ref_pos").over(Window.partitionBy(*PLACE, "_chunk").orderBy("ref_pos"))
    return placed.withColumn("before", inside).join(last, [*PLACE, "_chunk"]).withColumn("before", F.coalesce("before", "_carried")) \
        .drop("_chunk", "_carried")


def shown_alleles(reads: DataFrame, sites: DataFrame, min_base_q: int = 10) -> DataFrame:
    """(rg_id, contig, qname, ref_pos, before, allele): 0 where all counted bases of a template are the reference, 1 where
    all are the other allele. `reads` carries parsed CIGARs. Only sites under a read become rows."""
    bases = bases_at(reads, sites, PLACE, ("qname",)).where(F.col("qual") >= min_base_q)
    seen = bases.withColumn("kind", F.when(F.col("base") == F.col("ref"), 0).when(F.col("base") == F.col("alt"), 1).otherwise(2))
    shown = seen.groupBy(*PLACE, "qname", "ref_pos", "before").agg(F.min("kind").alias("allele"), F.max("kind").alias("_most"))
    return shown.where("allele = _most AND allele < 2").drop("_most")


def phase_blocks(linked: DataFrame) -> DataFrame:
    """`linked` (place, ref_pos, n_cis, n_trans) with `block_start` and `phased_gt`.

    Alleles change sides at every site with more trans than cis templates. The number of changes since the block's start
    is a running sum inside each chunk plus that of the chunks before.
    """
    x = linked.withColumn("_chunk", chunk_of("ref_pos")).withColumn("_flip", (F.col("n_trans") > F.col("n_cis")).cast("long"))
    inside = Window.partitionBy(*PLACE, "_chunk").orderBy("ref_pos")
    x = x.withColumn("_sum", F.sum("_flip").over(inside))
    opens = F.when(F.col("n_cis") == F.col("n_trans"), F.struct("ref_pos", F.col("_sum").alias("sum")))
    x = x.withColumn("_open", F.max(opens).over(inside))
    earlier = Window.partitionBy(*PLACE).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = x.groupBy(*PLACE, "_chunk").agg(F.sum("_flip").alias("_flips"), F.max("_open").alias("_last"))
    chunks = chunks.withColumn("_base", F.coalesce(F.sum("_flips").over(earlier), F.lit(0)))
    whole = F.when(F.col("_last").isNotNull(), F.struct(F.col("_last.ref_pos").alias("ref_pos"), (F.col("_last.sum") + F.col("_base")).alias("sum")))
    chunks = chunks.withColumn("_whole", whole).withColumn("_carried", F.max("_whole").over(earlier)).select(*PLACE, "_chunk", "_base", "_carried")
    x = x.join(chunks, [*PLACE, "_chunk"])
    since = F.col("_sum") + F.col("_base") - F.coalesce(F.col("_open.sum") + F.col("_base"), F.col("_carried.sum"))
    return x.withColumn("block_start", F.coalesce("_open.ref_pos", "_carried.ref_pos")) \
        .withColumn("phased_gt", F.when(since % 2 == 0, "0|1").otherwise("1|0"))


def variant_phasing(aln: DataFrame, ref_bins: DataFrame, sheet: DataFrame, contigs: DataFrame) -> DataFrame:
    """(rg_id, contig, ref_pos, block_start, phased_gt, n_cis, n_trans) of every heterozygous call.

    n_cis templates show the same kind of allele here and at the previous site, n_trans different kinds. A site joins
    the previous one's block unless both are equal.
    """
    reads = stored(calling_reads(aln, ref_bins, sheet, contigs), "calling-reads")
    calls = calls_from_likelihoods(likelihoods_from_pileup(wide_pileup(reads)))
    sites = stage(with_site_before(calls.where("gt = '0/1'").select(*PLACE, "ref_pos", "ref", "alt")))
    w = Window.partitionBy(*PLACE, "qname").orderBy("ref_pos")
    pairs = shown_alleles(reads, sites).withColumn("_same", F.when(F.lag("ref_pos").over(w) == F.col("before"), F.lag("allele").over(w) == F.col("allele")))
    links = pairs.groupBy(*PLACE, "ref_pos").agg(F.count_if("_same").alias("n_cis"), F.count_if(~F.col("_same")).alias("n_trans"))
    linked = sites.select(*PLACE, "ref_pos").join(links, [*PLACE, "ref_pos"], "left")
    linked = linked.select(*PLACE, "ref_pos", *[F.coalesce(n, F.lit(0)).cast("int").alias(n) for n in ("n_cis", "n_trans")])
    return phase_blocks(linked).select(*PLACE, "ref_pos", "block_start", "phased_gt", "n_cis", "n_trans")
