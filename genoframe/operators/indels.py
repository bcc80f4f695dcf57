"""Insertions and deletions called from the CIGARs of marked reads.

Inside a repeat one and the same event can stand at several places. Each different event is therefore first moved to its
leftmost place along the reference; only then do reads count together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions import seq as S
from genoframe.functions.cigar import walk_expr, with_spans
from genoframe.operators.common import stage
from genoframe.operators.reference import BIN, attach_reference

READ = ["rg_id", "qname", "read_no"]
EVENT = ["contig", "start", "kind", "event"]
ERROR_RATE = 0.01


def read_events(reads: DataFrame, ref_bins: DataFrame) -> DataFrame:
    """One row per read and I or D operation: `start`, the base before it, and `event`, the bases put in or taken out.

    `reads` carries parsed CIGARs. Events at a contig's first base, which have no base before them, are left out.
    """
    ops = reads.select(*READ, "contig", "pos", "end", "seq", F.explode(F.expr(f"filter({walk_expr()}, w -> w.op in ('I', 'D') and w.len > 0)")).alias("o"))
    place = ops.select(*READ, "contig", F.col("pos").alias("read_start"), F.col("end").alias("read_end"), F.col("o.op").alias("kind"),
                       (F.col("pos") + F.col("o.r") - 1).alias("start"), F.col("o.len").alias("n"),
                       F.when(F.col("o.op") == "I", F.upper(F.expr("substring(seq, o.q + 1, o.len)"))).alias("put_in"))
    gone = place.where("kind = 'D'").select("contig", "start", "n").distinct().withColumn("pos", F.col("start") + 1).withColumn("end", F.col("start") + F.col("n"))
    gone = attach_reference(gone, ref_bins).select("contig", "start", "n", F.lit("D").alias("kind"), F.upper("ref_seq").alias("taken_out"))
    found = place.join(gone, ["contig", "start", "n", "kind"], "left").withColumn("event", F.coalesce("put_in", "taken_out"))
    return found.where("start >= 1 AND length(event) = n").select(*READ, *EVENT, "read_start", "read_end")


def leftmost(events: DataFrame, ref_bins: DataFrame) -> DataFrame:
    """Each different event (EVENT) with its leftmost place: `left_start`, `left_event` and `base`, the reference base there.

    An event of n bases moves one base to the left as long as the base it leaves behind equals the one n bases on. A step sees
    the event's bin and the one before it; what could move further takes another step, so repeats of any length are passed.
    """
    bins = ref_bins.select("contig", "bin", F.upper("seq").alias("seq")).dropDuplicates(["contig", "bin"])
    before = bins.select("contig", (F.col("bin") + 1).alias("bin"), F.col("seq").alias("before"))
    around = bins.join(before, ["contig", "bin"], "left").select(
        "contig", "bin", F.concat(F.coalesce("before", F.lit("")), "seq").alias("around"), F.coalesce(F.length("before"), F.lit(0)).alias("lead"))
    # Longest common end of the text and of the text without its last n bases, found by halving steps.
    steps = ", ".join(str(1 << k) for k in range(11, -1, -1))
    common = f"""aggregate(array({steps}), 0, (k, s) ->
        if(k + s < length(left) and right(whole, k + s) = right(substring(whole, 1, length(whole) - length(left_event)), k + s), k + s, k))"""
    moving = events.select(*EVENT).distinct().withColumn("left_start", F.col("start")).withColumn("left_event", F.col("event"))
    done = None
    while True:
        at = moving.withColumn("bin", F.floor((F.col("left_start") - 1) / BIN)).join(around, ["contig", "bin"])
        at = at.withColumn("left", F.expr(f"substring(around, 1, cast(left_start - bin * {BIN} as int) + lead)"))
        at = at.withColumn("whole", F.concat("left", "left_event")).withColumn("shift", F.expr(common))
        at = stage(at.select(
            *EVENT, (F.col("left_start") - F.col("shift")).alias("left_start"),
            F.expr("right(substring(whole, 1, length(whole) - shift), length(left_event))").alias("left_event"),
            F.expr("substring(left, length(left) - shift, 1)").alias("base"),
            # Only the first base of what was in sight is left, and the contig goes on before it.
            ((F.col("shift") == F.length("left") - 1) & (F.col("shift") > 0) & (F.col("left_start") > F.col("shift") + 1)).alias("more")))
        placed = at.where("NOT more").drop("more")
        done = placed if done is None else done.unionByName(placed)
        moving = at.where("more").drop("more", "base")
        if moving.isEmpty():
            return done


def indel_calls(aln: DataFrame, ref_bins: DataFrame, min_mapq: int = 20, min_reads: int = 2, min_share: float = 0.2) -> DataFrame:
    """(rg_id, contig, start, ref, alt, n, dp, gt) of the insertions and deletions with enough reads.

    `aln` holds merged reads with duplicates marked. Vendor-failed, duplicate, unmapped and low-quality reads do not count.
    `n` reads carry the allele; `dp` adds the reads that span it, with aligned bases on both sides. A genotype is 1/1
    when the reads are likelier under it than under 0/1, at an error rate of one in a hundred.
    """
    kept = aln.where(S.is_mapped() & S.is_primary() & S.lacks("flag", S.QC_FAIL | S.DUPLICATE) & (F.col("mapq") >= min_mapq))
    reads = with_spans(kept.select(*READ, "contig", "pos", "cigar", "seq").distinct())
    events = stage(read_events(reads, ref_bins))
    same = ["contig", "left_start", "kind", "left_event"]
    carried = events.join(leftmost(events, ref_bins), EVENT).select("rg_id", "qname", "read_no", *same, "base", "read_start", "read_end").distinct()
    beyond = F.col("left_start") + F.when(F.col("kind") == "D", F.length("left_event")).otherwise(0)
    spans = (F.col("read_start") <= F.col("left_start")) & (F.col("read_end") > beyond)
    alleles = stage(carried.groupBy("rg_id", *same, "base").agg(F.count("*").alias("n"), F.count_if(spans).alias("own"))
                    .where(F.col("n") >= min_reads))
    # Reads meet the alleles of the bins that they reach; an allele stands in one bin.
    cover = reads.select("rg_id", "contig", F.col("pos").alias("read_start"), F.col("end").alias("read_end"),
                         F.explode(F.sequence(F.floor((F.col("pos") - 1) / BIN), F.floor((F.col("end") - 1) / BIN))).alias("bin"))
    near = alleles.select("rg_id", *same, F.floor((F.col("left_start") - 1) / BIN).alias("bin"))
    depth = near.join(cover, ["rg_id", "contig", "bin"]).where(spans).groupBy("rg_id", *same).agg(F.count("*").alias("cover"))
    called = alleles.join(depth, ["rg_id", *same], "left").withColumn("dp", F.col("n") + F.coalesce("cover", F.lit(0)) - F.col("own"))
    n, rest = F.col("n"), F.col("dp") - F.col("n")
    both = n * F.log(F.lit(1 - ERROR_RATE)) + rest * F.log(F.lit(ERROR_RATE)) > F.col("dp") * F.log(F.lit(0.5))
    longer, deleted = F.concat("base", "left_event"), F.col("kind") == "D"
    return called.where(n / F.col("dp") >= min_share).select(
        "rg_id", "contig", F.col("left_start").cast("bigint").alias("start"), F.when(deleted, longer).otherwise(F.col("base")).alias("ref"),
        F.when(deleted, F.col("base")).otherwise(longer).alias("alt"), n.cast("int").alias("n"), F.col("dp").cast("int").alias("dp"),
        F.when(both, "1/1").otherwise("0/1").alias("gt"))
