"""Reads aligned in parts: one read whose pieces come from distant places of the reference.

Seeds name the diagonals (reference start less read offset) that a read may lie on. Along each diagonal the read is compared
with the reference and the best-scoring stretch kept; the best stretches that cover different pieces of the read are its parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.functions.seq import revcomp
from genoframe.operators.reference import attach_reference, kmer_index

READ = ["rg_id", "qname"]
SEED, SEED_STEP = 19, 4
MISMATCH = 4  # against 1 for a match
LEAST_SCORE = 30


def diagonals(strands: DataFrame, index: DataFrame, k: int = SEED, step: int = SEED_STEP) -> DataFrame:
    """Distinct (READ, strand, contig, start) where a k-mer of the read, one every `step` bases, occurs in the reference."""
    at = strands.where(F.length("bases") >= k).select(*READ, "strand", "bases", F.explode(F.expr(f"sequence(0, length(bases) - {k}, {step})")).alias("o"))
    seeds = at.select(*READ, "strand", "o", F.expr(f"substring(bases, o + 1, {k})").alias("kmer"))
    return seeds.join(index, "kmer").select(*READ, "strand", "contig", (F.col("pos") - F.col("o")).alias("start")).distinct()


def best_stretch(bases: str, ref: str, lead: str) -> str:
    """SQL for the stretch [a, b) of `bases` that scores highest against `ref`, which starts under base `lead`."""
    start = f"named_struct('run', 0, 'from', {lead}, 'score', 0, 'a', 0, 'b', 0)"
    run = f"s.run + if(substring({bases}, i, 1) = substring({ref}, i - {lead}, 1) AND substring({bases}, i, 1) != 'N', 1, -{MISMATCH})"
    return f"""aggregate(sequence({lead} + 1, least(length({bases}), {lead} + length({ref}))), {start}, (s, i) ->
        element_at(transform(array({run}), r -> if(r <= 0,
            named_struct('run', 0, 'from', i, 'score', s.score, 'a', s.a, 'b', s.b),
            named_struct('run', r, 'from', s.from, 'score', greatest(r, s.score), 'a', if(r > s.score, s.from, s.a), 'b', if(r > s.score, i, s.b)))), 1))"""


def split_alignments(reads: DataFrame, ref_bins: DataFrame, max_occurrences: int = 500) -> DataFrame:
    """(rg_id, qname, part, contig, strand, pos, cigar, supplementary) of each aligned part of `reads` (rg_id, qname, seq).

    Parts are numbered along the read as sequenced. The best-scoring one is the primary; another one is added when less
    than half of it lies under better parts. What lies outside a part is soft-clipped. Equally good places go to the
    smaller contig name, strand and position. Reads without a good place have no row; seeds that occur in more than
    `max_occurrences` places are not looked up.
    """
    strands = reads.select(*READ, F.inline(F.array(F.struct(F.lit("+").alias("strand"), F.upper("seq").alias("bases")),
                                                   F.struct(F.lit("-").alias("strand"), revcomp(F.upper("seq")).alias("bases")))))
    places = diagonals(strands, kmer_index(ref_bins, SEED, max_occurrences)).join(strands, [*READ, "strand"])
    places = attach_reference(places.withColumn("pos", F.col("start")).withColumn("end", F.col("start") + F.length("bases") - 1), ref_bins)
    places = places.where(F.length("ref_seq") > 0).withColumn("ref_seq", F.upper("ref_seq")) \
        .withColumn("lead", F.greatest(F.lit(1) - F.col("start"), F.lit(0)).cast("int"))
    scored = places.withColumn("s", F.expr(best_stretch("bases", "ref_seq", "lead"))).where(F.col("s.score") >= LEAST_SCORE)
    n, forward = F.length("bases"), F.col("strand") == "+"
    parts = scored.select(*READ, F.struct(
        (-F.col("s.score")).alias("rank"), "contig", "strand", (F.col("start") + F.col("s.a")).alias("pos"),
        # The stretch as the read was sequenced.
        F.when(forward, F.col("s.a")).otherwise(n - F.col("s.b")).alias("from"), F.when(forward, F.col("s.b")).otherwise(n - F.col("s.a")).alias("to"),
        F.concat(F.when(F.col("s.a") > 0, F.concat(F.col("s.a"), F.lit("S"))).otherwise(""), F.col("s.b") - F.col("s.a"), F.lit("M"),
                 F.when(F.col("s.b") < n, F.concat(n - F.col("s.b"), F.lit("S"))).otherwise("")).alias("cigar")).alias("p"))
    kept = parts.groupBy(*READ).agg(F.array_sort(F.collect_list("p")).alias("all")).withColumn("kept", F.expr(
        """aggregate(all, filter(all, p -> false), (k, p) ->
            if(aggregate(k, 0, (n, q) -> n + greatest(least(p.to, q.to) - greatest(p.from, q.from), 0)) * 2 < p.to - p.from, concat(k, array(p)), k))"""))
    along = F.expr("array_sort(transform(kept, (p, i) -> named_struct('from', p.from, 'i', i, 'p', p)))")
    return kept.select(*READ, F.posexplode(along).alias("at", "k")).select(
        *READ, (F.col("at") + 1).alias("part"), "k.p.contig", "k.p.strand", "k.p.pos", "k.p.cigar", (F.col("k.i") > 0).alias("supplementary"))
