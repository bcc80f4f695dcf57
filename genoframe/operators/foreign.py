"""Estimate of how many of a read group's reads come from another person's DNA.

At known single-base variants a sample has 0, 1 or 2 alternative alleles; reads of a second person shift the share of
alternative bases away from 0, 1/2 and 1. The share of foreign reads is the one that makes all bases at such sites likeliest, summed
over the genotypes that both persons may have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoframe.operators.bases import bases_at
from genoframe.operators.call import LETTERS, calling_reads
from genoframe.operators.common import stage

SITE = ["contig", "ref_pos"]
QUALITIES = 94  # Phred values that a quality character can hold
POINTS = 33  # shares compared in one pass over the sites
MOST = 0.5
OWN, FOREIGN = (g.ravel() for g in np.meshgrid(np.arange(3), np.arange(3), indexing="ij"))


def common_snps(sites: DataFrame) -> DataFrame:
    """(contig, ref_pos, ref, alt) of the places where dbSNP lists one variant, a single base for another."""
    listed = sites.where(F.col("source") == "dbsnp").select("contig", F.col("pos").alias("ref_pos"), F.struct("ref", "alt").alias("v"))
    one = listed.groupBy(*SITE).agg(F.min("v").alias("v"), F.max("v").alias("_last")).where(F.col("v") == F.col("_last"))
    return one.select(*SITE, "v.ref", "v.alt").where(F.col("ref").isin(*LETTERS) & F.col("alt").isin(*LETTERS))


def site_counts(aln: DataFrame, ref_bins: DataFrame, sheet: DataFrame, contigs: DataFrame, sites: DataFrame, min_base_q: int = 10) -> DataFrame:
    """(rg_id, f, n, counts) per read group and site: frequency of the alternative allele over all read groups, bases, and
    how many there are by kind, which is the quality, plus QUALITIES for alternative bases."""
    bases = bases_at(calling_reads(aln, ref_bins, sheet, contigs), common_snps(sites), ["contig"])
    bases = bases.where((F.col("qual") >= min_base_q) & F.col("base").isin(F.col("ref"), F.col("alt")))
    seen = bases.groupBy("rg_id", *SITE, "ref", "alt", "base", "qual").agg(F.count("*").alias("n"))
    is_alt = F.col("base") == F.col("alt")
    kind = (F.least("qual", F.lit(QUALITIES - 1)) + F.when(is_alt, QUALITIES).otherwise(0)).cast("int").alias("kind")
    own = seen.groupBy("rg_id", *SITE).agg(F.sum("n").alias("n"), F.sum(F.when(is_alt, F.col("n")).otherwise(0)).alias("n_alt"),
                                           F.collect_list(F.struct(kind, "n")).alias("counts"))
    here = Window.partitionBy(*SITE)  # one row per read group
    return own.select("rg_id", ((F.sum("n_alt").over(here) + 1) / (F.sum("n").over(here) + 2)).alias("f"), "n", "counts")


def base_chances(shares: np.ndarray) -> np.ndarray:
    """Natural logarithm of the chance of each kind of base, for each share and pair of genotypes."""
    p = ((1 - shares[:, None]) * OWN + shares[:, None] * FOREIGN)[..., None] / 2
    error = np.minimum(10.0 ** (-np.arange(QUALITIES) / 10), 1 - 1e-9)
    alt = p * (1 - error) + (1 - p) * error / 3
    ref = (1 - p) * (1 - error) + p * error / 3
    return np.log(np.concatenate([ref, alt], axis=2))


def log_likelihoods(counts: DataFrame, shares: dict[str, np.ndarray]) -> DataFrame:
    """(rg_id, i, log_lik): the bases of each read group under each of its `shares`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                lists = part.column("counts")
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                dense = np.zeros((len(part), 2 * QUALITIES))
                kinds = lists.flatten()
                np.add.at(dense, (row, kinds.field("kind").to_numpy()), kinds.field("n").to_numpy())
                f = part.column("f").to_numpy()
                genotype = np.log(np.stack([(1 - f) ** 2, 2 * f * (1 - f), f**2], axis=1))
                unit = part.column("rg_id").dictionary_encode()
                for k, name in enumerate(unit.dictionary.to_pylist()):
                    mine = unit.indices.to_numpy() == k
                    by_pair = np.tensordot(dense[mine], base_chances(shares[name]), axes=(1, 2))
                    by_pair += (genotype[mine][:, OWN] + genotype[mine][:, FOREIGN])[:, None, :]
                    top = by_pair.max(axis=2, keepdims=True)
                    total = (np.log(np.exp(by_pair - top).sum(axis=2)) + top[..., 0]).sum(axis=0)
                    yield pa.record_batch([pa.array([name] * len(total)), pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                          ["rg_id", "i", "log_lik"])

    found = counts.select("rg_id", "f", "counts").mapInArrow(run, "rg_id string, i int, log_lik double")
    return found.groupBy("rg_id", "i").agg(F.sum("log_lik").alias("log_lik"))


def likeliest_shares(counts: DataFrame, within: float = 0.01) -> list[tuple[str, float, float]]:
    """(rg_id, share, log_lik) of each read group, its likelihood within `within` of the largest.

    Each pass compares POINTS shares between the neighbours of the last best one. The driver holds POINTS values per read group.
    """
    shares = {r.rg_id: np.linspace(0, MOST, POINTS) for r in counts.select("rg_id").distinct().collect()}
    best: dict[str, tuple[float, float]] = {}
    while shares:
        values = {name: np.zeros(POINTS) for name in shares}
        for r in log_likelihoods(counts.where(F.col("rg_id").isin(*shares)), shares).collect():
            values[r.rg_id][r.i] = r.log_lik
        narrower = {}
        for name, v in values.items():
            top = int(v.argmax())
            low, high = max(0, top - 1), min(POINTS - 1, top + 1)
            best[name] = (float(shares[name][top]), float(v[top]))
            if v[top] - min(v[low], v[high]) > within and shares[name][high] - shares[name][low] > 1e-12:
                narrower[name] = np.linspace(shares[name][low], shares[name][high], POINTS)
        shares = narrower
    return [(name, *found) for name, found in best.items()]


def contamination_estimate(aln: DataFrame, ref_bins: DataFrame, sheet: DataFrame, contigs: DataFrame, sites: DataFrame) -> DataFrame:
    """(rg_id, contamination, log_lik, n_sites, n_bases) of every read group of `aln`.

    Shares up to one half are told apart; beyond it the other person would be the sample. A read group without bases at
    known variants has no estimate.
    """
    counts = stage(site_counts(aln, ref_bins, sheet, contigs, sites))
    found = aln.sparkSession.createDataFrame(likeliest_shares(counts), "rg_id string, contamination double, log_lik double")
    sizes = counts.groupBy("rg_id").agg(F.count("*").alias("n_sites"), F.sum("n").alias("n_bases"))
    x = aln.select("rg_id").distinct().join(found, "rg_id", "left").join(sizes, "rg_id", "left")
    return x.select("rg_id", "contamination", "log_lik", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_sites", "n_bases")])
