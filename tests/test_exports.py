"""SAM, VCF and FASTA files, foreign reads and merge options, each recomputed row by row."""

from __future__ import annotations

import gzip
import hashlib
import math

import numpy as np
import pytest

from compare import data_dir
from genoframe.operators import foreign
from genoframe.operators.call import pileup_for
from genoframe.plans.workflow import merge_alignments

CALLING = ("alignments", "ref_bins", "sample_sheet", "contigs")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def in_order(rows):
    return [r[-1] for r in sorted(rows)]


def expected_sam(r) -> str:
    def text(v):
        return str(v).replace("\t", " ").replace("\n", " ").replace("\r", " ") if v not in (None, "") else "*"

    own = {"NM": r.nm, "UQ": r.uq, "MD": r.md, "MC": r.mate_cigar, "RG": r.rg_id}
    tags = {**(r.tags or {}), **{k: v for k, v in own.items() if v is not None}}
    tags = {k: str(v).replace("\t", " ").replace("\n", " ").replace("\r", " ") for k, v in tags.items() if v is not None}
    whole = {k for k, v in tags.items() if v.removeprefix("-").isascii() and v.removeprefix("-").isdigit() and k not in ("MD", "MC", "RG")}
    mate = "=" if r.contig is not None and r.contig == r.mate_contig else text(r.mate_contig)
    return "\t".join([text(r.qname), str(r.flag), text(r.contig), str(r.pos or 0), str(r.mapq), text(r.cigar), mate, str(r.mate_pos or 0), str(r.tlen),
                      text(r.seq), text(r.qual), *[f"{k}:{'i' if k in whole else 'Z'}:{tags[k]}" for k in sorted(tags)]])


def test_share_of_made_up_mixture(spark):
    """Counts made up for 3000 sites: every tenth read comes from a second person."""
    rng = np.random.default_rng(3)
    own, second = rng.binomial(2, 0.5, (2, 3000))
    alt = rng.binomial(60, (0.9 * own + 0.1 * second) / 2).tolist()
    counts = spark.createDataFrame([("g", 0.5, 60, [(40, 60 - n), (94 + 40, n)]) for n in alt],
                                   "rg_id string, f double, n bigint, counts array<struct<kind: int, n: bigint>>")
    (_, share, _), = foreign.likeliest_shares(counts)
    assert share == pytest.approx(0.1, abs=0.01)


def test_merge_unmaps_foreign_reads_and_keeps_proper_pairs(spark):
    reads = spark.createDataFrame([("g", q, k, "A" * 50, "I" * 50, True) for q in ("near", "clipped") for k in (1, 2)],
                                  "rg_id string, qname string, read_no int, seq string, qual string, pf boolean")
    rows = [("g", q, k, flag, "c", pos, 60, cigar, {"X0": "1", "XS": "2"}) for q, k, flag, pos, cigar in (
        ("near", 1, 99, 100, "50M"), ("near", 2, 147, 300, "50M"), ("clipped", 1, 99, 100, "50M"), ("clipped", 2, 147, 300, "10S31M9S"))]
    aln = spark.createDataFrame(rows, "rg_id string, qname string, read_no int, flag int, contig string, pos bigint, mapq int, cigar string, tags map<string,string>")
    contigs = spark.createDataFrame([("c", 1000, 1)], "contig string, length bigint, ord int")
    got = {(r.qname, r.read_no): r for r in merge_alignments(reads, aln, contigs).collect()}
    assert {k: r.flag for k, r in got.items()} == {("near", 1): 99, ("near", 2): 147, ("clipped", 1): 73, ("clipped", 2): 133}
    foreign_read = got["clipped", 2]
    assert (foreign_read.contig, foreign_read.cigar, foreign_read.seq) == (None, None, "A" * 50)
    assert foreign_read.tags == {"X0": "1", "PA": "c,300,-,10S31M9S,60"} and got["near", 2].tags == {"X0": "1"}
