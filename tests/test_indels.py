"""Insertions and deletions against a plain search on hand-made reads, and on whole tables."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest

from compare import data_dir
from genoframe.operators.indels import indel_calls
from genoframe.sources.tables import load

COLUMNS = ["rg_id", "qname", "read_no", "flag", "contig", "pos", "mapq", "cigar", "seq"]
SCHEMA = "rg_id string, qname string, read_no int, flag int, contig string, pos bigint, mapq int, cigar string, seq string"


def called(rows, genome):
    """Alleles by moving every event of every read one base at a time."""
    carriers, reads = defaultdict(set), []
    for rg, name, no, flag, contig, pos, mapq, cigar, seq in set(rows):
        if mapq < 20 or flag & 0xF04:
            continue
        q, r, own, text = 0, pos, set(), genome[contig]
        for n, op in re.findall(r"(\d+)([MIDS])", cigar):
            n = int(n)
            if op in "ID":
                start, event = r - 1, (seq[q:q + n] if op == "I" else text[r - 1:r - 1 + n]).upper()
                while start > 1 and text[start - 1].upper() == event[-1]:
                    start, event = start - 1, event[-1] + event[:-1]
                own.add((start, op, event))
            q += n * (op in "MIS")
            r += n * (op in "MD")
        reads.append((rg, contig, pos, r - 1, own))
        for allele in own:
            carriers[rg, contig, allele].add((name, no))
    out = []
    for (rg, contig, allele), names in carriers.items():
        start, op, event = allele
        n = len(names)
        dp = n + sum(r == rg and c == contig and allele not in own and a <= start and b > start + len(event) * (op == "D")
                     for r, c, a, b, own in reads)
        if n >= 2 and n / dp >= 0.2:
            base = genome[contig][start - 1].upper()
            pair = (base + event, base) if op == "D" else (base, base + event)
            both = n * math.log(0.99) + (dp - n) * math.log(0.01) > dp * math.log(0.5)
            out.append((rg, contig, start, *pair, n, dp, "1/1" if both else "0/1"))
    return sorted(out)


def test_same_event_at_many_places_of_a_long_repeat(spark):
    rng = random.Random(3)
    text = "".join(rng.choice("ACGT") for _ in range(500)) + "ca" * 1700 + "".join(rng.choice("ACGT") for _ in range(900))
    bins = spark.createDataFrame([("c1", i, text[i * 1000:i * 1000 + 1000]) for i in range(5)], "contig string, bin bigint, seq string")
    rows = []
    for i in range(40):  # reads place the same two bases anywhere in a repeat that spans four bins
        at = rng.randrange(600, 3800)
        at += at % 2
        rows.append(("a", f"r{i}", 1, 0, "c1", at - 30, 60, "31M2D40M", text[at - 31:at] + text[at + 2:at + 42]))
        rows.append(("b", f"r{i}", 1, 0, "c1", at - 30, 60, "5S31M2I40M", "TTTTT" + text[at - 31:at] + text[at - 2:at] + text[at:at + 40]))
    rows += [("a", f"s{i}", 2, 16, "c1", 450 + i, 60, "100M", text[449 + i:549 + i]) for i in range(60)]
    result = sorted(map(tuple, indel_calls(spark.createDataFrame(rows + rows[:3], SCHEMA), bins).collect()))
    assert result == called(rows, {"c1": text})
    assert {(r[0], r[5]) for r in result} == {("a", 40), ("b", 40)}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_whole_tables(spark, sf):
    folder = data_dir(sf)
    genome = defaultdict(dict)
    for r in load(spark, folder, "ref_bins").collect():
        genome[r.contig][r.bin] = r.seq
    genome = {c: "".join(s for _, s in sorted(b.items())) for c, b in genome.items()}
    reads = load(spark, folder, "indel_alignments")
    rows = [tuple(r) for r in reads.select(*COLUMNS).collect()]
    result = sorted(map(tuple, indel_calls(reads, load(spark, folder, "ref_bins")).collect()))
    assert result and result == called(rows, genome)
