"""Split alignment of reads made of two distant pieces of a made-up reference."""

from __future__ import annotations

import random

from genoframe.operators.split import split_alignments


def reverse(bases):
    return bases[::-1].translate(str.maketrans("ACGT", "TGCA"))


def test_parts(spark):
    rng = random.Random(8)
    text = {c: "".join(rng.choice("ACGT") for _ in range(3500)) for c in ("c1", "c2")}
    bins = spark.createDataFrame([(c, i, s[i * 1000:i * 1000 + 1000].lower() if i == 1 else s[i * 1000:i * 1000 + 1000])
                                  for c, s in text.items() for i in range(4)], "contig string, bin bigint, seq string")
    one, two = text["c1"], text["c2"]
    wrong = {"A": "C", "C": "G", "G": "T", "T": "A"}
    reads = {
        "whole": one[980:1080],
        "forward_reverse": one[100:160] + reverse(two[990:1030]),
        "reverse_forward": reverse(one[100:140]) + two[2000:2060],
        "errors": one[500:520] + wrong[one[520]] + one[521:560] + two[30:50] + wrong[two[50]] + two[51:80],
        "three": two[0:40] + one[3000:3040] + reverse(two[700:740]),
        "start": "ACGTTGCAAC" + one[0:90],
        "unknown": "".join(rng.choice("ACGT") for _ in range(100)),
        "short": "ACGT", "empty": "",
    }
    rows = spark.createDataFrame([("rg", q, s) for q, s in reads.items()] + [("rg", "null", None)], "rg_id string, qname string, seq string")
    found = {}
    for r in split_alignments(rows, bins).orderBy("qname", "part").collect():
        found.setdefault(r.qname, []).append((r.part, r.contig, r.strand, r.pos, r.cigar, r.supplementary))

    def near(got, wanted):
        """Chance matches at a joint may lengthen a part by a few bases."""
        assert len(got) == len(wanted)
        for (part, *place, at, cigar, _), (*place_wanted, at_wanted) in zip(got, wanted, strict=True):
            assert part >= 1 and place == place_wanted and abs(at - at_wanted) <= 5
        assert [p[0] for p in got] == list(range(1, len(got) + 1)) and [p[5] for p in got].count(False) == 1

    assert found.pop("whole") == [(1, "c1", "+", 981, "100M", False)]
    near(found.pop("forward_reverse"), [("c1", "+", 101), ("c2", "-", 991)])
    near(found.pop("reverse_forward"), [("c1", "-", 101), ("c2", "+", 2001)])
    near(found.pop("errors"), [("c1", "+", 501), ("c2", "+", 31)])
    near(found.pop("three"), [("c2", "+", 1), ("c1", "+", 3001), ("c2", "-", 701)])
    near(found.pop("start"), [("c1", "+", 1)])
    assert not found
