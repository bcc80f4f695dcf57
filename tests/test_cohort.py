"""Phasing, joint genotypes, sample comparison and callable stretches, each recomputed row by row from simpler reports."""

from __future__ import annotations

import pytest
from genoframe.operators import common, phasing


def test_phase_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(common, "CHUNK", 10)
    counts = [(0, 0), (3, 1), (0, 2), (1, 2), (4, 0), (0, 1), (2, 2), (0, 5), (3, 0), (0, 1)]
    rows = [("a", "c", 1 + 7 * i, *c) for i, c in enumerate(counts)]
    linked = spark.createDataFrame(rows, "rg_id string, contig string, ref_pos bigint, n_cis int, n_trans int")
    got = [(r.block_start, r.phased_gt[0]) for r in phasing.phase_blocks(linked).orderBy("ref_pos").collect()]
    assert got == [(1, x) for x in "001001"] + [(43, x) for x in "0110"]
    before = phasing.with_site_before(linked).orderBy("ref_pos").collect()
    assert [r.before for r in before] == [None, *[r[2] for r in rows[:-1]]]
