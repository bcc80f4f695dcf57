"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from genoframe.llm import negatives
from genoframe.llm.negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, id int"  # the last two clash with results


def all_pairs(rows, every):
    kept = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = {(a, b): sum(x * y for x, y in zip(kept[a][1], kept[b][1])) for a in kept for b in kept if a % every == 0}
    out = []
    for a in (i for i in kept if i % every == 0):
        ranked = sorted(kept, key=lambda b: (-score[a, b], b))
        for p in [b for b in ranked if b != a and kept[b][0] == kept[a][0]][:5]:
            hard = [b for b in ranked if kept[b][0] != kept[a][0] and 80 * score[a, p] <= 100 * score[a, b] <= 100 * score[a, p]]
            out += [(a, p, k + 1, b, score[a, p], score[a, b]) for k, b in enumerate(hard[:5])]
    return sorted(out)


@pytest.mark.parametrize("slice_rows, block_rows", [(2048, 16384), (7, 60)])
def test_equals_all_pairs(spark, monkeypatch, slice_rows, block_rows):
    monkeypatch.setattr(negatives, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[rng.integers(6)] + rng.normal(size=12) * 0.4).tolist(), int(rng.integers(4))) for i in range(400)]
    rows += [(1000 + i, rows[i][1], 3 - rows[i][2]) for i in range(0, 60)]  # equal scores under other labels
    rows += [(2000, None, 1), (2010, [0.0] * 12, 1), (2020, [None] * 12, 1), (2030, [math.nan] * 12, 2), (2040, [math.inf] * 12, 2),
             (2050, rows[7][1], None), (2060, [0.5, 0.25], 1), (2070, [], 2), (None, rows[3][1], 1)]
    given = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:20]], SCHEMA)
    got = mine_negatives(given, every=10)
    assert sorted(map(tuple, got.collect())) == all_pairs(rows, 10)


def test_without_anchors_or_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_negatives(empty).count() == 0
    assert mine_negatives(spark.createDataFrame([(1, [1.0], 1, "", 0), (2, [1.0], 2, "", 0)], SCHEMA)).count() == 0
