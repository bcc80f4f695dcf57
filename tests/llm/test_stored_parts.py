"""Benchmarks searched in several passes, slot maps that later runs edit, and swaps of identity terms, on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from genoframe.llm import contamination
from genoframe.llm.passages import remove_repeats
from genoframe.llm.sharding import assign_shards, stored_map
from genoframe.llm.toxicity import IDENTITY_TERMS, _describe, swaps


def texts(spark, n, seed=1, words=12):
    rng = random.Random(seed)
    rows = [(i, " ".join(rng.choice("abcde") for _ in range(rng.randint(0, words)))) for i in range(n)] + [(n, None), (n + 1, "")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_passes_over_a_benchmark_find_what_one_pass_finds(spark, monkeypatch):
    documents = texts(spark, 200).withColumn("found", F.lit("replaced"))
    items = texts(spark, 30, 2, 6).withColumnRenamed("doc_id", "item_id")
    once = sorted(map(repr, contamination.mark_passages(documents, items, window=4).collect()))
    monkeypatch.setattr(contamination, "PART_BYTES", 60)
    several = contamination.mark_passages(documents, items, window=4).collect()
    assert sorted(map(repr, several)) == once
    assert any(len(r.found["items"]) > 1 for r in several)


def test_slot_map_is_read_and_edited(spark, tmp_path):
    folder = str(tmp_path / "map")
    first = {r.doc_id: r for r in assign_shards(texts(spark, 3000), 4, 256, folder).collect()}
    version, slots = stored_map(spark, folder)
    again = {r.doc_id: r for r in assign_shards(texts(spark, 3000), 4, 256, folder).collect()}
    assert again == first and stored_map(spark, folder) == (version, slots)  # balanced already: nothing moves
    grown = assign_shards(texts(spark, 3000), 5, 256, folder).collect()
    assert stored_map(spark, folder)[0] == version + 1 == grown[0].map_version
    size = Counter()
    for r in grown:
        size[r.shard] += r["size"]
    assert set(size) == set(range(5)) and max(size.values()) < 1.02 * min(size.values())
    assert sum(r.shard == first[r.doc_id].shard for r in grown) > 0.6 * len(grown)  # most records stay where they were
    assert spark.read.parquet(folder).where(f"map_version = {version}").count() == 256  # older versions stay


def test_every_identity_term_is_swapped(spark):
    terms = [t for kind in IDENTITY_TERMS for t in kind]
    rows = [(0, "Women and men, gay women"), (1, "no such words"), (0, None), (1, "blind")]
    found = spark.createDataFrame(rows, "label int, text string").coalesce(1).mapInArrow(_describe, "label int, buckets array<int>, mentions array<int>").collect()
    assert [sorted(terms[t] for t in r.mentions) for r in found] == [["gay", "men", "women"], [], [], ["blind"]]
    document = np.repeat(np.arange(4), [len(r.mentions) for r in found])
    for seed in range(50):
        swapped, old, new = swaps(document, np.array([t for r in found for t in r.mentions]), 4, seed)
        assert sorted(swapped.tolist()) == [0, 0, 0, 1, 2, 3]
        for o, n in zip(old, new, strict=True):
            assert o == len(terms) or (o != n and any(terms[o] in kind and terms[n] in kind for kind in IDENTITY_TERMS))


def test_repeats_keep_a_column_named_doc(spark):
    rows = texts(spark, 20).withColumn("doc", F.lit("mine"))
    assert {r.doc for r in remove_repeats(rows, 8).collect()} == {"mine"}
