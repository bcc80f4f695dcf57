"""Every stage of the corpus pipeline with nulls, empty and repeated texts, an empty table and columns of clashing names."""

from __future__ import annotations

import os

import pytest

from corpus_pipeline import good_quality, no_benchmarks, one_of_each, own_lines, tokens

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, n_lines int, n_dropped int, found string, key string, "
          "shared int, others int, component_id string")
OWN = (7, 8, "found", "key", 9, 10, "component")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and one benchmark item, made up for the test."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


ITEM = " ".join(f"question{i}" for i in range(20))
SHARED = "this line stands in several documents"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), *OWN) for i, t in texts], SCHEMA)


def kept(result, docs):
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(tuple(r)[5:] == OWN and r.lang == "en" for r in rows)
    return sorted(((r.doc_id, r.text, r.n_chars) for r in rows), key=repr)


def test_shared_lines_go(spark, folder):
    docs = table(spark, [(1, f"one\n{SHARED}"), (2, f"{SHARED}\ntwo"), (3, SHARED), (4, None), (5, "")])
    assert kept(own_lines(spark, docs, folder), docs) == [(1, "one", 3), (2, "two", 3), (3, SHARED, len(SHARED)), (4, "", 0), (5, "", 0)]


def test_one_near_copy_stays(spark, folder):
    text = " ".join(f"word{i}" for i in range(60))
    docs = table(spark, [(1, text), (1, text), (2, text + " more"), (3, "another text"), (4, None), (5, ""), (None, text)])
    assert [r[:2] for r in kept(one_of_each(spark, docs, folder), docs)] == sorted(
        [(1, text), (3, "another text"), (4, None), (5, ""), (None, text)], key=repr)


def test_benchmark_text_goes(spark, folder):
    docs = table(spark, [(1, f"before {ITEM} after"), (2, "clean"), (3, None), (4, "")])
    assert [r[0] for r in kept(no_benchmarks(spark, docs, folder), docs)] == [2, 3, 4]


def test_quality_and_tokens(spark, folder):
    good, bad = "The committee met on Monday and agreed on the plan for the new bridge. ", "$$ click HERE !!! 1111 free $$$ "
    docs = table(spark, [(i, (good if i % 2 else bad) * (3 + i % 5)) for i in range(100)] + [(200, None), (201, "")])
    left = kept(good_quality(spark, docs, folder), docs)
    assert {r[0] for r in left} >= {i for i in range(100) if i % 2} and not {r[0] for r in left} & set(range(0, 100, 2))
    encoded = {r.doc_id: r for r in tokens(spark, table(spark, [(1, good), (2, None), (3, "")]), folder).collect()}
    assert encoded[1].n_tokens == len(encoded[1].ids) > 10 and encoded[2].n_tokens == encoded[3].n_tokens == 0


@pytest.mark.parametrize("stage", [own_lines, one_of_each, no_benchmarks])
def test_empty_table(spark, folder, stage):
    docs = table(spark, [])
    assert stage(spark, docs, folder).count() == 0
    assert os.path.isdir(folder)
