"""Corpus operators against brute force on small made-up rows, with nulls, empty texts, ties and repeated rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from corpus_pipeline import one_of_each
from genoframe.llm import byte_pairs, nearest
from genoframe.llm.components import connected_components
from genoframe.llm.contamination import hit_words, mark_passages
from genoframe.llm.jaccard import group_similar
from genoframe.llm.line_dedup import drop_shared_lines
from genoframe.llm.nearest import link_embeddings
from genoframe.llm.passages import remove_repeats
from genoframe.llm.quality import score_quality
from genoframe.llm.scratch import Scratch
from genoframe.llm.sharding import assign_shards
from genoframe.llm.suffix_array import Suffixes
from genoframe.llm.toxicity import score_toxicity
from genoframe.llm.url_filter import declared_links, judge_pages

DOCUMENT = "doc_id long, text string, n_lines int, found string, kept int"  # the last three clash with results


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], DOCUMENT)


def made_up_texts(seed=1, n=60):
    rng = random.Random(seed)
    rows = [(i, " ".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 40)))) for i in range(n)]
    rows += [(100 + i, rows[i][1] + " end") for i in range(20)] + [(200, None), (201, ""), (202, "  "), (203, "one two")]
    return rows + [rows[3], (204, rows[5][1].upper())]


def groups_of(links, nodes):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(None, 3), (5, 5)] + [(200, 300 + i) for i in range(50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark)).collect()}
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert got == groups_of(real, {n for x in real for n in x})


def test_similar_documents(spark):
    rows = made_up_texts()
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())  # A-Z only
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups_of(links, sets)
    got = group_similar(documents(spark, rows)).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), want[i]) for i, _ in rows)


def test_one_of_each_keeps_every_different_document(spark):
    first, other, third = ("one two three four five six seven eight nine ten", "a b c d e f g h", "p q r s t u v w")
    rows = [(None, first), (None, first), (None, third), (3, first), (3, first), (4, first + " end"), (4, other), (5, other), (6, third), (6, None)]
    got = one_of_each(spark, documents(spark, rows), "")
    assert {(r.doc_id, r.text) for r in got.collect()} == {(None, first), (None, third), (3, first), (4, other), (6, third), (6, None)}
    assert got.count() == 6 and got.columns == documents(spark, rows).columns


@pytest.mark.parametrize("length", [8, 30])
def test_repeated_passages(spark, length):
    rows = made_up_texts(3)
    bodies = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k:k + length] for _, b in bodies for k in range(len(b) - length + 1))
    want = []
    for i, b in bodies:
        gone = {x for k in range(len(b) - length + 1) if seen[b[k:k + length]] > 1 for x in range(k, k + length)}
        want.append((i, bytes(c for k, c in enumerate(b) if k not in gone)))
    got = remove_repeats(documents(spark, rows), length).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == sorted(want)


def test_suffix_order_of_runs_and_separators():
    data = np.frombuffer(b"aaaa\0abab\0\0ba\0", np.uint8)
    suffixes = Suffixes(data, data == 0)
    ends = [next(k for k in range(i, len(data)) if data[k] == 0) for i in range(len(data))]
    texts = [bytes(data[i:ends[i]]) for i in suffixes.order(100)]
    assert texts == sorted(texts)


def test_shared_lines(spark):
    long = "a line that is long enough"
    rows = [(1, f"{long}\nx"), (2, f" {long.upper()} \ny\n"), (3, f"{long}\n{long}\nshort"), (4, None), (5, ""), (6, "short\nshort")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(documents(spark, rows)).collect()}
    assert got == {1: ("x", 2, 1), 2: ("y\n", 3, 1), 3: (f"{long}\n{long}\nshort", 3, 0), 4: ("", 1, 0), 5: ("", 1, 0), 6: ("short\nshort", 2, 0)}


def test_benchmark_passages(spark):
    items = spark.createDataFrame([(1, "a b c d e"), (2, "x Y"), (3, None), (2, "x y")], "item_id long, text string")
    rows = [(1, "q a, b C d! x"), (2, "x y x y"), (3, None), (4, "a b c x")]
    got = mark_passages(documents(spark, rows), items, window=4).select("doc_id", "found.n_words", hit_words(), "found.items").collect()
    assert sorted(map(tuple, got)) == [(1, 6, 4, [1]), (2, 4, 4, [2]), (3, 0, 0, []), (4, 4, 0, [])]


def test_tokens_match_the_public_encoder(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice("  abeè\n!?日\t\x85'stremvld12½") for _ in range(rng.randint(0, 50)))) for i in range(300)]
    rows += [(900, None), (901, "ab" * 500), (902, "it's 'll"), (903, "<|endoftext|>")]
    texts = dict(rows)
    for r in byte_pairs.decode(byte_pairs.encode(documents(spark, rows), ranks), ranks).collect():
        assert r.ids == public.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_shards(spark):
    got = assign_shards(documents(spark, made_up_texts(5, 400)), 4).collect()
    places, size = defaultdict(list), Counter()
    for r in got:
        places[r.shard].append(r.slot)
        size[r.shard] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(size.values()) < 1.02 * min(size.values())


def test_page_verdicts(spark):
    pages = spark.createDataFrame([
        (1, "http://bad.net/a", None), (2, "https://ok.org/b", '<link rel="canonical" href="http://www.bad.net/a/">'),
        (3, None, ""), (4, "no scheme", None), (5, "http://X.BAD.net/free/1?q", None), (6, "http://other.org", None)],
        "page_id long, url string, html string")
    rules = spark.createDataFrame([("net", "/", "block"), ("bad.net", "/free/", "allow")], "host string, path string, action string")
    got = sorted(map(tuple, judge_pages(pages, rules).collect()))
    assert got == [(1, "bad.net", "/a", "net/", "block"), (2, "ok.org", "/b", None, "block"), (3, "", "", None, "allow"),
                   (4, "", "", None, "allow"), (5, "x.bad.net", "/free/1", "bad.net/free/", "allow"), (6, "other.org", "", None, "allow")]


def test_page_verdicts_through_relative_links(spark):
    targets = ["/bad/x", "//site.org/bad/x", "../bad/./x", "x?to=http://else.org", "?p=2", "#top", "mailto:a@site.org"]
    links = [(f"https://www.site.org/de/{i}?q", f'<link rel="canonical" href="{t}">') for i, t in enumerate(targets)]
    links.append(("https://site.org", '<meta http-equiv="refresh" content="0; url=bad/x">'))
    got = declared_links(spark.createDataFrame(links, "url string, html string")).collect()
    ends = ["/bad/x"] * 3 + ["/de/x?to=http://else.org", "/de/4?p=2"]
    assert sorted(map(tuple, got)) == sorted([(f"site.org/de/{i}?q", "site.org" + end) for i, end in enumerate(ends)] + [("site.org", "site.org/bad/x")])
    pages = spark.createDataFrame([(i, *link) for i, link in enumerate(links)] + [(9, "http://site.org/bad/x", None)], "page_id long, url string, html string")
    verdicts = judge_pages(pages, spark.createDataFrame([("site.org", "/bad/", "block")], "host string, path string, action string"))
    assert {r.page_id for r in verdicts.where("verdict = 'block'").collect()} == {0, 1, 2, 7, 9}


def test_embedding_links(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(150, 8))
    x[50:100] = x[0] + rng.normal(size=(50, 8)) * 0.05
    rows = [(i, v.tolist(), int(i) % 3 == 0 and 1 or 0) for i, v in enumerate(x)]
    rows += [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, rows[0][1], None), (204, rows[0][1], 1)]
    real = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i < 200 or i == 204}
    links = [(a, b) for a in real for b in real if a != b and real[a][1] == real[b][1] and real[a][0] @ real[b][0] >= 0.98]
    count, group = Counter(a for a, _ in links), groups_of(links, [r[0] for r in rows])
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got)) == sorted((i, count[i], group[i], i == group[i]) for i, _, _ in rows)


def test_link_missing_from_the_first_graph(spark, monkeypatch):
    graphs = []

    def first_graph(*args):
        graphs.append(make_graph(*args))
        return graphs[-1].where("near < 0.98") if len(graphs) == 1 else graphs[-1]

    make_graph = nearest.first_graph
    monkeypatch.setattr(nearest, "first_graph", first_graph)
    monkeypatch.setattr(nearest, "descend", lambda graph, *_: graph)
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [0.0, 1.0], 1)]
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_tight_groups_that_only_a_weak_pair_joins(spark, monkeypatch):
    # Degrees on a circle. Vectors 0 and 12 are just too far apart to be linked; all other pairs are links.
    degrees = [0] + [1 + i / 100 for i in range(11)] + [12] + [11 - i / 100 for i in range(11)]
    x = np.array([(np.cos(d), np.sin(d)) for d in np.radians(degrees)])
    start = [(a, b, float(x[a] @ x[b])) for a in range(24) for b in range(24) if a != b and (a // 12 == b // 12 or {a, b} == {0, 12})]
    monkeypatch.setattr(nearest, "first_graph", lambda *_: spark.createDataFrame(start, nearest.PAIR))
    got = link_embeddings(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got)) == [(i, 22 if i in (0, 12) else 23, 0, i == 0) for i in range(24)]


def test_links_that_cannot_be_found_are_an_error(spark, monkeypatch):
    # One group holds nearly all links; of the ten pairs beside it none is ever compared.
    group = [(i, [1.0, i / 1000] + [0.0] * 10, 1) for i in range(40)]
    pairs = [(100 + 2 * i + j, [0.0, 0.0] + [float(k == i) + j * k / 1000 for k in range(10)], 1) for i in range(10) for j in range(2)]
    make_graph = nearest.first_graph
    monkeypatch.setattr(nearest, "first_graph", lambda *args: make_graph(*args).where("a < 100 and b < 100"))
    with pytest.raises(RuntimeError, match="only 0.6667 "):
        link_embeddings(spark.createDataFrame(group + pairs, "vec_id long, embedding array<double>, label int"))


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    for score, label, least in ((score_toxicity, "toxic", 0.93), (score_quality, "quality", 0.95)):
        rows = score(docs, labels).join(labels, "doc_id").where("held_out").collect()
        assert sum(r.predicted == r[label] for r in rows) >= least * len(rows)
        empty = score(documents(spark, [(1, None), (2, "")]), labels.limit(0)).collect()
        assert len(empty) == 2 and all(0 <= r.score <= 1 for r in empty)


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (group_similar(none), remove_repeats(none), drop_shared_lines(none), assign_shards(none, 3), mark_passages(none, items)):
        assert result.count() == 0
    assert pa.types.is_int64(link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).toArrow().schema.field(0).type)
