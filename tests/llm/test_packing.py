"""Token pieces against the tokenizer on whole texts, and their places in full sequences."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from genoframe.llm import packing
from genoframe.llm.packing import join_sequences, pack, packed_pieces, plan_places
from genoframe.llm.token_pieces import cut_into_pieces

SIZE = 64


@pytest.fixture(scope="module")
def tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def test_pieces_and_sequences(spark, tokenizer):
    rng = random.Random(4)
    words = ["Été", "it's", "x9", "...", "ИВАН", "  \n", " ", "é", "́", "日本", "<|endoftext|>", "don't stop", "straße", "\x1c"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " ", "a" * 100_000, "word " * 400_000]
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)] + [(5, texts[5], 1, 2)],
                                      "doc_id long, text string, ids int, offset int")
    packed = packed_pieces(cut_into_pieces(documents, tokenizer, SIZE), SIZE)
    rows = packed.collect()
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    wanted = Counter()
    for i, text in [*enumerate(texts), (5, texts[5])]:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), SIZE):
            wanted[i, at // SIZE, at, tuple(ids[at:at + SIZE])] += 1
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == wanted
    assert all(r.length * 4 == len(r.ids) for r in rows)

    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= SIZE
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / SIZE + 1
    joined = {r.sequence_id: r.ids for r in join_sequences(packed.where("sequence_id < 50")).collect()}
    for number, ids in joined.items():
        assert ids == b"".join(r.ids for r in sorted(sequences[number], key=lambda r: r.offset))
    assert packed_pieces(cut_into_pieces(documents.limit(0), tokenizer)).count() == 0


def test_common_length_is_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 10)
    pieces = spark.createDataFrame([(i if i % 9 else None, 0, 30 if i % 3 else 4) for i in range(500)], "doc_id long, piece int, length long")
    places = pack(pieces, 64).select("sequence_id", "offset").collect()
    assert len(set(places)) == len(places) == 500


@pytest.mark.parametrize("n", [0, 1, 30, 3000, 100_000])
def test_plan_is_close_to_the_lower_bound(n):
    rng = np.random.default_rng(n)
    counts = np.bincount(np.clip(rng.lognormal(5, 1, n), 1, 512).astype(int), minlength=513)
    places = plan_places(counts, 512)
    filled, placed = np.zeros(places.sequences, np.int64), np.zeros(513, np.int64)
    for length, _, copies, times, first, _ in places.rows:
        filled[first:first + times] += length * copies
        placed[length] += copies * times
    assert (placed == counts).all() and filled.max(initial=0) <= 512
    assert places.sequences <= -(-int(counts @ np.arange(513)) // 512) * 1.005 + 1
