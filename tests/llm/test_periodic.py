"""Periodic runs of words against a search over all periods."""

from __future__ import annotations

import random
import re

import numpy as np

from genoframe.llm.periodic import find_runs, lyndon_lengths, runs_of


def all_runs(words, least):
    """(start, length, period) of every maximal stretch with a smallest period, by trying all periods."""
    n, found = len(words), []
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(least, 2 * period) and not any(
                    words[start:start + length - p] == words[start + p:start + length] for p in range(1, period)):
                found.append((start, length, period))
            i += 1
    return sorted(found)


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_lyndon_words_and_runs_of_short_sequences():
    rng = random.Random(5)
    for _ in range(400):
        symbols = [rng.randint(1, rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 22))]
        longest = [max(j - i for j in range(i + 1, len(symbols) + 1) if all(symbols[i:j] < symbols[k:j] for k in range(i + 1, j)))
                   for i in range(len(symbols))]
        assert lyndon_lengths(np.array(symbols, np.int64)).tolist() == longest
        for least in (2, 5):
            assert [tuple(r) for r in runs_of(np.array(symbols, np.int64), least).tolist()] == all_runs(symbols, least)


def test_documents(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["é", "A", "a", "bb"][:k]) for _ in range(rng.randint(0, 80))) for k in (1, 2, 3, 4) for _ in range(40)]
    phrase = [f"w{i}" for i in range(70)]
    texts += [None, "", " \n\t ", "la " * 13, "la " * 11, " ".join(phrase * 3 + phrase[:9]), " x\n".join(phrase + phrase[::-1])]
    texts += [" ".join(f"w{rng.randrange(50)}" for _ in range(300_000)) + " so it goes" * 40]  # a text of over a megabyte
    rows = [(i, t, "own", 1) for i, t in enumerate(texts)] + [(3, texts[3], "own", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, runs int")
    result = find_runs(documents)
    assert result.columns == ["doc_id", "text", "source", "runs", "collapsed"]
    got = result.collect()
    assert len(got) == len(rows)
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = [tuple(r) for r in row.runs]
        if len(words) < 1000:
            assert runs == all_runs(words, 12)
        else:
            assert runs == [(300_000, 120, 3)]
        assert row.collapsed == without_repeats(words, runs)
    assert find_runs(documents.limit(0)).count() == 0
