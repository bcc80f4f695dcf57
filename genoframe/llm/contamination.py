"""Benchmark passages in training documents, found through an FM-index of each shard of the documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genoframe.llm.fm_index import FMIndex
from genoframe.llm.scratch import Scratch
from genoframe.llm.text import ALPHANUMERIC, Words, row_slices, text_bytes

# A shard is about this much text; an index is built for one at a time.
SHARD_BYTES = 4 << 20
# So much benchmark text is sent to the tasks at once. A larger benchmark is searched in several passes, one part in each, so neither
# the driver nor a task ever holds more than one part.
PART_BYTES = 16 << 20
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("first_word", "end_word", "start", "end")]))),
    T.StructField("items", T.ArrayType(T.LongType()))])


class Phrases:
    """All windows of the benchmark items: rows of word numbers (1 and up), and the items each belongs to."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(*text_bytes(items["text"].combine_chunks()), ALPHANUMERIC)
        self.vocabulary, number = np.unique(words.hashes(), return_inverse=True)
        number = np.append(number + 1, np.zeros(window, np.int64))
        left = np.cumsum(words.count)[words.row] - np.arange(len(words.row))
        size = words.count[words.row]
        start = np.flatnonzero((left >= window) | ((size < window) & (left == size)))
        length = np.minimum(size[start], window)
        at = np.arange(window)
        rows = np.where(at < length[:, None], number[start[:, None] + at], 0)
        self.rows, phrase = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, start)
        self.length = (self.rows > 0).sum(axis=1)
        order = np.argsort(phrase, kind="stable")
        self.items = items["item_id"].to_numpy()[words.row[start[order]]]
        self.ends = np.append(0, np.cumsum(np.bincount(phrase, minlength=len(self.rows))))


def find_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and phrase number of every occurrence in one shard."""
    h = words.hashes()
    at = np.searchsorted(phrases.vocabulary, h).clip(max=max(0, len(phrases.vocabulary) - 1))
    symbol = np.where(phrases.vocabulary[at] == h, at + 1, 0) if len(phrases.vocabulary) else np.zeros(len(h), np.int64)
    # A break stands before each document; words that no phrase has are breaks as well, and one break in a row is enough.
    text_start = np.flatnonzero(np.append(True, words.row[1:] != words.row[:-1])) if len(h) else np.zeros(0, np.int64)
    symbol, place = np.insert(symbol, text_start, 0), np.insert(np.arange(len(h)), text_start, -1)
    # A row of known words that is shorter than every phrase can not hold one.
    gaps = np.flatnonzero(np.append(symbol, 0) == 0)
    run = np.diff(np.append(-1, gaps)) - 1
    symbol[np.repeat(run < phrases.length.min(initial=1 << 30), run + 1)[:len(symbol)]] = 0
    keep = (symbol > 0) | np.append(True, symbol[:-1] > 0)[:len(symbol)]
    symbol, place = symbol[keep], place[keep]
    index = FMIndex(symbol, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.rows, phrases.length)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    suffix = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
    return place[index.locate(suffix)], phrases.length[phrase], phrase


def _search(body: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> list[dict]:
    """What `mark_passages` returns for each text of one shard, as it comes from one part of the benchmark."""
    words = Words(body, offsets, ALPHANUMERIC)
    first, length, phrase = find_phrases(words, phrases)
    cover = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + length, -1)
    hit = np.cumsum(cover)[:-1] > 0
    before = np.append(False, hit[:-1]) & np.append(False, words.row[1:] == words.row[:-1])[:len(hit)]
    after = np.append(hit[1:], False) & np.append(words.row[1:] == words.row[:-1], False)[:len(hit)]
    begin, end = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
    found = [{"n_words": int(n), "spans": [], "items": []} for n in words.count]
    word_0 = np.cumsum(words.count) - words.count
    for a, b in zip(begin.tolist(), end.tolist(), strict=True):
        row = int(words.row[a])
        found[row]["spans"].append({"first_word": int(a - word_0[row]), "end_word": int(b + 1 - word_0[row]),
                                    "start": int(words.start[a] - offsets[row]), "end": int(words.end[b] - offsets[row])})
    pairs = np.unique(np.stack([words.row[first], phrase], axis=1), axis=0)
    for row, k in pairs.tolist():
        found[row]["items"].extend(phrases.items[phrases.ends[k]:phrases.ends[k + 1]].tolist())
    return found


def _merge(parts: list[dict]) -> dict:
    spans: list[dict] = []
    for span in sorted((s for p in parts for s in p["spans"]), key=lambda s: s["first_word"]):
        if spans and span["first_word"] <= spans[-1]["end_word"]:
            if span["end_word"] > spans[-1]["end_word"]:
                spans[-1] |= {"end_word": span["end_word"], "end": span["end"]}
        else:
            spans.append(dict(span))
    return {"n_words": parts[0]["n_words"], "spans": spans, "items": sorted({i for p in parts for i in p["items"]})}


def mark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, to: str = "found") -> DataFrame:
    """`documents` with a struct `to`: n_words, the merged spans of benchmark passages, and the items they are from.

    A passage is any `window` consecutive words of an item, or the whole of a shorter item. Words are runs of ASCII
    letters, digits and characters beyond ASCII, compared without regard to A-Z case. Spans give words and UTF-8 bytes, from
    first to end. Null and empty texts and items have no words; repeated items count by item_id. A column named
    as `to` is replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // PART_BYTES + 1
    scratch, marked = Scratch(spark), documents.drop(to)
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).toArrow()
        shared = spark.sparkContext.broadcast(Phrases(part, window))
        found = _search_part(marked, shared, to)
        if k == n - 1:
            return found
        before, marked = marked, scratch.write(found, "marked")
        shared.unpersist()
        if k:
            scratch.drop(before)


def _search_part(documents: DataFrame, phrases: Broadcast, to: str) -> DataFrame:
    """`documents` with what one part of the benchmark adds to `to`, which earlier parts may have filled."""
    names = [c for c in documents.columns if c != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([(c, pa.int64()) for c in ("first_word", "end_word", "start", "end")]))),
                          ("items", pa.list_(pa.int64()))])
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, j in row_slices(offsets, SHARD_BYTES):
                found = _search(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], phrases.value)
                earlier = batch.column(to)[i:j].to_pylist() if to in batch.schema.names else [None] * len(found)
                merged = [_merge([f, e] if e else [f]) for f, e in zip(found, earlier, strict=True)]
                yield pa.record_batch([*(batch.column(c)[i:j] for c in names), pa.array(merged, kind)], [*names, to])

    schema = T.StructType([f for f in documents.schema.fields if f.name != to] + [T.StructField(to, FOUND)])
    return documents.mapInArrow(run, schema)


def hit_words(found: str = "found") -> Column:
    """How many words of a document lie in benchmark passages."""
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])


def is_contaminated(found: str = "found", share: int = 20) -> Column:
    """True if at least one word in `share` lies in a benchmark passage."""
    return (hit_words(found) > 0) & (share * hit_words(found) >= F.col(f"{found}.n_words"))
