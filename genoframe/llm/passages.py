"""Removal of long byte strings that occur more than once in a corpus, decided by suffix arrays.

A suffix array of a whole corpus has no home on one machine. Here each string of the wanted length is assigned to the
place of the smallest hash inside it, so equal strings meet under equal keys. Neighbouring strings with one key form a stretch
of text. Equal stretches are counted and need one copy; the different stretches under a key are laid end to end, and
their suffix array tells which of the strings in them repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.llm.scratch import Scratch
from genoframe.llm.suffix_array import Suffixes
from genoframe.llm.text import range_hashes, row_slices, running_hash, text_bytes

# A suffix array is built over about this many bytes at a time.
SORTED_BYTES = 1 << 20


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first start, number of starts, key and content hash of the stretches of strings of `length` bytes."""
    gram = max(1, length * 2 // 25)
    span = max(1, (length - gram + 1) // 2)  # starts under one key, so that all of them share length - span + 1 bytes
    n, none = len(data), np.zeros(0, np.int64)
    if n < length:
        return none, none, none, none, none
    sums = running_hash(data)
    hashes = range_hashes(sums, np.arange(n - gram + 1), np.arange(gram, n + 1))
    window = length - gram + 1
    least = _sliding_argmin(hashes, window)
    start = np.arange(len(least))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.minimum(offsets, len(least))))
    core = least - (least - start) // span * span  # where the bytes begin that all starts under the key share
    new = np.append(True, (core[1:] != core[:-1]) | (row[1:] != row[:-1]))
    inside = start + length <= offsets[row + 1]
    new |= np.append(True, inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(least)))
    kept = inside[first]
    first, count = first[kept], count[kept]
    core, row = core[first], row[first]
    key = range_hashes(sums, core, core + length - span + 1)
    whole = range_hashes(sums, first, first + count + length - 1) + (core - first).astype(np.uint64)
    return row, first - offsets[row], count, key.view(np.int64), whole.view(np.int64)


def _sliding_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Position of the smallest value, the first of equals, in every window; compared by the upper 40 bits."""
    low = np.uint64((1 << 24) - 1)
    tagged = (values & ~low) | (np.arange(len(values), dtype=np.uint64) & low)
    blocks = np.append(tagged, np.full(-len(tagged) % window, ~np.uint64(0))).reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    m = len(values) - window + 1
    return (np.minimum(behind[:m], ahead[window - 1:len(values)]) & low).astype(np.int64)


def _find_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, j in row_slices(offsets):
                # A text beyond the range of positions that can be told apart is read in overlapping parts.
                size, step = int(offsets[j] - offsets[i]), (1 << 24) - length
                for at in range(0, max(1, size - length + 1), step):
                    body = data[offsets[i] + at:min(offsets[j], offsets[i] + at + step + length - 1)]
                    rows = offsets[i:j + 1] - offsets[i] if size <= step else np.array([0, len(body)])
                    row, first, count, key, whole = stretches(body, rows, length)
                    yield pa.record_batch([batch.column("doc")[i:j].take(pa.array(row)), pa.array(first + at), pa.array(count),
                                           pa.array(key), pa.array(whole)], ["doc", "first", "starts", "key", "whole"])
    return run


def _cut_out(length: int):
    """Texts of the wanted stretches: one row of `wanted` stretches and their document in, one row each out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            lists = batch.column("wanted")
            parts = lists.flatten()
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            first, starts = (parts.field(c).to_numpy() for c in ("first", "starts"))
            for at in range(0, len(parts), 4096):
                some = slice(at, at + 4096)
                begin, size = offsets[row[some]] + first[some], starts[some] + length - 1
                ends = np.append(0, np.cumsum(size))
                body = data[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
                text = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(body)])
                yield pa.record_batch([parts.field("key")[some], batch.column("doc").take(pa.array(row[some])), parts.field("first")[some],
                                       parts.field("n")[some], text], ["key", "doc", "first", "n", "body"])
    return run


def _repeated_in(table: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of repeated strings in the stretches of some whole keys."""
    body = table["body"].combine_chunks()
    size = pc.binary_length(body).to_numpy().astype(np.int64)
    ends = np.cumsum(size + 1)
    data = np.frombuffer(b"\0".join(body.to_pylist()) + b"\0", np.uint8)
    stop = np.zeros(len(data), bool)
    stop[ends - 1] = True
    found = Suffixes(data, stop).repeated(length)
    begin = np.flatnonzero(found & ~np.append(False, found[:-1]))
    end = np.flatnonzero(found & ~np.append(found[1:], False)) + length
    row = np.searchsorted(ends, begin, "right")
    single = table["n"].to_numpy()[row] == 1  # others are known to repeat as a whole
    begin, end, row = begin[single], end[single], row[single]
    move = table["first"].to_numpy()[row] - (ends - size - 1)[row]
    return pa.record_batch([table["doc"].combine_chunks().take(pa.array(row)), pa.array(begin + move), pa.array(end + move)], ["doc", "begin", "end"])


def _compare(length: int):
    """Sorted by key: gather whole keys up to SORTED_BYTES, then sort their suffixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                held.append(part)
                size += part.column("body").nbytes
                if size < SORTED_BYTES:
                    continue
                table = pa.Table.from_batches(held).combine_chunks()
                key = table["key"].to_numpy()
                complete = int(np.searchsorted(key, key[-1]))  # the last key may go on
                if complete:
                    yield _repeated_in(table.slice(0, complete), length)
                    held = table.slice(complete).to_batches()
                size = sum(b.column("body").nbytes for b in held) if complete else size
        if held:
            yield _repeated_in(pa.Table.from_batches(held).combine_chunks(), length)
    return run


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """(doc, begin, end): byte ranges of `documents` (doc, text) covered by strings of `length` bytes that start
    anywhere else too. Ranges of a document may overlap."""
    scratch = Scratch(documents.sparkSession)
    every = scratch.write(documents.mapInArrow(_find_stretches(length), "doc long, first long, starts long, key long, whole long"), "stretches")
    kinds = every.groupBy("key", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "starts")).alias("one"))
    kinds = scratch.write(kinds, "stretch-kinds")
    shared = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1").select("key")
    copied = every.join(kinds.where("n > 1").select("key", "whole"), ["key", "whole"]).select(
        "doc", F.col("first").alias("begin"), (F.col("first") + F.col("starts") + length - 1).alias("end"))
    wanted = (kinds.join(shared, "key").select("key", "n", "one.*")
              .groupBy("doc").agg(F.collect_list(F.struct("key", "first", "starts", "n")).alias("wanted")))
    texts = documents.join(wanted, "doc").select("doc", "text", "wanted")
    bodies = texts.mapInArrow(_cut_out(length), "key long, doc long, first long, n long, body binary")
    sorted_out = bodies.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(length), "doc long, begin long, end long")
    spans = scratch.write(copied.unionByName(sorted_out), "spans")
    scratch.drop(every, kinds)
    return spans


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """`documents` with `kept` (bytes left of the text) and `removed` (spans taken out, as begin and end in bytes).

    Every byte covered by a string of `length` bytes that also starts elsewhere, in the same or another text, is
    removed; all copies go. Null and shorter texts lose nothing; null is returned as no bytes. Repeated rows are
    copies of each other. Columns named kept or removed are replaced.
    """
    named = documents.drop("kept", "removed").withColumn("_doc", F.xxhash64("doc_id", "text"))
    spans = (repeated_spans(named.select(F.col("_doc").alias("doc"), "text"), length).groupBy("doc")
             .agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("_spans")))
    joined = named.join(spans.withColumnRenamed("doc", "_doc"), "_doc", "left").drop("_doc")
    columns = [c for c in joined.columns if c != "_spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                kept, removed = [], []
                for text, spans in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("_spans"), strict=True):
                    merged, left, end = [], [], 0
                    values = spans.values
                    if values is not None and len(values):
                        begins, ends = values.field("begin").to_numpy(), np.maximum.accumulate(values.field("end").to_numpy())
                        opens = np.flatnonzero(np.append(True, begins[1:] > ends[:-1]))
                        merged = [{"begin": b, "end": e} for b, e in zip(begins[opens].tolist(), ends[np.append(opens[1:], len(ends)) - 1].tolist(), strict=True)]
                    text = text or b""
                    for span in merged:
                        left.append(text[end:span["begin"]])
                        end = span["end"]
                    kept.append(b"".join([*left, text[end:]]))
                    removed.append(merged)
                yield pa.record_batch([*(part.column(c) for c in columns), pa.array(kept, pa.binary()), pa.array(removed, kind)], [*columns, "kept", "removed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields if f.name != "_spans")
    return joined.mapInArrow(run, schema + ", kept binary, removed array<struct<begin: bigint, end: bigint>>")
