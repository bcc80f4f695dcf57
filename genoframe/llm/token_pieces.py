"""Texts as pieces of token ids, by a tokenizer whose tokens never cross white space."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from genoframe.llm.byte_pairs import gather
from genoframe.llm.text import NOT_BLANK, range_hashes, running_hash, words_of

# A worker remembers the ids of this many different words, then starts anew.
REMEMBERED_WORDS = 1_000_000
# Words encoded at once; the tokenizer's own record of a word takes far more memory than its ids.
ENCODED_TOGETHER = 2_000


class WordIds:
    """Ids of all words met so far, by the hash of a word, so that each word is encoded once."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given words of `data`, one word after the other, and how many ids each word has."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        hashes, first, inverse = np.unique(range_hashes(running_hash(data), start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = at == len(self.hashes)
        new[~new] = self.hashes[at[~new]] != hashes[~new]
        self._learn([data[a:b].tobytes().decode() for a, b in zip(start[first[new]], end[first[new]], strict=True)], hashes[new], at[new])
        return gather(self.ids, self.ends, self.number[np.searchsorted(self.hashes, hashes)][inverse])

    def _learn(self, words: list[str], hashes: np.ndarray, at: np.ndarray) -> None:
        numbers, ids, counts = len(self.ends) - 1 + np.arange(len(words)), [self.ids], []
        for at_once in range(0, len(words), ENCODED_TOGETHER):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[at_once:at_once + ENCODED_TOGETHER], add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            counts += map(len, found)
        self.ids = np.concatenate(ids)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(counts, dtype=np.int64))
        self.hashes, self.number = np.insert(self.hashes, at, hashes), np.insert(self.number, at, numbers)


@lru_cache(maxsize=1)
def worker_words(tokenizer: str) -> WordIds:
    """What this worker has learned; it serves the tasks that follow too."""
    return WordIds(tokenizer)


def cut_into_pieces(documents: DataFrame, tokenizer: str, size: int = 2048, closing: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): the token ids of each text and `closing`, in pieces of at most `size` ids.

    `tokenizer` is the JSON text of a tokenizer that drops white space and splits there. Only texts of more than `size`
    ids are cut; all pieces but the last are full. `ids` holds little-endian unsigned 32-bit numbers, as training readers
    map them into memory. A null or empty text is the closing id alone. Strings of special tokens are ordinary text.
    Repeated rows give repeated pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["doc_id", "piece", "start", "length", "ids"]
    schema = T.StructType([documents.schema["doc_id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_words(shared.value)
        for batch in batches:
            for i, j, words in words_of(batch.column("text"), NOT_BLANK):
                ids, counts = known.encode(words.data, words.start, words.end)
                ends = np.cumsum(np.bincount(words.row, weights=counts, minlength=j - i).astype(np.int64))
                ids = np.insert(ids, ends, closing).astype("<u4")
                total = np.diff(ends, prepend=0) + 1
                first = np.cumsum(total) - total
                pieces = -(-total // size)
                row = np.repeat(np.arange(j - i), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(total[row] - piece * size, size)
                offsets = np.append(first[row] + piece * size, len(ids)) * 4
                body = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.record_batch([batch.column("doc_id").slice(i, j - i).take(pa.array(row)), pa.array(piece, pa.int32()),
                                       pa.array(piece * size), pa.array(length), body.cast(pa.binary())], names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)
