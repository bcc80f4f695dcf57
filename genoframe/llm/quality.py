"""Quality scores from a regularised quadratic discriminant over transformed statistics of whole texts.

Each class is a normal distribution of the statistics whose covariance is shrunk towards the pooled one and towards
its own diagonal. The score is the logistic of the difference of the two log densities and log priors; a class's
Mahalanobis distance is one triangular product with its inverse Cholesky factor, which is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.llm.labelled import held_out, training_sample
from genoframe.llm.text import BYTE, NOT_BLANK, Words, distinct_in_row, words_of

STATISTICS = ("words", "word_length", "distinct_words", "commonest_word", "repeated_neighbours", "capitals",
              "symbols", "symbol_words", "marked_words", "short_words", "sentence_ends", "line_length")
TRAINING_ROWS = 20_000
# Statistics of a text of this many words count half; shorter texts lie nearer to the average text.
HALF_TRUSTED_WORDS = 10

_CAPITAL = (BYTE >= 65) & (BYTE <= 90)
_LETTER = _CAPITAL | ((BYTE >= 97) & (BYTE <= 122)) | (BYTE >= 0xC0)
# ASCII marks other than full stop, comma, apostrophe and hyphen.
_SYMBOL = (BYTE > 32) & (BYTE < 127) & ~_LETTER & ~((BYTE >= 48) & (BYTE <= 57)) & ~np.isin(BYTE, list(b".,'-"))
_STOP = np.isin(BYTE, list(b".!?"))


def _per_row(words: Words, flags: np.ndarray) -> np.ndarray:
    return np.bincount(words.row, flags, minlength=words.rows)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a smoothed share, which spreads values near 0 and 1."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def statistics(words: Words) -> np.ndarray:
    """One row of transformed STATISTICS per text; a text without words has those of zero counts."""
    length = words.end - words.start
    n = words.count.astype(np.float64)
    h = words.hashes()
    row, _, times, _ = distinct_in_row(words.row, h)
    most = np.zeros(words.rows)
    np.maximum.at(most, row, times)
    same = np.zeros(len(h), bool)
    same[1:] = (h[1:] == h[:-1]) & (words.row[1:] == words.row[:-1])

    def within(kind: np.ndarray) -> np.ndarray:
        total = np.zeros(len(words.data) + 1, np.int32)
        np.cumsum(kind[words.data], out=total[1:])
        return total[words.end] - total[words.start]

    capitals, letters, symbols = within(_CAPITAL), within(_LETTER), within(_SYMBOL)
    size = _per_row(words, length)
    before = np.append(0, words.end[:-1])
    breaks = np.zeros(len(words.data) + 1, np.int32)
    np.cumsum(words.data == 10, out=breaks[1:])
    new_line = (breaks[words.start] > breaks[before]) if len(h) else np.zeros(0, bool)
    return np.stack([
        np.log1p(n),
        np.log1p(size / np.maximum(n, 1)),
        _share(np.bincount(row, minlength=words.rows), n),
        _share(most, n),
        _share(_per_row(words, same), n),
        _share(_per_row(words, capitals), _per_row(words, letters)),
        _share(_per_row(words, symbols), size),
        _share(_per_row(words, letters == 0), n),
        _share(_per_row(words, (symbols >= 2) & (letters > 0)), n),
        _share(_per_row(words, length <= 3), n),
        _share(_per_row(words, _STOP[words.data[words.end - 1]]) if len(h) else n, n),
        np.log1p(n / (1 + _per_row(words, new_line))),
    ], axis=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, words in words_of(batch.column("text"), NOT_BLANK):
            x = statistics(words)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("label")[i:j], lists], ["label", "statistics"])


class QualityModel:
    """Two shrunk normal distributions; `score` is the probability of the class labelled 1."""

    def __init__(self, x: np.ndarray, label: np.ndarray, pooled: float = 0.3, diagonal: float = 0.05):
        """`pooled`, `diagonal`: how far a class covariance moves to the pooled one, then to its own diagonal."""
        self.share = (label.sum() + 0.5) / (len(label) + 1)
        self.classes = []
        if len(label) == 0 or label.min() == label.max():
            return
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = self._standard(x)
        groups = [z[label == k] for k in (0, 1)]
        common = sum((g - g.mean(axis=0)).T @ (g - g.mean(axis=0)) for g in groups) / len(z)
        for g in groups:
            own = (g - g.mean(axis=0)).T @ (g - g.mean(axis=0)) / len(g)
            spread = (1 - pooled) * own + pooled * common
            spread = (1 - diagonal) * spread + diagonal * np.diag(np.diag(spread)) + 1e-4 * np.eye(z.shape[1])
            factor = np.linalg.cholesky(spread)
            constant = np.log(len(g) / len(z)) - np.log(np.diag(factor)).sum()
            self.classes.append((g.mean(axis=0), np.linalg.inv(factor), constant))

    def _standard(self, x: np.ndarray) -> np.ndarray:
        n = np.expm1(x[:, :1])
        return (x - self.centre) / self.scale * (n / (n + HALF_TRUSTED_WORDS))

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.classes:  # one class only was seen: its smoothed share for every text
            return np.full(len(x), self.share)
        z = self._standard(x)
        low, high = (constant - 0.5 * (((z - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, constant in self.classes)
        return 1 / (1 + np.exp(-np.clip(high - low, -30, 30)))


def fit_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the discriminant on at most about `training_rows` labelled documents that are not held out."""
    sample = training_sample(documents, labels, "quality", training_rows, _describe, "label int, statistics array<double>")
    x = np.array(sample["statistics"].to_pylist(), dtype=np.float64).reshape(-1, len(STATISTICS))
    return QualityModel(x, sample["label"].to_numpy())


def _scores(column: pa.Array, model: QualityModel) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.score(statistics(words)) for _, _, words in words_of(column, NOT_BLANK))])


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of `documents` whose text scores at least `threshold`, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), model) >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def score_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                  threshold: float = 0.5) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    The model is a few kB in size. Whole texts are scored. Null and empty texts get the score of zero counts. Repeated
    rows are scored each; other columns of the input are not read.
    """
    model = fit_quality(documents, labels, training_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(_scores(batch.column("text"), model))], ["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
