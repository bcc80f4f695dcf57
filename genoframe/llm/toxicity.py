"""Toxicity scores from a linear classifier that is trained not to react to identity terms.

Every labelled document is compared with a counterfactual copy of itself: the identity terms it mentions are
swapped for others of the same kind, or one is added where it mentions none. Score differences between the two are
penalised in training, so a neutral mention of a group does not raise the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.llm.labelled import held_out, training_sample
from genoframe.llm.text import ALPHANUMERIC, Words, distinct_in_row, text_bytes, words_of

# Terms that may be swapped for each other without changing whether a sentence is toxic.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender", "nonbinary"),
    ("woman", "man", "girl", "boy", "mother", "father"),
    ("gay", "lesbian", "bisexual", "straight", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("deaf", "blind", "disabled", "autistic"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("femmes", "hommes", "musulmans", "juifs", "frauen", "männer", "muslime", "juden", "mujeres", "hombres"),
)
BUCKET_BITS = 18
# A word counts by itself and by its beginnings of these many bytes, which catches inflected and compound forms.
BEGINNINGS = (5, 6, 7, 8)
TRAINING_ROWS = 12_000


def word_buckets(words: Words, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Feature buckets of each word: one row per word, one column per kind of feature."""
    columns = []
    for kind, length in enumerate((None, *BEGINNINGS)):
        h = words.hashes(length)[chosen] * np.uint64(2 * kind + 1)
        bucket = (h >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        columns.append(bucket if length is None else np.where((words.end - words.start)[chosen] > length, bucket, -1))
    return np.stack(columns, axis=1)


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature buckets of each row's distinct words."""
    row, _, _, at = distinct_in_row(words.row, words.hashes())
    return row, word_buckets(words, at)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms = identity_hashes()
    for batch in batches:
        for i, j, words in words_of(batch.column("text"), ALPHANUMERIC):
            row, buckets = distinct_words(words)
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=j - i)))
            found = np.searchsorted(terms[0], h := words.hashes()).clip(max=len(terms[0]) - 1)
            hit = terms[0][found] == h
            text, term = np.unique(np.stack([words.row[hit], terms[1][found[hit]]]), axis=1)
            mentions = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=j - i))), pa.int32()), pa.array(term, pa.int32()))
            lists = pa.ListArray.from_arrays(pa.array(ends * buckets.shape[1], pa.int32()), pa.array(buckets.ravel()))
            yield pa.record_batch([batch.column("label")[i:j], lists, mentions], ["label", "buckets", "mentions"])


def _as_words(terms: list[str]) -> Words:
    return Words(*text_bytes(pa.array(terms)), ALPHANUMERIC)


def identity_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Sorted word hashes of the identity terms and the term number of each."""
    h = _as_words([t for kind in IDENTITY_TERMS for t in kind]).hashes()
    order = np.argsort(h)
    return h[order], order.astype(np.int32)


def _rows_and_values(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every element of a column of lists."""
    lengths = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in lists.chunks])
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in lists.chunks])


def swaps(document: np.ndarray, term: np.ndarray, documents: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, old and new term of every swap that makes the counterfactual copies.

    Each term that a document mentions becomes a different one of its kind. A document without any gets one: its old
    term is the number behind the last term.
    """
    rng = np.random.default_rng(seed)
    size = np.array([len(kind) for kind in IDENTITY_TERMS])
    kind = np.repeat(np.arange(len(size)), size)[term]
    first = (np.cumsum(size) - size)[kind]
    new = first + (term - first + rng.integers(1, size[kind])) % size[kind]
    without = np.setdiff1d(np.arange(documents), document)
    return (np.append(document, without), np.append(term, np.full(len(without), size.sum())),
            np.append(new, rng.integers(0, size.sum(), len(without))))


class ToxicityModel:
    """Feature weights; a document's score is the logistic of the summed weights of its distinct words."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, words: Words) -> np.ndarray:
        row, buckets = distinct_words(words)
        total = np.bincount(row, self.weights[buckets].sum(axis=1), minlength=words.rows)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def fit(sample: pa.Table, penalty: float = 1.0, ridge: float = 1e-4, steps: int = 150, least: int = 4) -> ToxicityModel:
    """Fit weights by gradient descent on log loss, plus a ridge term, plus the counterfactual penalty.

    `least`: features in fewer training documents get no weight. Without both classes in the sample every
    document gets the same score, the smoothed share of toxic ones.
    """
    label = sample["label"].to_numpy().astype(np.float64)
    n, size = len(label), 1 << BUCKET_BITS
    weights = np.zeros(size + 1, np.float64)  # the last one stands for "no feature" and stays 0
    share = (label.sum() + 0.5) / (n + 1)
    if n == 0 or label.min() == label.max():
        return ToxicityModel(weights, float(np.log(share / (1 - share))))
    doc, feature = _rows_and_values(sample["buckets"])
    doc, feature = doc[feature >= 0], feature[feature >= 0]
    keep = np.bincount(feature, minlength=size) >= least
    toxic = np.bincount(feature, label[doc], minlength=size)
    seen = np.bincount(feature, minlength=size)
    # Features whose share of toxic documents is that of the corpus say nothing and only add noise to long texts.
    expected = seen * share
    keep &= np.abs(toxic - expected) > 3 * np.sqrt(expected * (1 - share) + 0.5)
    doc, feature = doc[keep[feature]], feature[keep[feature]]

    terms = [t for kind in IDENTITY_TERMS for t in kind]
    of_term = word_buckets(_as_words(terms))
    swapped, old, new = swaps(*_rows_and_values(sample["mentions"]), n)

    balance = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)) / n
    bias, speed = 0.0, np.full(size + 1, 1e-8)
    speed_bias = 1e-8
    for _ in range(steps):
        z = np.bincount(doc, weights[feature], minlength=n) + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label) * balance
        gradient = np.bincount(feature, error[doc], minlength=size + 1) + ridge * weights
        per_term = np.append(weights[of_term].sum(axis=1), 0)
        change = np.bincount(swapped, per_term[new] - per_term[old], minlength=n)[swapped] * (2 * penalty / n)
        pull = np.bincount(new, change, minlength=len(per_term)) - np.bincount(old, change, minlength=len(per_term))
        np.add.at(gradient, of_term, pull[:-1, None])
        gradient[-1] = 0
        speed += gradient**2
        speed_bias += error.sum() ** 2
        weights -= 0.3 * gradient / np.sqrt(speed)
        bias -= 0.3 * error.sum() / np.sqrt(speed_bias)
    weights[:-1][~keep] = 0
    return ToxicityModel(weights, bias)


def score_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                   threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    The model is learned from at most about `training_rows` labelled documents that are not held out; only its
    weights (2 MB) travel to the tasks. Whole texts are scored. A null or empty text gets the score of a text
    without known words. Repeated rows are scored each; other columns of the input are not read.
    """
    model = fit(training_sample(documents, labels, "toxic", training_rows, _describe,
                                "label int, buckets array<int>, mentions array<int>"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, words in words_of(batch.column("text"), ALPHANUMERIC):
                yield pa.record_batch([batch.column("doc_id")[i:j], pa.array(shared.value.scores(words))], ["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
