"""Which labelled rows may be learned from, and how a bounded training sample of them is gathered."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the third of documents whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_sample(documents: DataFrame, labels: DataFrame, label: str, most: int,
                    describe: Callable, schema: str) -> pa.Table:
    """`describe`d texts of at most about `most` labelled documents that are not held out.

    The sample is chosen by a hash of doc_id, so repeated runs learn from the same rows. Rows without a label,
    and documents with several different labels, are left out. Only the descriptions reach the caller.
    """
    known = (labels.where(F.col(label).isin(0, 1) & ~held_out())
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
             .where(F.col("label") == F.col("other")).select("doc_id", F.col("label").cast("int").alias("label")))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = documents.select("doc_id", "text").join(chosen, "doc_id")
    return texts.select("label", "text").mapInArrow(describe, schema).toArrow()
