"""Documents to training tokens: low quality, shared lines, near copies and benchmark text go, the rest is encoded.

Each stage takes (spark, docs, folder), where folder holds the tables `labels` and `benchmark`, and returns documents
with the columns it was given; the last one returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.llm import byte_pairs
from genoframe.llm.contamination import is_contaminated, mark_passages
from genoframe.llm.jaccard import group_similar
from genoframe.llm.line_dedup import drop_shared_lines
from genoframe.llm.quality import fit_quality, keep_good
from genoframe.llm.queries import RANK_FILE
from genoframe.llm.scratch import Scratch
from genoframe.sources.tables import load


def _apart(docs: DataFrame) -> DataFrame:
    """`docs` with all columns but doc_id and text in one, `others`, so that none has the name of a stage's own columns."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _together(found: DataFrame, docs: DataFrame) -> DataFrame:
    """`found`, made from `_apart(docs)`, with the columns of `docs`."""
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject. Null and empty texts are scored like any other."""
    return keep_good(docs, fit_quality(docs, load(spark, folder, "labels")))


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines they share with others; n_chars is that of the text left. A null text stays as an empty one."""
    kept = _together(drop_shared_lines(_apart(docs)), docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies; repeated rows leave one.

    Different texts under one doc_id are documents of their own. A document without doc_id stands alone.
    """
    given, docs = docs, _apart(docs)
    text = F.xxhash64("text")
    shared = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low != high")
    # Written, so that its size is known and documents need not move to meet the few doc_ids with several texts.
    shared = Scratch(spark).write(shared.select("doc_id", F.lit(True).alias("shared")), "shared-ids")
    keyed = docs.join(shared, "doc_id", "left").withColumn("key", F.when(F.col("shared"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id")))
    groups = group_similar(keyed.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    ids = docs.join(shared, "doc_id").select(F.xxhash64("doc_id", "text").alias("key"), "doc_id").distinct()
    firsts = (groups.where("key IS NOT NULL").join(ids, "key", "left").groupBy("component_id")
              .agg(F.min(F.struct(F.coalesce("doc_id", "key").alias("doc_id"), "key")).alias("first")).select("first.key"))
    kept = keyed.join(firsts, "key", "left_semi").unionByName(keyed.where("doc_id IS NULL"))
    return _together(kept.select(*docs.columns).dropDuplicates(["doc_id", "text"]), given)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than one word in twenty is benchmark text; texts without words stay."""
    return _together(mark_passages(_apart(docs), load(spark, folder, "benchmark")).where(~is_contaminated()), docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids) of every document; TOKENIZER_DIR names the folder of rank files."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return byte_pairs.encode(docs, ranks).select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [("quality classifier", good_quality), ("line dedup", own_lines), ("near copies", one_of_each),
          ("benchmark decontamination", no_benchmarks), ("token encoding", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each stage's result is written once and read by the next."""
    docs, scratch = load(spark, sf_dir, "documents"), Scratch(spark)
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
