"""Corpus jobs over a folder of tables, each a function of (spark, folder) with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoframe.llm import byte_pairs, contamination
from genoframe.llm.jaccard import group_similar
from genoframe.llm.line_dedup import drop_shared_lines
from genoframe.llm.nearest import link_embeddings
from genoframe.llm.packing import packed_pieces
from genoframe.llm.passages import remove_repeats
from genoframe.llm.quality import score_quality
from genoframe.llm.sharding import assign_shards
from genoframe.llm.token_pieces import cut_into_pieces
from genoframe.llm.toxicity import score_toxicity
from genoframe.llm.url_filter import judge_pages
from genoframe.sources.tables import load

# Site decisions: host, path, action.
SITE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes or of binary data, in lower-case hexadecimal."""
    return F.sha2(text.cast("binary"), 256)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    return score_toxicity(load(spark, folder, "documents"), load(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision of every document."""
    return score_quality(load(spark, folder, "documents"), load(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 40 shards of near equal size."""
    return assign_shards(load(spark, folder, "documents"), 40)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by site rules and by the addresses it is known under."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, action string")
    return judge_pages(load(spark, folder, "pages"), rules)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_embeddings(load(spark, folder, "embeddings"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that it shares with others, as a digest."""
    kept = drop_shared_lines(load(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = contamination.mark_passages(load(spark, folder, "documents").select("doc_id", "text"), load(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), contamination.hit_words().alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"), digest(F.array_join(items, ",")).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def _tokens(documents: DataFrame) -> DataFrame:
    """`documents` with token counts and digests of the ids and of the text decoded from them."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = byte_pairs.encode(documents, ranks)
    counted = ids.select(*[c for c in documents.columns if c != "text"], "ids", F.size("ids").cast("long").alias("n_tokens"),
                         digest(F.array_join("ids", ",")).alias("ids_sha256"))
    decoded = byte_pairs.decode(counted, ranks)
    return decoded.withColumn("decoded_sha256", digest(F.col("decoded"))).drop("ids", "decoded")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and back, as counts and digests. TOKENIZER_DIR names the folder of rank files."""
    return _tokens(load(spark, folder, "documents").select("doc_id", "text"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long passages that occur more than once."""
    cut = remove_repeats(load(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), digest(F.col("kept")).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal sets of word runs."""
    return group_similar(load(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens.

    TOKENIZER_DIR names the folder of the tokenizer file.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE), encoding="utf-8") as file:
        pieces = cut_into_pieces(load(spark, folder, "documents"), file.read())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed_pieces(digests)
