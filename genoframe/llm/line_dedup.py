"""Removal of lines that many documents share, decided by compressed line bitmaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from genoframe.llm.scratch import Scratch
from genoframe.llm.url_filter import CAPITALS, SMALL

BLANKS = " \t\n\x0b\x0c\r"
BLOCKS = 64


def lines_of(text: str | Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without blanks at both ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), CAPITALS, SMALL)


def dropped_lines(documents: DataFrame, shortest: int, least: int) -> DataFrame:
    """(doc_id, dropped): for each document that loses lines, a sparse bitmap of them.

    `dropped` maps a number w to 64 bits; bit b stands for line 64 * w + b. Words without a dropped line are left out,
    so a document that loses nothing has no row. A line is held by two 64-bit hashes of its key, not by its text.
    """
    scratch = Scratch(documents.sparkSession)
    key = line_key(F.col("line"))
    lines = (documents.select("doc_id", F.posexplode(lines_of("text")).alias("position", "line"))
             .where(F.length("line") >= shortest)
             .select("doc_id", "position", key.alias("key")).where(F.length("key") >= shortest)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "position"))
    lines = scratch.write(lines, "lines")
    # Keys with fewer lines than documents needed can not count; the rest are sorted.
    often = lines.groupBy("h1", "h2").count().where(F.col("count") >= least).select("h1", "h2")
    shared = scratch.write(lines.join(often, ["h1", "h2"]), "shared-lines")
    scratch.drop(lines)
    # Hashes are range-partitioned and each key's lines sorted by document, largest first, and position. A key that a
    # large share of all documents hold is sorted in blocks of documents, whose first occurrences are then compared.
    blocks = shared.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)))
    stream = Window.partitionBy("h1", "h2", "block").orderBy(F.desc("doc_id"), "position")
    first = (blocks.repartitionByRange("h1", "h2", "block")
             .withColumn("before", F.lag("doc_id").over(stream))
             .where("before is null or before != doc_id")
             .groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= least))
    word = F.floor(F.col("position") / 64).cast("int")
    bit = F.expr("shiftleft(1L, position % 64)")
    bits = (shared.join(first, ["h1", "h2"]).where("doc_id != keeper")
            .groupBy("doc_id", word.alias("word")).agg(F.bit_or(bit).alias("bits")))
    return bits.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_shared_lines(documents: DataFrame, shortest: int = 20, least: int = 3) -> DataFrame:
    """`documents` with shared lines cut from `text`, plus `n_lines` (before) and `n_dropped`.

    A line whose key has at least `shortest` characters and stands in at least `least` documents stays only in the
    document with the largest doc_id, there with all its repeats. Other lines stay as they are, joined by line breaks.
    Repeated rows of a document count as one document and lose the same lines. Null and empty texts have one empty
    line, which stays.
    """
    clash = {"n_lines", "n_dropped"} & set(documents.columns)
    marked = documents.drop(*clash).join(
        dropped_lines(documents, shortest, least).select(F.col("doc_id").alias("_doc"), F.col("dropped").alias("_dropped")),
        F.col("doc_id") == F.col("_doc"), "left")
    lines = lines_of("text")

    def stays(line: Column, position: Column) -> Column:
        bits = F.coalesce(F.try_element_at("_dropped", F.floor(position / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(bits, position % 64) == 0

    kept = F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    n_dropped = F.coalesce(F.aggregate(F.map_values("_dropped"), F.lit(0).cast("long"), lambda n, b: n + F.bit_count(b)), F.lit(0).cast("long"))
    return marked.select(*[kept.alias("text") if c == "text" else F.col(c) for c in documents.columns if c not in clash],
                         F.size(lines).cast("long").alias("n_lines"), n_dropped.alias("n_dropped"))
