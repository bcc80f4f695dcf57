"""Shards of equal size through fixed virtual slots.

A record's slot is a hash of its key and never changes. A small table maps slots to shards; rebalancing edits that map
and stores it as a new version, so readers of an older version still find every record.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from genoframe.session import scratch_path

SLOTS = 8192


def virtual_slot(key: str | Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def rebalance(shard_of_slot: list[int], load: list[int], shards: int) -> list[int]:
    """Edit a slot map until shard loads are near equal.

    Every shard keeps its largest slots up to nine tenths of the fair load; the slots beyond that, and those of shards
    that no longer exist, go to the shard with the least load, largest first.
    """
    keep_to = 0.9 * sum(load) / shards
    total, moved, edited = [0] * shards, [], list(shard_of_slot)
    for slot in sorted(range(len(load)), key=lambda s: (-load[s], s)):
        shard = shard_of_slot[slot]
        if shard < shards and total[shard] + load[slot] <= keep_to:
            total[shard] += load[slot]
        else:
            moved.append(slot)
    lightest = [(t, shard) for shard, t in enumerate(total)]
    heapq.heapify(lightest)
    for slot in moved:
        t, edited[slot] = heapq.heappop(lightest)
        heapq.heappush(lightest, (t + load[slot], edited[slot]))
    return edited


def slot_loads(records: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of each slot, from columns `virtual_slot` and `size`; the driver gets one row per slot."""
    size, rows = [0] * slots, [0] * slots
    for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        size[r["virtual_slot"]], rows[r["virtual_slot"]] = r["size"], r["n"]
    return size, rows


def stored_map(spark: SparkSession, folder: str) -> tuple[int, list[int]] | None:
    """The newest version of the slot map in `folder` and its shard for each slot, or None if there is no map yet."""
    try:
        versions = spark.read.schema("virtual_slot int, shard int, map_version int").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = versions.agg(F.max("map_version")).first()[0]
    return newest, [r["shard"] for r in versions.where(F.col("map_version") == newest).orderBy("virtual_slot").collect()]  # one row per slot


def store_map(spark: SparkSession, folder: str, version: int, shard_of_slot: list[int]) -> None:
    """Add a version of the slot map to `folder`; earlier ones stay for those who still read by them."""
    rows = spark.createDataFrame([(slot, shard, version) for slot, shard in enumerate(shard_of_slot)], "virtual_slot int, shard int, map_version int")
    rows.coalesce(1).write.mode("append").partitionBy("map_version").parquet(folder)


def is_balanced(shard_of_slot: list[int], load: list[int], shards: int, slack: float = 0.01) -> bool:
    """True if the map uses exactly `shards` shards and none holds over 1 + `slack` times its fair load."""
    total = [0] * max(shards, max(shard_of_slot) + 1)
    for slot, shard in enumerate(shard_of_slot):
        total[shard] += load[slot]
    return len(total) == shards and max(total) <= (1 + slack) * sum(load) / shards


def assign_shards(documents: DataFrame, shards: int, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard, virtual_slot, map_version) of every document.

    The newest slot map in `map_folder` decides. If it leaves shards unequal by the bytes measured per slot, or `shards` has
    changed, it is edited and stored as the next version. Without a map, version 0 deals slots out in turn; without a
    folder, a new one next to the intermediate tables is used. `size` is the text's UTF-8 bytes plus 16; a null text has none and the
    checksum of no bytes. `slot` is the record's place in its shard, without gaps from 0: slots of a shard follow each other,
    and records follow each other within a slot, so numbering never gathers a shard in one task. Repeated rows get
    places of their own. `grown_shard` is null, as sizes and not keys decide here.
    """
    spark = documents.sparkSession
    folder = map_folder or scratch_path(spark, "slot-map")
    records = documents.select("doc_id", virtual_slot("doc_id", slots).alias("virtual_slot"),
                               (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"), "text")
    size, rows = slot_loads(records, slots)
    if stored_map(spark, folder) is None:
        store_map(spark, folder, 0, [slot % shards for slot in range(slots)])
    version, shard_of_slot = stored_map(spark, folder)
    if len(shard_of_slot) != slots:
        raise ValueError(f"the map in {folder} has {len(shard_of_slot)} slots, not {slots}")
    if not is_balanced(shard_of_slot, size, shards):
        version, shard_of_slot = version + 1, rebalance(shard_of_slot, size, shards)
        store_map(spark, folder, version, shard_of_slot)
    place, before = [0] * shards, [0] * slots
    for slot, shard in enumerate(shard_of_slot):
        before[slot] = place[shard]
        place[shard] += rows[slot]
    slot_map = spark.createDataFrame([(slot, shard, before[slot], version) for slot, shard in enumerate(shard_of_slot)],
                                     "virtual_slot int, shard int, before long, map_version int")

    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32"))
    numbered = records.select("doc_id", "virtual_slot", "size",
                              F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return (numbered.withColumn("within", within).join(F.broadcast(slot_map), "virtual_slot")  # one row per slot
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("within") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                    "virtual_slot", "map_version"))
