"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from genoframe.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) of every node in `links` (columns a and b): component is the smallest node reachable.

    Alternating star contraction: every node hands its larger neighbours to its smallest neighbour, then its smaller
    ones, until only stars around the smallest nodes are left. Each step is a minimum per node, summed up before
    the shuffle, and a join that adaptive execution can split, so a node with very many links is no hot spot. Links with
    a null end and links of a node to itself are ignored.
    """
    def ordered(df: DataFrame) -> DataFrame:
        return (df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where(F.col("a") != F.col("b")).distinct())

    now = scratch.write(ordered(links.where(F.col("a").isNotNull() & F.col("b").isNotNull())), "links")
    if now.isEmpty():
        return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        state = Observation()
        after = scratch.write(ordered(small.select("x.*")).observe(
            state, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "links")
        scratch.drop(now)
        now = after
        if state.get == seen:
            break
        seen = state.get
    roots = now.select(F.col("b").alias("node")).distinct()
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
