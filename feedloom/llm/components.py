"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node with edges: node and component, the smallest node it reaches.

    ``edges`` has columns a and b. Every round links each node's neighbours to its smallest
    one, first the larger and then the smaller neighbours, until only stars around the smallest
    nodes are left; that takes about log(n) rounds. Each round's edges are stored. Neighbours
    are reduced to their minimum before they meet, so a hub costs no more than its edges.

    The joins are merge joins at every size. Stored edges compress so well that Spark takes millions
    of them for a small table and would collect them in the driver to broadcast them.
    """
    high_low = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    current = staged(edges.filter("a <> b").select(*high_low).distinct(), "component-edges")
    before = None
    while (state := current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(least.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least.hint("merge"), "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        current = staged(smaller.select("e.a", F.col("e.low").alias("b")).filter("a <> b").distinct(), "component-edges")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
