"""Connected components of a graph that is only held as a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the smallest node.

    Alternates large-star and small-star steps until the edges are stars around the roots.
    Each step attaches the smallest neighbour of a node by a map-side combined minimum and
    a join, so no neighbour list is ever gathered and a hub may have any number of edges.
    Edges are written to shared storage between steps. Self-loops, repeated edges and
    edges with a null end are ignored.
    """
    current = store(edges.select("a", "b").where("a <> b").distinct(), "edges")
    seen = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        # Larger neighbours of every node move to its smallest neighbour.
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        # Every node and its smaller neighbours then meet at the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        current = store(small, "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return (current.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
