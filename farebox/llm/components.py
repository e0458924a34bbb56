"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); component: its smallest node.

    Stars are redrawn round their smallest member, towards larger and towards smaller nodes
    in turns, until nothing changes. That takes about as many turns as the logarithm of the
    longest chain. No turn gathers the links of a node in one place.
    """
    def redrawn(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = both.join(least, "a")
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else (
            moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))))
        return out.where("a <> b").distinct()

    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = links.where("a <> b").select(pair.alias("p")).select("p.*").distinct(), None
    while True:
        edges = checkpointed(redrawn(redrawn(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
