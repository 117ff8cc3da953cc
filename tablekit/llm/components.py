"""Connected components of a graph of links, found in a few joins whatever its shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.settings import prepare



def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is linked to, for every node in ``links`` (a, b of one type).

    Every round hangs each node's neighbours under the smallest of them, first
    the larger ones and then the smaller ones, until the graph consists of
    stars. Rounds grow with the logarithm of the number of nodes, and each is
    written to the checkpoint folder. Nulls are left out.
    """
    prepare(links.sparkSession)

    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        joined = both.join(least, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = mark(edges)
    while before[0]:
        edges = tied(tied(edges, larger=True).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), larger=False).checkpoint()
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
