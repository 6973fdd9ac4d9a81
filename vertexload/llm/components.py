"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vertexload.llm.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest node) for the undirected
    edges ``a``, ``b``; no column is NULL.

    Every node points to a smaller one or itself. A round links each pair of
    neighbours to the smallest node next to either, once seen from the greater
    side and once from the smaller, until nothing changes: a number of rounds
    that grows with the logarithm of the longest path. The edges of each round
    are written to the shared folder. No task holds a node's whole neighbourhood.
    """
    scratch = Scratch(edges.sparkSession, "components")

    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def size(pairs: DataFrame) -> tuple[int, int]:
        row = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return row[0], int(row[1] or 0)

    pairs = scratch.keep(edges.select("a", "b").where("a <> b").distinct(), "small-0")
    seen, turn = size(pairs), 0
    while True:
        # greater neighbours move to the smallest neighbour
        near = both_ways(pairs)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        # a node and its smaller neighbours move to the smallest of them
        large = scratch.keep(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), f"large-{turn}")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionByName(least.withColumnRenamed("least", "b"))
        pairs, turn = scratch.keep(small.distinct(), f"small-{turn + 1}"), turn + 1
        scratch.drop(f"small-{turn - 1}", f"large-{turn - 1}")
        now = size(pairs)
        if now == seen:
            break
        seen = now
    # now every pair is a node and its component's smallest one
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
