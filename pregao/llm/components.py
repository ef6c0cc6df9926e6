"""Connected components of an edge table, by joins and minimum aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is its smallest node.

    Each round points the neighbours of every node at the smallest of them, once for the larger
    and once for the smaller neighbours, until nothing changes: a number of rounds that grows with
    the logarithm of the longest chain. No node's neighbours are ever gathered in one place.
    """

    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    def saved(e: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        """The edges as stored, and their number and sum of hashes, taken while they were written."""
        found, seen = scratch.save_measured(e, f"{name}-{step}", F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        return found, seen

    first = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    current, now = saved(first, step)
    while now != before:
        before, step = now, step + 1
        both = current.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(current.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = both.join(least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        small = large.join(least(large), "u")
        small = small.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(small.select(F.col("u").alias("a"), F.col("m").alias("b")))
        current, now = saved(small.where("a <> b").distinct(), step)
        scratch.drop(f"{name}-{step - 1}")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
