"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node of
    ``edges`` (columns ``a`` and ``b``, two ids of the same type).

    Edges turn into stars around the smallest node: in each round every node
    ties its larger neighbours, then its smaller ones, to the smallest node
    it sees.  The rounds needed grow with the logarithm of the longest chain.
    Minima are taken before the shuffle, and the joins can split a node with
    very many edges.  Each round is stored, so a lost executor costs one
    round at most."""
    edges = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.filter("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", "low"))
        edges = materialize(small.filter("a <> b").distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
