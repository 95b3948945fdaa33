"""Connected components of links between documents, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.rows import written


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Each node's neighbours (the larger ones, or else the others and itself)
    linked to the smallest of its neighbourhood instead."""
    both = edges.union(edges.select("b", "a")) if large else edges
    # Written first, so that the join can split a node with very many links.
    least = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
    if large:
        return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b").distinct()
    moved = both.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.filter("a > m").select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` (longs): each linked node ``a`` that isn't its
    component's smallest, with that one as ``b``.

    Every round is a grouping and a join, so a node with very many links is
    one row of partial minima for each task; the number of rounds grows with
    the logarithm of a component's diameter.  Links to itself count for nothing.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
        edges = written(_stars(_stars(edges, True), False), "links")
