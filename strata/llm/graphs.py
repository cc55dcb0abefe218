"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def _nearest(edges: DataFrame) -> DataFrame:
    """Point every node at the smallest node among itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges (``a``, ``b``) with the smallest node that it reaches.

    Returns ``node`` and ``component``. Alternates two steps until nothing changes: every
    node's larger neighbours are hung on its smallest neighbour, then its smaller ones are.
    Edges never multiply, the number of steps grows with the logarithm of the longest path,
    and a node with very many neighbours is only aggregated and joined, never collected.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = None
    while True:
        larger = _nearest(edges).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = materialize(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smaller.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
