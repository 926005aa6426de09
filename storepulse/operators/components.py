"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``, integers).

    A component is named by its smallest node. Each round hangs a node's larger
    neighbours, then its smaller ones, on the smallest node next to it, until the
    edges are stars around the components' smallest nodes. Paths shrink
    exponentially, and a node with very many neighbours is only ever summed up or
    joined, never gathered.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b").distinct()))
        seen = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select("n", F.least("n", "m").alias("m"))
        larger = both.join(low, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        smaller = larger.join(low, F.col("a") == F.col("n")).select("a", "b", "m")
        links = materialize(smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(smaller.select("a", "m")).distinct(), "links")
