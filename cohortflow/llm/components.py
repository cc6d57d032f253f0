"""Connected components of a graph that fits no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger, then its
    smaller neighbours are linked to its smallest one. Both keep components as
    they are and turn them into stars around their smallest nodes. A node that
    is its own component's smallest has no row.
    """
    checkpoint_root(links.sparkSession)

    def starred(pairs: DataFrame) -> DataFrame:
        """Link each node's neighbours in ``pairs`` (``a``, ``b``) to the least of them and the node."""
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        return pairs.join(least, "a")

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = starred(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a > b").distinct()
        smaller = starred(larger)
        edges = (
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smaller.select("a", F.col("least").alias("b")))
            .filter("a > b")
            .distinct()
            .checkpoint()
        )
        # Stars: no node is both a larger and a smaller end, and sums stand still.
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
