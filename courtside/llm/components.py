"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked ``id`` can reach, as ``component``.

    ``links`` has columns ``a`` and ``b``. In every round each node ties its
    larger neighbours, and then its smaller ones, to the smallest node that it
    knows, until nothing changes. Every round is checkpointed.
    """

    def star(edges: DataFrame) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return edges.join(smallest, "a")

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        tied = star(large)
        own, others = tied.select("a", F.col("m").alias("b")), tied.select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = own.unionByName(others).where("a != b").distinct().checkpoint()
