"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.frames import checkpointed, shuffles_freed


def _all_stars(edges: DataFrame) -> bool:
    """True when every ``a`` has one edge and no ``b`` is an ``a`` too."""
    with shuffles_freed(edges.sparkSession):
        ends = edges.selectExpr("a as node", "1 as out", "0 as into").union(edges.selectExpr("b", "0", "1"))
        return (ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
                .where("out > 1 or (out = 1 and into = 1)").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the least node of its component.

    Alternates large-star and small-star steps: each links neighbours to the
    least node around, until every component is a star.  That takes a number of
    rounds logarithmic in the component's size, and a node with very many
    neighbours is only ever aggregated or joined, never gathered.

    Returns ``node`` and ``root``, for every node that has an edge to another.
    """
    edges = checkpointed(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(edges):
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        edges = checkpointed(small)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
