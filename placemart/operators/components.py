"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemart.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for every node that is not itself the smallest.

    ``edges`` has two columns of one type, ``a`` and ``b``; the result has
    ``node`` and ``component``.  Loops and null ends are ignored.  Alternating
    star steps turn each component into a star around its smallest node in a
    logarithmic number of passes, and the edges never grow in number.  Smallest
    neighbours are found by partial aggregates.  The joins that hand them on
    gather the edges of one node, so a node with very many is left to adaptive
    execution, which splits its partition.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialise(edges), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialise(small.select("e.*").where("a <> b").distinct())
