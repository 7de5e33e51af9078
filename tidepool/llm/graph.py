"""Connected components of a table of links, as a few joins per pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import settle


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that occurs in ``links`` (a, b); component is the smallest id reachable.

    Each pass ties every node to the smallest id next to it, first from its
    larger neighbours and then from its smaller ones, until nothing changes.
    That takes a number of passes that grows with the logarithm of the longest
    chain.  Neighbour lists are never gathered, only their minimum.
    """
    edges = settle(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    mark = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outer = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        outer = settle(outer, "links")
        lowest = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settle(inner.unionByName(lowest.withColumnRenamed("m", "b")).distinct(), "links")
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(ends.select(F.col("component").alias("id"), "component")).distinct()
