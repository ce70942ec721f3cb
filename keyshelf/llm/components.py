"""Connected components of a table of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshelf.llm.steps import settled


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest number of its component) for every linked node that is not a root.

    ``links`` holds pairs ``a``, ``b`` of numbers.  Each round ties the larger
    neighbours of a node, then the smaller ones, to the smallest; the number of
    rounds grows with the logarithm of the components' size.
    """
    edges = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    seen = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = settled(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
