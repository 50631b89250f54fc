"""Connected components by alternating large-star and small-star steps.

Each step only needs the smallest neighbour of every node, so a hub with
millions of links is pre-aggregated and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.blocks import stored


def large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest one."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(least.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node.

    ``links`` holds undirected links in its first two columns (long). Returns
    ``node, root`` for every node but the roots; a root is the smallest node of
    its component. Nulls and links of a node with itself are ignored, repeated
    links count once, and no links give no rows.
    """
    x, y = links.columns[:2]
    now = stored(links.where(F.col(x) != F.col(y))
                 .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links")
    seen = None
    while (mark := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = mark
        now = stored(small_star(large_star(now).distinct()).distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
