"""Connected groups of a link table, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import stored


def unfinished(links: DataFrame) -> bool:
    """Whether some node still has two links to smaller nodes, or lies between a smaller and a larger one."""
    up = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    down = links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    nodes = up.union(down).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every node of ``links`` (``a``, ``b``) but the roots.

    Alternates two rewrites (Kiveris and others, "Connected components in MapReduce and beyond"):
    each node's larger neighbours are tied to its smallest one, then its smaller ones are, until
    all links lead to a root.  No node's neighbours are ever gathered in one place.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while unfinished(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        large = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large_star")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = stored(small.distinct(), "small_star")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def joined_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The groups in ``roots`` (as ``components`` returns them) joined by more ``links``, without searching the known groups again."""
    if links.isEmpty():
        return roots

    def named(column: str) -> DataFrame:
        return roots.select(F.col("node").alias(column), F.col("root").alias(f"root_{column}"))

    between = links.join(named("a"), "a", "left").join(named("b"), "b", "left")
    more = components(between.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    # Only roots and nodes without a group stand in ``more``.
    moved = roots.join(more.select(F.col("node").alias("root"), F.col("root").alias("new_root")), "root", "left")
    return stored(moved.select("node", F.coalesce("new_root", "root").alias("root")).union(more), "joined_groups")
