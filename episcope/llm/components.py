"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.storage import saved


def are_stars(edges: DataFrame) -> bool:
    """Whether each `a` has one `b`, and no `b` is an `a`: each `b` is then the root of its component."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    tied = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return tied.filter("up > 1 or (up = 1 and least = 0)").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """For links between long ids `a` and `b`, every linked id (`node`) and the least id it is connected with (`root`).

    Each round ties the neighbours of a node to the least of them, first those above the node, then those below, so
    the number of rounds grows with the logarithm of the longest path. Only minima are gathered by node; a node with
    many neighbours is one row there. Links that are stars already take no round. Roots are rows of their own component.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    while not are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        above = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
        edges = saved(below.union(least.select("a", "least")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def hubs(links: DataFrame) -> DataFrame:
    """For links between long ids `a` and `b`, every linked id (`node`) and a much linked one near it (`root`).

    Ids with one root are connected, but connected ones may have several roots. It takes two steps towards more links,
    without a round, and is enough where classes only save work.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    known = both.groupBy("a").agg(F.count("*").alias("links"))
    near = both.join(known.withColumnRenamed("a", "b"), "b").select("a", "links", "b").union(known.select("a", "links", "a"))
    step = near.groupBy("a").agg(F.max(F.struct("links", "b"))["b"].alias("b"))
    return step.join(step.select(F.col("a").alias("b"), F.col("b").alias("root")), "b").select(F.col("a").alias("node"), "root")
