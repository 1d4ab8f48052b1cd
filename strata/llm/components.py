"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """The smallest of each node ``a`` and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def _open(edges: DataFrame) -> bool:
    """Whether some node hangs on two others, or on one that hangs on another itself."""
    ends = edges.select("a", F.col("b").alias("above")).unionByName(edges.select(F.col("b").alias("a"), F.lit(None).cast("long").alias("above")).distinct())
    held = ends.groupBy("a").agg(F.count("above").alias("above"), F.count("*").alias("all"))
    return not held.where("above > 1 or (above = 1 and all > 1)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``) for the nodes of ``edges`` (``a``, ``b``); a component is named by its least node.

    Every round hangs each node's neighbours on the smallest of them, first the
    larger neighbours, then the smaller ones. The number of rounds grows with the
    logarithm of the longest path, and no task gathers a node's neighbours.
    """
    current = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while _open(current):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        smaller = larger.join(_least_neighbour(larger), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        current = saved(smaller.where("a <> b").distinct(), "edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
