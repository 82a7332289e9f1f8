"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.sources.scratch import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger end has one edge and is no other edge's smaller end."""
    ends = edges.select("hi", F.lit(1).alias("above")).union(edges.select("lo", F.lit(0)))
    nodes = ends.groupBy("hi").agg(F.sum("above").alias("above"), F.count("*").alias("all"))
    return nodes.where("above > 1 or above = 1 and all > 1").isEmpty()


def _least(edges: DataFrame, node: str, other: str) -> DataFrame:
    """The smallest neighbour of every node.

    It is stored, since Spark splits a hot node's edges over tasks only in a
    join of plain tables, not in one that still aggregates a side.
    """
    return stored(edges.groupBy(node).agg(F.min(other).alias("least")), "smallest-neighbours")


def components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """Each ``node`` of ``edges`` with its ``root``, the smallest node it is connected with.

    Alternates two steps until only stars are left.  In the first every node hands
    its larger neighbours to its smallest one, in the second its smaller ones.
    The graph turns into stars around the roots within a few rounds, and never
    grows.  Each step is stored, so a lost executor costs one step at most.
    """
    edges = edges.select(F.greatest(first, second).alias("hi"), F.least(first, second).alias("lo")).where("hi <> lo")
    edges = stored(edges.distinct(), "edges")
    while not _are_stars(edges):
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        large = (
            both.join(_least(both, "node", "other"), "node")
            .where("other > node")
            .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo"))
            .distinct()
        )
        large = stored(large, "larger-neighbours")
        small = large.join(_least(large, "hi", "lo"), "hi").select(
            F.explode(F.array(F.struct("hi", "least"), F.struct(F.col("lo").alias("hi"), "least"))).alias("edge")
        )
        edges = stored(small.select("edge.hi", F.col("edge.least").alias("lo")).where("hi <> lo").distinct(), "edges")
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(roots)
