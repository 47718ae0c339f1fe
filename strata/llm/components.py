"""Connected components of a graph given as an edge table.

Alternates the two star operations of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014): each joins nodes to the least neighbour they know, until every component is a
star around its least node. The edges stay distributed and are stored after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                 .first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every greater neighbour of a node to the least node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                       F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Join a node and its lesser neighbours to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (down.join(least, "a").where("b <> least").select(F.col("b").alias("a"),
                                                             F.col("least").alias("b"))
            .union(least).distinct())


def component_stars(edges: DataFrame) -> DataFrame:
    """(node, component): the least node connected to each node that isn't itself the least.

    ``edges`` has two columns of comparable node ids; loops and repeated edges don't matter.
    """
    edges = stored(edges.toDF("a", "b").where("a <> b").distinct(), "edges")
    before = _signature(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "edges")
        now = _signature(edges)
        if now == before:
            break
        before = now
    return edges.toDF("node", "component")
