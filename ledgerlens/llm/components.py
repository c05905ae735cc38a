"""Connected components by alternating large-star and small-star steps.

Both steps only rewire edges towards the smallest neighbour, so the number of
edges never grows, and a node that touches a third of the graph is a minimum
(combined before the shuffle) and an equi-join that adaptive execution splits.
Only DataFrame operations are used; nothing is gathered on the driver but one
count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("_low"))
    least = least.select(F.col("node").alias("_node"), F.least("node", "_low").alias("_root"))
    up = both.where(F.col("low") > F.col("node"))
    return (up.join(least, up["node"] == least["_node"])
            .select(F.col("low").alias("node"), F.col("_root").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("low").alias("_root"))
    roots = least.select(F.col("node").alias("_node"), "_root")
    moved = (edges.join(roots, edges["node"] == roots["_node"])
             .where(F.col("low") != F.col("_root"))
             .select(F.col("low").alias("node"), F.col("_root").alias("low")))
    return moved.unionByName(least.select("node", F.col("_root").alias("low"))).distinct()


def _unfinished(links: DataFrame) -> int:
    """Nodes that have two smaller neighbours, or one while being another's: none once all components are stars."""
    ends = links.select(F.col("node").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("x"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    seen = ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where(F.col("up") + F.when(F.col("up") > 0, F.col("down")).otherwise(0) > 1).count()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of an undirected edge table with its component's smallest node.

    Returns ``node, component``.  Edges with a null end and self-loops are
    ignored; repeated edges count once; nodes without an edge are absent.  An
    empty table gives an empty result.
    """
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    links = stored(links, "links")
    while _unfinished(links):
        links = stored(_small_star(stored(_large_star(links), "links")), "links")
    found = links.select("node", F.col("low").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
