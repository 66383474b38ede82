"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.llm.common import saved


def _towards_least(edges: DataFrame) -> DataFrame:
    """Point every neighbour of a node above it at the least node that the node knows."""
    both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
    return both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").where("a <> b").distinct()


def _lower_side(edges: DataFrame) -> DataFrame:
    """Point a node and its lower neighbours at the least of these neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").selectExpr("b AS a", "m AS b").where("a <> b")
    return moved.unionByName(least.selectExpr("a", "m AS b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from every node that has an edge.

    ``edges`` has columns ``a`` and ``b`` (long).  Returns ``node`` and
    ``component``, one row per node with an edge to another one.  Both
    contractions keep the components and shrink every path; the loop ends when a
    round changes nothing, which is when every node points at its component's
    least node.  Minimums are aggregated before the shuffle, so a node with very
    many edges is no burden.  Every round is written to the shared checkpoint
    folder.
    """
    current = saved(edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a <> b").distinct())
    before = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return current.selectExpr("a AS node", "b AS component").unionByName(
                current.selectExpr("b AS node", "b AS component").distinct()
            )
        before = mark
        current = saved(_lower_side(_towards_least(current)))
