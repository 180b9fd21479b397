"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import materialize


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b``, which is no other edge's ``a``."""
    ends = edges.selectExpr("inline(array(struct(a AS node, 1 AS up, 0 AS down), struct(b AS node, 0 AS up, 1 AS down)))")
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.filter("up > 1 OR up = 1 AND down = 1").agg(F.count(F.lit(1))).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``) but the least
    one of each component, which names it.

    Alternates between linking every node's larger neighbours and its smaller
    ones to its least neighbour, until only stars are left: a number of rounds
    that grows with the logarithm of the nodes.  Both halves of a round are stored,
    since a plan of the whole round would repeat the first half several times.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges = materialize(edges, "component-edges")
    while not _are_stars(edges):
        both = edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = materialize(larger, "component-edges")
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.union(least).distinct(), "component-edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
