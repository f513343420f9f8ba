"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with the lowest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its lowest connected node, for every node of
    ``edges`` (a, b). Loops are allowed; a node needs an edge to be listed.

    Edges are redirected, in turn, from larger neighbours and from smaller
    ones to the lowest known node, until each component is a star around its
    lowest node. That takes few steps even for long chains, and no step needs
    a node's neighbours in one place.
    """
    pair = edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    stars = stored(pair.distinct(), "edges")
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outer = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        loops = stars.where("a = b")
        outer = outer.union(loops).distinct()
        low = _lowest(outer)
        inner = outer.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        inner = inner.union(low.select("a", F.col("low").alias("b"))).distinct()
        following = stored(inner, "edges")
        # The same edges as before: every component is a star.
        if not following.exceptAll(stars).take(1) and not stars.exceptAll(following).take(1):
            break
        stars = following
    return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
