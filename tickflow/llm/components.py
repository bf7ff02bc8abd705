"""Connected components of a link table, without gathering links anywhere.

Distributed union-find: every round hooks each node's neighbours to the
smallest id it knows (large star) and then shortens the paths (small star).
The rounds end when every node points straight at the smallest id of its
component; their number grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``.

    ``component`` is the smallest id reachable from the node. Links may repeat,
    point either way or join a node with itself (which adds nothing); links
    with a null end are left out.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = _fingerprint(edges)
    while seen[0]:
        edges = materialize(_small_star(_large_star(edges)))
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    pointed = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return pointed.union(edges.select("v", "v").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", "low")).distinct()
