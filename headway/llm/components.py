"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import materialize


def _hang_on_least(links: DataFrame, only_larger: bool) -> DataFrame:
    """Links every neighbour of a node, or the node itself, to the least node around it.

    ``links`` has each link once per node it is seen from, as ``node`` and ``other``.
    The least neighbour is an aggregate that combines before the shuffle, so a
    node with very many links is no burden.
    """
    least = links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    joined = links.join(least, "node")
    if only_larger:
        return joined.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return (joined.select(F.col("other").alias("a"), F.col("least").alias("b"))
            .union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).where("a <> b"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least ID reachable) of every node of ``links`` (two columns of longs).

    Alternates two steps until nothing changes: all larger neighbours of a node
    move to its least neighbour, then all smaller ones do. The number of rounds
    grows with the logarithm of the longest chain. Each round is written out, so a
    lost executor costs one round at most.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    edges = materialize(edges, "links")
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = seen
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        larger = _hang_on_least(both, only_larger=True).distinct()
        down = larger.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where(
            "node <> other")
        edges = materialize(_hang_on_least(down, only_larger=False).select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
