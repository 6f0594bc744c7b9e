"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.tables import saved


def _pull(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    Either only the greater neighbours move, or (``smaller_only``) the node
    moves together with its smaller ones.
    """
    pairs = edges if smaller_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = pairs.join(least.hint("merge"), "a")  # as many rows as nodes: not to be gathered and broadcast
    if smaller_only:
        moved = (moved.select(F.explode(F.array("a", "b")).alias("node"), "least"))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("node"), "least")
    return moved.where("node > least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge to another.

    ``edges`` has long columns ``a`` and ``b``; loops, repeats and nulls have no
    effect.  Neighbours are linked to ever smaller nodes until every component is a star, each
    step written to the shared folder, so the number of steps grows with the
    logarithm of the nodes and no component is gathered in one place.
    """
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "components")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        links = saved(_pull(_pull(links, smaller_only=False), smaller_only=True), "components")
