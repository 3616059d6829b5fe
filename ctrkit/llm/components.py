"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Name every node's component by the smallest node in it.

    ``edges`` has the columns ``src`` and ``dst`` (any ordered type).  The
    result has one row ``(node, root)`` per node that an edge to another node
    touches; nodes without such an edge are their own component and get no
    row.  Edges with a null end are ignored, repeats do no harm.

    Large-star and small-star steps alternate: each links a node's neighbours
    to the smallest one, so the number of steps grows with the logarithm of a
    component's size, not with its diameter.  A step is one aggregation and
    one join; a hub's neighbours are never gathered into one row.  Both sides of
    a join grow with the edges, so none is broadcast.  Each step is written to
    the shared checkpoint folder.
    """
    edges = materialize(
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root"))
        .distinct(), "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        edges = materialize(_small_star(_large_star(edges)), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("root", "node")).toDF("at", "other")
    least = both.groupBy("at").agg(F.min("other").alias("low"))
    return (both.join(least.select("at", F.least("at", "low").alias("low")).hint("merge"), "at")
            .where("other > at").select(F.col("other").alias("node"), F.col("low").alias("root"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = (edges.join(least.hint("merge"), "node").where("root > low")
             .select(F.col("root").alias("node"), F.col("low").alias("root")))
    return moved.union(least.select("node", "low")).distinct()
