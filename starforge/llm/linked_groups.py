"""Connected groups of linked nodes, by grouped minima and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.work_tables import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Each node hangs its larger (or else its other) neighbours on its smallest neighbour, or on itself.

    edges has two columns of node ids, low < high.
    """
    both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high"))) if larger else edges.select(F.col("high").alias("low"), F.col("low").alias("high"))
    both = both.toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("m"))
    joined = both.join(least, "node")
    moved = joined.where("near > node") if larger else joined
    out = moved.select(F.col("m").alias("low"), F.col("near").alias("high"))
    if not larger:
        out = out.unionByName(least.select(F.col("m").alias("low"), F.col("node").alias("high")))
    return out.where("low < high").distinct()


def _tangled(edges: DataFrame) -> bool:
    """Whether some node hangs on two others, or hangs on one and holds one itself."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
                                         F.struct(F.col("low").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.where("hangs > 1 or hangs = 1 and holds = 1").limit(1).count() > 0


def linked_groups(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that links (low, high), low < high, connect each node with.

    Nodes without links are left out.  Neighbours are hung on ever smaller nodes until every
    group is one star; the number of turns grows with the logarithm of a group's width.
    """
    edges = stored(edges.select("low", "high").distinct(), "links")
    while _tangled(edges):
        edges = stored(_stars(stored(_stars(edges, True), "links"), False), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
