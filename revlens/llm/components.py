"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import written


def to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    With ``larger_only`` a node keeps to its larger neighbours, which keeps the
    graph connected; otherwise edges point from the larger to the smaller node
    and all of a node's smaller neighbours are linked, as is the node itself.
    """
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = edges.join(least, "a")
    if larger_only:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = least.select("a", F.col("low").alias("b"))
        linked = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node, root``: the smallest node that each linked node can reach.

    ``edges`` has two columns of one orderable type. Two star operations take
    turns (Kiveris et al., 2014) until every component is a star around its
    smallest node; each turn is written to the shared scratch folder. Nodes
    without an edge to another node do not appear.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    seen = None
    while True:
        edges = written(to_smallest(to_smallest(edges, larger_only=True), larger_only=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = now
