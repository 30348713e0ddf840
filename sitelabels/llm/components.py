"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.frames import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Alternating star steps: first every node hangs its larger neighbours, then
    its smaller ones, on the smallest neighbour. Paths shrink by about half
    each time, until every node hangs on its component's smallest node. Minima
    are aggregated before they are joined back, so that a node with very many
    neighbours is spread over tasks.
    """
    edges = settled(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    seen = None
    while (state := edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = settled(down.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct())
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
