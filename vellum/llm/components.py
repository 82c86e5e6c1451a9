"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.frames import saved


def _star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node, then each node's smaller ones, on the smallest.

    ``edges`` has rows (a, b) with a > b.  Minima are aggregated before the
    join, so a node with very many neighbours is never gathered in one place.
    """
    both = edges.union(edges.select("b", "a").toDF("a", "b"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return small.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The connected component of every linked node.

    ``links`` has two integer columns.  Returns (node, component), where the
    component is its smallest node; nodes without a link to another node are
    left out.  It repeats the contraction until the graph is a set of stars.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    while True:
        edges = saved(_star(edges), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
