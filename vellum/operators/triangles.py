"""Triangles through the vertices of a graph, and how closely neighbours are linked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.graph import vertex_set
from vellum.operators.iteration import adaptive_cut


def clustering(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, neighbours, triangles, coefficient`` of every vertex of the undirected simple graph.

    Repeated and reciprocal edges count once and self-loops not at all.  The
    coefficient is the share of pairs of neighbours that are linked, null for
    fewer than two neighbours.

    Each link is listed at its end with fewer neighbours.  No vertex then lists
    more than the square root of twice the number of links, hubs included, and
    every triangle is found once, as a common entry of the lists of two linked
    vertices.
    """
    a, b = F.least(src, dst), F.greatest(src, dst)
    links = adaptive_cut(edges.where(F.col(src) != F.col(dst)).select(a.alias("a"), b.alias("b")).distinct())
    ends = links.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = adaptive_cut(ends.groupBy("node").agg(F.count(F.lit(1)).alias("neighbours")))

    def size_of(end: str) -> DataFrame:
        return degrees.select(F.col("node").alias(end), F.struct("neighbours", "node").alias(f"size_{end}"))

    sized = links.join(size_of("a"), "a").join(size_of("b"), "b")
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    listed = sized.select(small["node"].alias("node"), large["node"].alias("other")).groupBy("node").agg(F.collect_list("other").alias("listed"))
    listed = adaptive_cut(listed)
    far = listed.select(F.col("node").alias("other"), F.col("listed").alias("far"))
    pairs = listed.select("node", "listed", F.explode("listed").alias("other")).join(far, "other")
    common = pairs.select("node", "other", F.array_intersect("listed", "far").alias("common")).where(F.size("common") > 0)
    size = F.size("common").cast("long")
    corner = lambda node, count: F.struct(node.alias("node"), count.alias("n"))
    corners = F.concat(
        F.array(corner(F.col("node"), size), corner(F.col("other"), size)),
        F.transform("common", lambda v: corner(v, F.lit(1).cast("long"))),
    )
    triangles = common.select(F.inline(corners)).groupBy("node").agg(F.sum("n").alias("triangles"))
    counted = vertex_set(edges, src, dst).join(degrees, "node", "left").join(triangles, "node", "left").fillna(0, ["neighbours", "triangles"])
    n = F.col("neighbours")
    return counted.select("node", "neighbours", "triangles", F.when(n > 1, 2 * F.col("triangles") / (n * (n - 1))).alias("coefficient"))
