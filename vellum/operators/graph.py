"""Graph analytics over edge-list DataFrames.

A graph is an ``edges(src, dst[, weight])`` DataFrame; vertices are the edge
ends unless a vertex table is passed.  Degree-style measures are single
aggregations: each edge is emitted once per end with ``inline`` and summed per
vertex, so one shuffle (with map-side combining, which absorbs hot vertices)
replaces the usual two aggregations and a join.

Iterative algorithms (PageRank, multi-source BFS) keep their state in
DataFrames partitioned by vertex and join it with an edge table partitioned
by source, so each round shuffles only the aggregated messages.  Sources with
an outsized out-degree are split off: their few states are broadcast (their
number is bounded by construction) and their edges stay spread across all
tasks, so one hub never lands in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.functions.hashing import uniform
from vellum.operators.iteration import cut_lineage


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# --- vertex sets and degrees -------------------------------------------------


def vertex_set(edges: DataFrame, src: str = "src", dst: str = "dst", name: str = "node") -> DataFrame:
    """Distinct edge ends."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias(name)).distinct()


def weighted_degrees(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    nodes: str = "all",
) -> DataFrame:
    """``(node, in_weight, out_weight, total_weight)`` with 64-bit sums.

    ``nodes="all"`` lists every edge end; ``nodes="targets"`` only vertices
    with an incoming edge.  Missing directions count 0.
    """
    w = F.col(weight).cast("long")
    zero = F.lit(0).cast("long")
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col(dst).alias("node"), w.alias("i"), zero.alias("o"), F.lit(True).alias("t")),
                F.struct(F.col(src).alias("node"), zero.alias("i"), w.alias("o"), F.lit(False).alias("t")),
            )
        )
    )
    per_node = ends.groupBy("node").agg(
        F.sum("i").alias("in_weight"), F.sum("o").alias("out_weight"), F.max("t").alias("_target")
    )
    if nodes == "targets":
        per_node = per_node.where(F.col("_target"))
    elif nodes != "all":
        raise ValueError("nodes must be 'all' or 'targets'")
    return per_node.select(
        "node", "in_weight", "out_weight", (F.col("in_weight") + F.col("out_weight")).alias("total_weight")
    )


def degree_leaders(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    min_weight: int = 5,
    nodes: str = "targets",
) -> DataFrame:
    """The vertices with the largest weighted in-, out- and total degree.

    Rows equal in all three columns are removed first (the same pair with
    another weight stays), then edges lighter than ``min_weight`` (or with a
    null weight).  Output ``(v, d, c)`` with ``c`` in ``i``, ``o``, ``t``;
    ties go to the smallest vertex id in the id column's own order.
    """
    kept = edges.select(src, dst, weight).dropDuplicates().where(F.col(weight) >= F.lit(min_weight))
    degrees = weighted_degrees(kept, src, dst, weight, nodes)
    long = degrees.select(
        F.inline(
            F.array(
                F.struct(F.lit("i").alias("c"), F.col("in_weight").alias("d"), F.col("node").alias("v")),
                F.struct(F.lit("o").alias("c"), F.col("out_weight").alias("d"), F.col("node").alias("v")),
                F.struct(F.lit("t").alias("c"), F.col("total_weight").alias("d"), F.col("node").alias("v")),
            )
        )
    )
    best = long.groupBy("c").agg(F.min(F.struct((-F.col("d")).alias("nd"), F.col("v"))).alias("b"))
    return best.select(F.col("b.v").alias("v"), (-F.col("b.nd")).alias("d"), "c")


def in_weight(edges: DataFrame, dst: str = "dst", weight: str = "weight") -> DataFrame:
    """``(node, weight_sum)``: total weight received per target; no filter or de-duplication."""
    return edges.groupBy(F.col(dst).alias("node")).agg(F.sum(F.col(weight).cast("long")).alias("weight_sum"))


def out_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, out_degree)`` for every edge end, zero for vertices that only receive."""
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col(src).alias("node"), F.lit(1).cast("long").alias("n")),
                F.struct(F.col(dst).alias("node"), F.lit(0).cast("long").alias("n")),
            )
        )
    )
    return ends.groupBy("node").agg(F.sum("n").alias("out_degree"))


def degree_difference(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, diff)``: out-degree minus in-degree; parallel edges count, a self-loop adds 0."""
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col(src).alias("node"), F.lit(1).cast("long").alias("d")),
                F.struct(F.col(dst).alias("node"), F.lit(-1).cast("long").alias("d")),
            )
        )
    )
    return ends.groupBy("node").agg(F.sum("d").alias("diff"))


def value_histogram(df: DataFrame, column: str, name: str = "vertex_count") -> DataFrame:
    """Number of rows per distinct value of ``column``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def degree_summary(edges: DataFrame, src: str = "src", dst: str = "dst", directed: bool = True) -> DataFrame:
    """One row: vertex and edge counts, min, max and mean degree.

    degree(v) counts both ends, so a self-loop adds 2.  The mean is E/V when
    ``directed`` and 2E/V otherwise.
    """
    ends = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("node"))
    deg = ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    summary = deg.agg(
        F.count(F.lit(1)).alias("vertex_count"),
        (F.sum("degree") / 2).cast("long").alias("edge_count"),
        F.min("degree").alias("min_degree"),
        F.max("degree").alias("max_degree"),
    )
    factor = 1.0 if directed else 2.0
    return summary.select(
        "vertex_count",
        "edge_count",
        "min_degree",
        "max_degree",
        F.try_divide(F.lit(factor) * F.col("edge_count"), F.col("vertex_count").cast("double")).alias("avg_degree"),
    )


def drop_reciprocal(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Drop self-loops and repeats; of a reciprocal pair keep only ``(min, max)``.

    A one-way edge keeps its direction even when ``src > dst``.  The pair is
    grouped on ``(least, greatest)`` and its smallest ``(src, dst)`` kept,
    which is the lower-to-higher edge whenever both directions exist.
    Idempotent.
    """
    lo, hi = F.least(F.col(src), F.col(dst)), F.greatest(F.col(src), F.col(dst))
    picked = (
        edges.where(F.col(src) != F.col(dst))
        .groupBy(lo.alias("_lo"), hi.alias("_hi"))
        .agg(F.min(F.struct(F.col(src).alias("s"), F.col(dst).alias("d"))).alias("_e"))
    )
    return picked.select(F.col("_e.s").alias(src), F.col("_e.d").alias(dst))


# --- message passing along edges ---------------------------------------------------


@dataclass
class EdgeIndex:
    """Edges laid out for repeated joins with per-vertex state.

    ``light`` holds edges of ordinary sources, hash-partitioned by ``src``
    like the state, so the join needs no shuffle.  ``heavy`` holds edges of
    the few sources whose out-degree exceeds ``threshold``; it is spread by
    ``dst`` and joined with a broadcast of those sources' state.  At most
    ``edges / threshold`` sources can be heavy, which bounds the broadcast.
    """

    light: DataFrame
    heavy: DataFrame
    heavy_ids: DataFrame
    partitions: int
    value_cols: tuple[str, ...]

    def release(self) -> None:
        for df in (self.light, self.heavy, self.heavy_ids):
            df.unpersist()


def index_edges(edges: DataFrame, value_cols: tuple[str, ...] = (), partitions: int | None = None, threshold: int | None = None) -> EdgeIndex:
    """Split and lay out ``edges(src, dst, *value_cols)`` for message passing."""
    partitions = partitions or _shuffle_partitions(edges)
    stats = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
    total = stats.agg(F.sum("_deg")).first()[0] or 0
    if threshold is None:
        threshold = max(100_000, total // (4 * partitions) + 1)
    heavy_ids = stats.where(F.col("_deg") > F.lit(threshold)).select(F.col("src").alias("hid"))
    heavy_ids = heavy_ids.persist(StorageLevel.MEMORY_AND_DISK)
    heavy_count = heavy_ids.count()
    stats.unpersist()
    cols = ["src", "dst", *value_cols]
    if heavy_count:
        tagged = edges.join(F.broadcast(heavy_ids), edges["src"] == heavy_ids["hid"], "left")
        light = tagged.where(F.col("hid").isNull()).select(*cols)
        heavy = tagged.where(F.col("hid").isNotNull()).select(*cols).repartition(partitions, "dst")
    else:
        light = edges.select(*cols)
        heavy = edges.select(*cols).limit(0)
    light = cut_lineage(light.repartition(partitions, "src"))
    heavy = cut_lineage(heavy)
    return EdgeIndex(light, heavy, heavy_ids, partitions, tuple(value_cols))


def spread(index: EdgeIndex, state: DataFrame, node: str = "node") -> DataFrame:
    """Join per-vertex state to the out-edges of each vertex.

    Returns the edge rows (``src``, ``dst``, edge values) with the state's
    columns of their source.  ``state`` must be partitioned by ``node``.
    """
    # A hash join on the co-partitioned sides: no shuffle and no sort of the edges.
    light = index.light.join(state.hint("shuffle_hash"), index.light["src"] == state[node], "inner").drop(node)
    hot_state = state.join(F.broadcast(index.heavy_ids), state[node] == index.heavy_ids["hid"], "left_semi")
    heavy = index.heavy.join(F.broadcast(hot_state), index.heavy["src"] == hot_state[node], "inner").drop(node)
    return light.unionByName(heavy)


# --- PageRank ----------------------------------------------------------------------


def pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    damping: float = 0.85,
    iterations: int = 10,
    dangling: str = "drop",
    snapshots: tuple[int, ...] = (),
    src: str = "src",
    dst: str = "dst",
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """PageRank by synchronous rounds: ``r'(v) = (1 - d)/N + d * sum r(u)/outdeg(u)``.

    Every edge row counts, so parallel edges carry proportionally more rank
    and self-loops keep their share.  With ``dangling="drop"`` rank held by
    vertices without out-edges is lost (ranks sum to at most 1); with
    ``"redistribute"`` it is spread evenly over all N vertices each round.
    ``vertices`` (column ``node``) defaults to the edge ends; pass a larger
    set, such as every id up to the maximum, to count unused ids in N.

    Returns the final ranks ``(node, rank)`` and the ranks after each round
    listed in ``snapshots``.  State is checkpointed every round.
    """
    if dangling not in ("drop", "redistribute"):
        raise ValueError("dangling must be 'drop' or 'redistribute'")
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    nodes = vertex_set(e) if vertices is None else vertices.select("node").distinct()
    partitions = _shuffle_partitions(e)
    # Parallel edges collapse to one row with a multiplicity; each row carries
    # its share of the source's rank.
    multi = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    outdeg = multi.groupBy("src").agg(F.sum("m").alias("outdeg"))
    shares = multi.join(outdeg, "src").select("src", "dst", (F.col("m") / F.col("outdeg")).alias("share"))
    index = index_edges(shares, ("share",), partitions)

    has_out = outdeg.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    verts = nodes.join(has_out, "node", "left").select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    verts = cut_lineage(verts.repartition(partitions, "node"))
    n = verts.count()
    if n == 0:
        empty = verts.select("node", F.lit(0.0).alias("rank")).limit(0)
        return empty, {k: empty for k in snapshots}
    base = (1.0 - damping) / n
    ranks = cut_lineage(verts.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    saved: dict[int, DataFrame] = {}
    for round_no in range(1, iterations + 1):
        msgs = spread(index, ranks.select("node", "rank"))
        sums = msgs.groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("s"))
        incoming = F.coalesce(F.col("s"), F.lit(0.0))
        if dangling == "redistribute":
            lost = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
            incoming = incoming + lost / F.lit(float(n))
        nxt = verts.join(sums.hint("shuffle_hash"), verts["node"] == sums["dst"], "left").select(
            "node", "has_out", (F.lit(base) + F.lit(damping) * incoming).alias("rank")
        )
        ranks = cut_lineage(nxt)
        if round_no in snapshots:
            saved[round_no] = ranks.select("node", "rank")
    index.release()
    return ranks.select("node", "rank"), saved


# --- breadth-first search ---------------------------------------------------------

_WORD = 64


def sample_sources(nodes: DataFrame, count: int, seed: int = 7) -> DataFrame:
    """``count`` vertices drawn uniformly without replacement (all if fewer).

    Each vertex gets a seeded hash-derived key and the smallest keys win, a
    per-partition top-k with a bounded merge.
    """
    keyed = nodes.select("node", uniform(seed, "node").alias("_u"))
    return keyed.orderBy("_u", "node").limit(count).select("node")


def _bits(index: str, word: int) -> Column:
    """The one-bit mask of source ``index`` within 64-bit word ``word`` (0 in other words)."""
    return F.expr(
        f"CASE WHEN CAST({index} DIV {_WORD} AS INT) = {word} "
        f"THEN shiftleft(CAST(1 AS BIGINT), CAST({index} % {_WORD} AS INT)) ELSE CAST(0 AS BIGINT) END"
    )


def dense_index(df: DataFrame, key: str, name: str = "index") -> DataFrame:
    """Number the distinct rows of ``df`` 0..n-1 in ``key`` order within hash buckets.

    Rows are numbered inside hash buckets (one window per bucket) and each
    bucket is offset by the sizes of the buckets before it, taken from a table
    with one row per bucket.  No step sees more than one bucket's rows.
    """
    buckets = _shuffle_partitions(df)
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    local = tagged.withColumn("_r", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_bucket")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_r")).cast("long").alias(name))


def bfs_distance_stats(
    edges: DataFrame,
    sources: DataFrame,
    src: str = "src",
    dst: str = "dst",
    batch: int = 1024,
    max_rounds: int | None = None,
) -> dict[str, float | int | None]:
    """Hop distances from each source to every vertex it reaches, summarised.

    Multi-source BFS with one bit per source (Then et al., VLDB 2015):
    each round ORs the frontier bits of every vertex into its out-neighbours,
    so a round costs one pass over the edges however many sources share it.
    Sources are processed ``batch`` at a time.  Returns the number of
    sources, the number of (source, reached vertex) pairs with distance >= 1,
    the sum and the maximum of those distances.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst")).distinct()
    index = index_edges(e, (), _shuffle_partitions(e))
    numbered = cut_lineage(dense_index(sources.select("node").distinct(), "node", "_b"))
    total_sources = numbered.count()
    pairs, dist_sum, diameter = 0, 0, 0
    for start in range(0, total_sources, batch):
        size = min(batch, total_sources - start)
        words = (size + _WORD - 1) // _WORD
        part = numbered.where((F.col("_b") >= start) & (F.col("_b") < start + size)).select(
            "node", (F.col("_b") - start).alias("_i")
        )
        masks = [F.bit_or(_bits("_i", w)).alias(f"v{w}") for w in range(words)]
        state = part.groupBy("node").agg(*masks).repartition(index.partitions, "node")
        state = cut_lineage(state.select("node", *[F.col(f"v{w}") for w in range(words)], *[F.col(f"v{w}").alias(f"f{w}") for w in range(words)]))
        depth = 0
        while max_rounds is None or depth < max_rounds:
            depth += 1
            active = F.lit(False)
            for w in range(words):
                active = active | (F.col(f"f{w}") != 0)
            front = state.where(active).select("node", *[f"f{w}" for w in range(words)])
            msgs = spread(index, front)
            reach = msgs.groupBy("dst").agg(*[F.bit_or(f"f{w}").alias(f"r{w}") for w in range(words)])
            joined = state.join(reach.hint("shuffle_hash"), state["node"] == reach["dst"], "full_outer")
            cols = [F.coalesce(state["node"], reach["dst"]).alias("node")]
            for w in range(words):
                seen = F.coalesce(state[f"v{w}"], F.lit(0).cast("long"))
                new = F.coalesce(reach[f"r{w}"], F.lit(0).cast("long")).bitwiseAND(F.bitwise_not(seen))
                cols += [seen.bitwiseOR(new).alias(f"v{w}"), new.alias(f"f{w}")]
            state = cut_lineage(joined.select(*cols).repartition(index.partitions, "node"))
            newly = sum((F.bit_count(f"f{w}").cast("long") for w in range(words)), F.lit(0).cast("long"))
            found = state.agg(F.sum(newly).alias("n")).first()["n"] or 0
            if found == 0:
                break
            pairs += found
            dist_sum += found * depth
            diameter = max(diameter, depth)
    index.release()
    return {
        "sources": total_sources,
        "reachable_pairs": pairs,
        "distance_sum": dist_sum,
        "diameter": diameter,
    }


def path_metrics(edges: DataFrame, sources: DataFrame | None = None, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row: ``sources, reachable_pairs, diameter, avg_path_length``.

    With every vertex as a source the diameter is exact and the mean is over
    all reachable ordered pairs of different vertices; with sampled sources
    the diameter is a lower bound and the mean an estimate.  Unreachable
    pairs are ignored; with no reachable pair the diameter is 0 and the mean
    null.
    """
    spark = edges.sparkSession
    if sources is None:
        sources = vertex_set(edges, src, dst)
    stats = bfs_distance_stats(edges, sources, src, dst)
    mean = stats["distance_sum"] / stats["reachable_pairs"] if stats["reachable_pairs"] else None
    schema = T.StructType(
        [
            T.StructField("sources", T.LongType()),
            T.StructField("reachable_pairs", T.LongType()),
            T.StructField("diameter", T.IntegerType()),
            T.StructField("avg_path_length", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(stats["sources"], stats["reachable_pairs"], stats["diameter"], mean)], schema)
