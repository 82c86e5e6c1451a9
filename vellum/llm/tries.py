"""The prefix trie of a set of conversations, with totals for every subtree.

Conversations that begin with the same turns share the nodes of those turns, which
shows how much text need not be processed again.  A node is found by a hash of its
turns, so the trie is built by grouping and never lies in one place.

Totals over subtrees come from a centroid decomposition of the edges to the parents.
In each round every component is split at its centroid: the deepest node whose
subtree holds the same power of two as the whole component.  What lies below the
centroid is added up once and added to all nodes from there to the top of the
component.  All parts that remain hold less than that power of two, so even a chain
of a million turns takes twenty rounds, and all components are split at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.frames import id_of, key_of, saved

ROOT = 0
#: Groups with more than this share of everything are joined by broadcast; there are fewer than twice its inverse.
HOT = 0.001

_NO_IDS = hashlib.sha256(b"").hexdigest()


def _steps(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each conversation and prefix, the empty one included: its node and its parent's."""
    of_conversation = Window.partitionBy("key")
    # The order of role and text decides between turns of equal number.
    in_order = of_conversation.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = turns.select("key", F.length("text").cast("long").alias("chars"), F.row_number().over(in_order).alias("depth"), F.xxhash64("role", "text").alias("said"))
    so_far = of_conversation.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = numbered.withColumn("node", F.bit_xor(F.xxhash64("said", "depth")).over(so_far))
    nodes = nodes.select("key", "depth", "node", F.lag("node", 1, ROOT).over(of_conversation.orderBy("depth")).alias("parent"), "chars")
    roots = ids.select("key", F.lit(0).alias("depth"), F.lit(ROOT).cast("long").alias("node"), F.lit(None).cast("long").alias("parent"), F.lit(0).cast("long").alias("chars"))
    return nodes.unionByName(roots).withColumn("left", F.count("*").over(of_conversation) - F.col("depth"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the sorted ids of each node, of which only the running digest is held."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for at, name in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(name.encode())
            else:
                digest.update(b"," + name.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "ends"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], ["node", "ends"])


def _join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, everything: int) -> DataFrame:
    """Join rows to one row for each group; the few very large groups are sent to the rows instead of the rows to them."""
    hot = F.broadcast(groups.where(F.col(size) > HOT * everything))
    others = rows.join(hot.select(key), key, "left_anti").join(groups.where(F.col(size) <= HOT * everything), key)
    return rows.join(hot, key).unionByName(others)


def _subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str], everything: int) -> DataFrame:
    """The sums of ``values`` over the subtree of each node, by centroid decomposition.

    ``size`` must be the weight of the node's subtree, in which each node weighs
    something.  ``paths`` has the nodes from the root on of each conversation.
    """
    state = nodes.select("node", "conv", "depth", "size", *values, F.lit(ROOT).cast("long").alias("component"))
    added = None
    while True:
        centroid = F.max(F.struct(F.length(F.bin("size")), "depth", "node", "conv", "size"))
        found = state.groupBy("component").agg(centroid.alias("c"), F.min("depth").alias("top"), F.max("size").alias("weight"))
        found = found.select("component", "top", "weight", F.col("c.node").alias("centroid"), F.col("c.depth").alias("low"), F.col("c.conv").alias("key"), F.col("c.size").alias("cut"))
        found = found.join(paths, "key").withColumn("trail", F.slice("path", F.col("top") + 1, F.col("low") - F.col("top") + 1)).drop("key", "path")
        found = saved(found, "trie-centroids")
        placed = _join_groups(state, found, "component", "weight", everything).join(paths.withColumnRenamed("key", "conv"), "conv")
        below = (F.col("depth") >= F.col("low")) & (F.get("path", F.col("low")) == F.col("centroid"))
        above = (F.col("depth") < F.col("low")) & (F.get("trail", F.col("depth") - F.col("top")) == F.col("node"))
        split = saved(
            placed.select(
                "node", "conv", "depth", F.when(above, F.col("size") - F.col("cut")).otherwise(F.col("size")).alias("size"), *values,
                F.when(below, F.get("path", F.col("low") + 1)).otherwise(F.col("component")).alias("component"), "centroid", below.alias("below"),
            ),
            "trie-components",
        )
        totals = split.where("below").groupBy("centroid").agg(*[F.sum(v).alias(v) for v in values])
        more = totals.join(found.select("centroid", "trail"), "centroid").select(F.explode("trail").alias("node"), *values)
        added = more if added is None else added.unionByName(more)
        state = split.where("node != centroid").drop("centroid", "below")
        if state.isEmpty():
            return added.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def build_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, the empty one included.

    Returns one row for each node: ``conv_id`` (the smallest member) and ``depth``,
    which together name it, ``parent_conv_id`` (null for the root), ``n_convs``
    (conversations that begin so), ``n_children``, ``n_leaves`` (nodes without
    children in the subtree), ``saved_tokens`` (characters of the subtree that are
    needed once instead of in each member) and ``ends_sha256`` (of the sorted ids of
    the conversations that end here, joined by commas).

    Turns are put in order, null first, and turns of one number by role and text;
    repeated rows are repeated turns.  Null roles and texts are empty.  Null ids are
    one conversation.  ``ids`` may name conversations without turns too; they end at
    the root.  Without conversations there is no node.  Other columns are ignored.

    The hashes of one conversation's turns must fit into a row, its texts need not.
    Of n nodes, two are taken for one with a probability of about n**2 / 2**65.
    """
    said = turns.select(
        key_of(id_column).alias("key"), F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    known = said.select("key") if ids is None else said.select("key").union(ids.select(key_of(id_column)))
    steps = saved(_steps(said, known.distinct()), "trie-steps")
    paths = steps.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("path")).select("key", F.col("path.node").alias("path"))
    paths = saved(paths, "trie-paths")
    nodes = steps.groupBy("node", "depth", "parent").agg(F.count("*").alias("n_convs"), F.min("key").alias("conv"), F.max("chars").alias("chars"), F.sum("left").alias("size"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    leaf, shared = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("chars")
    nodes = saved(nodes.withColumns({"n_leaves": leaf, "saved_tokens": shared}), "trie-nodes")
    everything = steps.count()
    if not everything:
        totals = nodes.select("node", "n_leaves", "saved_tokens")
    else:
        totals = _subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"], everything)

    ends = steps.where("left = 1").select("node", "key").repartition("node").sortWithinPartitions("node", "key")
    ends = ends.select("node", F.coalesce(id_of("key").cast("string"), F.lit("null")).alias("name")).mapInArrow(_digests, "node long, ends string")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"), "n_children")
    parents = _join_groups(nodes.where("depth > 0").select("node", "parent"), parents, "parent", "n_children", everything).select("node", "parent_conv")
    return (
        nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(parents, "node", "left").join(ends, "node", "left")
        .select(
            id_of("conv").alias(id_column), F.col("depth").cast("long").alias("depth"), id_of("parent_conv").alias(f"parent_{id_column}"),
            "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(_NO_IDS)).alias("ends_sha256"),
        )
    )
