"""Helpers for iterative jobs (PageRank, breadth-first search, tree growing).

Iterative DataFrame jobs grow their lineage by one step per round.  Cutting it
with a *reliable* checkpoint keeps planning time flat and means a lost
executor costs one round of recomputation, not the whole history.  The
checkpoint folder comes from the session (see :mod:`vellum.session`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.session import checkpoint_dir


def cut_lineage(df: DataFrame, keep_partitioning: bool = True) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and return a DataFrame reading it.

    The data is cached first so that computing it and writing the checkpoint
    is a single pass; the cache is released once the checkpoint exists.

    With ``keep_partitioning`` the result keeps ``df``'s partitioning, so
    later joins on the same key do not shuffle again.  A checkpoint records
    the partitioning of the plan that produced it, but an adaptive plan
    reports none, so that materialisation runs with a fixed plan.  Use it
    only for plans whose joins are already co-partitioned or broadcast (the
    fixed plan has no adaptive skew splitting); other state keeps adaptive
    execution and gives up the recorded partitioning.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    if keep_partitioning:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        saved = cached.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    cached.unpersist()
    return saved


def adaptive_cut(df: DataFrame) -> DataFrame:
    """:func:`cut_lineage` keeping adaptive execution (and its skew splitting) for ``df``'s plan."""
    return cut_lineage(df, keep_partitioning=False)


BROADCAST_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Meant for materialised, model-sized tables (tree nodes, per-round
    decisions) joined to every data row: counting them is cheap, and a
    broadcast keeps a hot key (such as the root node holding every row) from
    landing in one task.  Beyond the limit the join is left to the planner.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
