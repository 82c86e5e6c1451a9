"""Jobs over raw binary edge files stored as blocks of bytes.

Each block holds consecutive 8-byte records of two big-endian signed 32-bit
ints ``(src, dst)``; a torn record at the end of a file is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.graph import pagerank
from vellum.session import fresh_dir
from vellum.sources.binary import decode_blocks
from vellum.sources.delimited import write_delimited
from vellum.sources.tables import read_table

EDGE_RECORD = (("src", "i4"), ("dst", "i4"))


def edge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_blocks(read_table(spark, data_dir, "edge_blocks"), EDGE_RECORD, "big")


def edge_block_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per complete record: ``file_name, record_no, src, dst``."""
    return edge_records(spark, data_dir)


def pagerank_binary_job(spark: SparkSession, data_dir: str, snapshots: tuple[int, ...] = (10, 25, 50), k: int = 10) -> DataFrame:
    """Top ``k`` PageRank vertices after 10, 25 and 50 rounds of the decoded edge file.

    Vertices are every id from 0 to the largest id in any record, so unused
    ids count in N; rank of vertices without out-edges is lost.  Each
    snapshot's top list is also written as text.
    """
    edges = edge_records(spark, data_dir).select("src", "dst")
    top_id = edges.agg(F.greatest(F.max("src"), F.max("dst"))).first()[0]
    if top_id is None:
        return spark.createDataFrame([], "iterations int, node_id int, score double")
    vertices = spark.range(0, int(top_id) + 1).select(F.col("id").cast("int").alias("node"))
    _, saved = pagerank(edges, vertices=vertices, iterations=max(snapshots), dangling="drop", snapshots=snapshots)
    out = fresh_dir(spark, "pagerank_binary")
    tops = []
    for rounds in snapshots:
        top = (
            saved[rounds]
            .orderBy(F.col("rank").desc(), F.col("node").asc())
            .limit(k)
            .select(F.lit(rounds).alias("iterations"), F.col("node").cast("int").alias("node_id"), F.col("rank").alias("score"))
        )
        write_delimited(top.select("node_id", "score"), f"{out}/top_{rounds}", sep="\t", quote=None, files=1)
        tops.append(top)
    result = tops[0]
    for top in tops[1:]:
        result = result.unionByName(top)
    return result
