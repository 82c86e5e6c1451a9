"""Weighted message graph jobs (mailboxes as string ids, message counts as weights).

Vertex ids are compared as exact strings, so ``'017'`` and ``'17'`` differ
and ``'10'`` sorts before ``'2'``.  Rows whose weight did not parse carry a
null weight; jobs that sum weights set them aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.functions.columns import rescale
from vellum.operators.graph import degree_leaders, in_weight, out_degrees, weighted_degrees
from vellum.session import fresh_dir
from vellum.sources.delimited import read_delimited, write_delimited
from vellum.sources.tables import read_table


def mail_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_edges")


MAIL_IN_DEGREE_SQL = """
SELECT dst AS node, CAST(sum(weight) AS BIGINT) AS weight_sum
FROM mail_edges WHERE weight IS NOT NULL GROUP BY dst
"""


def mail_in_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total weight received per mailbox, written as tab-separated text.

    Rows with a null weight are written to a quarantine folder and count
    nowhere.  Returns the written result read back.
    """
    out = fresh_dir(spark, "mail_in_degree")
    edges = mail_edges(spark, data_dir)
    edges.where(F.col("weight").isNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    result = in_weight(edges.where(F.col("weight").isNotNull()), "dst", "weight")
    write_delimited(result, f"{out}/result", sep="\t", quote=None)
    schema = T.StructType([T.StructField("node", T.StringType()), T.StructField("weight_sum", T.LongType())])
    return read_delimited(spark, f"{out}/result", schema, sep="\t", quote=None)


def _leaders_sql(nodes_all: bool) -> str:
    node_filter = "" if nodes_all else "WHERE in_d > 0 OR has_in"
    return f"""
WITH kept AS (SELECT DISTINCT src, dst, weight FROM mail_edges WHERE weight >= 5),
ends AS (
  SELECT dst AS v, CAST(weight AS BIGINT) AS i, CAST(0 AS BIGINT) AS o, TRUE AS has_in FROM kept
  UNION ALL
  SELECT src AS v, CAST(0 AS BIGINT) AS i, CAST(weight AS BIGINT) AS o, FALSE AS has_in FROM kept),
deg AS (SELECT v, sum(i) AS in_d, sum(o) AS out_d, bool_or(has_in) AS has_in FROM ends GROUP BY v),
nodes AS (SELECT v, in_d, out_d, in_d + out_d AS t_d FROM deg {node_filter}),
ranked AS (
  SELECT v, in_d AS d, 'i' AS c FROM nodes UNION ALL
  SELECT v, out_d AS d, 'o' AS c FROM nodes UNION ALL
  SELECT v, t_d AS d, 't' AS c FROM nodes)
SELECT v, CAST(d AS BIGINT) AS d, c FROM (
  SELECT *, row_number() OVER (PARTITION BY c ORDER BY d DESC, v ASC) AS rn FROM ranked) x
WHERE rn = 1
"""


DEGREE_LEADERS_SQL = _leaders_sql(nodes_all=False)
DEGREE_LEADERS_ALL_VERTICES_SQL = _leaders_sql(nodes_all=True)

_LEADERS_SCHEMA = T.StructType(
    [T.StructField("v", T.StringType()), T.StructField("d", T.LongType()), T.StructField("c", T.StringType())]
)


def _leaders_job(spark: SparkSession, data_dir: str, nodes: str, name: str) -> DataFrame:
    leaders = degree_leaders(mail_edges(spark, data_dir), "src", "dst", "weight", min_weight=5, nodes=nodes)
    out = f"{fresh_dir(spark, name)}/leaders"
    write_delimited(leaders, out, sep=",", files=1)
    return read_delimited(spark, out, _LEADERS_SCHEMA, sep=",")


def degree_leaders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest weighted in-, out- and total degree over distinct heavy edges; targets only."""
    return _leaders_job(spark, data_dir, "targets", "degree_leaders")


def degree_leaders_all_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`degree_leaders_job`, counting vertices that only send as well."""
    return _leaders_job(spark, data_dir, "all", "degree_leaders_all_vertices")


WEIGHTED_DEGREE_TABLE_SQL = """
WITH kept AS (SELECT src, dst, CAST(weight AS BIGINT) AS w FROM mail_edges WHERE weight IS NOT NULL),
ends AS (SELECT dst AS node, w AS i, CAST(0 AS BIGINT) AS o FROM kept
         UNION ALL SELECT src AS node, CAST(0 AS BIGINT) AS i, w AS o FROM kept)
SELECT node, CAST(sum(i) AS BIGINT) AS in_weight, CAST(sum(o) AS BIGINT) AS out_weight,
       CAST(sum(i) + sum(o) AS BIGINT) AS total_weight
FROM ends GROUP BY node
"""


def weighted_degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted in-, out- and total degree of every mailbox over rows with a weight."""
    edges = mail_edges(spark, data_dir).where(F.col("weight").isNotNull())
    return weighted_degrees(edges, "src", "dst", "weight", nodes="all")


MATCH_GRAPH_SIZES_SQL = """
WITH ends AS (SELECT src AS node, 1 AS n FROM mail_edges UNION ALL SELECT dst AS node, 0 AS n FROM mail_edges)
SELECT node, CAST(sum(n) AS BIGINT) AS out_degree, 2 + 4.6 * sum(n) AS size FROM ends GROUP BY node
"""


def match_graph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mailbox with its unweighted out-degree and drawing size ``2 + 4.6 * out_degree``."""
    deg = out_degrees(mail_edges(spark, data_dir), "src", "dst")
    return deg.select("node", "out_degree", rescale("out_degree", (0, 5), (2, 25)).alias("size"))
