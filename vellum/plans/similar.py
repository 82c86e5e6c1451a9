"""Saved responses of a similar-films API and the graph built from them.

Each ``similar_pages`` row is one fetch of one page of films similar to
``film_id``, in response order.  Failed fetches (status other than 200) have
no results; fetches repeat (retries, restarts) and some arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.operators.communities import adjacency, louvain, modularity
from vellum.operators.graph import drop_reciprocal, path_metrics, vertex_set
from vellum.operators.iteration import adaptive_cut
from vellum.plans.films import CURRENT_FILMS_SQL, current_films
from vellum.session import fresh_dir
from vellum.sources.catalog import latest_per_key
from vellum.sources.delimited import read_delimited, write_delimited
from vellum.sources.tables import read_table

OK = 200
DRAMA = 18


def similar_pages(spark: SparkSession, data_dir: str, **only: int) -> DataFrame:
    """Saved pages of successful fetches, with these values in the columns named."""
    return read_table(spark, data_dir, "similar_pages", only={"status": [OK]} | {c: [v] for c, v in only.items()})


def flatten_pages(pages: DataFrame, keys: tuple[str, ...] = ("request_id", "film_id", "page")) -> DataFrame:
    """One row per listed similar film of every successful fetch, with its 1-based position."""
    ok = pages.where((F.col("status") == OK) & F.col("results").isNotNull())
    exploded = ok.select(*keys, F.posexplode("results").alias("_pos", "_r"))
    return exploded.select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_r.id").alias("similar_id"),
        F.col("_r.original_title").alias("original_title"),
        F.col("_r.popularity").alias("popularity"),
    )


SIMILAR_PAGES_FLATTEN_SQL = """
SELECT request_id, film_id, page, CAST(position AS INTEGER) AS position, r.id AS similar_id,
       r.original_title AS original_title, r.popularity AS popularity
FROM (SELECT request_id, film_id, page, unnest(results) AS r, generate_subscripts(results, 1) AS position
      FROM similar_pages WHERE status = 200 AND results IS NOT NULL) x
"""


def similar_pages_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful saved page flattened to one row per similar film."""
    return flatten_pages(similar_pages(spark, data_dir))


# --- the similar-film graph --------------------------------------------------------


def drama_seeds(current: DataFrame, genre: int = DRAMA, since: int = 2004, n: int = 350) -> DataFrame:
    """The ``n`` most popular films of ``genre`` released since ``since``, less adult and video entries."""
    eligible = current.where(
        F.array_contains("genre_ids", genre) & (F.col("release_year") >= since) & ~F.col("adult") & ~F.col("video")
    )
    return eligible.orderBy(F.col("popularity").desc_nulls_last(), F.col("film_id").asc()).limit(n)


def seed_edges(seeds: DataFrame, pages: DataFrame, fanout: int = 5) -> DataFrame:
    """``(source, target)``: each seed to the first ``fanout`` films of its latest successful page 1.

    The seed list is bounded by its limit, so it is broadcast into the scan of
    saved pages; only the seeds' fetches are shuffled to pick the latest.
    """
    seed_ids = F.broadcast(seeds.select("film_id"))
    fetches = pages.where((F.col("status") == OK) & (F.col("page") == 1)).join(seed_ids, "film_id", "left_semi")
    latest = latest_per_key(fetches.select("film_id", "fetched_at", "request_id", "results"), ["film_id"], ["fetched_at", "request_id"])
    listed = latest.select(F.col("film_id").alias("source"), F.explode(F.slice("results", 1, fanout)).alias("r"))
    return listed.select("source", F.col("r.id").alias("target")).where(F.col("target").isNotNull())


def similarity_graph(current: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The seed list and the simplified similar-film edges (no self-loops, repeats or reciprocal duplicates)."""
    seeds = drama_seeds(current)
    edges = drop_reciprocal(seed_edges(seeds, pages), "source", "target")
    return seeds, edges


EDGE_SCHEMA = T.StructType([T.StructField("source", T.LongType()), T.StructField("target", T.LongType())])


def similar_film_graph_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the similar-film graph; write the seeds (quoted CSV) and the edge list (CSV)."""
    seeds, edges = similarity_graph(current_films(spark, data_dir, with_overview=False), similar_pages(spark, data_dir, page=1))
    out = fresh_dir(spark, "similar_film_graph")
    write_delimited(seeds.select("film_id", "title"), f"{out}/seeds", sep=",", files=1)
    write_delimited(edges, f"{out}/edges", sep=",", files=1)
    return read_delimited(spark, f"{out}/edges", EDGE_SCHEMA, sep=",")


SIMILAR_FILM_GRAPH_CRAWL_SQL = f"""
WITH cur AS ({CURRENT_FILMS_SQL}),
seeds AS (
  SELECT film_id FROM cur
  WHERE list_contains(genre_ids, 18) AND release_year >= 2004 AND NOT adult AND NOT video
  ORDER BY popularity DESC NULLS LAST, film_id ASC LIMIT 350),
latest AS (
  SELECT film_id, results FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.film_id ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM similar_pages p JOIN seeds s ON p.film_id = s.film_id
    WHERE p.status = 200 AND p.page = 1) x
  WHERE rn = 1),
raw AS (
  SELECT DISTINCT film_id AS source, r.id AS target FROM (
    SELECT film_id, unnest(results[1:5]) AS r FROM latest) y
  WHERE r.id IS NOT NULL AND r.id <> film_id)
SELECT source, target FROM raw e
WHERE source < target OR NOT EXISTS (SELECT 1 FROM raw b WHERE b.source = e.target AND b.target = e.source)
"""


def similarity_graph_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts, mean degree, exact diameter and mean shortest-path length of the graph."""
    _, edges = similarity_graph(current_films(spark, data_dir, with_overview=False), similar_pages(spark, data_dir, page=1))
    edges = adaptive_cut(edges.select(F.col("source").alias("src"), F.col("target").alias("dst")))
    edge_count = edges.select(F.count(F.lit(1))).scalar()
    metrics = path_metrics(edges, vertex_set(edges))
    return metrics.select(
        F.col("sources").cast("long").alias("vertex_count"),
        edge_count.cast("long").alias("edge_count"),
        F.try_divide(edge_count.cast("double"), F.col("sources").cast("double")).alias("avg_degree"),
        F.col("diameter").cast("int").alias("diameter"),
        "avg_path_length",
    )


def similarity_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity communities of the similar-film graph: vertex count, community count and modularity."""
    _, edges = similarity_graph(current_films(spark, data_dir, with_overview=False), similar_pages(spark, data_dir, page=1))
    edges = adaptive_cut(edges)
    assignment = louvain(edges, "source", "target")
    summary = modularity(adjacency(edges, "source", "target"), assignment)
    return summary.select(
        assignment.select(F.count(F.lit(1))).scalar().alias("vertex_count"),
        F.col("communities").cast("long").alias("community_count"),
        "modularity",
    )
