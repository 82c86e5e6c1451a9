"""Streaming ingest of saved similar-film API pages into a table of current results.

Saved pages arrive as Parquet files in a folder.  A Structured Streaming
query picks up new files, and each micro-batch is merged into table
``similar_films``: one row per ``(film_id, page)`` holding its current fetch,
the successful fetch with the greatest ``fetched_at`` (then ``request_id``).
Failed fetches are skipped and never remove anything; a late fetch replaces
the stored one only if it is newer.

The merge keeps the greatest fetch per key, so it is idempotent: when a
micro-batch is replayed after a failure, or the query restarts from its
checkpoint, the table ends the same as after one uninterrupted run.  Progress
is saved in the checkpoint folder, so a restart resumes with the files not
yet processed.
"""

from __future__ import annotations

from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.plans.similar import OK, flatten_pages
from vellum.session import fresh_dir
from vellum.sources.catalog import replace_table, set_table_properties, table_properties, upsert_latest
from vellum.sources.tables import SCHEMAS, table_path

TABLE = "similar_films"
KEY = ["film_id", "page"]
ORDER = ["fetched_at", "request_id"]
FETCH_COLUMNS = ["film_id", "page", "fetched_at", "request_id", "results"]


def merge_batch(batch: DataFrame, table: str = TABLE) -> None:
    """Merge one batch of saved pages into ``table`` (the current fetch per film and page)."""
    fetches = batch.where(F.col("status") == OK).select(*FETCH_COLUMNS)
    upsert_latest(batch.sparkSession, fetches, table, KEY, ORDER)


def ingest(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str = TABLE,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> None:
    """Process every saved-page file in ``source`` not yet recorded in ``checkpoint``, then stop."""
    reader = (
        spark.readStream.schema(SCHEMAS["similar_pages"])
        .option("pathGlobFilter", file_pattern)
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(source)
    query = (
        pages.writeStream.foreachBatch(lambda batch, _epoch: merge_batch(batch, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_similar_films(spark: SparkSession, table: str = TABLE) -> DataFrame:
    """The table flattened: one row per listed film of each current fetch, 1-based position."""
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame(
            [],
            "film_id bigint, page int, position int, similar_id bigint, original_title string, "
            "popularity double, fetched_at timestamp",
        )
    # The stream merges in its own session; drop any stale cached listing of the table here.
    spark.catalog.refreshTable(table)
    current = spark.table(table).withColumn("status", F.lit(OK))
    flat = flatten_pages(current, keys=("film_id", "page", "fetched_at"))
    return flat.select("film_id", "page", "position", "similar_id", "original_title", "popularity", "fetched_at")


def stream_checkpoint(spark: SparkSession, source: str, table: str = TABLE) -> str:
    """The folder that records which files of ``source`` are already in ``table``.

    The table names it in a property from before its first batch, so a run that
    failed is resumed.  A table that is gone takes its progress with it: the
    next run reads all files again.
    """
    name = f"vellum.checkpoint.{sha1(source.encode()).hexdigest()}"
    known = table_properties(spark, table).get(name)
    if known:
        return known
    if not spark.catalog.tableExists(table):
        fields = SCHEMAS["similar_pages"]
        replace_table(spark, spark.createDataFrame([], fields).select(*FETCH_COLUMNS), table)
    checkpoint = f"{fresh_dir(spark, 'similar_pages_stream')}/checkpoint"
    set_table_properties(spark, table, {name: checkpoint})
    return checkpoint


def similar_pages_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the saved pages of ``data_dir`` into ``similar_films`` and return its current rows.

    Running again on the same folder merges only files not yet seen.  Pages from
    any folder are merged into the table; use a database of its own for another
    data set.  The saved pages may be one file or a folder of part files.
    """
    folder, name = table_path(data_dir, "similar_pages").rsplit("/", 1)
    # A stream reads a single file only through a pattern; this one matches the exact name.
    source = f"{folder}/{{{name}}}"
    ingest(spark, source, stream_checkpoint(spark, source))
    return current_similar_films(spark)


SIMILAR_PAGES_STREAM_SQL = """
SELECT film_id, page, CAST(position AS INTEGER) AS position, r.id AS similar_id, r.original_title AS original_title,
       r.popularity AS popularity, fetched_at
FROM (
  SELECT film_id, page, fetched_at, unnest(results) AS r, generate_subscripts(results, 1) AS position FROM (
    SELECT *, row_number() OVER (PARTITION BY film_id, page ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM similar_pages WHERE status = 200) x
  WHERE rn = 1 AND results IS NOT NULL) y
"""
