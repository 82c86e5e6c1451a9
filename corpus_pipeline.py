"""From raw documents to token ids: five stages, each on what the one before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes each result as Parquet and hands it to the next stage, so a failure costs
one stage and every intermediate table can be looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import jobs, leaks, secrets, set_join, tokens, toxicity
from vellum.llm.frames import key_of, saved


def _row() -> Column:
    """A key of each row, from its id and text: ids may be null or repeated with other texts."""
    return F.xxhash64(key_of("doc_id"), F.col("text"))


def _with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of each row as ``row_key``."""
    return docs.withColumn("row_key", _row())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in the column ``row_key`` of the rejected ones."""
    keys = saved(rejected.select(F.col("row_key").alias("rejected_key")).distinct(), "rejected")
    return docs.join(keys, _row() == F.col("rejected_key"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scored = toxicity.score_toxicity(_with_rows(docs), jobs.table(spark, data_dir, "labels"), row_column="row_key")
    return _without(docs, scored.where("toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents count as near duplicates from a similarity of 0.8 of their
    five-word shingles.  Repeated rows with one id and one text all stay.
    """
    groups = set_join.near_duplicates(_with_rows(docs), row_column="row_key")
    return _without(docs, groups.where("row_key != component_row"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = leaks.find_leaks(_with_rows(docs), jobs.table(spark, data_dir, "benchmark"), id_column="row_key")
    return _without(docs, found.where(F.size("hits") > 0))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a label and ``n_chars`` counted anew for those."""
    found = secrets.find_secrets(_with_rows(docs), id_column="row_key", most_owners=jobs.SECRET_OWNERS).where(F.size("spans") > 0)
    spans = saved(found.groupBy(F.col("row_key").alias("masked_key")).agg(F.first("spans").alias("masked_spans")), "secret-spans")
    joined = docs.join(spans, _row() == F.col("masked_key"), "left")
    text = F.when(F.col("masked_spans").isNotNull(), secrets.mask(F.col("text"), F.col("masked_spans"))).otherwise(F.col("text"))
    masked = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.when(F.col("masked_spans").isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return masked.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document: ``doc_id``, ``n_tokens`` and ``tokens``."""
    return tokens.encode(docs, jobs.vocabulary_path()).select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
