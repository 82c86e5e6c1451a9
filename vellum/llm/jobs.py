"""The text operators applied to whole tables.

Each job takes ``(spark, data_dir)``, reads the tables ``documents``, ``pages``,
``benchmark`` and ``labels`` it needs from ``data_dir``, runs one operator with its
usual settings and returns one row for each document or page.  Long texts and
lists are reduced to digests, so results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import archive, language, leaks, privacy, quality, repeats, secrets, set_join, tokens, toxicity, urls
from vellum.session import fresh_dir

#: The vocabulary file that texts are encoded with, in the folder TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Written into archives, as the tables do not say when a page was fetched.
ARCHIVE_DATE = "1970-01-01T00:00:00Z"
#: Unrelated documents of so many owners may share a live credential; a token that more have is an example.
SECRET_OWNERS = 3
URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new archive, read it back and describe each record."""
    path = fresh_dir(spark, "page-archive")
    archive.write_archive(archive.make_records(table(spark, data_dir, "pages"), ARCHIVE_DATE), path)
    return archive.read_archive(spark, path).select(
        F.col("key").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out to measure the model on."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = table(spark, data_dir, "labels").where(~held_out)
    found = toxicity.score_toxicity(table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and decode them again."""
    path = vocabulary_path()
    found = tokens.decode(tokens.encode(table(spark, data_dir, "documents"), path), path)
    ids = F.concat_ws(",", F.col("tokens").cast("array<string>"))
    return found.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), _digest(ids).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep documents that are long enough, do not repeat themselves and read like those marked as good."""
    trusted = table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    found = quality.judge_quality(table(spark, data_dir, "documents"), trusted)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & F.col("accepted")).alias("kept"), "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(table(spark, data_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "mined")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page; words are learned from the documents whose language is known."""
    return language.identify_languages(table(spark, data_dir, "pages"), table(spark, data_dir, "documents").select("text", "lang"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, by the patterns and by who else has them."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"), most_owners=SECRET_OWNERS)
    kinds = F.col("base.kind")
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secrets.KINDS]
    live = F.size(F.filter("ownership", lambda s: s["live"])).cast("long").alias("n_live")
    return found.select("doc_id", *counts, _digest(_listed(F.col("base"))).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), live)


def document_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, and words that disclose it."""
    found = privacy.find_personal_data(table(spark, data_dir, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in privacy.KINDS]
    return found.select("doc_id", *counts, _digest(_listed(F.col("base"))).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return set_join.near_duplicates(table(spark, data_dir, "documents"), words_each=3, similarity=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join(names, ",")).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that the corpus has more than once."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))
