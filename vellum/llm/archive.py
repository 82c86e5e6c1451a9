"""Web archives that hold every payload once.

An archive is a folder with two Parquet tables.  ``headers`` keeps, for each WARC
record, its exact header bytes and the SHA-256 digest of its payload; ``payloads``
keeps the bytes of each distinct payload under that digest.  Reading joins the
two, checks every payload against its digest and gives back the full records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.frames import id_of, key_of, saved

#: Smaller payloads are always written as responses of their own.
REVISIT_BYTES = 1000
_CRLF = "\r\n"
_HTTP = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}{_CRLF}"
_PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*lines: Column) -> Column:
    """A header of these lines, without those that are null."""
    return F.concat(F.concat_ws(_CRLF, *lines), F.lit(_CRLF * 2))


def _name(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(">"))


def make_records(
    pages: DataFrame, date: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", revisit_bytes: int = REVISIT_BYTES
) -> DataFrame:
    """A WARC record for each page: ``key``, ``header``, ``http`` (the start of its block), ``payload`` and ``digest``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with
    the largest id is the response and the others are revisits of it.
    ``stored`` tells which record's payload an archive keeps for all equal ones.
    A null payload is an empty one; a null url is left empty.  Rows with an equal
    id and payload are alike, so both may be responses.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    url = F.regexp_replace(F.coalesce(url_column, F.lit("")), r"[\r\n]", "")
    own = pages.select(key_of(id_column).alias("key"), url.alias("uri"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Copies are few or small beside the payloads, so they are settled on digests alone.
    copies = saved(own.groupBy("digest").agg(F.max("key").alias("latest"), F.count("*").alias("n")).where("n > 1").select("digest", "latest"), "payload-copies")
    size = F.octet_length("payload")
    revisit = (size >= revisit_bytes) & (F.coalesce("latest", "key") != F.col("key"))
    header = _lines(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _name(F.col("key"))),
        F.concat(F.lit("WARC-Date: "), F.lit(date)),
        F.concat(F.lit("WARC-Target-URI: "), F.col("uri")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("payload")),
        F.when(revisit, F.concat(F.lit(f"{_PROFILE}{_CRLF}WARC-Refers-To: "), _name(F.col("latest")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.lit(len(_HTTP)) + F.when(revisit, 0).otherwise(size)).cast("string")),
    )
    return own.join(copies, "digest", "left").select("key", header.alias("header"), F.lit(_HTTP).alias("http"), "payload", "digest", "latest")


def write_archive(records: DataFrame, path: str) -> None:
    """Write the records of :func:`make_records` as a new archive."""
    records.select("key", "header", "http", "digest").write.parquet(f"{path}/headers")
    alone = records.where("latest is null").select("digest", "payload")
    shared = records.where("latest = key").select("digest", "payload").dropDuplicates(["digest"])
    alone.union(shared).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The full records: ``key``, ``header``, ``http``, ``payload``, and what the header says.

    ``record_type`` is response or revisit, ``refers_to`` the id a revisit names.
    A payload that does not match its digest fails the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    refers = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1)
    return (
        spark.read.parquet(f"{path}/headers")
        .join(payloads.select("digest", sound.alias("payload")), "digest")
        .select(
            "key",
            "header",
            "http",
            "payload",
            F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
            F.when(refers != "", refers.cast("long")).alias("refers_to"),
        )
        .withColumns({"key": id_of("key"), "refers_to": id_of("refers_to")})
    )


def export_warc(records: DataFrame, path: str) -> None:
    """Write the records of :func:`read_archive` as plain ``.warc`` text files.

    Each record is one "line" of Spark's text writer, whose line end is the
    blank lines that close a record.  Revisits have no payload of their own.
    """
    payload = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    records.select(F.concat("header", "http", payload).alias("value")).write.option("lineSep", _CRLF * 2).text(path)
