"""Trigram counts per year, received as tab-separated text files.

Fields are split on tabs alone: quotes and commas inside a gram are ordinary
characters.  An empty field is null.  Grams are exact, case-sensitive strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.operators.relational import at_least, ratio_of_sums, top_k
from vellum.session import fresh_dir
from vellum.sources.delimited import read_delimited, write_delimited
from vellum.sources.tables import read_table

NGRAM_SCHEMA = T.StructType(
    [
        T.StructField("gram", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("occurrences", T.FloatType()),
        T.StructField("books", T.FloatType()),
    ]
)


def read_ngram_files(spark: SparkSession, glob: str) -> DataFrame:
    """All rows of every tab-separated file matching ``glob``, typed, failing on a malformed line."""
    return read_delimited(spark, glob, NGRAM_SCHEMA, sep="\t", quote=None)


def write_ngram_files(df: DataFrame, path: str, files: int | None = None) -> str:
    """Write n-gram rows as headerless, unquoted tab-separated text."""
    return write_delimited(df.select("gram", "year", "occurrences", "books"), path, sep="\t", quote=None, files=files)


NGRAM_RATIO_TOP10_SQL = """
SELECT gram, sum(CAST(occurrences AS DOUBLE)) / sum(CAST(books AS DOUBLE)) AS occ_per_book
FROM ngram_counts WHERE occurrences >= 400 AND books >= 15
GROUP BY gram ORDER BY occ_per_book DESC, gram ASC LIMIT 10
"""


def ratio_top(ngrams: DataFrame, k: int = 10, min_occurrences: float = 400, min_books: float = 15) -> DataFrame:
    """Top ``k`` grams by total occurrences over total books, over rows meeting both bounds."""
    kept = at_least(ngrams, {"occurrences": min_occurrences, "books": min_books})
    ratios = ratio_of_sums(kept, ["gram"], "occurrences", "books", "occ_per_book")
    return top_k(ratios, [F.col("occ_per_book").desc(), F.col("gram").asc()], k)


def ngram_ratio_top10_job(spark: SparkSession, glob: str) -> DataFrame:
    """Read tab-separated n-gram files, rank grams by occurrences per book, write the top ten as TSV."""
    top = ratio_top(read_ngram_files(spark, glob))
    out = f"{fresh_dir(spark, 'ngram_ratio_top10')}/result"
    write_delimited(top, out, sep="\t", quote=None, files=1)
    schema = T.StructType([T.StructField("gram", T.StringType()), T.StructField("occ_per_book", T.DoubleType())])
    return read_delimited(spark, out, schema, sep="\t", quote=None)


NGRAM_DECADE_RISERS_SQL = """
WITH d AS (SELECT gram, CAST(floor(year / 10.0) * 10 AS INTEGER) AS decade, sum(CAST(occurrences AS DOUBLE)) AS n
           FROM ngram_counts WHERE occurrences IS NOT NULL GROUP BY ALL),
t AS (SELECT decade, sum(n) AS total FROM d GROUP BY decade HAVING sum(n) > 0),
r AS (SELECT t.decade, d.gram, d.n / t.total AS share, d.n / t.total - coalesce(b.n / p.total, 0) AS rise
      FROM t JOIN t p ON p.decade = t.decade - 10 JOIN d ON d.decade = t.decade
      LEFT JOIN d b ON b.decade = p.decade AND b.gram = d.gram)
SELECT decade, CAST(row_number() OVER (PARTITION BY decade ORDER BY rise DESC, gram) AS INTEGER) AS rank, gram, share, rise
FROM r WHERE rise > 0 QUALIFY rank <= 10
"""


def decade_risers(ngrams: DataFrame, k: int = 10) -> DataFrame:
    """For each decade the ``k`` grams whose share of all occurrences rose most against the decade before.

    Every sum counts for its own decade and, as what was before, for the next one,
    so the comparison is one aggregation instead of a join.
    """
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    sums = ngrams.where(F.col("occurrences").isNotNull()).groupBy("gram", decade.alias("decade")).agg(F.sum(F.col("occurrences").cast("double")).alias("n"))
    totals = sums.groupBy("decade").agg(F.sum("n").alias("total")).where(F.col("total") > 0)
    # One row per decade.
    shares = sums.join(F.broadcast(totals), "decade").select("gram", "decade", (F.col("n") / F.col("total")).alias("share"))
    entry = lambda decade, share, before: F.struct(decade.alias("decade"), share.alias("share"), before.alias("before"))
    both = F.inline(F.array(entry(F.col("decade"), F.col("share"), F.lit(0.0)), entry(F.col("decade") + 10, F.lit(0.0), F.col("share"))))
    compared = shares.select("gram", both).groupBy("decade", "gram").agg(F.sum("share").alias("share"), F.sum("before").alias("before"))
    risen = compared.withColumn("rise", F.col("share") - F.col("before")).where("rise > 0")
    followed = totals.select((F.col("decade") + 10).alias("decade"))
    order = Window.partitionBy("decade").orderBy(F.col("rise").desc(), "gram")
    top = risen.join(F.broadcast(followed), "decade", "left_semi").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("decade", "rank", "gram", "share", "rise")


def ngram_decade_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten trigrams of each decade whose share rose most against the decade before."""
    return decade_risers(read_table(spark, data_dir, "ngram_counts"))
