"""The language of web pages, from all evidence together.

Three things speak for a language: the words of the page, the language that its
markup declares, and the pages found elsewhere under the same host and the same
address suffix.  Each gives a probability and Bayes' rule multiplies them.

The share of each language on a host comes from one grouped aggregation of what
text and markup say.  It is smoothed towards the share under the host's suffix,
and that towards the share of all pages, so a host with few pages says little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.frames import id_of, key_of, saved
from vellum.llm.words import ALNUM_WORD, texts_of, words_of

#: Hashed words are counted in this many places for each language.
PLACES = 1 << 14
#: Words of a page depend on each other, so a long page counts as much as this many independent ones.
MOST_WORDS = 30
#: How often markup declares the right language.
DECLARED_RIGHT = 0.9
#: Pages that a share under a suffix or host starts with.
PRIOR_PAGES = 5.0

_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def _places(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row and number of rows of some texts, then the place and row of each word."""
    for texts in texts_of(column):
        words = words_of(texts, ALNUM_WORD, lower=True)
        yield texts.first, texts.rows, (words.hashes % np.uint64(PLACES)).astype(np.int64), words.rows


def word_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (text, lang), and the log probability of each place in each of them."""
    languages = [r.lang for r in labelled.where("lang is not null").select("lang").distinct().orderBy("lang").collect()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), PLACES), np.int64)
        number = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            lang = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
            for first, _, places, rows in _places(batch.column(0)):
                total += np.bincount(lang[first + rows] * PLACES + places, minlength=total.size).reshape(total.shape)
        lang, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(total[lang, place])], ["lang", "place", "n"])

    counts = np.full((len(languages), PLACES), 0.5)
    if languages:
        found = labelled.where("lang is not null").select("text", "lang").mapInArrow(count, "lang int, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
        counts[found["lang"], found["place"]] += found["n"]
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def _text_evidence(model: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, places, rows in _places(batch.column(4)):
                words = np.bincount(rows, minlength=n)
                weight = np.minimum(words, MOST_WORDS) / np.maximum(words, 1)
                text = np.stack([np.bincount(rows, line[places], minlength=n) * weight for line in model], 1)
                offsets = pa.array(np.arange(n + 1) * len(model), pa.int32())
                columns = [batch.column(i).slice(first, n) for i in range(4)]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, pa.array(text.ravel()))], ["key", "host", "suffix", "declared", "evidence"])

    return run


def _shares(evidence: Column) -> Column:
    """Probabilities from log ones."""
    apart = F.transform(evidence, lambda x: F.exp(x - F.array_max(evidence)))
    return F.transform(apart, lambda x: x / F.aggregate(apart, F.lit(0.0), lambda a, b: a + b))


def _smoothed(counts: Column, towards: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, towards, lambda c, p: (c + PRIOR_PAGES * p) / (total + PRIOR_PAGES))


def identify_languages(
    pages: DataFrame, labelled: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Name the language of each page.

    ``labelled`` has texts with their languages (``text``, ``lang``).  Returns one row
    for each row of ``pages``: id, ``host``, ``declared`` (the language code in the
    markup, or null), ``lang`` and its ``probability``.

    A null or empty page is judged by its host and suffix, a null url counts as an
    empty host.  Equal probabilities go to the first language by name.  Without
    labelled texts the language is null.  Repeated rows count each; other
    columns are ignored.
    """
    languages, model = word_model(labelled)
    html = F.coalesce(html_column, F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), "://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]+)""", 1))
    own = pages.select(
        key_of(id_column).alias("key"),
        host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.when(declared != "", declared).alias("declared"),
        F.regexp_replace(html, _MARKUP, " ").alias("text"),
    )
    if not languages:
        return own.select(id_of("key").alias(id_column), "host", "declared", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))

    names = F.array(*[F.lit(x) for x in languages])
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
    known = F.array_contains(names, F.col("declared"))
    markup = F.transform(names, lambda x: F.when(known, F.when(x == F.col("declared"), F.log(F.lit(DECLARED_RIGHT))).otherwise(F.log(F.lit(wrong)))).otherwise(0.0))
    seen = saved(
        own.mapInArrow(_text_evidence(model), "key long, host string, suffix string, declared string, evidence array<double>").withColumn(
            "evidence", F.zip_with("evidence", markup, lambda a, b: a + b)
        ),
        "page-evidence",
    )
    sums = F.array(*[F.sum(F.get("share", F.lit(i))) for i in range(len(languages))])
    by_host = seen.withColumn("share", _shares(F.col("evidence"))).groupBy("suffix", "host").agg(sums.alias("share"))
    by_suffix = by_host.groupBy("suffix").agg(sums.alias("suffix_share"))
    overall = by_suffix.select(F.col("suffix_share").alias("share")).agg(sums.alias("all")).first()["all"]
    overall = F.array(*[F.lit(((x or 0.0) + 1) / (sum(y or 0.0 for y in overall) + len(languages))) for x in overall])
    priors = (
        by_host.join(by_suffix, "suffix")
        .withColumn("suffix_share", _smoothed(F.col("suffix_share"), overall))
        .select("host", _smoothed(F.col("share"), F.col("suffix_share")).alias("prior"))
    )
    fused = seen.join(priors, "host").withColumn("share", _shares(F.zip_with("evidence", "prior", lambda e, p: e + F.log(p))))
    best = F.array_max("share")
    return fused.select(
        id_of("key").alias(id_column), "host", "declared", F.get(names, (F.array_position("share", best) - 1).cast("int")).alias("lang"), best.alias("probability")
    )
