"""Toxic texts, by a linear classifier over character n-grams.

Each n-gram a text has is a feature whose value is the log ratio of its share
among toxic and among other texts (naive Bayes log-count ratios); a logistic
regression is fitted on those.  The ratios make a few telling n-grams stand out,
so one short insult counts in a text of any length.

The model is fitted on a bounded sample of labelled texts and then small: some
thousand n-grams with a weight each.  Scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.frames import id_of, key_of
from vellum.llm.words import mix

#: Lengths of the n-grams, in characters; white space counts as a blank.
LENGTHS = (4, 5)
#: Most labelled texts of either class to learn from; which ones depends on a hash of the id.
SAMPLE_ROWS = 3000
#: Most n-grams in the model, and the fewest sampled texts that must have one.
FEATURES = 8192
LEAST_TEXTS = 4
#: A text with this score or more counts as toxic.
THRESHOLD = 0.3

_GROUP_CHARS = 1 << 18
_FILTER_BITS = 20


@dataclass
class Model:
    """Hashes of the n-grams in order, their weights, and the log odds of a text without any."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def _groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, character codes in lower case and row offsets of some texts at a time; each text has a blank around it."""
    texts, first, size = [], 0, 0
    for row, text in enumerate(column):
        texts.append(f" {(text.as_py() or '').lower()} ")
        size += len(texts[-1])
        if size >= _GROUP_CHARS or row == len(column) - 1:
            codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
            codes[codes < 32] = 32
            yield first, codes, np.cumsum([0, *map(len, texts)])
            texts, first, size = [], row + 1, 0


def _grams(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each length with the hash of the n-gram at every place."""
    run = codes * np.uint64(0xD1342543DE82EF95)
    values, base = run, np.uint64(0x9E3779B97F4A7C15)
    for length in range(2, max(LENGTHS) + 1):
        run = run[:-1] * base + values[length - 1 :]
        if length in LENGTHS:
            yield length, run ^ (run >> np.uint64(29))


def _rows_of(places: np.ndarray, length: int, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of n-grams, and whether they end in the same row."""
    rows = np.searchsorted(offsets, places, "right") - 1
    return rows, places + length <= offsets[rows + 1]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each n-gram is."""
    for batch in batches:
        toxic = batch.column(1).to_numpy().astype(bool)
        for first, codes, offsets in _groups(batch.column(0)):
            for length, grams in _grams(codes):
                rows, inside = _rows_of(np.arange(len(grams)), length, offsets)
                rows, grams = rows[inside], grams[inside]
                order = np.lexsort((rows, grams))
                rows, grams = rows[order], grams[order]
                new = np.ones(len(grams), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
                rows, grams = rows[new], grams[new]
                start = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.empty(0, np.int64)
                hits = np.add.reduceat(toxic[first + rows].astype(np.int64), start) if len(start) else start
                total = np.diff(np.append(start, len(grams)))
                yield pa.RecordBatch.from_arrays([pa.array(grams[start].view(np.int64)), pa.array(hits), pa.array(total - hits)], ["gram", "toxic", "other"])


def _present(column: pa.Array, grams: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row and number of rows of some texts, then rows and features of the model's n-grams they have, each once."""
    near = np.zeros(1 << _FILTER_BITS, bool)
    near[(grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    for first, codes, offsets in _groups(column):
        found = [np.empty(0, np.int64)]
        for length, here in _grams(codes):
            places = np.flatnonzero(near[(here >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
            at = np.minimum(np.searchsorted(grams, here[places]), len(grams) - 1)
            exact = grams[at] == here[places]
            rows, inside = _rows_of(places[exact], length, offsets)
            found.append((rows * len(grams) + at[exact])[inside])
        found = np.unique(np.concatenate(found))
        yield first, len(offsets) - 1, found // len(grams), found % len(grams)


def fit(labelled: DataFrame) -> Model:
    """Fit a model on sampled rows of ``text`` and ``toxic`` (0 or 1)."""
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    none = Model(np.empty(0, np.uint64), np.empty(0), log((toxic + 0.5) / (other + 0.5)))
    if not toxic or not other:
        return none
    counts = labelled.select("text", "toxic").mapInArrow(_count, "gram long, toxic long, other long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    strength = F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("other"))
    top = counts.where(F.col("toxic") + F.col("other") >= LEAST_TEXTS).withColumn("ratio", ratio).orderBy(strength.desc(), "gram").limit(FEATURES).toPandas()
    if not len(top):
        return none
    grams, ratios = top["gram"].to_numpy(np.int64).view(np.uint64), top["ratio"].to_numpy()
    order = np.argsort(grams)
    grams, ratios = grams[order], ratios[order]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, rows, found in _present(batch.column(0), grams):
                names = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(found).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, n), names], ["label", "grams"])

    data = labelled.select("text", F.col("toxic").cast("double").alias("label")).mapInArrow(features, "label double, grams array<string>")
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(grams))], "grams", "present").setBinary(True)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="present", outputCol="features").transform(vectors.transform(data))
    fitted = LogisticRegression(regParam=0.001, maxIter=60, standardization=False).fit(scaled.select("label", "features"))
    return Model(grams, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def sample(labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``sample_rows`` keys of each class, the same ones whenever the labels are the same."""
    known = labels.where("key is not null and toxic in (0, 1)").select("key", F.col("toxic").cast("int").alias("toxic")).groupBy("key").agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("key"), "key").limit(sample_rows) for c in (0, 1)]
    return drawn[0].union(drawn[1])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS,
    row_column: str | None = None,
) -> DataFrame:
    """Score every whole text, learning from the texts that ``labels`` names.

    Returns one row for each row of ``docs``: id, ``score`` (0 to 1, the
    probability that the text is toxic) and ``toxic`` (score at or above
    THRESHOLD).  Scores come from the text alone.  With ``row_column``, a column of
    whole numbers that tell rows with one id apart, the result has it instead of the id.

    Null and empty texts get the score of a text without any telling n-gram.
    With labels of one class only, all scores are the share of that class.  Null
    labels are left out; an id labelled more than once is toxic if any label
    says so.  Other columns are ignored.
    """
    keyed = docs.select(key_of(id_column).alias("key"), F.col(text_column).alias("text"))
    labels = labels.select(F.col(id_column).cast("long").alias("key"), F.col(label_column).alias("toxic"))
    # The sample is at most 2 * sample_rows ids, which bounds the broadcast.
    labelled = keyed.join(F.broadcast(sample(labels, sample_rows)), "key").select("text", "toxic").persist()
    try:
        model = fit(labelled)
        drawn = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    finally:
        labelled.unpersist()
    rate = {r.toxic: r["count"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    if len(drawn) == len(rate) == 2:  # the sample has more toxic texts than the labels have
        model.intercept += log(rate[1] / rate[0]) - log(drawn[1] / drawn[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(model.grams):
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(batch), 1 / (1 + exp(-model.intercept))))], ["key", "score"])
                continue
            for first, n, rows, found in _present(batch.column(1), model.grams):
                odds = model.intercept + np.bincount(rows, model.weights[found], minlength=n)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], ["key", "score"])

    name = row_column or id_column
    scored = docs.select(key_of(name).alias("key"), F.col(text_column).alias("text")).mapInArrow(run, "key long, score double")
    return scored.select(id_of("key").alias(name), "score", (F.col("score") >= THRESHOLD).alias("toxic"))
