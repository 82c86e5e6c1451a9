"""Text quality: counts of a text's own shape, and its likeness to trusted text.

Two multinomial models over hashed words and word pairs are counted: one from
texts that people marked as good, one from the whole corpus.  The score of a text
is the mean log-likelihood ratio of its words and pairs between the two, so long
and short texts compare.  Every text above a fixed threshold stays; nothing is
drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.frames import id_of, key_of
from vellum.llm.words import PLAIN_WORD, Texts, Words, byte_class, covered, in_row, repeated, span_hashes, texts_of, words_of

#: Hashed words and pairs are counted in this many places.
PLACES = 1 << 16
#: A text below this mean log-likelihood ratio is not kept.
THRESHOLD = -0.12
#: Trusted counts that every place starts with, as many as the raw model expects there.
PRIOR = 5.0

_SYMBOL = byte_class("#*$%&|<>")
_COUNTS = "key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _per_row(rows: np.ndarray, flags: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows[flags], minlength=n)


def shape_counts(texts: Texts, words: Words) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated runs of three, for each text."""
    characters = (texts.data & 0xC0) != 0x80
    inside = PLAIN_WORD[texts.data]

    starts = np.unique(np.concatenate([texts.offsets[:-1], np.flatnonzero(texts.data == 10) + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))
    ends = ends - (texts.data[ends - 1] == 10) if len(starts) else ends[:0]
    has_word = np.concatenate([[0], np.cumsum(inside)])
    full = has_word[ends] > has_word[starts]
    starts, ends = starts[full], ends[full]
    line_rows = np.searchsorted(texts.offsets, starts, "right") - 1
    lines = np.unique(in_row(span_hashes(texts.data, starts, ends), line_rows), return_index=True)[1]
    again = np.ones(len(starts), bool)
    again[lines] = False

    rows = words.rows
    at, hashes = words.windows(3)
    often = covered(at[repeated(in_row(hashes, rows[at]))], 3, len(rows))
    return [
        np.diff(words.offsets),
        texts.per_row(characters & inside),
        texts.per_row(_SYMBOL[texts.data]),
        _per_row(line_rows, again, texts.rows),
        _per_row(rows, often, texts.rows),
    ]


def _places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The place and the row of each word and each pair of words."""
    pairs, hashes = words.windows(2)
    rows = words.rows
    places = np.concatenate([words.hashes, hashes]) % np.uint64(PLACES)
    return places.astype(np.int64), np.concatenate([rows, rows[pairs]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each place occurs in all texts and in those marked as good."""
    total = np.zeros((2, PLACES), np.int64)
    for batch in batches:
        good = batch.column(0).to_numpy(zero_copy_only=False)
        for texts in texts_of(batch.column(1)):
            places, rows = _places(words_of(texts))
            total[0] += np.bincount(places, minlength=PLACES)
            total[1] += np.bincount(places[good[texts.first + rows]], minlength=PLACES)
    seen = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[0][seen]), pa.array(total[1][seen])], ["place", "raw", "trusted"])


def _score(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                words = words_of(texts)
                places, rows = _places(words)
                n = np.maximum(np.bincount(rows, minlength=texts.rows), 1)
                score = np.bincount(rows, ratios[places], minlength=texts.rows) / n
                counts = [pa.array(c.astype(np.int64)) for c in shape_counts(texts, words)]
                names = [c.split()[0] for c in _COUNTS.split(", ")]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, texts.rows), *counts, pa.array(score)], [*names, "score"])

    return run


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The log ratio of trusted to raw frequency of each place, near 0 where little was counted.

    The raw model counts every text of ``docs`` (key, text); the trusted one every
    text whose key is in ``trusted``, which has each key once.
    """
    # Sorted and merged at any size, so that the cost of a large corpus is known from a small one.
    marked = docs.join(trusted.withColumn("good", F.lit(True)).hint("merge"), "key", "left").select(F.coalesce("good", F.lit(False)).alias("good"), "text")
    counts = marked.mapInArrow(_count, "place int, raw long, trusted long").groupBy("place").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
    found = counts.toPandas()
    raw, good = np.zeros(PLACES), np.zeros(PLACES)
    raw[found["place"]] = found["raw"]
    good[found["place"]] = found["trusted"]
    expected = raw / max(1.0, raw.sum()) * good.sum()
    return np.log((good + PRIOR) / (expected + PRIOR))


def judge_quality(
    docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Count and score every text of ``docs``; ``trusted`` has the ids of good ones.

    Returns one row for each row of ``docs``: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in runs of three that the text has more than once),
    ``score`` and ``accepted`` (score at or above the threshold).

    A null or empty text counts as no words, with a score of 0.  Without any
    trusted text all scores are 0.  Repeated rows are scored alike, and all
    count in the corpus.  Other columns are ignored.
    """
    keyed = docs.select(key_of(id_column).alias("key"), F.col(text_column).alias("text"))
    ids = trusted.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("key")).distinct()
    scored = keyed.mapInArrow(_score(likelihood_ratios(keyed, ids)), f"{_COUNTS}, score double")
    return scored.select(id_of("key").alias(id_column), *scored.columns[1:], (F.col("score") >= threshold).alias("accepted"))
