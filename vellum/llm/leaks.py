"""Benchmark passages in training texts, found by winnowing.

Of every ``WINDOW`` consecutive words the smallest hash of ``GRAM`` words is kept
as a fingerprint (the rightmost, if equal ones tie).  The choice depends on the
words of the window alone, so a passage of that length shared by a training text
and a benchmark item has a fingerprint in common.  Fingerprints of both sides are
joined and each match is extended word by word to both sides; only what then
spans a whole window counts.  Items shorter than a window are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.frames import NULL_KEY, id_of, key_of
from vellum.llm.words import ALNUM_WORD, Words, mix, texts_of, words_of

WINDOW = 10
GRAM = 5
#: Training fingerprints that match no benchmark fingerprint in their last bits stay out of the join.
SLOTS = 1 << 20

_FOUND = "id long, doc long, n_words int, size int, whole boolean, print long, at int, left array<long>, right array<long>"


def _smallest(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash among ``width`` ones from each start; the rightmost of equal ones."""
    best = starts.copy()
    for step in range(1, width):
        best = np.where(hashes[starts + step] <= hashes[best], starts + step, best)
    return np.unique(best)


def _lists(values: np.ndarray, start: np.ndarray, end: np.ndarray, backwards: bool) -> pa.Array:
    counts = end - start
    offsets = np.concatenate([[0], np.cumsum(counts)])
    step = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
    at = np.repeat(end - 1, counts) - step if backwards else np.repeat(start, counts) + step
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[at].view(np.int64)))


def _rows(ids: np.ndarray, words: Words, size: int, whole: bool, prints: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Fingerprints with the words around them, as far as a window can reach; whole items need none."""
    rows = words.rows[at]
    reach = 0 if whole else WINDOW - size
    left = np.maximum(words.offsets[rows], at - reach)
    right = np.minimum(words.offsets[rows + 1], at + size + reach)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[rows]),
            pa.nulls(len(at), pa.int64()),
            pa.nulls(len(at), pa.int32()),
            pa.array(np.full(len(at), size, np.int32)),
            pa.array(np.full(len(at), whole)),
            pa.array(prints.view(np.int64)),
            pa.array((at - words.offsets[rows]).astype(np.int32)),
            _lists(words.hashes, left, at, True),
            _lists(words.hashes, at + size, right, False),
        ],
        ["id", "doc", "n_words", "size", "whole", "print", "at", "left", "right"],
    )


def _fingerprints(wanted: np.ndarray | None, sizes: tuple[int, ...]):
    """Fingerprints of benchmark items (``wanted`` is None), or those of texts that an item may have.

    For texts, a row with the id, the number of words and no fingerprint comes first.
    ``sizes`` are the lengths of short items to look up whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for texts in texts_of(batch.column(1)):
                words = words_of(texts, ALNUM_WORD, lower=True)
                ids, counts = keys[texts.first : texts.first + texts.rows], np.diff(words.offsets)
                if wanted is not None:
                    none = np.empty(0, np.int64)
                    total = _rows(ids, words, GRAM, False, none.view(np.uint64), none)
                    empty = [pa.nulls(len(ids), f.type) for f in total.schema]
                    yield pa.RecordBatch.from_arrays([pa.array(ids), batch.column(2).slice(texts.first, texts.rows), pa.array(counts.astype(np.int32)), *empty[3:]], total.schema.names)
                grams, prints = words.windows(GRAM)
                hashes = np.zeros(len(words.hashes), np.uint64)
                hashes[grams] = prints
                at = _smallest(hashes, words.windows(WINDOW)[0], WINDOW - GRAM + 1)
                found = [(GRAM, False, hashes[at], at)]
                for size in sizes:
                    at, prints = words.windows(size)
                    if wanted is None:
                        only = counts[words.rows[at]] == size
                        at, prints = at[only], prints[only]
                    found.append((size, True, mix(prints + np.uint64(size)), at))
                for size, whole, prints, at in found:
                    if wanted is not None:
                        hit = wanted[(prints % np.uint64(SLOTS)).astype(np.int64)]
                        at, prints = at[hit], prints[hit]
                    if len(at):
                        yield _rows(ids, words, size, whole, prints, at)

    return run


def _equal_run(a: Column, b: Column) -> Column:
    """How many leading entries of two arrays are equal."""
    n = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: x == y)
    first = F.array_position(same, False)
    return F.when(first > 0, first.cast("int") - 1).otherwise(n)


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Find the words of ``docs`` that lie in a passage of ``WINDOW`` words of an item.

    Words are letters and digits (and all characters beyond ASCII), with A-Z
    lower-cased.  An item with fewer words counts only as a whole; one without
    words never occurs.  Returns one row for each row of ``docs``: the id, ``n_words``,
    ``hits`` (sorted positions of the words hit) and ``items`` (sorted ids of the
    items found).  Both arrays are empty for clean texts.

    Null texts have no words.  Ids are whole numbers; rows of ``docs`` that share
    an id, null included, each keep their own hits.  Repeated items, and items with a null id, are searched
    but a null id is not listed.  Other columns are ignored.
    """
    prints = items.select(key_of(item_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(_fingerprints(None, tuple(range(1, WINDOW))), _FOUND)
    wanted = np.zeros(SLOTS, bool)
    slots = prints.select(F.col("print").bitwiseAND(SLOTS - 1).cast("int").alias("slot")).distinct()
    wanted[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    sizes = tuple(r["size"] for r in prints.where("whole").select("size").distinct().collect())

    # Rows with the same id and text share a key and are told apart by their number alone.
    keyed = docs.select(F.xxhash64(key_of(id_column), text_column).alias("id"), F.col(text_column).alias("text"), key_of(id_column).alias("doc"))
    found = keyed.mapInArrow(_fingerprints(wanted, sizes), _FOUND)
    own = prints.select("print", "whole", F.col("id").alias("item"), F.col("left").alias("item_left"), F.col("right").alias("item_right")).distinct()
    # Rows without a fingerprint carry the word counts; a key of their own keeps them out of one partition.
    matched = found.withColumns({"print": F.coalesce("print", F.xxhash64("id")), "whole": F.coalesce("whole", F.lit(False))}).join(own, ["print", "whole"], "left")
    before, after = _equal_run(F.col("left"), F.col("item_left")), _equal_run(F.col("right"), F.col("item_right"))
    spans = matched.select(
        "id",
        "doc",
        "n_words",
        "item",
        (F.col("at") - before).alias("start"),
        (F.col("at") + F.col("size") + after).alias("end"),
        "whole",
    )
    # A fingerprint may share its last bits with an item and still match none.
    real = F.col("item").isNotNull() & (F.col("whole") | (F.col("end") - F.col("start") >= WINDOW))
    per_doc = spans.groupBy("id").agg(
        F.max("doc").alias("doc"),
        F.count("doc").cast("int").alias("copies"),
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(F.when(real, F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.when(real & (F.col("item") != F.lit(NULL_KEY)), F.col("item"))).alias("items"),
    )
    hits = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))))
    found = per_doc.select(id_of("doc").alias(id_column), "copies", "n_words", hits.alias("hits"), F.array_sort("items").alias("items"))
    return found.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("copies")
