"""Removal of passages that occur more than once in a corpus.

Every window of ``size`` consecutive words gets a Rabin-Karp hash.  Spark counts
the hashes over all texts; windows counted twice or more are repeated, and
overlapping ones merge into maximal intervals of words to remove.

The hashes travel packed, one row for each bucket and group of texts, not one
row for each window.  A task first settles what repeats among its own texts and
then announces each hash once, so a passage that a third of all texts share
reaches its bucket once for each group of texts, not once for each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.frames import id_of, key_of, pack, unpack
from vellum.llm.words import covered, texts_of, words_of

WINDOW_WORDS = 35
#: Hashes of about this many bytes of text are announced together.
ANNOUNCED_BYTES = 8 << 20

_PLACES = "bucket int, hashes binary, docs binary, counts binary, places binary"
_PACKED = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("hashes", "docs", "counts", "places"))])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values without those equal to the one before, and how often each came."""
    edges = np.flatnonzero(np.diff(values, prepend=values[:1] - 1)) if len(values) else np.empty(0, np.int64)
    return values[edges], np.diff(edges, append=len(values))


def _places(bucket: int, hashes: bytes | None, docs: np.ndarray, places: np.ndarray) -> dict:
    docs, counts = _runs(docs)
    return {"bucket": bucket, "hashes": hashes, "docs": pack(docs), "counts": pack(counts), "places": pack(places)}


def _announce(size: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for texts in texts_of(batch.column(1), ANNOUNCED_BYTES):
                words = words_of(texts)
                at, hashes = words.windows(size)
                if not len(at):
                    continue
                rows = words.rows[at]
                docs, places = keys[texts.first + rows], at - words.offsets[rows]
                order = np.argsort(hashes)
                new = np.diff(hashes[order], prepend=hashes[order[:1]] ^ np.uint64(1)) != 0
                alone = new & np.append(new[1:], True)
                single = np.zeros(len(at), bool)
                single[order[alone]] = True
                shared = hashes[order[new & ~alone]]
                out = []
                if len(shared):
                    known = np.flatnonzero(~single)
                    out.append(_places(int(docs[0] % buckets), None, docs[known], places[known]))
                single = np.flatnonzero(single)
                mine = (hashes[single] % np.uint64(buckets)).astype(np.int64)
                single = single[np.argsort(mine, kind="stable")]
                ends = np.cumsum(np.bincount(mine, minlength=buckets))
                theirs = (shared % np.uint64(buckets)).astype(np.int64)
                shared = shared[np.argsort(theirs, kind="stable")]
                shared_ends = np.cumsum(np.bincount(theirs, minlength=buckets))
                for b in np.union1d(mine, theirs):
                    own = single[ends[b - 1] if b else 0 : ends[b]]
                    more = shared[shared_ends[b - 1] if b else 0 : shared_ends[b]]
                    out.append(_places(int(b), hashes[own].tobytes() + more.tobytes(), docs[own], places[own]))
                yield pa.RecordBatch.from_pylist(out, _PACKED)

    return run


def _count(bucket: pa.Table, buckets: int) -> pa.Table:
    """The places in one bucket whose hash was announced twice, or by a task that has it twice.

    They leave in as many rows as there are buckets at most, each for the texts
    with the same remainder of their keys.
    """
    docs, places, hashes, shared = [], [], [], []
    known_docs, known_places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for row in bucket.to_batches():
        columns = [row.column(n) for n in ("hashes", "docs", "counts", "places")]
        for found, doc, count, place in zip(*columns, strict=True):
            doc = np.repeat(unpack(doc.as_buffer()), unpack(count.as_buffer()))
            place = unpack(place.as_buffer())
            if not found.is_valid:
                known_docs.append(doc)
                known_places.append(place)
                continue
            found = np.frombuffer(found.as_buffer(), np.uint64)
            docs.append(doc)
            places.append(place.astype(np.int32))
            hashes.append(found[: len(doc)])
            shared.append(found[len(doc) :])
    if hashes:
        everywhere = np.sort(np.concatenate([*hashes, *shared, *shared]))
        twice = np.unique(everywhere[1:][everywhere[1:] == everywhere[:-1]])
        del everywhere
        for doc, place, found in zip(docs, places, hashes, strict=True):
            if len(twice) and len(found):
                hit = twice[np.minimum(np.searchsorted(twice, found), len(twice) - 1)] == found
                known_docs.append(doc[hit])
                known_places.append(place[hit])
    docs, places = np.concatenate(known_docs), np.concatenate(known_places)
    return pa.Table.from_pylist([_places(int(d), None, docs[own], places[own]) for d, own in _split(docs % buckets)], _PACKED)


def _split(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with the positions that have it."""
    order = np.argsort(values, kind="stable")
    distinct, counts = _runs(values[order])
    return zip(distinct, np.split(order, np.cumsum(counts)[:-1]) if len(counts) else [], strict=True)


def _merge(texts: pa.Table) -> pa.Table:
    """All repeated places of each text."""
    docs, places = [], []
    for batch in texts.to_batches():
        for doc, count, place in zip(*(batch.column(n) for n in ("docs", "counts", "places")), strict=True):
            docs.append(np.repeat(unpack(doc.as_buffer()), unpack(count.as_buffer())))
            places.append(unpack(place.as_buffer()))
    docs, places = np.concatenate(docs), np.concatenate(places)
    found = [(int(d), pack(np.sort(places[own]))) for d, own in _split(docs)]
    return pa.table({"key": pa.array([d for d, _ in found], pa.int64()), "places": pa.array([p for _, p in found], pa.binary())})


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2)
            for texts in texts_of(batch.column(1)):
                words = words_of(texts)
                starts = [np.empty(0, np.int64)]
                for r in range(texts.rows):
                    if (packed := found[texts.first + r]).is_valid:
                        places = unpack(packed.as_buffer()) + words.offsets[r]
                        starts.append(places[places + size <= words.offsets[r + 1]])
                removed = covered(np.concatenate(starts), size, len(words.starts))
                yield _without(batch, texts, words, removed)

    return run


def _without(batch: pa.RecordBatch, texts, words, removed: np.ndarray) -> pa.RecordBatch:
    rows, kept = words.rows, np.flatnonzero(~removed)
    keep = np.zeros(len(texts.data) + 1, np.int8)
    keep[words.starts[kept]] += 1
    np.subtract.at(keep, words.ends[kept], 1)
    keep = np.cumsum(keep[:-1]) > 0
    followed = kept[:-1][rows[kept[:-1]] == rows[kept[1:]]]
    data = texts.data.copy()
    data[words.ends[followed]] = 32
    keep[words.ends[followed]] = True
    lengths = np.concatenate([[0], np.cumsum(texts.per_row(keep))])
    text = pa.LargeStringArray.from_buffers(texts.rows, pa.py_buffer(lengths), pa.py_buffer(data[keep]))

    edge = np.diff(removed.astype(np.int8), prepend=np.int8(0)) != 0
    fresh = np.zeros(len(removed) + 1, bool)
    fresh[words.offsets] = True
    first = np.flatnonzero(removed & (edge | fresh[:-1]))
    last = np.flatnonzero(removed & (np.append(edge[1:], True) | fresh[1:]))
    spans = pa.StructArray.from_arrays([pa.array(first - words.offsets[rows[first]], pa.int32()), pa.array(last + 1 - words.offsets[rows[last]], pa.int32())], ["start", "end"])
    total = np.concatenate([[0], np.cumsum(removed)])
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0).slice(texts.first, texts.rows),
            pa.array(np.diff(words.offsets), pa.int64()),
            pa.array(np.diff(total[words.offsets]), pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.offsets), pa.int32()), spans),
            text.cast(pa.string()),
        ],
        ["key", "n_words", "n_removed", "removed", "kept_text"],
    )


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word that lies in a window of ``size`` words found anywhere else in the corpus.

    Words are runs of characters other than ASCII white space.  All copies of a
    repeated passage go, the first included.  Returns one row for each row of
    ``docs``: the id, ``n_words``, ``n_removed``, ``removed`` (intervals of word
    positions, end exclusive, as long as possible) and ``kept_text`` (the other
    words, one blank between them).

    A null or empty text has no words.  Rows that share an id, null included, are
    texts of their own.  Other columns of ``docs`` are ignored.  Hashes have 64
    bits; in a corpus of n windows a window is taken for a repeated one by
    mistake with a probability of n / 2**64.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows with the same id and text share a key, which does no harm: they are cleaned alike.
    keyed = docs.select(key_of(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    repeated = (
        keyed.select("key", "text").mapInArrow(_announce(size, buckets), _PLACES)
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _count(bucket, buckets), _PLACES)
        .groupBy("bucket")
        .applyInArrow(_merge, "key long, places binary")
    )
    return (
        keyed.join(repeated, "key", "left")
        .select("id", "text", "places")
        .mapInArrow(_remove(size), "key long, n_words long, n_removed long, removed array<struct<start int, end int>>, kept_text string")
        .select(id_of("key").alias(id_column), "n_words", "n_removed", "removed", "kept_text")
    )
