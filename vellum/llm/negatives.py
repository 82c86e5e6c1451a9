"""Hard negatives: for an anchor and a row of its own label, nearly as close rows of other labels.

The search is exact and uses an inverted multi-index.  Vectors are cut into two
halves, each half is assigned to the nearest entry of its codebook, and a pair of
entries makes a cell.  An anchor's inner product with a row of a cell is at most the
sum of two bounds, one for each half: that with the codebook entry plus the length of
the anchor's half times the radius around the entry.  A heap visits the cells from
the largest sum downwards and stops when no later cell can change the result.

Rows are dealt into blocks of neighbouring cells and anchors into groups; each pair
of a block and a group is one piece of work of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.frames import id_of, key_of, saved

#: Entries in the codebook of each half, and how many vectors at most they are fitted on.
CODES = 16
SAMPLE = 20_000
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
BLOCK_ROWS = 1 << 16
GROUP_ANCHORS = 1 << 16

_FOUND = "anchor long, place int, key long, score long"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; missing components at the end are zero."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _nearest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.argmin((codes**2).sum(1) - 2 * points @ codes.T, 1)


def _codebook(points: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Means of clusters of ``points``, by Lloyd's method from a fixed start."""
    codes = points[np.random.default_rng(0).permutation(len(points))[:CODES]]
    for _ in range(rounds):
        near = _nearest(points, codes)
        codes = np.array([points[near == c].mean(0) if (near == c).any() else codes[c] for c in range(len(codes))])
    return codes


class MultiIndex:
    """The cells of one block of rows."""

    def __init__(self, rows: pa.Table, books: tuple[np.ndarray, np.ndarray]):
        rows = rows.sort_by([("first", "ascending"), ("second", "ascending")]).combine_chunks()
        column = lambda name: rows.column(name).to_numpy()
        self.half, width = books[0].shape[1], books[0].shape[1] + books[1].shape[1]
        self.vectors = np.vstack([_matrix(c, width) for c in rows.column("vector").chunks])
        self.rows, self.keys, self.labels = column("row"), column("key"), column("label")
        codes = [column("first"), column("second")]
        halves = [self.vectors[:, : self.half], self.vectors[:, self.half :]]
        self.codes, self.radii, places = [], [], []
        for code, half, book in zip(codes, halves, books, strict=True):
            present, place = np.unique(code, return_inverse=True)
            radii = np.zeros(len(present))
            np.maximum.at(radii, place, np.sqrt(((half - book[code]) ** 2).sum(1)))
            self.codes.append(book[present])
            self.radii.append(radii)
            places.append(place)
        cell = places[0] * len(self.radii[1]) + places[1]
        found, starts = np.unique(cell, return_index=True)
        self.cells = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(cell)], strict=True), strict=True))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Each cell with the most that a row of it, or of any later cell, can score."""
        order, bounds = [], []
        for half, codes, radii in zip((anchor[: self.half], anchor[self.half :]), self.codes, self.radii, strict=True):
            bound = codes @ half + np.sqrt(half @ half) * radii
            order.append(np.argsort(-bound).tolist())
            bounds.append(np.sort(bound)[::-1].tolist())
        (first, second), (high, low) = order, bounds
        heap = [(-high[0] - low[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-high[i] - low[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-high[i + 1] - low[0], i + 1, 0))
            if part := self.cells.get(first[i] * len(second) + second[j]):
                # The sums are rounded, so a little is added.
                yield 1e-9 * abs(bound) - bound + 1e-6, slice(*part)

    def positives(self, row: int, label: int, anchor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the ``count`` best other rows of the anchor's label."""
        keys, scores = np.empty(0, np.int64), np.empty(0)
        for bound, part in self.visit(anchor):
            if len(keys) == count and bound < scores[-1]:
                break
            mine = np.flatnonzero((self.labels[part] == label) & (self.rows[part] != row)) + part.start
            score = self.vectors[mine] @ anchor
            if len(keys) == count:
                better = score >= scores[-1]
                mine, score = mine[better], score[better]
            if len(mine):
                keys, scores = np.append(keys, self.keys[mine]), np.append(scores, score)
                best = np.lexsort((keys, -scores))[:count]
                keys, scores = keys[best], scores[best]
        return keys, scores

    def negatives(self, label: int, anchor: np.ndarray, positives: np.ndarray, count: int, share: tuple[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each positive score the ``count`` best rows of other labels with at most that score and at least a share of it."""
        part_of, whole = share
        keys, scores = np.empty(0, np.int64), np.empty(0)
        # A negative score is below any share of itself, so no row fits it.
        least = np.where(positives >= 0, positives * part_of / whole, np.inf)
        enough = least.copy()

        def window(positive: float) -> np.ndarray:
            fits = np.flatnonzero((part_of * positive <= whole * scores) & (scores <= positive))
            return fits[np.lexsort((keys[fits], -scores[fits]))[:count]]

        for bound, part in self.visit(anchor):
            if bound < enough.min():
                break
            score = self.vectors[part] @ anchor
            fits = np.flatnonzero((score >= enough.min() - 1) & (score <= positives.max()) & (self.labels[part] != label))
            if len(fits):
                keys, scores = np.append(keys, self.keys[part][fits]), np.append(scores, score[fits])
                windows = [window(p) for p in positives]
                enough = np.array([scores[w[-1]] if len(w) == count else t for w, t in zip(windows, least, strict=True)])
                kept = np.unique(np.concatenate(windows))
                keys, scores = keys[kept], scores[kept]
        return [(keys[w], scores[w]) for w in map(window, positives)]


def _whole(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -(2.0**63), 2.0**63 - 1024).astype(np.int64)


def _table(found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    sizes = [len(keys) for *_, keys, _ in found]
    return pa.table(
        {
            "anchor": pa.array(np.repeat(np.array([f[0] for f in found], np.int64), sizes)),
            "place": pa.array(np.repeat(np.array([f[1] for f in found], np.int32), sizes)),
            "key": pa.array(np.concatenate([np.empty(0, np.int64), *[f[2] for f in found]])),
            "score": pa.array(_whole(np.concatenate([np.empty(0), *[f[3] for f in found]]))),
        }
    )


def _best(found: DataFrame, count: int) -> DataFrame:
    """The best rows for each anchor and place over all blocks, numbered from 1."""
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.col("score").desc(), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def _blocks(cells: list, rows_each: int) -> list[tuple[int, int, int, int]]:
    """First block and number of blocks of every cell; small neighbouring cells share a block."""
    out, block, filled = [], 0, 0
    for first, second, count in sorted(map(tuple, cells)):
        if filled and filled + count > rows_each:
            block, filled = block + 1, 0
        pieces = -(-count // rows_each)
        out.append((first, second, block, pieces))
        block, filled = (block + pieces, 0) if pieces > 1 else (block, filled + count)
    return out


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 5,
    share: tuple[int, int] = (80, 100),
) -> DataFrame:
    """Mine hard negatives for the rows of ``vectors`` that ``anchors`` selects.

    A score is the inner product of two vectors whose components were multiplied by
    256 and rounded down.  An anchor's positives are the best ``positives`` other
    rows of its label; for each of them, the result has the best ``negatives`` rows
    of other labels that score no more than the positive and at least ``share`` of
    it (a fraction as two whole numbers).  Equal scores are ordered by id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Every vector is indexed and the
    result is exact, whatever the codebooks are.

    Rows with a null label or vector, or a component that is null or not finite, take
    no part.  Shorter vectors are filled up with zeros.  Rows that share an id, or are
    repeated, are rows of their own, and a null id sorts first.  Scores are exact up
    to 2**53.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    odd = F.exists(F.col(vector_column), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(label_column).isNotNull() & F.col(vector_column).isNotNull() & ~odd).select(
        key_of(id_column).alias("key"), F.xxhash64(label_column).alias("label"), F.col(vector_column).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")
    )
    total, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(2, width or 0)
    share_of_all = F.pmod(F.xxhash64("key", "vector"), F.lit(1 << 40)) < int((1 << 40) * min(1, SAMPLE / max(total, 1)))
    sample = usable.where(share_of_all).select("vector").limit(SAMPLE).toArrow().column("vector")
    sample = np.vstack([np.zeros((0, width)), *[_matrix(c, width) for c in sample.chunks]])
    if not len(sample):
        sample = np.zeros((1, width))
    books = _codebook(sample[:, : width // 2]), _codebook(sample[:, width // 2 :])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), width)
            halves = points[:, : width // 2], points[:, width // 2 :]
            codes = [pa.array(_nearest(h, b).astype(np.int32)) for h, b in zip(halves, books, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *codes], [*batch.schema.names, "first", "second"])

    numbered = usable.withColumn("row", F.monotonically_increasing_id())
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema)
    index = saved(numbered.mapInArrow(assign, f"{kinds}, first int, second int"), "vector-cells")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = _blocks(index.groupBy("first", "second").count().collect(), min(BLOCK_ROWS, max(1000, -(-total // partitions))))
    n_blocks = max([b + pieces for _, _, b, pieces in cells], default=1)
    places = F.broadcast(spark.createDataFrame(cells, "first int, second int, block int, pieces int"))
    index = index.join(places, ["first", "second"]).withColumn("block", (F.col("block") + F.pmod(F.xxhash64("row"), "pieces")).cast("int")).drop("pieces")
    chosen = saved(index.where("is_anchor").select("row", "key", "label", "vector"), "vector-anchors")
    n_groups = -(-max(chosen.count(), 1) // GROUP_ANCHORS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = index.select("block", every(n_groups).alias("group"), "row", "key", "label", "vector", "first", "second").groupBy("block", "group")

    def search(asked: DataFrame, answer) -> DataFrame:
        """Apply ``answer(index, anchor row, label, vector, scores)`` to every pair of a block and a group of anchors."""

        def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
            if not len(rows) or not len(asked):
                return _table([])
            cells = MultiIndex(rows, books)
            found = []
            for batch in asked.to_batches():
                points = _matrix(batch.column("vector"), width)
                for row, label, point, scores in zip(batch.column("row").to_pylist(), batch.column("label").to_pylist(), points, batch.column("scores").to_pylist(), strict=True):
                    found += [(row, place, *best) for place, best in enumerate(answer(cells, row, label, point, scores))]
            return _table(found)

        spread = asked.select(every(n_blocks).alias("block"), F.pmod(F.xxhash64("row"), F.lit(n_groups)).cast("int").alias("group"), "row", "label", "vector", "scores")
        return blocks.cogroup(spread.groupBy("block", "group")).applyInArrow(run, _FOUND)

    near = search(chosen.withColumn("scores", F.lit(None).cast("array<long>")), lambda cells, row, label, point, _: [cells.positives(row, label, point, positives)])
    near = saved(_best(near, positives), "vector-positives")
    scores = near.groupBy(F.col("anchor").alias("row")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    asked = chosen.join(scores.select("row", F.col("scores.score").alias("scores")), "row")
    hard = search(asked, lambda cells, _, label, point, scores: cells.negatives(label, point, np.array(scores, float), negatives, share))
    hard = _best(hard, negatives).select("anchor", F.col("place") + 1, "rank", F.col("key").alias("negative"), F.col("score").alias("negative_score")).toDF("row", "place", "rank", "negative", "negative_score")
    near = near.select(F.col("anchor").alias("row"), F.col("rank").alias("place"), F.col("key").alias("positive"), F.col("score").alias("positive_score"))
    return hard.join(near, ["row", "place"]).join(chosen.select("row", F.col("key").alias("anchor")), "row").select(
        id_of("anchor").alias("anchor_id"), id_of("positive").alias("positive_id"), "rank", id_of("negative").alias("negative_id"), "positive_score", "negative_score"
    )
