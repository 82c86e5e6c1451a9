"""Documents whose sets of word shingles are nearly equal, by PartEnum signatures.

Two sets with a Jaccard similarity of at least s and at most n members each
differ in at most k = 2n(1 - s)/(1 + s) members.  The domain of shingles is
partitioned into parts, so few differences per part that one part holds a single
difference at most, and each part into a few cells.  Leaving out each cell in
turn enumerates the subsets of cells; one of them is free of differences, so both
sets have the same signature there.  Sets are compared within bands of sizes, as
k depends on the size.

Signatures of very few members are shared by many sets that are not similar.
There are some more parts than k asks for, so several parts hold a single
difference at most, and each set leaves out its thinnest signatures as long as
one of those parts is sure to remain whole (see :func:`signatures`).

Sets with a signature in common are candidates.  Each is first compared with one
member of its group; only those that this leaves in different components are
then compared with each other, behind a lower bound on their difference.
Similarity is always computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.components import components
from vellum.llm.frames import id_of, key_of, pack, saved, unpack
from vellum.llm.words import Texts, mix, texts_of, words_of

CELLS = 4
#: Parts for each part that is needed.
SPARE_PARTS = 1.1
#: Sketches that go with every signature have at most this many bits.
SHORT_SKETCH = 1024
#: Sets that share no signature stay out of the comparison by a filter with so many places.
SLOTS = 1 << 22


class Sets:
    """The distinct shingles of each text: sorted hashes, first one of each row, a hash of each set."""

    def __init__(self, texts: Texts, words_each: int):
        words = words_of(texts, lower=True)
        counts = np.diff(words.offsets)
        at, found = words.windows(words_each)
        rows, hashes = [words.rows[at]], [found]
        for size in range(1, words_each):
            at, found = words.windows(size)
            only = counts[words.rows[at]] == size
            rows.append(words.rows[at[only]])
            hashes.append(mix(found[only] + np.uint64(size)))
        rows, hashes = np.concatenate(rows), np.concatenate(hashes)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        self.rows, self.hashes = rows[new], hashes[new]
        self.offsets = np.searchsorted(self.rows, np.arange(texts.rows + 1))
        self.sizes = np.diff(self.offsets)
        total = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(mix(self.hashes + np.uint64(99)), out=total[1:])
        self.ids = mix(total[self.offsets[1:]] - total[self.offsets[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)

    def first_of_each(self) -> np.ndarray:
        """Rows with a set that no earlier row has; rows with an empty set are left out."""
        _, rows = np.unique(self.ids, return_index=True)
        return np.sort(rows[self.sizes[rows] > 0])


def bands(similarity: int, largest: int) -> np.ndarray:
    """Upper ends of the size bands; similar sets lie in the same band or in neighbouring ones."""
    ends = [0]
    while ends[-1] < largest:
        ends.append((ends[-1] + 1) * 100 // similarity)
    return np.array(ends)


def signatures(sets: Sets, rows: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of the sets of ``rows``, and the row of each.

    If a set has d differences at most to any similar one, all but d / 2 of its
    parts hold a single difference or none.  Let ``sound`` be the number of these.
    A set leaves out signatures with fewer members than a limit, the highest one
    that touches fewer than ``sound`` parts.  Of two similar sets, look at the one
    with the higher limit: one of the sound parts is untouched by it, and the
    signature shared there has enough members for both.
    """
    ends = bands(similarity, int(sets.sizes.max(initial=0)) * 2)
    ends = np.append(ends, ends[-1] * 100 // similarity + 2)
    sizes = sets.sizes[rows]
    band = np.searchsorted(ends, sizes)
    chosen = np.zeros(len(sets.sizes), bool)
    chosen[rows] = True
    members = np.flatnonzero(chosen[sets.rows])
    place = np.zeros(len(sets.sizes), np.int64)
    place[rows] = np.arange(len(rows))
    owner, hashes = place[sets.rows[members]], sets.hashes[members]
    values, domain = mix(hashes), mix(hashes + np.uint64(7))
    out, of = [], []
    for scheme in (band, band + 1):
        allowed = 2 * ends[scheme] * (100 - similarity) // (100 + similarity)
        own = (sizes + np.minimum(sizes * 100 // similarity, ends[scheme])) * (100 - similarity) // (100 + similarity)
        parts = np.where(allowed > 0, np.ceil((allowed // 2 + 1) * SPARE_PARTS), 0).astype(np.int64)  # sets without an allowed difference are equal
        sound = parts - own // 2
        first = np.concatenate([[0], np.cumsum(parts)])
        live = parts[owner] > 0
        cell = first[owner[live]] * CELLS + (domain[live] % (parts[owner[live]] * CELLS).astype(np.uint64)).astype(np.int64)
        sums = np.zeros(first[-1] * CELLS, np.uint64)
        np.add.at(sums, cell, values[live])
        sums = sums.reshape(-1, CELLS)
        counts = np.bincount(cell, minlength=len(sums) * CELLS).reshape(-1, CELLS)
        counts = counts.sum(1)[:, None] - counts
        row = np.repeat(np.arange(len(rows)), parts)
        part = np.arange(len(row)) - first[row]
        thinnest = np.sort(row << 32 | counts.min(1)) & 0xFFFFFFFF
        limit = np.zeros(len(rows), np.int64)
        limit[parts > 0] = thinnest[(first[:-1] + sound - 1)[parts > 0]]
        salt = mix((scheme[row] * 1_000_003 + part).astype(np.uint64))[:, None] + np.arange(CELLS, dtype=np.uint64)
        signs = mix(((sums.sum(1, dtype=np.uint64)[:, None] - sums) ^ mix(salt.ravel()).reshape(salt.shape)).ravel())
        thick = (counts >= limit[row][:, None]).ravel()
        out.append(signs[thick])
        of.append(np.repeat(rows[row], CELLS)[thick])
    return np.concatenate(out), np.concatenate(of)


def _members(words_each: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                sets = Sets(texts, words_each)
                keys = [c.slice(texts.first, texts.rows) for c in (batch.column(0), *batch.columns[2:])]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(sets.sizes, pa.int64()), pa.array(sets.ids)], [*names, "n_shingles", "shingles_id"])

    return run


def _announce(words_each: int, similarity: int, buckets: int):
    """Signatures, packed by bucket.  What sets of one task share is settled there and announced once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                sets = Sets(texts, words_each)
                signs, rows = signatures(sets, sets.first_of_each(), similarity)
                ids = sets.ids[rows]
                order = np.argsort(signs, kind="stable")
                signs, ids = signs[order], ids[order]
                new = np.ones(len(signs), bool)
                new[1:] = signs[1:] != signs[:-1]
                shared = ~(new & np.append(new[1:], True))[: len(signs)]
                out = []
                if shared.any():
                    out.append({"bucket": int(ids[0] % buckets), "settled": True, "signs": signs[shared].tobytes(), "sets": ids[shared].tobytes()})
                bucket = (signs[new] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                ends = np.cumsum(np.bincount(bucket, minlength=buckets))
                for b in np.unique(bucket):
                    own = order[ends[b - 1] if b else 0 : ends[b]]
                    own = own[np.argsort(ids[new][own], kind="stable")]
                    mine = ids[new][own]
                    edge = np.flatnonzero(np.diff(mine, prepend=mine[0] ^ 1))
                    sized = pack(np.diff(edge, append=len(mine)))
                    out.append({"bucket": int(b), "settled": False, "signs": signs[new][own].tobytes(), "sets": mine[edge].tobytes(), "counts": sized})
                yield pa.RecordBatch.from_pylist(out, pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("signs", pa.binary()), ("sets", pa.binary()), ("counts", pa.binary())]))

    return run


def _meet(bucket: pa.Table) -> pa.Table:
    """The signatures of one bucket that at least two sets have."""
    signs, sets, settled_signs, settled_sets = [], [], [], []
    for batch in bucket.to_batches():
        columns = [batch.column(n) for n in ("settled", "signs", "sets", "counts")]
        for settled, sign, own, count in zip(*columns, strict=True):
            sign, own = np.frombuffer(sign.as_buffer(), np.int64), np.frombuffer(own.as_buffer(), np.int64)
            if settled.as_py():
                settled_signs.append(sign)
                settled_sets.append(own)
            else:
                signs.append(sign)
                sets.append(np.repeat(own, unpack(count.as_buffer())))
    if signs:
        signs, sets = np.concatenate(signs), np.concatenate(sets)
        order = np.lexsort((sets, signs))
        signs, sets = signs[order], sets[order]
        differs = (signs[1:] == signs[:-1]) & (sets[1:] != sets[:-1])
        both = signs[1:][differs]
        hit = both[np.minimum(np.searchsorted(both, signs), len(both) - 1)] == signs if len(both) else np.zeros(len(signs), bool)
        settled_signs.append(signs[hit])
        settled_sets.append(sets[hit])
    return pa.table({"sign": np.concatenate(settled_signs), "shingles_id": np.concatenate(settled_sets)})


def _contents(words_each: int, wanted: np.ndarray, columns: list[str]):
    """Sizes, sketches or shingles of the sets that pass a filter, once for each group of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                sets = Sets(texts, words_each)
                rows = sets.first_of_each()
                rows = rows[wanted[sets.ids[rows] & (SLOTS - 1)]]
                chosen = np.zeros(texts.rows, bool)
                chosen[rows] = True
                member = chosen[sets.rows]
                place = (np.cumsum(chosen) - 1)[sets.rows[member]]
                widths = 1 << np.ceil(np.log2(np.maximum(sets.sizes[rows], 64))).astype(np.int64)
                edges = np.concatenate([[0], np.cumsum(widths)])
                bits = np.zeros(edges[-1], np.uint8)
                np.add.at(bits, edges[place] + (mix(sets.hashes[member] + np.uint64(3)) % widths[place].astype(np.uint64)).astype(np.int64), np.uint8(1))
                sketch = np.packbits(bits & 1).view(np.int64)
                owner, word = np.repeat(np.arange(len(rows)), widths // 64), np.arange(len(sketch)) - np.repeat(edges[:-1] // 64, widths // 64)
                folded = np.minimum(widths, SHORT_SKETCH) // 64
                starts = np.concatenate([[0], np.cumsum(folded)])
                short = np.zeros(starts[-1], np.int64)
                np.bitwise_xor.at(short, starts[owner] + word % folded[owner], sketch)
                offsets = np.concatenate([[0], np.cumsum(sets.sizes[rows])])
                found = pa.RecordBatch.from_arrays(
                    [
                        pa.array(sets.ids[rows]),
                        pa.array(sets.sizes[rows], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(short)),
                        pa.ListArray.from_arrays(pa.array(edges // 64, pa.int32()), pa.array(sketch)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(sets.hashes[member].view(np.int64))),
                    ],
                    ["shingles_id", "size", "short", "sketch", "shingles"],
                )
                yield found.select(columns)

    return run


def _may_link(a: str, b: str, similarity: int) -> Column:
    """False where sizes or sketches show that two sets differ too much.

    Bit i of a sketch tells whether the number of members hashed to i is odd,
    so sketches differ in no more bits than the sets in members.  A sketch has one
    to two bits for each member; that of the larger set may be twice as long, and
    its halves are then laid over each other.  Folded down to SHORT_SKETCH bits, a
    sketch is short enough to go with every signature and still tells most sets apart.
    """
    def halved(x: Column) -> Column:
        half = (F.size(x) / 2).cast("int")
        return F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))

    x, y = F.col(f"{a}sketch"), F.col(f"{b}sketch")
    x, y = F.when(F.size(x) > F.size(y), halved(x)).otherwise(x), F.when(F.size(y) > F.size(x), halved(y)).otherwise(y)
    apart = F.aggregate(F.zip_with(x, y, lambda p, q: F.coalesce(F.bit_count(p.bitwiseXOR(q)), F.lit(0))), F.lit(0), lambda s, n: s + n)
    small, large = F.least(f"{a}size", f"{b}size"), F.greatest(f"{a}size", f"{b}size")
    return F.when(small * 100 < large * similarity, False).otherwise(apart * (100 + similarity) <= (small + large) * (100 - similarity))


def _table(texts: DataFrame, words_each: int, ids: DataFrame, columns: str, name: str) -> DataFrame:
    """One row for each of the sets whose ids are given (and some more, as the filter is of fixed size)."""
    wanted = np.zeros(SLOTS, bool)
    slots = ids.select(F.col(ids.columns[0]).bitwiseAND(SLOTS - 1).cast("int").alias("slot")).distinct()
    wanted[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    names = [c.split()[0] for c in columns.split(", ")]
    return saved(texts.mapInArrow(_contents(words_each, wanted, names), columns).dropDuplicates(["shingles_id"]), name)


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, words_each: int, similarity: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough.

    Sizes and sketches go first; whole sets are fetched only for pairs that pass.
    """
    known = sketches.select("shingles_id", "size", "sketch")
    likely = pairs.join(known.toDF("a", "a_size", "a_sketch"), "a").join(known.toDF("b", "b_size", "b_sketch"), "b").where(_may_link("a_", "b_", similarity))
    likely = saved(likely.select("a", "b", "a_size", "b_size"), "likely-pairs")
    ids = likely.select("a").union(likely.select("b"))
    sets = _table(texts, words_each, ids, "shingles_id long, shingles array<long>", "shingles")
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return saved(
        likely.join(sets.toDF("a", "a_shingles"), "a")
        .join(sets.toDF("b", "b_shingles"), "b")
        .where(common * (100 + similarity) >= similarity * (F.col("a_size") + F.col("b_size")))
        .select("a", "b"),
        "similar-sets",
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_each: int = 5, similarity: int = 80, row_column: str | None = None
) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of at least ``similarity`` percent.

    A set holds the distinct runs of ``words_each`` words (A-Z lower-cased); a
    text with fewer words has one shingle, all its words.  Returns one row for
    each row of ``docs``: id, ``n_shingles`` and ``component_id``, the smallest id
    that chains of similar texts lead to.

    Texts that are null or without words are similar to nothing.  Ids are whole
    numbers; rows that share an id keep one row each, and a null id is the
    smallest one.  Other columns are ignored.

    With ``row_column``, a column of whole numbers that tell rows with one id apart,
    the result also has that column and ``component_row``, its value in the row
    with the smallest id (and the smallest such value) of the group.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(text_column).alias("text"))
    names = ["key", "row"] if row_column else ["key"]
    rows = [F.col(row_column).cast("long").alias("row")] if row_column else []
    members = saved(
        docs.select(key_of(id_column).alias("key"), F.col(text_column).alias("text"), *rows).mapInArrow(
            _members(words_each, names), ", ".join(f"{n} long" for n in [*names, "n_shingles", "shingles_id"])
        ),
        "shingle-sets",
    )
    groups = saved(
        texts.mapInArrow(_announce(words_each, similarity, buckets), "bucket int, settled boolean, signs binary, sets binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(_meet, "sign long, shingles_id long")
        .distinct(),
        "shared-signatures",
    )
    sketches = _table(texts, words_each, groups.select("shingles_id"), "shingles_id long, size long, short array<long>, sketch array<long>", "sketches")

    one = groups.groupBy("sign").agg(F.min("shingles_id").alias("a"))
    pairs = groups.join(one, "sign").select("a", F.col("shingles_id").alias("b")).where("a != b").distinct()
    links = _links(pairs, sketches, texts, words_each, similarity)
    found = components(links)

    labelled = (
        groups.join(found.withColumnRenamed("node", "shingles_id"), "shingles_id", "left")
        .withColumn("component", F.coalesce("component", "shingles_id"))
    )
    sizes = labelled.groupBy("sign", "component").count()
    main = sizes.groupBy("sign").agg(F.max_by("component", "count").alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    open_groups = labelled.join(main, "sign").join(sketches.select("shingles_id", "size", F.col("short").alias("sketch")), "shingles_id")
    a, b = open_groups.where("component != main").alias("a"), open_groups.alias("b")
    pairs = a.join(
        b,
        (F.col("a.sign") == F.col("b.sign"))
        & (F.col("a.component") != F.col("b.component"))
        & ((F.col("b.component") == F.col("b.main")) | (F.col("a.shingles_id") < F.col("b.shingles_id")))
        & _may_link("a.", "b.", similarity),
    ).select(F.col("a.shingles_id").alias("a"), F.col("b.shingles_id").alias("b"))
    more = _links(pairs.distinct(), sketches, texts, words_each, similarity)
    found = components(links.union(more))

    grouped = members.join(found.withColumnRenamed("node", "shingles_id"), "shingles_id", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "shingles_id"))
    )
    own = F.struct(*names) if row_column else F.col("key")
    least = grouped.where("component is not null").groupBy("component").agg(F.min(own).alias("least"))
    result = grouped.join(least, "component", "left").withColumn("least", F.coalesce("least", own))
    result = result.withColumn("component_row", F.col("least.row")).withColumn("least", F.col("least.key")) if row_column else result
    rows = [F.col("row").alias(row_column), "component_row"] if row_column else []
    return result.select(id_of("key").alias(id_column), "n_shingles", id_of("least").alias("component_id"), *rows)
