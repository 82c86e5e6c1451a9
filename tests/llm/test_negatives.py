"""Hard negatives against a plain search over all pairs.  All vectors are made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from vellum.llm import negatives
from vellum.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, first int"


def plain(rows: list[tuple]) -> list[tuple]:
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    out = []
    for n, (i, v, label) in enumerate(whole):
        if i is None or i % 10:
            continue
        others = sorted((-score(v, w), j if j is not None else -math.inf, k == label) for m, (j, w, k) in enumerate(whole) if m != n)
        for p, positive, _ in [o for o in others if o[2]][:5]:
            fits = [o for o in others if not o[2] and 80 * -p <= 100 * -o[0] <= 100 * -p][:5]
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(fits, 1)]
    return [tuple(None if x == -math.inf else x for x in r) for r in out]


def vectors(kind: str) -> list[tuple]:
    rng = random.Random(4)
    single = lambda x: float(int(x * 1024)) / 1024
    if kind == "spread":
        return [(i, [single(rng.gauss(0, 1)) for _ in range(6)], rng.randrange(3)) for i in range(400)]
    if kind == "clustered":
        centres = [[rng.gauss(0, 3) for _ in range(6)] for _ in range(9)]
        return [(i, [single(rng.gauss(x, 0.2)) for x in centres[i % 9]], rng.randrange(2)) for i in range(400)]
    nan, inf = math.nan, math.inf
    odd = [(0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1), (1, None, 1), (2, [1.0, None], 1), (3, [nan, 1.0], 2), (4, [inf, 1.0], 2), (5, [1.0, 1.5], None), (10, [], 2), (20, [1.0], 2)]
    odd += [(None, [1.0, 1.75], 2), (30, [-1.0, -1.0], 1), (40, [0.0, 0.0], 1), (6, [1.0, 1.75], 2), (7, [1.0, 1.75], 2)]
    return odd + [(50 + i, [1.0, 1.0], i % 2) for i in range(40)]


@pytest.mark.parametrize("kind", ["spread", "clustered", "odd"])
def test_matches_plain_search(spark, monkeypatch, kind):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(negatives, "GROUP_ANCHORS", 9)
    rows = vectors(kind)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    order = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(got, key=order) == sorted(plain(rows), key=order)


def test_search_stops_early():
    """In separate clusters only a few cells are looked at."""
    import numpy as np
    import pyarrow as pa

    points = np.array([v for _, v, _ in vectors("clustered")])
    books = tuple(negatives._codebook(np.floor(256 * points[:, s])) for s in (slice(3), slice(3, 6)))
    codes = [negatives._nearest(np.floor(256 * points[:, s]), b) for s, b in zip((slice(3), slice(3, 6)), books, strict=True)]
    n = len(points)
    table = pa.table({"row": range(n), "key": range(n), "label": [0] * n, "vector": pa.array(points.tolist(), pa.list_(pa.float32())), "first": codes[0], "second": codes[1]})
    index = negatives.MultiIndex(table, books)
    visited = []
    visit = index.visit
    index.visit = lambda anchor: (visited.append(part) or (bound, part) for bound, part in visit(anchor))
    index.positives(0, 0, index.vectors[0], 5)
    assert len(visited) < len(index.cells) / 2


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
