"""Stored views, score trees with categories, brand merging, ranked search and scoring of a stream."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter

import pytest
from folders import data_root
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F
from vellum.plans import films, listings, ngrams, overviews
from vellum.sources.catalog import drop_view, replace_table
from vellum.streaming import eye_state as scoring

CASES = [
    (films.cast_pairs_large_cast, films.CAST_PAIRS_LARGE_CAST_SQL, False),
    (listings.listing_brand_merge, listings.LISTING_BRAND_MERGE_SQL, False),
    (overviews.overview_ranked_search, overviews.OVERVIEW_RANKED_SEARCH_SQL, True),
    (ngrams.ngram_decade_risers, ngrams.NGRAM_DECADE_RISERS_SQL, False),
]


@pytest.fixture
def database(spark):
    """A database of its own for the tables of one test."""
    name = f"d{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    spark.catalog.setCurrentDatabase(name)
    yield name
    spark.catalog.setCurrentDatabase("default")


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_against_sql(spark, database, job, sql, ordered, where):
    data_dir = os.path.join(data_root(), where)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def test_view_follows_its_tables(spark, database, sf001):
    listed = films.film_workspace_catalog(spark, sf001).collect()
    assert len(listed) == 18 and {r.kind for r in listed if r.relation == films.GOOD_COLLABORATION} == {"view"}
    view = spark.table(films.GOOD_COLLABORATION)
    assert_same_rows(view, duck(sf001), films.CAST_CO_OCCURRENCE_PAIRS_SQL)
    assert {r.row_count for r in listed if r.relation == films.GOOD_COLLABORATION} == {view.count()}
    # Made-up cast: only these two share films now.
    top = [r.film_id for r in films.top_scored(spark.table("film_catalog"), 3).collect()]
    cast = spark.createDataFrame([(f, p, "x", 1) for f in top for p in (1, 2)], spark.table("film_cast_table").schema)
    replace_table(spark, cast, "film_cast_table")
    assert [r[:3] for r in spark.table(films.GOOD_COLLABORATION).collect()] == [(1, 2, 3)]
    drop_view(spark, films.GOOD_COLLABORATION)
    assert not spark.catalog.tableExists(films.GOOD_COLLABORATION)


def test_view_counts_pairs_in_many_tasks(spark, database, sf001, monkeypatch):
    """Made-up cast: 60 people who share three films."""
    monkeypatch.setattr(films, "TASK_PAIRS", 100)
    films.film_catalog_load(spark, sf001)
    top = [r.film_id for r in films.top_scored(spark.table("film_catalog"), 3).collect()]
    cast = spark.createDataFrame([(f, p, "x", 1) for f in top for p in range(60)], films.film_cast(spark, sf001).schema)
    replace_table(spark, cast, "film_cast_table")
    films.define_good_collaboration(spark)
    tasks = spark.table(films.GOOD_COLLABORATION).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 60 * 59 / 2
    assert len(tasks) > spark.sparkContext.defaultParallelism


def entropy(labels: list[int]) -> float:
    return -sum(n / len(labels) * math.log2(n / len(labels)) for n in Counter(labels).values())


def plain_tree(rows: list[tuple], used: frozenset = frozenset(), node: int = 1) -> dict:
    """Rows of (label, value, value, ...); the first value is numeric, the others are categories."""
    labels = [r[0] for r in rows]
    offers = []
    for i in range(1, len(rows[0])):
        if i in used:
            continue
        counts = Counter(r[i] for r in rows)
        split = min(counts, key=lambda v: (-counts[v], v))
        left = [r for r in rows if (r[i] <= split if i == 1 else r[i] == split)]
        right = [r for r in rows if r not in left]
        if left and right:
            gain = entropy(labels) - sum(len(s) * entropy([r[0] for r in s]) for s in (left, right)) / len(rows)
            offers.append((gain, i, split, left, right))
    most = max((o[0] for o in offers), default=0)
    out = {node: (None, None, len(rows), sum(labels), int(2 * sum(labels) > len(rows)))}
    if most > 1e-9:
        _, i, split, left, right = next(o for o in offers if o[0] >= most - 1e-9)
        out[node] = (i, str(split).lower() if isinstance(split, bool) else str(split), *out[node][2:])
        out |= plain_tree(left, used | {i}, 2 * node) | plain_tree(right, used | {i}, 2 * node + 1)
    return out


def test_score_tree(spark, sf001):
    rows = [
        (int(r.score > 50), r.release_year, (r.genre_ids or [0])[0], r.adult, r.video)
        for r in films.current_films(spark, sf001).collect()
        if r.score is not None and r.release_year is not None
    ]
    names = [None, "release_year", "main_genre", "adult", "video"]
    want = {n: (names[i] if i else None, *rest) for n, (i, *rest) in plain_tree(rows).items()}
    got = {r.node_id: tuple(r)[1:] for r in films.film_score_tree(spark, sf001).collect()}
    assert got == want and len(got) > 3


def test_merged_brands_stay_merged(spark):
    # Made-up brands.
    brands = ["Acme ", "ACME", "Acme", " acme", "Éclat", "éclat", None, " ", "", "A cme"]
    merged = listings.merge_spellings(spark.createDataFrame([(b,) for b in brands], "brand string"), "brand")
    got = {r.spelling: r.merged for r in merged.collect()}
    assert got == {"Acme ": "Acme", "ACME": "Acme", "Acme": "Acme", " acme": "Acme", "Éclat": "Éclat", "éclat": "Éclat", "A cme": "A cme"}
    again = listings.merge_spellings(merged.withColumn("brand", F.col("merged")), "brand", "twice")
    assert again.where("spelling != twice").count() == 0
