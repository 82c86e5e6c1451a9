"""Streaming ingest of saved pages: one run, restarts and out-of-order files give the same table."""

from __future__ import annotations

import os
import uuid

import pytest
from folders import data_root, scratch_dir
from oracle import assert_same_rows, duck

from vellum.plans import films
from vellum.sources.catalog import table_properties
from vellum.streaming import similar_pages as S


@pytest.fixture
def database(spark):
    """A database of its own for the tables of one test."""
    name = f"d{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    spark.catalog.setCurrentDatabase(name)
    yield name
    spark.catalog.setCurrentDatabase("default")


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_stream_against_sql(spark, database, where):
    data_dir = os.path.join(data_root(), where)
    for _ in range(2):
        assert_same_rows(S.similar_pages_stream_ingest(spark, data_dir), duck(data_dir), S.SIMILAR_PAGES_STREAM_SQL)


def test_restart_with_late_files_matches_one_run(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/similar_pages.parquet")
    # Split the saved pages into files that arrive out of order: later fetches first.
    staged = scratch_dir()
    parts = pages.withColumn("_part", (pages.request_id % 4).cast("int"))
    for part in (3, 1):
        parts.where(f"_part = {part}").drop("_part").write.parquet(f"{staged}/src/b{part}")
    checkpoint = f"{staged}/checkpoint"
    table = "similar_films_restart"
    S.ingest(spark, f"{staged}/src", checkpoint, table=table, files_per_batch=1)
    first = S.current_similar_films(spark, table).count()
    for part in (0, 2):
        parts.where(f"_part = {part}").drop("_part").write.parquet(f"{staged}/src/b{part}")
    S.ingest(spark, f"{staged}/src", checkpoint, table=table, files_per_batch=1)
    S.ingest(spark, f"{staged}/src", checkpoint, table=table)
    got = S.current_similar_films(spark, table)
    assert first > 0
    assert_same_rows(got, duck(sf001), S.SIMILAR_PAGES_STREAM_SQL)


def test_folders_of_part_files_are_merged(spark, database, sf001):
    """Both halves of the data arrive, each stored as a folder of part files."""
    halves = [scratch_dir(), scratch_dir()]
    for name, key in (("similar_pages", "request_id"), ("films", "film_id")):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        for i, half in enumerate(halves):
            rows.where(f"{key} % 2 = {i}").repartition(3).write.parquet(f"{half}/{name}.parquet")
    for half in halves:
        pages = S.similar_pages_stream_ingest(spark, half)
        catalogue = films.film_catalog_load(spark, half)
    assert_same_rows(pages, duck(sf001), S.SIMILAR_PAGES_STREAM_SQL)
    assert_same_rows(catalogue, duck(sf001), films.CURRENT_FILMS_SQL)


def test_stream_goes_on_after_a_failed_batch(spark, database, odd, monkeypatch):
    merge = S.merge_batch

    def fail_after_merge(batch, table):
        merge(batch, table)
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(S, "merge_batch", fail_after_merge)
    with pytest.raises(Exception, match="made up for the test"):
        S.similar_pages_stream_ingest(spark, odd)
    before = table_properties(spark, S.TABLE)
    monkeypatch.setattr(S, "merge_batch", merge)
    assert_same_rows(S.similar_pages_stream_ingest(spark, odd), duck(odd), S.SIMILAR_PAGES_STREAM_SQL)
    progress = {k: v for k, v in before.items() if k.startswith("vellum.checkpoint")}
    assert progress and progress.items() <= table_properties(spark, S.TABLE).items()
