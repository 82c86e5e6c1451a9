"""Versions of films: against SQL, and the same table in whatever batches imports arrive."""

from __future__ import annotations

import os
import uuid

import pytest
from folders import data_root
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from vellum.operators.history import valid_at
from vellum.plans import films


@pytest.fixture
def database(spark):
    """A database of its own for the tables of one test."""
    name = f"d{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    spark.catalog.setCurrentDatabase(name)
    yield name
    spark.catalog.setCurrentDatabase("default")


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_against_sql(spark, database, where):
    data_dir = os.path.join(data_root(), where)
    for _ in range(2):
        history = films.film_catalog_history(spark, data_dir)
        assert_same_rows(history, duck(data_dir), films.FILM_CATALOG_HISTORY_SQL)
    last = history.where("valid_to IS NULL").select("film_id", "title", "score", "popularity")
    current = films.current_films(spark, data_dir).select(last.columns)
    assert last.exceptAll(current).count() == 0 == current.exceptAll(last).count()


def test_late_imports(spark, database):
    # Made-up films; every fourth import repeats the values of the one before.
    rows = [(i % 7, f"2024-01-{1 + i // 7:02d}", "abc"[i // 14 % 3] if i % 5 else None, i // 28, 1.0) for i in range(140)]
    rows += [(3, "2024-01-02", "b", 9, None), (3, "2024-01-02", "c", 9, None), (3, "2024-01-02", "c", 9, None)]
    imports = spark.createDataFrame(rows, "film_id long, day string, title string, score long, popularity double")
    imports = imports.select("*", F.to_timestamp("day").alias("updated_at"))
    whole = films.merge_film_history(spark, imports, "whole").collect()
    for part in (2, 0, 3, 1, 2):
        parts = films.merge_film_history(spark, imports.where(F.dayofmonth("updated_at") % 4 == part), "parts")
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole))
    day = F.lit("2024-01-02 12:00:00").cast("timestamp")
    assert [r.title for r in valid_at(parts, day).where("film_id = 3").collect()] == ["c"]

    # A late import of one film leaves the files of the others alone.
    before = set(spark.table("parts").inputFiles())
    films.merge_film_history(spark, imports.where("film_id = 3").limit(1), "parts")
    after = set(spark.table("parts").inputFiles())
    assert len(before - after) == 1 == len(after - before) and len(before) > 2
