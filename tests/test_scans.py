"""Filters reach the Parquet scan, NOT NULL checks stay, and text files keep empty strings."""

from __future__ import annotations

import pytest
from folders import scratch_dir
from vellum.plans import majors, similar
from vellum.sources.delimited import read_delimited, write_delimited
from vellum.sources.tables import SCHEMAS, read_table


def _pushed(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(part.split("]", 1)[0] for part in plan.split("PushedFilters: [")[1:])


def test_filters_reach_the_scan(spark, sf001):
    assert "status" in _pushed(similar.similar_pages_flatten(spark, sf001))
    first = similar.similar_pages(spark, sf001, page=1)
    assert "status" in _pushed(first) and "page" in _pushed(first)
    assert "major_category" in _pushed(majors.major_employment_chart(spark, sf001))


@pytest.mark.parametrize("column", ["status", "film_id"])
def test_null_still_fails_a_filtered_load(spark, column):
    folder = scratch_dir()
    row = {"request_id": 1, "film_id": 2, "page": 1, "status": 200, "fetched_at": None, "results": None, column: None}
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["similar_pages"])
    spark.createDataFrame([row], schema).write.parquet(f"{folder}/similar_pages.parquet")
    with pytest.raises(Exception, match=f"null in NOT NULL column {column}"):
        read_table(spark, folder, "similar_pages", only={"status": [200]}).select(column).collect()


def test_empty_strings_and_nulls_survive_a_text_file(spark):
    rows = [(1, ""), (2, None), (3, " a,b "), (None, 'say "x"')]
    df = spark.createDataFrame(rows, "n int, title string")
    path = write_delimited(df, f"{scratch_dir()}/titles")
    found = read_delimited(spark, path, df.schema).collect()
    assert {tuple(r) for r in found} == set(rows)
