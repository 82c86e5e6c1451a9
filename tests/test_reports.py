"""Text search, cleaning, chart, n-gram, majors and regression reports against SQL."""

from __future__ import annotations

import os

import pytest
from folders import data_root, scratch_dir
from oracle import assert_same_rows, duck

from vellum.operators import search
from vellum.plans import listings, majors, ngrams, overviews, regression

CASES = [
    (overviews.overview_postings, overviews.OVERVIEW_POSTINGS_SQL, False),
    (overviews.overview_term_count, overviews.OVERVIEW_TERM_COUNT_SQL, False),
    (overviews.overview_near_match, overviews.OVERVIEW_NEAR_MATCH_SQL, False),
    (listings.listing_cleanup_job, listings.LISTING_CLEANUP_SQL, False),
    (listings.scatter_chart_data, listings.SCATTER_CHART_SQL, False),
    (listings.lowest_point, listings.LOWEST_POINT_SQL, False),
    (majors.major_employment_chart, majors.MAJOR_EMPLOYMENT_CHART_SQL, True),
    (regression.regression_eval_report, regression.REGRESSION_EVAL_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, ordered, where):
    data_dir = os.path.join(data_root(), where)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def test_ngram_ratio_from_text(spark, sf001):
    out = scratch_dir()
    ngrams.write_ngram_files(spark.read.parquet(f"{sf001}/ngram_counts.parquet"), out, files=5)
    got = ngrams.ngram_ratio_top10_job(spark, f"{out}/part-*")
    assert_same_rows(got, duck(sf001), ngrams.NGRAM_RATIO_TOP10_SQL, ordered=True)


def test_ratio_is_of_sums(spark):
    rows = [("one of the", 1990, 400.0, 20.0), ("one of the", 1991, 900.0, 15.0), ("one of the", 1992, 399.0, 50.0)]
    df = spark.createDataFrame(rows, "gram string, year int, occurrences float, books float")
    assert ngrams.ratio_top(df).first().occ_per_book == pytest.approx(1300 / 35)


def test_search_small_cases(spark):
    texts = ["red a b c d e fox", "red a b c d e f fox", "FOX, then Red!", "reddish fox", "red_fox", "redé fox"]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "id long, text string")
    near = sorted(r.id for r in search.match_near(docs, "id", "text", "red", "fox").collect())
    assert near == [1, 3, 5]
    assert search.match_term(docs, "id", "text", "red").first().film_count == 4


def test_postings_positions_sum_to_token_count(spark, sf001):
    index = overviews.overview_postings(spark, sf001)
    total = index.selectExpr("sum(size(positions))").first()[0]
    con = duck(sf001)
    want = con.execute(overviews._TOKENS_SQL + " SELECT count(*) FROM pos").fetchall()[0][0]
    assert total == want


def test_inferred_types(spark, sf001):
    out = scratch_dir()
    from vellum.sources.delimited import write_delimited

    write_delimited(spark.read.parquet(f"{sf001}/majors.parquet"), out, header=True, files=1)
    types = {r.column_name: r.spark_type for r in majors.inferred_column_types(spark, out).collect()}
    assert types["major_code"] == "int" and types["major"] == "string" and types["grad_median"] == "double"
