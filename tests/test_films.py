"""Film catalogue and cast reports against SQL over the same tables."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duck

from vellum.plans import films as F

CASES = [
    (F.top_scored_films, F.TOP_SCORED_FILMS_SQL, True),
    (F.high_score_share, F.HIGH_SCORE_SHARE_SQL, False),
    (F.prolific_cast_top5, F.PROLIFIC_CAST_TOP5_SQL, True),
    (F.high_scoring_cast, F.HIGH_SCORING_CAST_SQL, True),
    (F.cast_co_occurrence_pairs, F.CAST_CO_OCCURRENCE_PAIRS_SQL, False),
    (F.co_occurrence_summary, F.CO_OCCURRENCE_SUMMARY_SQL, False),
    (F.best_collaborators, F.BEST_COLLABORATORS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, ordered, where):
    import os

    from folders import data_root

    data_dir = os.path.join(data_root(), where)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def test_current_catalogue_matches_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(F.current_films(spark, sf001), con, F.CURRENT_FILMS_SQL)


def test_catalog_load_laws(spark, sf001):
    from vellum.plans.report import film_sql_report_script

    first = F.film_catalog_load(spark, sf001).collect()
    again = F.film_catalog_load(spark, sf001)
    assert again.exceptAll(spark.createDataFrame(first, again.schema)).count() == 0
    assert len(first) == spark.read.parquet(f"{sf001}/films.parquet").select("film_id").distinct().count()
    cast = F.film_cast_load(spark, sf001)
    assert cast.count() == spark.read.parquet(f"{sf001}/film_cast.parquet").count()
    report = film_sql_report_script(spark, sf001)
    assert report.select("result_set").distinct().count() == 8


def test_older_imports_leave_catalog_unchanged(spark, sf001):
    from pyspark.sql import functions as SF

    from vellum.sources.catalog import upsert_latest

    films = spark.read.parquet(f"{sf001}/films.parquet")
    current = F.current_catalogue(films)
    upsert_latest(spark, current, "catalog_law", ["film_id"], F.CURRENT_ORDER)
    older = films.withColumn("updated_at", SF.col("updated_at") - SF.expr("INTERVAL 400 DAYS")).withColumn("score", SF.lit(100).cast("long"))
    after = upsert_latest(spark, older, "catalog_law", ["film_id"], F.CURRENT_ORDER)
    assert after.exceptAll(current).count() == 0 and current.exceptAll(after).count() == 0
