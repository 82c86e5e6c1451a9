"""The film report script: load the catalogue and cast, then print eight result sets.

The script's output is one long-form DataFrame ``(result_set, title,
line_no, line)``: for each result set a header line and its rows as CSV text
(fields with commas, quotes or line breaks quoted).  Every result set is
bounded (a count, a share or a top-k list), so numbering its lines never
moves more than a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.operators.search import match_near, match_term
from vellum.plans import films


def csv_field(c: Column) -> Column:
    text = c.cast("string")
    needs_quotes = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def _lines(df: DataFrame, result_set: int, title: str) -> DataFrame:
    cols = df.columns
    body = df.select(
        F.concat_ws(",", *[csv_field(F.col(c)) for c in cols]).alias("line"),
        F.monotonically_increasing_id().alias("_order"),
    )
    numbered = body.select(
        F.lit(result_set).alias("result_set"),
        F.lit(title).alias("title"),
        (F.row_number().over(Window.orderBy("_order")) + 1).alias("line_no"),
        "line",
    )
    header = df.sparkSession.createDataFrame(
        [(result_set, title, 1, ",".join(cols))], "result_set int, title string, line_no int, line string"
    )
    return header.unionByName(numbered.select("result_set", "title", F.col("line_no").cast("int"), "line"))


def film_sql_report_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load films (merged into ``film_catalog``) and cast (``film_cast_table``), then report on these tables."""
    catalog = films.film_catalog_load(spark, data_dir)
    cast = films.film_cast_load(spark, data_dir)
    counts = catalog.select(F.count(F.lit(1)).alias("films")).select(
        "films", cast.select(F.count(F.lit(1))).scalar().alias("cast_rows")
    )
    overview = catalog.select("film_id", "overview")
    near = match_near(overview, "film_id", "overview", "love", "story")
    search = match_term(overview, "film_id", "overview", "fight").select("term", "film_count", near.select(F.count(F.lit(1))).scalar().alias("love_near_story"))
    pairs = films.cast_pairs(cast, catalog)
    name = F.col("person_name").asc_nulls_last()
    sets = [
        (counts, "rows loaded"),
        (films.share_above(catalog), "share of films scoring above 50"),
        (films.top_scored(catalog).orderBy(F.col("score").desc(), F.col("title").asc_nulls_last(), "film_id"), "top scored films"),
        (films.prolific_cast(cast).orderBy(F.col("film_count").desc(), name, "person_id"), "most credited cast"),
        (films.high_scorers(cast, catalog).orderBy(F.col("average_score").desc(), name, "person_id"), "high scoring cast"),
        (films.pair_summary(pairs), "collaboration pairs"),
        (films.top_collaborators(cast, pairs).orderBy(F.col("collaboration_score").desc(), name, "person_id"), "best collaborators"),
        (search, "overview search"),
    ]
    report = None
    for number, (df, title) in enumerate(sets, start=1):
        part = _lines(df.coalesce(1), number, title)
        report = part if report is None else report.unionByName(part)
    return report.orderBy("result_set", "line_no")
