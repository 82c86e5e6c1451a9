"""Languages of made-up pages, and of the page table."""

from __future__ import annotations

from pyspark.sql import functions as F

from vellum.llm.jobs import page_languages, table
from vellum.llm.language import identify_languages


def test_evidence_is_weighed(spark):
    texts = [("uno dos tres cuatro cinco", "es"), ("one two three four five", "en")] * 20 + [("x", None), (None, "en")]
    labelled = spark.createDataFrame(texts, "text string, lang string")
    pages = {i: ("http://a.es/", "<html lang='es'><p>uno dos tres") for i in range(20)} | {
        30: ("http://a.es/x", ""),
        31: ("http://a.es/y", None),
        32: ("http://b.com", "<html lang=es><script>uno dos tres cuatro</script>one two three four five one two"),
        33: (None, "<!-- uno dos --><b>five</b> four"),
        34: ("http://b.com", "<html lang='xx'>tres dos tres"),
    }
    rows = spark.createDataFrame([(k, u, h, 0) for k, (u, h) in pages.items()], "page_id long, url string, html string, share int").repartition(3)
    got = {r.page_id: r for r in identify_languages(rows, labelled).collect()}
    assert {k: r.lang for k, r in got.items()} == dict.fromkeys(range(20), "es") | {30: "es", 31: "es", 32: "en", 33: "en", 34: "es"}
    assert got[34].declared == "xx" and got[31].declared is None
    assert identify_languages(rows.limit(0), labelled).count() == 0
    assert identify_languages(rows, labelled.limit(0)).where("lang is null").count() == len(pages)


def test_page_table(spark, data_root_dir):
    """The path of these urls names the language, which no evidence uses."""
    folder = f"{data_root_dir}/sf0.1"
    path = F.regexp_extract("url", "://[^/]*/([a-z]+)/", 1)
    found = page_languages(spark, folder).join(table(spark, folder, "pages").select("page_id", path.alias("true")), "page_id")
    assert found.select(F.avg((F.col("lang") == F.col("true")).cast("int"))).first()[0] > 0.97
