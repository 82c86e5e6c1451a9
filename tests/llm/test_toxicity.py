"""The classifier on texts made up for the test, and its accuracy on held-out documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vellum.llm.jobs import document_toxicity, table
from vellum.llm.toxicity import score_toxicity


def test_learns_a_telling_word(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdeé") for _ in range(6)) for _ in range(300)]
    texts = {i: " ".join(rng.choice(words) for _ in range(rng.choice([5, 60, 2000]))) + (" Grumpf!" if i % 4 == 0 else "") for i in range(200)}
    texts |= {900: None, 901: "", 902: "grumpf"}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, toxic string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert len(got) == len(texts)
    assert all(got[i].toxic == (i % 4 == 0) for i in range(200))
    assert got[902].toxic and not got[900].toxic and got[900].score == got[901].score


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, none).collect()] == [0.5, 0.5]
    assert score_toxicity(docs.limit(0), none).count() == 0


def test_held_out_documents(spark, data_root_dir):
    folder = f"{data_root_dir}/sf0.1"
    rows = document_toxicity(spark, folder).where("held_out").join(table(spark, folder, "labels"), "doc_id")
    hit = rows.agg(*[F.sum(((F.col("toxic") == t) & (F.col("predicted") == p)).cast("int")) for t, p in ((1, 1), (1, 0), (0, 1))]).first()
    assert hit[0] >= 0.75 * (hit[0] + hit[1])
    assert hit[0] >= 0.95 * (hit[0] + hit[2])
