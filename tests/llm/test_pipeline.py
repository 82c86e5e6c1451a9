"""The stages on documents made up for the test; the credential is invented."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from vellum.llm.frames import saved
from vellum.llm.jobs import table

#: Ids of the test's own documents start here.
PLANTED = 10**9


def test_stages(spark, data_root_dir):
    folder = f"{data_root_dir}/sf0.01"
    rng = random.Random(1)
    clean = lambda: " ".join(f"w{rng.randrange(10_000)}" for _ in range(80))
    text = clean()
    item = table(spark, folder, "benchmark").first().text
    rows = {1: clean(), 2: text, 3: text + " more", 4: clean() + " " + item, 5: 'é token = "abcd1234efgh" end', 6: None, 7: "", None: clean(), 8: clean() + " idiot moron scum clown trash"}
    rows = {k and k + PLANTED: t for k, t in rows.items()}
    planted = spark.createDataFrame([(k, t, "en", "s", -1, k) for k, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long, component long")
    docs = table(spark, folder, "documents").withColumn("component", F.lit(0).cast("long")).unionByName(planted)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect() if r.doc_id is None or r.doc_id > PLANTED}
    kept, left = docs, set(rows)
    for gone, (name, stage) in zip([8, 3, 4, None], pipeline.STAGES, strict=False):
        kept = saved(stage(spark, kept, folder), "test-stage")
        left -= {gone and gone + PLANTED} if gone else set()
        assert kept.columns == docs.columns
        assert ids(kept) == left, name
    masked = {r.doc_id and r.doc_id - PLANTED: r for r in kept.where(f"doc_id is null or doc_id > {PLANTED}").collect()}
    assert masked[5].text == 'é [secret]" end' and masked[5].n_chars == len(masked[5].text)
    assert masked[1].text == rows[1 + PLANTED] and masked[1].n_chars == -1 and masked[6].text is None
    assert pipeline.STAGES[-1][1](spark, kept, folder).count() == kept.count()
    assert all(stage(spark, docs.limit(0), folder).count() == 0 for _, stage in pipeline.STAGES)


def test_rows_with_one_id_are_judged_apart(spark, data_root_dir):
    """Null and repeated ids with different texts; each stage touches one text of an id only."""
    folder = f"{data_root_dir}/sf0.01"
    rng = random.Random(2)
    clean = lambda: " ".join(f"w{rng.randrange(10_000)}" for _ in range(80))
    item, twin = table(spark, folder, "benchmark").first().text, clean()
    secrets = ['token = "abcd1234efgh" end', 'so the password = "zyxw9876vuts" end']
    again = PLANTED + 1
    for stage, gone, others in [
        (pipeline.drop_toxic, clean() + " idiot moron scum clown trash", []),
        (pipeline.drop_near_duplicates, twin + " more", [(PLANTED, twin)]),
        (pipeline.drop_leaks, clean() + " " + item, []),
    ]:
        kept = [clean(), clean()]
        rows = others + [(again, t) for t in [kept[0], gone, kept[1]]]
        if not others:
            rows += [(None, t) for t in [kept[0], gone, kept[1]]]
        planted = spark.createDataFrame([(k, t, "en", "s", -1) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
        docs = table(spark, folder, "documents").unionByName(planted)
        left = stage(spark, docs, folder).where(f"doc_id is null or doc_id >= {PLANTED}").collect()
        assert sorted((r.doc_id or 0, r.text) for r in left) == sorted((k or 0, t) for k, t in rows if t != gone), stage.__name__
    texts = [*secrets, "nothing to hide in this text"]
    docs = spark.createDataFrame([(k, t, "s") for k in (None, again) for t in texts], "doc_id long, text string, source string")
    masked = sorted((r.doc_id or 0, r.text) for r in pipeline.mask_secrets(spark, docs, folder).collect())
    assert masked == sorted((k, t) for k in (0, again) for t in ['[secret]" end', 'so the [secret]" end', texts[2]])
