"""Counts against a plain count, and the likeness score on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from vellum.llm.quality import judge_quality, likelihood_ratios


def plain(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    often = {j for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(often)


def test_counts_and_scores(spark):
    rng = random.Random(1)
    texts = {0: None, 1: "", 2: "\n\n \n", 3: "a\na\n\na", 4: "a b c a b c a", 5: "é|é <b>\r\né|é <b>\r\n", 6: "x\n", 7: "x\nx", 8: "\nq\n" * 3, 9: "y" * 400_000}
    for i in range(10, 130):
        good = i % 3
        words = [("calm" if good else "&&&") + str(rng.randrange(30)) for _ in range(rng.randrange(20, 80))]
        texts[i] = "".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words)
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, score int").repartition(3)
    trusted = spark.createDataFrame([(k,) for k in texts if k % 3 and k > 60] + [(None,)], "doc_id long")
    rows = {r.doc_id: r for r in judge_quality(docs, trusted).collect()}
    for k, t in texts.items():
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(t), k
        if k >= 10:
            assert r.accepted == (k % 3 > 0)
    assert rows[0].score == rows[1].score == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(none, none).count() == 0
    assert judge_quality(spark.createDataFrame([(None, "a b")], none.schema), none).first().accepted


def test_every_trusted_text_counts(spark):
    # Made-up texts: only the very last ones have the word that sets trusted texts apart.
    docs = spark.range(30_000).selectExpr("id AS doc_id", "IF(id >= 29900, 'rare rare', IF(id % 2 = 0, 'plain', 'other')) AS text")
    ratios = likelihood_ratios(docs.withColumnRenamed("doc_id", "key"), docs.where("doc_id % 2 = 0 OR doc_id >= 29900").select(F.col("doc_id").alias("key")))
    assert (ratios > 0.4).sum() == 3 and (ratios < -2).sum() == 1
