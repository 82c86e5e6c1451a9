"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

from vellum.llm.repeats import remove_repeats


def plain(texts: dict, size: int) -> dict:
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in texts.items()}
    count = Counter(tuple(w[i : i + size]) for w in words.values() for i in range(len(w) - size + 1))
    out = {}
    for k, w in words.items():
        gone = {j for i in range(len(w) - size + 1) if count[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        out[k] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def made_up_texts() -> dict:
    """Random words with shared passages, copies, and odd texts, all made up for the test."""
    rng = random.Random(5)
    word = lambda: rng.choice(["é", "ab", "x", "Zu", "a b", "q\x85"]) + str(rng.randrange(60))
    passage = [word() for _ in range(12)]
    texts = {}
    for i in range(120):
        w = [word() for _ in range(rng.randrange(0, 60))]
        if i % 3 == 0:
            at = rng.randrange(len(w) + 1)
            w[at:at] = passage[rng.randrange(4) : 8 + rng.randrange(5)]
        texts[i] = rng.choice([" ", "\n", "\t "]).join(w)
    return texts | {200: texts[3], 201: texts[3], 202: None, 203: "", 204: " \n ", 205: "a " * 50, 206: "lone", 207: "w" * 300_000 + " end"}


def test_matches_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, 1, "k") for k, t in texts.items()], "doc_id long, text string, n_words int, key string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text, r.removed) for r in remove_repeats(docs, size=6).collect()}
    expected = plain(texts, 6)
    assert {k: v[:3] for k, v in got.items()} == expected
    for n, gone, _, spans in got.values():
        assert sum(s.end - s.start for s in spans) == gone
        assert all(a.end < b.start for a, b in zip(spans, spans[1:], strict=False)) and all(s.end <= n for s in spans)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = remove_repeats(spark.createDataFrame([(None, "a b c d"), (1, "x a b c")], schema), size=3).collect()
    assert {(r.doc_id, r.kept_text) for r in rows} == {(None, "d"), (1, "x")}


def test_rows_that_share_an_id(spark):
    """Each row is cleaned by its own text, whether ids are null, repeated or fine."""
    texts = made_up_texts()
    rows = [(None if i % 3 == 0 else i % 7 if i % 3 == 1 else i, t) for i, t in texts.items()]
    unique = " ".join(f"lone{i}" for i in range(40))
    rows += [(None, unique), (None, "end"), (2, unique + " tail"), (2, None)] + [(5, "one two three four five six seven")] * 2
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), size=6).collect()
    expected = plain(dict(enumerate(t for _, t in rows)), 6)
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got], key=order) == sorted([(rows[i][0], *found) for i, found in expected.items()], key=order)
