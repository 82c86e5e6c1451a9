"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import random
import re

from vellum.llm.leaks import find_leaks


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts: dict, items: dict) -> dict:
    out = {}
    for d, t in texts.items():
        w, hit, found = split(t), set(), set()
        for k, item in items.items():
            v = split(item)
            n = min(10, len(v))
            windows = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if n else set()
            for i in range(len(w) - n + 1) if n else ():
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(k)
        out[d] = (len(w), sorted(hit), sorted(found))
    return out


def test_matches_plain_search(spark):
    """Texts and items are random words made up for the test."""
    rng = random.Random(3)
    word = lambda n=400: rng.choice(["a", "É", "Zed", "q7"]) + str(rng.randrange(n))
    items = {i: " ".join(word() for _ in range(rng.choice([3, 9, 10, 11, 25, 40]))) for i in range(30)}
    items |= {40: None, 41: "", 42: "!!", 43: "a a a a a a a a a a a a", 44: items[0], 45: "solo77"}
    texts = {100: None, 101: "", 102: "a " * 30, 103: "Solo77.", 104: items[0].upper() + " solo77-" + items[1]}
    for i in range(150):
        w = [word() for _ in range(rng.randrange(0, 50))]
        part = (items[rng.randrange(30)]).split(" ")
        cut = rng.randrange(len(part))
        at = rng.randrange(len(w) + 1)
        w[at:at] = part[cut if i % 2 else 0 :][: rng.choice([9, 10, 12, 50])]
        texts[i] = rng.choice([" ", ", ", "\n"]).join(w)
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, item string").repartition(4)
    bench = spark.createDataFrame(list(items.items()) * 2, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.hits, r["items"]) for r in find_leaks(docs, bench).collect()}
    assert got == plain(texts, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {(r.doc_id, r.n_words, len(r.hits)) for r in find_leaks(docs, none).collect()} == {(1, 2, 0), (None, 0, 0)}
    assert find_leaks(docs.limit(0), none).count() == 0


def test_rows_that_share_an_id(spark):
    """Each row keeps its own hits; the texts are made up for the test."""
    item = " ".join(f"w{i}" for i in range(12))
    rows = [(None, item), (None, "clean"), (7, f"x {item}"), (7, None), (7, "clean"), (7, "clean")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    got = [(r.doc_id, r.n_words, len(r.hits)) for r in found.collect()]
    assert sorted(got, key=str) == sorted([(None, 12, 12), (None, 1, 0), (7, 13, 12), (7, 0, 0), (7, 1, 0), (7, 1, 0)], key=str)


def test_many_clean_texts(spark):
    """So many different words that some fingerprints agree with those of items in part; all are made up for the test."""
    items = {i: " ".join(f"i{i}w{k}" for k in range(200)) for i in range(20)}
    texts = {i: " ".join(f"d{i}w{k}" for k in range(500)) for i in range(100)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.n_words, len(r.hits), len(r["items"])) for r in found.collect()} == {(i, 500, 0, 0) for i in texts}
