"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from vellum.llm.components import components
from vellum.llm.set_join import near_duplicates


def shingles(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()


def plain(texts: dict, size: int, similarity: int) -> dict:
    sets = {k: shingles(t, size) for k, t in texts.items()}
    label = {k: k for k in texts}

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {k: (len(sets[k]), root(k)) for k in texts}


@pytest.mark.parametrize(("size", "similarity"), [(3, 90), (5, 80)])
def test_matches_all_pairs(spark, size, similarity):
    """Chains of edited copies around the limit, made up for the test."""
    rng = random.Random(size)
    texts, i = {}, 0
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([4, 12, 40, 150, 400]))]
        for _ in range(rng.choice([1, 5, 25])):
            texts[i] = " ".join(words)
            i += 1
            if rng.random() < 0.8:
                words = list(words)
                for _ in range(rng.choice([1, 1, 2, len(words) // 50 + 1])):
                    words[rng.randrange(len(words))] = f"W{rng.randrange(500)}"
    texts |= {900: None, 901: "", 902: " \n", 903: "", 904: "one", 905: "ONE ", 906: "one two", 907: "x " * 90, 908: "x " * 40}
    docs = spark.createDataFrame([(k, t, k) for k, t in texts.items()], "doc_id long, text string, component long").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words_each=size, similarity=similarity).collect()}
    assert got == plain(texts, size, similarity)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 70), (100, 101), (5, 5), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {70: 70, 100: 70, 101: 70}
