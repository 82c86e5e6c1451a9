"""Findings against Python's own regular expressions.  All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from vellum.llm.jobs import SECRET_OWNERS
from vellum.llm.secrets import find_secrets, mask

ASSIGN = re.compile(r"""(?a)(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(k, s, e) for s, _, e, k in sorted(found)]


def test_matches_python_patterns(spark):
    rng = random.Random(2)
    parts = ["password=", "Token : ", "api_key='", "APIKEY\" = \"", "secret==", "short", "abcdefgh12", "AKIA", "AKIA" + "Q7" * 7, "é😀", " ", "\n", "0f" * 16, "0f" * 15, "token:", "=", "x", "ſecret=", "A1b2" * 6]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randrange(25))) for i in range(400)} | {900: None, 901: "", 902: "password=" + "a" * 100_000, 903: "token=12345678 " * 300}
    docs = spark.createDataFrame([(k, t, f"s{k % 5}") for k, t in texts.items()], "doc_id long, text string, source string").repartition(4)
    got = {r.doc_id: r for r in find_secrets(docs).collect()}
    for k, t in texts.items():
        assert [tuple(s) for s in got[k].base] == plain(t), (k, t)
        assert set(got[k].base) <= set(got[k].spans)


def test_only_tokens_of_one_owner_are_added(spark):
    copied, own = "Zx9" * 8, "Qw7" * 8
    rows = [(1, f"see {copied} here", "a"), (2, f"é {copied}", "b"), (3, f"é {own} {own}", "a"), (4, own, "a"), (None, f"password={own}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}
    assert got == {1: [], 2: [], 3: [("owned", 2, 26), ("owned", 27, 51)], 4: [("owned", 0, 24)], None: [("assign", 0, 33)]}
    assert find_secrets(docs.limit(0)).count() == 0


def test_copied_documents_keep_their_credentials(spark):
    """A document copied to many owners, partly with small changes, has a live token; unrelated texts share an example."""
    rng = random.Random(3)
    live, shared, example = "Kp4" * 8, "Ht6" * 8, "Vm2" * 8
    prose = lambda: " ".join(f"w{rng.randrange(10_000)}" for _ in range(60))
    text = f"{prose()} {live} {prose()}"
    rows = [(i, text + (f" note {i}" if i % 2 else ""), f"s{i}") for i in range(8)]
    rows += [(i, f"{prose()} {shared}", f"s{i}") for i in range(10, 12)] + [(i, f"{prose()} {example}", f"s{i}") for i in range(20, 28)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = lambda **more: {r.doc_id for r in find_secrets(docs, **more).where("size(spans) > 0").collect()}
    assert found() == set(range(8))
    assert found(most_owners=SECRET_OWNERS) == {*range(8), 10, 11}


def test_mask(spark):
    row = spark.range(1).select(F.lit("é ab cd ef").alias("text"), F.expr("array(named_struct('start', 2, 'end', 4), named_struct('start', 3, 'end', 7))").alias("spans"))
    assert row.select(mask(F.col("text"), F.col("spans"))).first()[0] == "é [secret] ef"


def test_examples_among_the_findings_of_patterns(spark):
    """A made-up key that many unrelated texts have is an example; one that stays in a source is live."""
    rng = random.Random(8)
    words = lambda: " ".join(f"w{rng.randrange(10_000)}" for _ in range(30))
    rows = [(i, f"{words()} password=example-0001 {words()}", f"s{i}") for i in range(9)]
    rows += [(20, f"{words()} password=own-key-7Q {words()}", "s1"), (21, f"{words()} password=own-key-7Q {words()}", "s1")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_owners=SECRET_OWNERS).collect()
    assert all(len(r.base) == 1 and r.base == r.spans for r in found)
    assert {r.doc_id: (r.ownership[0].owners, r.ownership[0].live) for r in found} == {i: (9, False) for i in range(9)} | {20: (1, True), 21: (1, True)}
