"""Personal data against Python's own regular expressions.  All names, addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from vellum.llm.privacy import find_personal_data, sanitise


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain(text: str | None) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, keep in kinds for m in re.finditer(p, text or "") if keep(m)]


def test_matches_python_patterns(spark):
    rng = random.Random(6)
    parts = ["a.b", "@", "x-y", ".co", ".", "_", "%", " ", "-", "1", "25", "255", "256", "007", ".1.2", "1.2.3.4", "+", "+49", "(0)", "4111 1111 1111 1111", "4111-1111", "123456789", "é😀", "\n", "me@b.org"]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randrange(30))) for i in range(1500)}
    texts |= {9000: None, 9001: "", 9004: "me@b.org " * 3000}
    # Python's search takes very long on these; nothing in them is personal data but the addresses of the last.
    long = {9002: "1" * 100_000, 9003: "w" * 300_000, 9005: "1-" * 50_000, 9006: "1." * 50_000}
    docs = spark.createDataFrame([(k, t, "k") for k, t in (texts | long).items()], "doc_id long, text string, key string").repartition(4)
    got = {r.doc_id: [tuple(s) for s in r.base] for r in find_personal_data(docs).collect()}
    assert len(got) == len(texts) + len(long)
    assert not got[9002] and not got[9003] and not got[9005] and got[9006] == [("ip", 8 * i, 8 * i + 7) for i in range(12_500)]
    for k, t in texts.items():
        assert got[k] == plain(t), t[:300]


def test_words_that_disclose(spark):
    rng = random.Random(7)
    fill = lambda n: " ".join("".join(rng.choice(["mea", "riv", "sto", "win", "gar", "let"]) for _ in range(3)) for _ in range(n))
    texts = [f"{fill(6)} Quillfeather {fill(2)} ada@mail.example {fill(6)}" for _ in range(8)] + [fill(20) for _ in range(200)]
    texts += [f"{fill(4)} QUILLFEATHER {fill(3)}", f"{fill(30)} Oddname bob@mail.example"] + [f"Copied bo@mail.example {'river ' * 5}"] * 9
    docs = spark.createDataFrame([(None if i % 2 else 5, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = find_personal_data(docs)
    assert found.count() == len(texts)
    # The rare name goes with one address in several surroundings; common words, single mentions and copies tell nothing.
    for r in found.collect():
        assert len([s for s in r.spans if s.kind in ("general", "removed")]) <= 1
    added = found.where("size(spans) > size(base)").count()
    assert added == 9
    assert found.where("size(base) = 0 and size(spans) = 1").count() == 1


def test_sanitised_text(spark):
    spans = "array<struct<kind:string,start:int,end:int>>"
    rows = [("mail a@b.c to Ann or 1.2.3.4", [("email", 5, 10), ("removed", 14, 17), ("ip", 21, 28), ("phone", 22, 24)]), ("none", []), ("é Bo", [("general", 2, 4)])]
    got = spark.createDataFrame(rows, f"text string, spans {spans}").select(sanitise(F.col("text"), F.col("spans"))).collect()
    assert [r[0] for r in got] == ["mail [email] to  or [ip]", "none", "é [word]"]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
