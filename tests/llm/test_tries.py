"""Prefix tries against a plain one in memory.  All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from vellum.llm.tries import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def plain(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
    out = set()
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        tokens = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), tokens, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, i or None, r or None, t or None, "x", "y") for c, talk in talks.items() for i, (r, t) in enumerate(talk)]


@pytest.mark.parametrize("kind", ["bushy", "chain", "hot"])
def test_matches_plain_trie(spark, kind):
    rng = random.Random(3)
    turn = lambda n: (rng.choice(["user", "bot", ""]), "é😀"[: rng.randrange(3)] + "a" * rng.randrange(n))
    if kind == "bushy":
        talks = {c: [turn(2) for _ in range(rng.randrange(1, 6))] for c in range(-5, 60)}
    elif kind == "chain":
        long = [turn(9) for _ in range(45)]
        talks = {7: long, 8: long, 9: long[:20], 10: long[:30] + [("user", "other")]}
    else:
        talks = {c: [("system", "hello")] * 2 + ([turn(3)] if c % 3 else []) for c in range(50)}
    got = build_trie(spark.createDataFrame(rows(talks), SCHEMA).repartition(5))
    assert {tuple(r) for r in got.collect()} == plain(talks)
    assert got.count() == len(plain(talks))


def test_conversations_without_turns_and_null_ids(spark):
    turns = spark.createDataFrame([(None, 1, "user", "a", "", ""), (None, None, "user", "b", "", ""), (4, 0, None, None, "", "")], SCHEMA)
    got = {(r.conv_id, r.depth): r for r in build_trie(turns, spark.createDataFrame([(9,), (4,)], "conv_id long")).collect()}
    assert set(got) == {(None, 0), (None, 1), (None, 2), (4, 1)}
    assert got[None, 0].n_convs == 3 and got[None, 0].ends_sha256 == hashlib.sha256(b"9").hexdigest()
    assert got[None, 2].ends_sha256 == hashlib.sha256(b"null").hexdigest()
    assert build_trie(turns.limit(0)).count() == 0
