"""Encoding against the tiktoken library, appends and edits against encoding anew."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from vellum.llm.tokens import PATTERN, Encoder, Prefixes, Vocabulary, decode, encode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    with open(FILE, "rb") as file:
        return Vocabulary(file.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def made_up(rng, n):
    parts = ["the", "ing", "aaa", "é", "ß", " ", "  ", "\n", "'s", "123", "😀", "日本", "́", "tion", "#*", "\x00", "x", "ab", "un", " "]
    return "".join(rng.choice(parts) for _ in range(n))


def test_same_as_library(vocabulary, library):
    rng = random.Random(4)
    encoder = Encoder(vocabulary)
    texts = [made_up(rng, rng.randrange(80)) for _ in range(1500)] + ["a" * 3000, " " * 500, "ab" * 1000, "<|endoftext|>", ""]
    for part in (texts[:700], texts[700:]):
        assert [ids.tolist() for ids in encoder.encode(part)] == [library.encode_ordinary(t) for t in part]


def test_appends_and_edits(vocabulary):
    rng = random.Random(6)
    long = Prefixes(vocabulary, "the quick brown ".encode() * 200)
    for _ in range(60):
        start = rng.randrange(len(long.data))
        worked = long.replace(start, min(len(long.data), start + rng.randrange(9)), made_up(rng, 2).encode())
        fresh = Prefixes(vocabulary, long.data)
        assert long.last == fresh.last
        assert worked < len(long.data) or start < 9
    grown = Prefixes(vocabulary)
    for i in range(0, 400, 7):
        grown.append(long.data[i : i + 7])
    assert grown.tokens() == Prefixes(vocabulary, long.data[:406]).tokens()


def test_round_trip_of_a_table(spark, library):
    rng = random.Random(8)
    texts = {i: made_up(rng, rng.randrange(60)) for i in range(50)} | {60: None, 61: "", None: "x"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, tokens int")
    rows = {r.doc_id: r for r in decode(encode(docs, FILE), FILE).collect()}
    assert {k: r.tokens for k, r in rows.items()} == {k: library.encode_ordinary(t or "") for k, t in texts.items()}
    assert {k: bytes(r.decoded) for k, r in rows.items()} == {k: (t or "").encode() for k, t in texts.items()}
    assert decode(encode(docs.limit(0), FILE), FILE).count() == 0
