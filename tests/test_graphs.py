"""Graph jobs against SQL, brute force and their stated laws."""

from __future__ import annotations

import os
from collections import deque

import pytest
from oracle import duck

from vellum.operators import graph as G
from vellum.plans import binary_edges


def test_leaders_small_case(spark):
    rows = [("9", "2", 10), ("9", "10", 10), ("2", "10", 5), ("10", "2", 5), ("10", "2", 5), ("2", "9", 4)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight int")
    got = {r.c: (r.v, r.d) for r in G.degree_leaders(edges).collect()}
    assert got == {"i": ("10", 15), "o": ("10", 5), "t": ("10", 20)}
    ints = spark.createDataFrame([(int(a), int(b), w) for a, b, w in rows], "src long, dst long, weight int")
    got = {r.c: (r.v, r.d) for r in G.degree_leaders(ints, nodes="all").collect()}
    assert got == {"i": (2, 15), "o": (9, 20), "t": (2, 20)}


def test_reciprocal_small_case_and_idempotence(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (5, 3), (5, 3), (4, 4)], "src long, dst long")
    once = G.drop_reciprocal(edges)
    assert sorted(map(tuple, once.collect())) == [(1, 2), (5, 3)]
    assert sorted(map(tuple, G.drop_reciprocal(once).collect())) == [(1, 2), (5, 3)]


def test_histogram_small_case(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (4, 3), (3, 3)], "src long, dst long")
    hist = G.value_histogram(G.degree_difference(edges), "diff")
    assert sorted(map(tuple, hist.collect())) == [(-3, 1), (0, 1), (1, 1), (2, 1)]


def test_pagerank_small_case(spark):
    edges = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "src long, dst long")
    ranks, _ = G.pagerank(edges, iterations=1)
    got = {r.node: r.rank for r in ranks.collect()}
    assert got[0] == pytest.approx(0.05) and got[1] == pytest.approx(0.191667, abs=1e-6)
    assert got[2] == pytest.approx(0.475)


def _bfs_all_pairs(edges):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
        adj.setdefault(d, set())
    pairs, total, top = 0, 0, 0
    for s in adj:
        dist = {s: 0}
        queue = deque([s])
        while queue:
            u = queue.popleft()
            for w in adj[u]:
                if w not in dist:
                    dist[w] = dist[u] + 1
                    queue.append(w)
        for node, d in dist.items():
            if node != s:
                pairs, total, top = pairs + 1, total + d, max(top, d)
    return pairs, total, top


def test_path_metrics_path_graph(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "src long, dst long")
    row = G.path_metrics(edges).first()
    assert row.diameter == 3 and row.avg_path_length == pytest.approx(10 / 6)


def test_path_metrics_brute_force(spark):
    # A random-looking graph built by the test, with cycles, a self-loop and repeats.
    rows = [(i % 97, (i * 7 + 3) % 97) for i in range(300)] + [(5, 5), (1, 2), (1, 2)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    pairs, total, top = _bfs_all_pairs([(s, d) for s, d in rows if s != d])
    row = G.path_metrics(edges).first()
    assert (row.reachable_pairs, row.diameter) == (pairs, top)
    assert row.avg_path_length == pytest.approx(total / pairs)


def test_binary_decode_counts(spark, sf001):
    con = duck(sf001)
    want = con.execute("SELECT sum(octet_length(payload) // 8) FROM edge_blocks").fetchall()[0][0]
    decoded = binary_edges.edge_block_decode(spark, sf001)
    assert decoded.count() == want
    assert decoded.select("file_name", "record_no").distinct().count() == want


def test_binary_decode_values(spark):
    import struct

    # 25 little-endian (int, float) records made up for the test, plus 3 stray bytes.
    payload = b"".join(struct.pack("<if", n, n**0.5) for n in range(5, 130, 5)) + b"\x01\x02\x03"
    blocks = spark.createDataFrame([("pairs.bin", 0, bytearray(payload))], "file_name string, byte_offset long, payload binary")
    from vellum.sources.binary import decode_blocks

    rows = decode_blocks(blocks, (("n", "i4"), ("root", "f4")), "little").orderBy("record_no").collect()
    assert len(rows) == 25 and rows[0].n == 5 and rows[-1].n == 125
    assert rows[0].root == pytest.approx(2.2360680103302) and rows[-1].root == pytest.approx(11.180339813232422)


def test_large_blocks_are_decoded_in_parts(spark, monkeypatch):
    from vellum.sources import binary

    monkeypatch.setattr(binary, "RECORDS", 3)
    # Made-up blocks of 7 and 2 whole records; the second ends with half a record.
    numbers = lambda n: b"".join(i.to_bytes(4, "big") for i in range(n))
    blocks = spark.createDataFrame([("a", 0, numbers(14)), ("a", 56, numbers(5))], "file_name string, byte_offset long, payload binary")
    rows = binary.decode_blocks(blocks).orderBy("record_no").collect()
    assert [tuple(r) for r in rows] == [("a", k, 2 * i, 2 * i + 1) for k, i in enumerate([*range(7), 0, 1])]


def test_raw_fixed_width_files(spark, sf001):
    import struct

    from folders import scratch_dir

    from vellum.sources.binary import decode_blocks, read_fixed_width

    folder = scratch_dir()
    # 25 made-up little-endian (int, float) records and 3 stray bytes, read in 40-byte slices.
    with open(f"{folder}/pairs.bin", "wb") as handle:
        handle.write(b"".join(struct.pack("<if", n, n**0.5) for n in range(5, 130, 5)) + b"\x01\x02\x03")
    rows = read_fixed_width(spark, f"{folder}/pairs.bin", (("n", "i4"), ("root", "f4")), "little", split_bytes=40)
    got = rows.orderBy("record_no").collect()
    assert [r.n for r in got] == list(range(5, 130, 5)) and [r.record_no for r in got] == list(range(25))
    assert got[-1].root == pytest.approx(11.180339813232422)
    # Rebuild the raw edge files from the stored blocks and read them back directly.
    blocks = spark.read.parquet(f"{sf001}/edge_blocks.parquet").orderBy("file_name", "byte_offset").collect()
    for block in blocks:
        with open(f"{folder}/{block.file_name}", "ab") as handle:
            handle.write(bytes(block.payload))
    direct = read_fixed_width(spark, f"{folder}/edges-*.bin", split_bytes=10_000)
    direct = direct.selectExpr("substring_index(file_name, '/', -1) AS file_name", "record_no", "src", "dst")
    stored = decode_blocks(spark.read.parquet(f"{sf001}/edge_blocks.parquet"))
    assert direct.count() == stored.count()
    assert direct.exceptAll(stored).count() == 0


def test_dense_index_numbers_every_row_once(spark):
    ids = spark.range(0, 3000, 3).withColumnRenamed("id", "node")
    got = sorted(r["index"] for r in G.dense_index(ids, "node").collect())
    assert got == list(range(1000))
