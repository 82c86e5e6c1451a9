"""Archives round trip: every record comes back, each payload is stored once."""

from __future__ import annotations

import hashlib
from pathlib import Path

from folders import scratch_dir

from vellum.llm.archive import export_warc, make_records, read_archive, write_archive


def parse(data: bytes) -> dict:
    """Records by id from the bytes of a WARC file: (type, block)."""
    out = {}
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        n = int(fields[b"Content-Length"])
        assert rest[n : n + 4] == b"\r\n\r\n"
        out[fields[b"WARC-Record-ID"]] = (fields[b"WARC-Type"], rest[:n].partition(b"\r\n\r\n")[2])
        data = rest[n + 4 :]
    return out


def test_round_trip(spark):
    """Pages made up for the test, with copies, a null, and line ends in payload and url."""
    long, other = "é" * 500, "b\r\n\r\n" * 300
    pages = {1: long, 2: long, 7: long, 3: "é" * 499, 4: "é" * 499, 5: None, 6: "", 8: other, 9: other, 10: "x" * 300_000}
    table = spark.createDataFrame([(k, f"http://a.example/{k}\r\nX: y", t, 0) for k, t in pages.items()], "page_id long, url string, html string, digest int")
    path = scratch_dir() + "/archive"
    write_archive(make_records(table.repartition(3), "2024-01-01T00:00:00Z"), path)
    records = read_archive(spark, path)
    got = {r.key: (bytes(r.payload), r.record_type, r.refers_to) for r in records.collect()}
    revisits = {1: 7, 2: 7, 8: 9}
    assert got == {k: ((t or "").encode(), "revisit" if k in revisits else "response", revisits.get(k)) for k, t in pages.items()}
    stored = [bytes(r.payload) for r in spark.read.parquet(f"{path}/payloads").collect()]
    assert len(stored) == len(set(stored)) == 5

    export_warc(records, f"{path}/files")
    found = {}
    for file in Path(f"{path}/files").glob("*.txt"):
        found |= parse(file.read_bytes())
    assert found == {f"<urn:page:{k}>".encode(): (b"revisit", b"") if k in revisits else (b"response", (t or "").encode()) for k, t in pages.items()}


def test_headers_name_the_payload_digest(spark):
    table = spark.createDataFrame([(None, None, "abc")], "page_id long, url string, html string")
    row = make_records(table, "2024-01-01T00:00:00Z").first()
    assert hashlib.sha1(b"abc").hexdigest() in row.header
    assert make_records(table.limit(0), "2024-01-01T00:00:00Z").count() == 0
