"""Pages survive a round trip through archives."""

from __future__ import annotations

import base64
import hashlib

from taskpulse.llm import warc

PAGES = [
    (1, "http://a.example/é?q=1", "<p>same</p>"),
    (2**53 + 1, None, "<p>same</p>"),
    (3, "http://b.example/\r\nX: y", "line\r\n\r\nWARC/1.1\r\n é"),
    (4, "u", None),
    (5, "u", ""),
    (6, "u", "long é " * 400_000),
    (None, "u", "no id"),
    (7, "u", "twice"),
    (7, "u", "twice"),
]


def test_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, refers_to string").repartition(3)
    archives = warc.write_archives(pages, f"{scratch_dir}/archives")
    assert sum(r.records for r in archives.collect()) == len(PAGES)
    chunks = warc.read_chunks(archives).collect()
    got = []
    for last in (c for c in chunks if c.last):
        own = sorted((c for c in chunks if c.page_id == last.page_id and c.last == (c.chunk == last.chunk)), key=lambda c: c.chunk)
        data = b"".join(bytes(c.data) for c in own[: last.chunk + 1])
        got.append((last.page_id, last.record_type, last.refers_to, last.payload_bytes, last.payload_digest, data))
    want = []
    for page_id, _, html in PAGES:
        raw = (html or "").encode()
        equal = [i for i, _, h in PAGES if (h or "") == (html or "") and i is not None]
        keeper = max(equal, default=None)
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        revisit = keeper != page_id
        want.append((page_id, "revisit" if revisit else "response", keeper if revisit else None, len(raw), digest, b"" if revisit else raw))
    key = lambda r: (r[0] or 0, r[3])
    assert sorted(got, key=key) == sorted(want, key=key)
    assert max(c.chunk for c in chunks) == 3
    assert warc.read_chunks(archives, with_data=False).filter("last").count() == len(PAGES)


def test_short_payloads_and_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    read = warc.read_chunks(warc.write_archives(pages, f"{scratch_dir}/a", min_bytes=3))
    assert {r.record_type for r in read.collect()} == {"response"}
    assert warc.read_chunks(warc.write_archives(pages.limit(0), f"{scratch_dir}/b")).count() == 0
