"""Importance resampling against a plain recount in Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from taskpulse.llm.importance import drawn_documents, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string"
TEXTS = ["The cat, the CAT!  sat", "Élan vital 東京 x9_y", "", None, "...", "a " * 3000, "the\x00cat\tsat on the mat"]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(docs, target, max_run, buckets, min_words, percent):
    def runs(text):
        words = WORD.findall(lowered(text))
        spans = [" ".join(words[i : i + n]) for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(s.encode()) % buckets for s in spans]

    scanned = {i: runs(t) for i, t in docs}
    s, t = Counter(b for _, r in scanned.values() for b in r), Counter(b for x in target for b in runs(x)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets)))) for b in s}
    rows = {}
    for i, (_, r) in scanned.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in r)
        rows[i] = (len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, (n, _) in scanned.items() if n >= min_words), key=lambda i: (-rows[i][2], i))
    rank = {i: place + 1 for place, i in enumerate(able[: percent * len(able) // 100])}
    return {(i, *row, rank.get(i)) for i, row in rows.items()}


def test_matches_a_recount(spark):
    docs = [(i, f"{TEXTS[i % 7] or ''} word{i % 11} more" if i > 20 else TEXTS[i % 7]) for i in range(200)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA).repartition(3)
    target = ["the cat word3", None, "東京 the mat"]
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    for max_run, buckets in ((1, 10_000), (3, 70_000)):
        got = resample(frame, targets, percent=30, min_words=3, max_run=max_run, buckets=buckets)
        assert {tuple(r) for r in got.collect()} == expected(docs, target, max_run, buckets, 3, 30)


def test_drawn_rows_keep_their_columns(spark):
    rows = [(i, "zebra stripes" if i % 5 == 0 else "plain words here", "x") for i in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    target = spark.createDataFrame([("zebra stripes " * 50,)], "text string")
    drawn = drawn_documents(docs, target, min_words=1).collect()
    assert len(drawn) == 10 and set(drawn) <= set(docs.collect())
    assert sum(r["text"] == "zebra stripes" for r in drawn) >= 8


def test_odd_rows(spark):
    target = spark.createDataFrame([], "text string")
    twice = spark.createDataFrame([(1, "a b", None), (1, "a b", None), (None, "a b", None)], SCHEMA)
    got = resample(twice, target, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3]
    assert [r["rank"] for r in got if r["score"] is None] == [3]
    assert resample(twice.limit(0), target).count() == 0
