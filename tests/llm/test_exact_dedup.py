"""Exact copies against a plain dictionary, with odd rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from taskpulse.llm.exact_dedup import drop_exact_copies, mark_exact_copies

SCHEMA = "doc_id long, text string, kept string"
ROWS = (
    [(i, f"Text {i % 40}", "x") for i in range(60)]
    + [(i, "SAME é" if i % 2 else "same é", None) for i in range(100, 400)]
    + [(500, None, "a"), (501, "", "b"), (502, "SAME É", None), (503, "long " * 50_000, None), (504, "long " * 50_000, None)]
)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute(rows):
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[lowered(text)].append(i)
    return {
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }


def test_marks_match_a_dictionary(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    got = mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(got) == len(ROWS)
    assert {tuple(r) for r in got} == brute(ROWS)


def test_a_full_filter_changes_nothing(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = mark_exact_copies(docs, filter_words=2).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in got.collect()} == brute(ROWS)


def test_drop_keeps_one_row_per_text_and_all_columns(spark):
    docs = spark.createDataFrame([*ROWS, ROWS[0], (None, "no id", None), (None, "no id", None)], SCHEMA)
    got = drop_exact_copies(docs)
    assert got.columns == docs.columns
    rows = [tuple(r) for r in got.collect()]
    kept = {r[:2] for r in brute(ROWS) if r[3]}
    assert sorted((r[0] for r in rows if r[0] is not None)) == sorted(i for i, _ in kept)
    assert [r for r in rows if r[0] is None] == [(None, "no id", None)]
    assert set(rows) <= {*ROWS, (None, "no id", None)}


def test_repeated_rows_and_empty_table(spark):
    twice = spark.createDataFrame([(1, "a", None), (1, "a", None)], SCHEMA)
    assert [(r.keep_id, r.group_size, r.kept) for r in mark_exact_copies(twice).collect()] == [(1, 2, True)] * 2
    empty = spark.createDataFrame([], SCHEMA)
    assert mark_exact_copies(empty).count() == 0
    assert drop_exact_copies(empty).count() == 0


def test_unique_texts_are_not_shuffled(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    assert drop_exact_copies(docs).count() == 1000
