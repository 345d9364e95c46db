"""Quality verdicts: counts by brute force, outliers planted among ordinary texts."""

from __future__ import annotations

import random
from collections import Counter

from taskpulse.llm.outliers import drop_low_quality, judge_quality, text_counts


def ordinary(rng, n=80):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n)).capitalize() + "."


def test_counts_match_their_definitions():
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["é#", "b", "c|", "\n"], k=k)) for k in (1, 7, 8, 9, 60, 400)] + ["a b\na b\n\n\na b", "", None]
    for text in texts:
        words = (text or "").split()
        lines = [line for line in (text or "").split("\n") if line.strip()]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if often[w] > 1:
                covered.update(range(i, i + 8))
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        assert text_counts(text)[:5] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_planted_outliers_are_rejected(spark):
    rng = random.Random(2)
    rows = [(i, ordinary(rng), "en", "a") for i in range(400)] + [(i, ordinary(rng), None, f"s{i}") for i in range(400, 750)]
    bad = {1000: ordinary(rng).upper().replace(" ", "!! "), 1001: ordinary(rng).replace(" ", " | "), 1002: ordinary(rng).replace(" ", "$$$ ")}
    rows += [(i, t, "en", "a") for i, t in bad.items()] + [(1003, "short", "en", "a"), (1004, None, "en", None), (1005, "same again " * 60, "en", "a")]
    rows += [(1, rows[1][1], "en", "a"), (2000, ordinary(rng, 60_000), "en", "a")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, kept string")
    verdicts = judge_quality(docs).collect()
    assert len(verdicts) == len(rows)
    assert {r.doc_id for r in verdicts if not r.kept} == {*range(1000, 1006)}
    assert {r.doc_id for r in verdicts if r.base_failed} == {1003, 1004, 1005}
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 6
    assert judge_quality(docs.limit(0)).count() == 0


def test_stuttering_texts_are_rejected(spark):
    """The stuttering texts are made up for this test."""
    rng = random.Random(3)
    stutter = " ".join(w for w in ordinary(rng, 10).split() for _ in range(6))
    twice = ordinary(rng).replace(" ", " very very ", 1)
    rows = [(i, ordinary(rng)) for i in range(400)] + [(1000, stutter), (1001, f"{ordinary(rng, 20)} {stutter}"), (1002, twice)]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id long, text string, lang string, source string")
    verdicts = judge_quality(docs).collect()
    assert {r.doc_id for r in verdicts if not r.kept} == {1000, 1001} and not any(r.base_failed for r in verdicts)


def test_small_groups_are_judged_by_their_own_estimate(spark):
    """Shouted texts are ordinary in a source that holds nothing else, and
    outliers in one where they are rare."""
    rng = random.Random(4)
    shout = lambda: ordinary(rng).upper()
    rows = [(i, ordinary(rng), "a") for i in range(400)] + [(i, shout(), "b") for i in range(400, 480)] + [(1000, shout(), "a")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, source string, lang string")
    assert {r.doc_id for r in judge_quality(docs).collect() if not r.kept} == {1000}


def test_rows_without_an_id_are_judged_one_by_one(spark):
    rng = random.Random(5)
    rows = [(None if i % 2 else 7, ordinary(rng)) for i in range(60)] + [(None, "short"), (7, None)]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id long, text string, lang string, source string")
    assert sorted(r.text for r in drop_low_quality(docs).collect()) == sorted(t for _, t in rows[:60])
