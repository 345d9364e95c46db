"""Path classification by counts equals classification of the collected,
sorted path, on made-up events with ties, repeats and odd types."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from taskpulse.operators.lifecycle import LIFECYCLE_PATTERNS, lifecycle_patterns
from taskpulse.sources.schemas import TASK_EVENT_RAW


def _order(r):
    """Position, time text, type; NULL first."""
    return tuple((v is not None, v if v is not None else 0) for v in (r[1], r[3], r[2]))


def _brute_force(rows):
    by_id = {}
    for r in rows:
        if r[0] is not None:
            by_id.setdefault(r[0], []).append(r)
    counts = {name: 0 for name in list(LIFECYCLE_PATTERNS) + ["other"]}
    for events in by_id.values():
        path = tuple((r[1], r[2]) for r in sorted(events, key=_order))
        name = next((n for n, p in LIFECYCLE_PATTERNS.items() if p == path), "other")
        counts[name] += 1
    return counts


def test_patterns_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for tid in list(range(300)) + [None]:
        n = rng.choice([1, 2, 2, 2, 3, 3, 4])
        for i in range(n):
            etype = rng.choice(["ACQUIRED", "SUBMITTED", "PROJECT_REGISTRATION", "RESULTS_RELEASED", "SUBMITTED "])
            seq = i if rng.random() < 0.8 else rng.choice([0, 1, None])
            rows.append((tid, seq, etype, rng.choice(["10:00:00", None]), None, None))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    # plant exact matches too
    for tid in range(1000, 1040):
        path = LIFECYCLE_PATTERNS[rng.choice(list(LIFECYCLE_PATTERNS))]
        rows += [(tid, seq, t, "10:00:00", None, None) for seq, t in path]
    got = {r.pattern: r.tasks for r in lifecycle_patterns(spark.createDataFrame(rows, TASK_EVENT_RAW)).collect()}
    assert got == _brute_force(rows)


def test_patterns_on_empty_input(spark):
    got = lifecycle_patterns(spark.createDataFrame([], TASK_EVENT_RAW)).select("tasks").agg(F.sum("tasks")).first()[0]
    assert got == 0
