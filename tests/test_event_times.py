"""Restored event days against a walk over each task's events.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from taskpulse.operators.event_times import restore_event_dates
from taskpulse.operators.staging import stg_task_events, stg_tasks
from tests.conftest import as_multiset
from tests.fixtures import events_df, tasks_df

DAY = dt.timedelta(days=1)


def parsed(text, layout):
    try:
        return dt.datetime.strptime(text or "", layout) if len(text or "") in (8, 19) else None
    except ValueError:
        return None


def walked(tasks, events):
    """The expected rows, one event after the other."""
    created = {}
    for row in tasks:
        if row[0] is not None and row[3]:
            created[row[0]] = min(created.get(row[0], dt.datetime.max), dt.datetime.fromisoformat(row[3]))
    last, out = dict(created), []
    for task, seq, kind, text, *_ in sorted(events, key=lambda e: (e[1] is not None, e[1] or 0, e[3] or "")):
        full, clock = parsed(text, "%Y-%m-%d %H:%M:%S"), parsed(text, "%H:%M:%S")
        at, origin = None, "unknown"
        if full:
            at, origin = full, "recorded"
        elif clock and task in created:
            at, origin = dt.datetime.combine(last[task].date(), clock.time()), "restored"
            if at < last[task]:
                at += DAY
        if at:
            last[task] = at
        out.append((task, seq, kind, text, at, origin))
    return out


def restored(spark, tasks, events, slices=None):
    return restore_event_dates(stg_task_events(events_df(spark, events)), stg_tasks(tasks_df(spark, tasks)), slices).collect()


def task(i, created):
    return (i, 1, 1, created, 1, 1, 1.0, None)


def test_midnight_repeats_and_gaps(spark):
    tasks = [task(1, "2025-12-31 23:50:00"), task(2, "2025-12-01 10:00:00.500000"), task(2, "2025-12-05 10:00:00"), task(3, None)]
    events = [
        (1, 0, "ACQUIRED", "23:58:00", None, None),
        (1, 1, "SUBMITTED", "00:03:00", None, None),
        (1, 1, "SUBMITTED", "00:03:00", None, None),
        (1, 2, "SUBMITTED", "2026-01-04 12:00:00", None, None),
        (1, 3, "SUBMITTED", "24:61:00", None, None),
        (1, 4, "RESULTS_RELEASED", "11:59:59", None, None),
        (2, None, "ACQUIRED", "10:00:00", None, None),
        (3, 0, "ACQUIRED", "10:00:00", None, None),
        (None, 0, "ACQUIRED", "10:00:00", None, None),
        (None, 0, "ACQUIRED", "2026-01-04 12:00:00", None, None),
    ]
    got = restored(spark, tasks, events)
    assert as_multiset(got) == as_multiset(walked(tasks, events))
    days = sorted(str(r["event_at"]) for r in got if r["origin"] == "restored")
    assert days == ["2025-12-02 10:00:00", "2025-12-31 23:58:00", "2026-01-01 00:03:00", "2026-01-01 00:03:00", "2026-01-05 11:59:59"]


def test_a_task_with_most_events_is_cut_and_stays_right(spark):
    rng = random.Random(4)
    tasks = [task(i, f"2025-12-{1 + i % 28:02d} {i % 24:02d}:30:00") for i in range(40)]
    events = []
    for n in range(3000):
        text = f"{rng.randrange(24):02d}:{rng.randrange(60):02d}:00"
        text = rng.choice([text] * 30 + [f"2026-01-{rng.randrange(1, 29):02d} {text}", None, "N/A"])
        events.append((7 if n % 3 else rng.randrange(45), n // 2, "SUBMITTED", text, None, None))
    expected = as_multiset(walked(tasks, events))
    assert as_multiset(restored(spark, tasks, events, slices=30)) == expected
    assert as_multiset(restored(spark, tasks, events, slices=1)) == expected
