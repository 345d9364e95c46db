"""Pace, maturity and the trace of submissions on a few made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from taskpulse.operators import marts, staging, workforce
from taskpulse.operators.event_times import restore_event_dates
from taskpulse.operators.submissions import submission_maturity, trace_submitted_count, worker_pace
from taskpulse.plans.checks import differing_days, rebuild_calendar
from taskpulse.plans.models import cluster_fct_tasks
from taskpulse.sources.calendar import dim_dates
from tests.fixtures import events_df, tasks_df, workers_df


def _staged(spark, tasks, events):
    return staging.stg_tasks(tasks_df(spark, tasks)), staging.stg_task_events(events_df(spark, events))


def test_pace_with_a_worker_that_has_half_of_all_tasks(spark):
    tasks, events, ratios = [], [], {}
    for i in range(300):
        worker, minutes, estimate = (1 if i % 2 else i), 1 + i * 7 % 50, 1.0 + i % 9
        tasks.append((i, worker, 1, "2025-12-01 10:00:00", 1, 1, estimate, None))
        events += [(i, 0, "ACQUIRED", "10:00:00", None, None), (i, 1, "SUBMITTED", f"10:{minutes:02d}:00", None, None)]
        ratios.setdefault(worker, []).append(minutes / estimate)
    tasks += [(900, 1, 1, "2025-12-01 10:00:00", 1, 1, e, None) for e in (None, float("nan"), float("inf"), 0.0)]
    events += [(900, 0, "ACQUIRED", "10:00:00", None, None), (900, 1, "SUBMITTED", "10:09:00", None, None)]
    got = {r["worker_id"]: r for r in worker_pace(marts.fct_tasks(*_staged(spark, tasks, events))).collect()}
    overall = np.median([x for r in ratios.values() for x in r])
    assert got.keys() == ratios.keys()
    for worker, own in ratios.items():
        expected = (len(own), np.median(own), np.mean(np.array(own) > 1), np.median(own) / overall)
        assert tuple(got[worker])[1:] == pytest.approx(expected)


def test_young_tasks_and_midnight(spark):
    tasks = [
        (1, 1, 1, "2026-01-05 23:58:00", 1, 1, 1.0, None),
        (2, 1, 1, "2026-01-07 10:00:00", 1, 1, 1.0, None),
        (3, 1, 1, "2026-01-07 23:57:00", None, 1, 1.0, None),
        (4, 1, 1, "2026-01-07 10:00:00", 3, 1, 1.0, None),
    ]
    events = [(1, 0, "SUBMITTED", "00:04:00", None, None), (2, 0, "SUBMITTED", "10:05:00", None, None), (2, 1, "SUBMITTED", "N/A", None, None)]
    staged, staged_events = _staged(spark, tasks, events)
    got = submission_maturity(staged, restore_event_dates(staged_events, staged), "2026-01-08 00:00:00").collect()
    week = dt.date(2026, 1, 5)
    assert {tuple(r) for r in got} == {(week, 5, 2, 1, 0.5), (week, 15, 2, 2, 1.0), (week, 60, 2, 2, 1.0), (week, 1440, 1, 1, 1.0)}


def test_trace_always_has_six_steps(spark):
    dates = dim_dates(spark, "2026-01-01", "2026-01-31", "2026-01-08")
    task = lambda i, day: (i, 1, 1, f"{day} 10:00:00", 1, 1, 1.0, None)
    tasks = [task(1, "2026-01-05"), task(1, "2026-01-12"), task(2, "2024-01-05"), task(3, "2026-01-05")]
    events = [(i, 0, kind, text, None, None) for i, kind, text in (
        (1, "SUBMITTED", "N/A"), (1, " submitted ", "10:00:00"), (1, "SUBMITTED", None), (2, "SUBMITTED", "10:00:00"),
        (3, "ACQUIRED", "10:00:00"), (9, "SUBMITTED", "10:00:00"), (None, "SUBMITTED", "10:00:00"),
    )]
    got = trace_submitted_count(*_staged(spark, tasks, events), dates).orderBy("step").collect()
    assert [tuple(r)[2:] for r in got] == [(6, 0, 3), (5, 1, 3), (4, 1, 3), (2, 2, 2), (1, 1, 1), (1, 0, 2)]
    empty = trace_submitted_count(*_staged(spark, [], []), dates).orderBy("step").collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0)] * 6


def test_rehires_follow_the_next_cycle_present(spark):
    rows = [
        (1, "standard", 0, "2025-01-01 00:00:00", "2025-01-10 23:00:00", 1, "QUIT"),
        (1, "standard", 0, "2025-01-01 00:00:00", None, 1, None),  # the same cycle, exported while it ran
        (1, "standard", 3, "2025-01-20 01:00:00", "2025-02-01 00:00:00", 1, "FAILED_EXAM"),
        (2, "standard", 0, "2025-01-01 00:00:00", "2025-01-10 00:00:00", 1, "QUIT"),
        (2, "standard", 1, "2025-01-05 00:00:00", None, 1, None),
        (3, "standard", 0, "2025-01-05 00:00:00", "2025-01-06 00:00:00", 1, "Fired"),
    ]
    got = {tuple(r) for r in workforce.rehire_outcomes(staging.stg_workers(workers_df(spark, rows))).collect()}
    assert got == {("quit", 2, 2, 1.0, 2.5, 1), ("failed_exam", 1, 0, 0.0, None, 0), ("other", 1, 0, 0.0, None, 0)}


def test_files_share_at_most_a_border_worker(spark, small_dir, scratch_dir):
    files = cluster_fct_tasks(spark, small_dir, scratch_dir).collect()
    assert len(files) >= 4
    assert sum(f["rows"] for f in files) == spark.read.parquet(f"{small_dir}/task_base.parquet").count()
    ranges = sorted((f["first_worker"], f["last_worker"]) for f in files if f["first_worker"] is not None)
    assert all(before[1] <= after[0] for before, after in zip(ranges, ranges[1:]))


def test_a_wrong_calendar_day_is_reported(spark, scratch_dir):
    right = dim_dates(spark, "2025-12-01", "2026-01-31", "2026-01-08")
    wrong = right.withColumn("week", right["week"] + (right["day_of_month"] == 29).cast("int")).filter("date <> '2026-01-15'")
    assert {str(r["date"]) for r in differing_days(right, wrong).collect()} == {"2025-12-29", "2026-01-15", "2026-01-29"}
    wrong.write.parquet(f"{scratch_dir}/dim_dates.parquet")
    with pytest.warns(UserWarning, match="2026-01-15"):
        assert rebuild_calendar(spark, scratch_dir).exceptAll(right).count() == 0
