"""Hand-worked rows for the tables that count tasks and workers per period."""

from __future__ import annotations

import datetime as dt

from taskpulse.operators.metrics import daily_task_summary, segmented_metrics

DAY = dt.date(2025, 7, 1)
SCHEMA = (
    "task_id long, worker_id long, task_date date, is_submitted boolean, is_batch_task boolean, "
    "is_resubmitted boolean, time_to_submit_minutes long"
)


def made_up_fact(spark):
    return spark.createDataFrame(
        [
            (1, 10, DAY, True, False, False, 4),
            (1, 10, DAY, True, False, False, 4),  # repeated row
            (1, 11, DAY, True, False, False, 10),  # the same task at another worker
            (2, None, DAY, True, False, False, None),  # worker not known
            (3, 10, DAY, False, False, False, None),
            (4, 12, DAY, True, True, False, 90),
            (None, 13, DAY, False, False, False, None),
            (None, 13, DAY, False, False, False, None),
            (5, 10, None, True, False, True, 7),  # date not known
        ],
        SCHEMA,
    )


def test_daily_summary_counts_tasks_workers_and_rows(spark):
    summary = daily_task_summary(made_up_fact(spark))
    rows = {r["task_date"]: r for r in summary.collect()}
    assert set(rows) == {DAY, None}
    day = rows[DAY]
    assert (day["tasks"], day["submitted_tasks"], day["batch_tasks"]) == (4, 3, 1)
    assert (day["avg_minutes"], day["median_minutes"]) == (6.0, 4.0)
    # Workers 10, 11 and 12; pairs (10, 1), (11, 1), (unknown, 2) and (12, 4).
    assert day["active_workers"] == 3
    assert abs(day["tasks_per_worker"] - 4 / 3) < 1e-9
    assert abs(day["submission_rate"] - 4 / 7) < 1e-9
    undated = rows[None]
    assert (undated["tasks"], undated["submitted_tasks"], undated["active_workers"], undated["median_minutes"]) == (1, 1, 1, 7.0)


def test_segments_keep_batch_durations(spark):
    rows = {(r["is_batch_task"], r["is_resubmitted"]): r for r in segmented_metrics(made_up_fact(spark)).collect()}
    assert set(rows) == {(False, False), (True, False), (False, True)}
    assert rows[True, False]["median_minutes"] == 90.0
    plain = rows[False, False]
    assert (plain["tasks"], plain["submitted_tasks"]) == (3, 2)
    assert abs(plain["submission_rate"] - 4 / 7) < 1e-9


def test_no_row_is_copied_per_distinct_count(spark):
    for table in (daily_task_summary, segmented_metrics):
        plan = table(made_up_fact(spark))._jdf.queryExecution().executedPlan().toString()
        assert "Expand" not in plan


def test_empty_fact_gives_no_period(spark):
    assert daily_task_summary(spark.createDataFrame([], SCHEMA)).count() == 0
