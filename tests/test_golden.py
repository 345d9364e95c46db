"""Known answers on the hand-made rows of ``tests/fixtures.py``."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taskpulse.operators import lifecycle, marts, metrics, profiling, quality, staging
from taskpulse.sources.calendar import dim_dates
from taskpulse.sources.schemas import TASK_EVENT_RAW
from tests.conftest import as_multiset
from tests.fixtures import events_df, tasks_df, workers_df


@pytest.fixture(scope="module")
def fct(spark):
    return marts.fct_tasks(staging.stg_tasks(tasks_df(spark)), staging.stg_task_events(events_df(spark))).cache()


@pytest.fixture(scope="module")
def dim(spark):
    return marts.dim_workers(staging.stg_workers(workers_df(spark))).cache()


@pytest.fixture(scope="module")
def calendar(spark):
    return dim_dates(spark, "2025-01-01", "2027-01-01", "2026-01-08")


def test_task_fact_rows(fct):
    got = {
        r.task_id: (r.time_to_submit_minutes, r.total_event_count, r.is_submitted)
        for r in fct.select("task_id", "time_to_submit_minutes", "total_event_count", "is_submitted").collect()
    }
    assert got == {
        1: (1, 2, True),
        2: (0, 4, True),
        3: (10, 3, True),
        4: (2, 3, True),
        5: (-1435, 2, True),
        6: (None, 1, False),
        7: (None, 0, False),
    }


def test_task_fact_details(fct):
    rows = {r.task_id: r for r in fct.collect()}
    assert rows[2].project_id == "99"  # text order: '99' > '100'
    assert rows[3].is_resubmitted and rows[3].submitted_at == "09:10:00"
    assert rows[4].is_batch_task and rows[4].has_results_released
    assert not rows[7].is_batch_task  # a NULL submission count is not batch
    assert fct.columns == list(marts.FCT_TASKS_COLUMNS)


def test_worker_dimension(dim):
    rows = {r.worker_id: r for r in dim.collect()}
    assert rows[10].worker_status == "active" and not rows[10].is_rehired_worker
    assert rows[20].worker_status == "active" and rows[20].is_rehired_worker and rows[20].failed_exam_count == 1
    assert rows[30].termination_category == "quit"
    assert rows[40].termination_category == "other"
    assert dim.columns == list(marts.DIM_WORKERS_COLUMNS)


def test_tasks_submitted(fct, calendar):
    got = {(r.year_month, r.week): r.total_tasks_submitted for r in metrics.tasks_submitted(fct, calendar).collect()}
    assert got == {("2025-12", 49): 3, ("2025-12", 1): 1, ("2026-01", 1): 1}


def test_duration_and_rates(fct):
    t = metrics.time_to_submit(fct).first()
    assert (t.avg_minutes, t.median_minutes) == (5.5, 5.5)
    w = metrics.tasks_per_active_worker(fct).first()
    assert (w.active_workers, w.total_tasks) == (3, 5)
    assert w.tasks_per_worker == pytest.approx(5 / 3)
    assert metrics.submission_rate(fct).first().submission_rate == pytest.approx(4 / 6)


def test_workforce_metrics(dim):
    status = metrics.workforce_status(dim).collect()
    assert len(status) == 4 and all(r.worker_count == 1 for r in status)
    assert metrics.active_workers(dim).first().active_workers == 2
    assert metrics.churn_rate(dim).first().churn_rate == 0.5


def test_describe_non_batch_estimates(spark):
    non_batch = tasks_df(spark).filter(F.col("task_submission_count") == 1)
    d = profiling.describe_numeric(non_batch, "estimated_task_time").first()
    assert (d["count"], d["mean"], d["min"], d["p25"], d["p50"], d["p75"], d["max"]) == (5, 6.0, 2.0, 4.0, 6.0, 8.0, 10.0)
    assert d["std"] == pytest.approx(3.162278, abs=1e-6)


def test_profile_shares_and_overlaps(spark):
    tasks, events, workers = tasks_df(spark), events_df(spark), workers_df(spark)
    cov = profiling.submitted_coverage(tasks, events).first()
    assert (cov.submitted_ids, cov.task_ids, cov.coverage_pct) == (6, 7, 85.7)
    te = profiling.key_overlap(tasks, "id", events, "id", ("a", "b", "c", "d")).first()
    assert tuple(te) == (7, 7, 1, 1)
    tw = profiling.key_overlap(tasks, "user_id", workers, "id", ("a", "b", "c", "d")).first()
    assert tuple(tw) == (4, 4, 1, 1)


def test_summary_checks(spark):
    events, workers = events_df(spark), workers_df(spark)
    assert quality.check_first_event(events).first().passed
    assert not quality.check_id_truncation(events).first().warning
    assert tuple(quality.check_null_alignment(workers).first()) == (2, 2, 1)


def test_row_checks(spark, fct, dim):
    events, workers = events_df(spark), workers_df(spark)
    rel = quality.check_relationship(fct, "worker_id", dim, "worker_id", ["task_id"]).collect()
    assert [r.task_id for r in rel] == [7]
    assert [r.worker_id for r in quality.check_hire_before_fire(workers).collect()] == [30]
    orphans = quality.check_no_orphan_events(events, tasks_df(spark).select("id")).collect()
    assert sorted((r.task_id, r.event_sequence) for r in orphans) == [(8, 0), (8, 1)]
    assert [r.task_id for r in quality.check_no_negative_durations(fct).collect()] == [5]


def test_stage_funnel_and_patterns(spark, fct):
    stages = {r.stage: r.tasks for r in lifecycle.stage_funnel(fct).collect()}
    assert stages == {"acquired": 6, "registered": 1, "submitted": 5, "resubmitted": 1, "results_released": 1}
    patterns = {r.pattern: r.tasks for r in lifecycle.lifecycle_patterns(events_df(spark)).collect()}
    # 1, 5 and 8 are simple; 3 resubmits; 4 is reviewed; 2 (a tie) and 6 are other
    assert patterns == {"simple": 3, "complex": 0, "resubmit": 1, "reviewed": 1, "other": 2}


def test_hot_values_in_anti_joins_give_the_plain_result(spark):
    # made-up rows: value 1 is frequent and has a parent, value 2 is frequent
    # and has none, 3 has a parent, 4 has none, and some values are NULL
    child_rows = [(1, i) for i in range(30)] + [(2, i) for i in range(20)] + [(3, 0), (4, 0), (None, 0), (None, 1)]
    child = spark.createDataFrame(child_rows, "v bigint, n int")
    keys = spark.createDataFrame([(1,), (3,), (None,)], "v bigint").filter("v IS NOT NULL")
    plain = as_multiset(quality.rows_without_parent(child, "v", keys).collect())
    assert plain == as_multiset([(2, i) for i in range(20)] + [(4, 0)])
    for hot in ([1], [2], [1, 2, 99]):
        assert as_multiset(quality.rows_without_parent(child, "v", keys, hot).collect()) == plain
    events = spark.createDataFrame(
        [(i, 0, "ACQUIRED", "10:00:00", None, None) for i in (1, 1, 2, 2, 5)] + [(None, 0, "ACQUIRED", None, None, None)],
        TASK_EVENT_RAW,
    )
    task_ids = spark.createDataFrame([(1,), (5,)], "id bigint")
    expected = as_multiset(quality.check_no_orphan_events(events, task_ids).collect())
    assert len(expected) == 2 and sum(expected.values()) == 3  # both rows of id 2 and the NULL id
    for hot in ([1], [2], [1, 2]):
        assert as_multiset(quality.check_no_orphan_events(events, task_ids, hot).collect()) == expected
