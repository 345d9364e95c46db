"""Every job with an independent DuckDB formulation returns the same rows.

Runs on the smallest scale sample and on the odd sample (NULLs, repeated
rows and repeated keys).  Rows are compared as multisets, doubles to six
places.
"""

from __future__ import annotations

import pytest

from taskpulse.plans import checks, lifecycle, marts, models, profiles, reports
from taskpulse.plans import duckdb_sql as sql
from tests.conftest import as_multiset, duck_rows

CASES = [
    (models.staged_tasks, sql.STAGE_TASKS),
    (models.staged_task_events, sql.STAGE_TASK_EVENTS),
    (models.staged_workers, sql.STAGE_WORKERS),
    (models.acquisitions_at_start, sql.FILTER_EVENTS),
    (models.batch_split, sql.FILTER_BATCH),
    (models.build_fct_tasks, sql.BUILD_FCT_TASKS),
    (models.build_fct_task_events, sql.BUILD_FCT_TASK_EVENTS),
    (models.build_dim_workers, sql.BUILD_DIM_WORKERS),
    (models.fact_with_calendar, sql.JOIN_CALENDAR),
    (models.duration_rows, sql.TIMED_TASKS),
    (reports.tasks_submitted, sql.TASKS_SUBMITTED),
    (reports.time_to_submit, sql.TIME_TO_SUBMIT),
    (reports.tasks_per_active_worker, sql.TASKS_PER_ACTIVE_WORKER),
    (reports.submission_rate, sql.SUBMISSION_RATE),
    (reports.workforce_status, sql.WORKFORCE_STATUS),
    (reports.active_workers, sql.ACTIVE_WORKERS),
    (reports.churn_rate, sql.CHURN_RATE),
    (reports.segmented_metrics, sql.SEGMENTED_METRICS),
    (reports.weekly_kpis, sql.WEEKLY_KPIS),
    (reports.reconcile_submitted, sql.RECONCILE_SUBMITTED),
    (reports.daily_task_summary, sql.DAILY_TASK_SUMMARY),
    (profiles.source_manifest, sql.SOURCE_MANIFEST),
    (profiles.null_counts, sql.NULL_COUNTS),
    (profiles.distinct_counts, sql.DISTINCT_COUNTS),
    (profiles.event_type_counts, sql.VALUE_COUNTS),
    (profiles.fire_reason_counts, sql.VALUE_COUNTS_WITH_NULLS),
    (profiles.fanout_summary, sql.FANOUT_SUMMARY),
    (profiles.cycle_histogram, sql.FANOUT_HISTOGRAM),
    (profiles.events_per_id, sql.GROUP_SIZES),
    (profiles.describe_estimates, sql.DESCRIBE_NUMERIC),
    (profiles.column_range, sql.COLUMN_RANGE),
    (profiles.batch_share, sql.BATCH_SHARE),
    (profiles.rehire_share, sql.REHIRE_SHARE),
    (profiles.active_share, sql.ACTIVE_SHARE),
    (profiles.submitted_coverage, sql.SUBMITTED_COVERAGE),
    (profiles.submission_count_histogram, sql.ORDERED_HISTOGRAM),
    (profiles.sorted_event_ids, sql.SORTED_DISTINCT),
    (profiles.first_tasks, sql.SAMPLE_VALUES),
    (profiles.first_batch_estimates, sql.SAMPLE_DISTINCT),
    (profiles.task_event_overlap, sql.TASK_EVENT_OVERLAP),
    (profiles.task_worker_overlap, sql.TASK_WORKER_OVERLAP),
    (checks.calendar_anchor_date, sql.CALENDAR_ANCHOR),
    (checks.check_first_event, sql.CHECK_FIRST_EVENT),
    (checks.check_id_truncation, sql.CHECK_ID_TRUNCATION),
    (checks.check_null_alignment, sql.CHECK_NULL_ALIGNMENT),
    (checks.check_unique, sql.CHECK_UNIQUE),
    (checks.check_not_null, sql.CHECK_NOT_NULL),
    (checks.check_relationship, sql.CHECK_RELATIONSHIP),
    (checks.check_accepted_values, sql.CHECK_ACCEPTED_VALUES),
    (checks.check_hire_before_fire, sql.CHECK_HIRE_BEFORE_FIRE),
    (checks.check_no_orphan_events, sql.CHECK_NO_ORPHAN_EVENTS),
    (checks.check_no_negative_durations, sql.CHECK_NO_NEGATIVE_DURATIONS),
    (checks.check_grain, sql.CHECK_GRAIN),
    (checks.check_timestamp_format, sql.CHECK_TIMESTAMP_FORMAT),
    (checks.monitor_freshness, sql.MONITOR_FRESHNESS),
    (checks.monitor_row_counts, sql.MONITOR_ROW_COUNTS),
    (checks.monitor_null_rates, sql.MONITOR_NULL_RATES),
    (checks.monitor_new_values, sql.MONITOR_NEW_VALUES),
    (checks.monitor_schema_drift, sql.MONITOR_SCHEMA_DRIFT),
    (checks.id_integrity_gate, sql.ID_INTEGRITY_GATE),
    (lifecycle.lifecycle_patterns, sql.LIFECYCLE_PATTERNS),
    (lifecycle.stage_funnel, sql.STAGE_FUNNEL),
    (lifecycle.transition_times, sql.TRANSITION_TIMES),
    (lifecycle.project_registrations, sql.PROJECT_REGISTRATIONS),
    (lifecycle.stuck_tasks, sql.STUCK_TASKS),
    (lifecycle.restored_events, sql.RESTORE_EVENT_DATES),
    (marts.quality_test_suite, sql.QUALITY_TEST_SUITE),
    (marts.build_all_marts, sql.BUILD_ALL_MARTS),
    (reports.worker_task_output, sql.WORKER_TASK_OUTPUT),
    (reports.hire_cohort_retention, sql.HIRE_COHORT_RETENTION),
    (reports.daily_headcount, sql.DAILY_HEADCOUNT),
    (reports.exam_batch_outcomes, sql.EXAM_BATCH_OUTCOMES),
    (reports.first_task_ramp, sql.FIRST_TASK_RAMP),
    (reports.worker_pace, sql.WORKER_PACE),
    (reports.submission_maturity, sql.SUBMISSION_MATURITY),
    (reports.trace_submitted_count, sql.TRACE_SUBMITTED_COUNT),
    (reports.rehire_outcomes, sql.REHIRE_OUTCOMES),
    (models.build_worker_status_history, sql.WORKER_STATUS_HISTORY),
    (checks.rebuild_calendar, sql.REBUILD_CALENDAR),
]


def _check(spark, folder, job, query):
    df = job(spark, folder)
    got = df.collect()
    columns, expected = duck_rows(folder, query)
    assert df.columns == columns
    assert as_multiset(got) == as_multiset(expected)


@pytest.mark.parametrize("job, query", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_sample(spark, small_dir, job, query):
    _check(spark, small_dir, job, query)


@pytest.mark.parametrize("job, query", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_sample(spark, odd_dir, job, query):
    _check(spark, odd_dir, job, query)
