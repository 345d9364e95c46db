"""Metric jobs: each reads a source folder, builds the marts it needs and
returns the metric as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskpulse.operators import metrics, submissions, workforce
from taskpulse.plans.checks import AS_OF, as_of_from_calendar
from taskpulse.plans.lifecycle import restored_events
from taskpulse.plans.models import (
    calendar,
    staged_task_events,
    staged_tasks,
    staged_workers,
    task_fact,
    worker_dim,
)
from taskpulse.session import default_output_root
from taskpulse.operators import sinks
from taskpulse.sources.readers import read_source


def tasks_submitted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct submitted tasks per month and ISO week of creation."""
    return metrics.tasks_submitted(task_fact(spark, source_dir), calendar(spark, source_dir))


def time_to_submit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and median minutes to submit over timed tasks."""
    return metrics.time_to_submit(task_fact(spark, source_dir))


def tasks_per_active_worker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submitted tasks per worker with at least one submission."""
    return metrics.tasks_per_active_worker(task_fact(spark, source_dir))


def submission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submitted share of non-batch tasks."""
    return metrics.submission_rate(task_fact(spark, source_dir))


def workforce_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workers by status, termination category and rehire flag."""
    return metrics.workforce_status(worker_dim(spark, source_dir))


def active_workers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workers whose current cycle has no fire reason."""
    return metrics.active_workers(worker_dim(spark, source_dir))


def churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inactive share of the worker dimension."""
    return metrics.churn_rate(worker_dim(spark, source_dir))


def segmented_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, rate and duration per batch and resubmission segment."""
    return metrics.segmented_metrics(task_fact(spark, source_dir))


def weekly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline metrics per month and ISO week of creation."""
    return metrics.weekly_kpis(task_fact(spark, source_dir), calendar(spark, source_dir))


def reconcile_submitted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily submitted counts under three alternative definitions."""
    return metrics.reconcile_submitted(task_fact(spark, source_dir), read_source(spark, source_dir, "task_event_raw"))


def daily_task_summary(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Build and store the daily reporting table; returns the stored rows."""
    root = f"{(output_root or default_output_root(spark)).rstrip('/')}/daily_task_summary"
    summary = metrics.daily_task_summary(task_fact(spark, source_dir))
    path = sinks.write_version(summary, root)
    return spark.read.parquet(path).select(*summary.columns)


def worker_task_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Created and submitted tasks per worker and ISO week, split by whether
    the worker was employed at each task's creation, with the worker's
    current status.  Workers holding a large share of all tasks are found
    first and joined to their cycles by broadcast."""
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = staged_tasks(spark, source_dir)
    hot = workforce.hot_keys(tasks, "worker_id", slices)
    return workforce.worker_task_output(
        tasks, staged_task_events(spark, source_dir), staged_workers(spark, source_dir), worker_dim(spark, source_dir), hot
    )


def hire_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of employment cycles still running 30, 60 and 90 days after
    hire, per month of hire, as of the calendar's as-of day."""
    return workforce.hire_cohort_retention(staged_workers(spark, source_dir), as_of_from_calendar(spark, source_dir))


def daily_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employment cycles hired, ended and running at the end of each
    calendar day up to the as-of day (age 0)."""
    days = calendar(spark, source_dir).filter("age_days >= 0")
    return workforce.daily_headcount(staged_workers(spark, source_dir), days)


def exam_batch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed-exam counts and rates, running cycles and median days to a
    failed exam per onboarding exam batch."""
    return workforce.exam_batch_outcomes(staged_workers(spark, source_dir))


def first_task_ramp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of hire: employment cycles, those in which the worker
    created a task, and the median days from hire to the first such task."""
    return workforce.first_task_ramp(staged_tasks(spark, source_dir), staged_workers(spark, source_dir))


def worker_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each worker's tasks take against their estimates."""
    return submissions.worker_pace(task_fact(spark, source_dir))


def submission_maturity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of tasks submitted within fixed times, per week of creation."""
    return submissions.submission_maturity(staged_tasks(spark, source_dir), restored_events(spark, source_dir), AS_OF)


def trace_submitted_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submissions left at each step from the raw events to the reported metric."""
    return submissions.trace_submitted_count(
        staged_tasks(spark, source_dir), staged_task_events(spark, source_dir), calendar(spark, source_dir)
    )


def rehire_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rehires after ended employment cycles, per termination category."""
    return workforce.rehire_outcomes(staged_workers(spark, source_dir))
