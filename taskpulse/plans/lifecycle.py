"""Lifecycle analysis jobs over a source folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from taskpulse.operators import event_times, lifecycle
from taskpulse.plans.checks import AS_OF
from taskpulse.plans.models import event_fact, staged_task_events, staged_tasks, task_fact
from taskpulse.sources.readers import read_source


def lifecycle_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tasks per ordered event path."""
    return lifecycle.lifecycle_patterns(read_source(spark, source_dir, "task_event_raw"))


def stage_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of tasks reaching each lifecycle stage."""
    return lifecycle.stage_funnel(task_fact(spark, source_dir))


def transition_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes between consecutive events per pair of event types."""
    return lifecycle.transition_times(event_fact(spark, source_dir))


def project_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations, tasks and mean gap per project."""
    return lifecycle.project_registrations(event_fact(spark, source_dir))


def stuck_tasks(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime | str = AS_OF,
    min_age_days: int = 7,
) -> DataFrame:
    """Acquired, never submitted tasks at least ``min_age_days`` old at
    ``as_of``."""
    text = as_of.strftime("%Y-%m-%d %H:%M:%S") if isinstance(as_of, dt.datetime) else str(as_of)
    return lifecycle.stuck_tasks(task_fact(spark, source_dir), text, min_age_days)


def restored_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every task event with its full moment, also where the export gives only
    a clock time."""
    return event_times.restore_event_dates(staged_task_events(spark, source_dir), staged_tasks(spark, source_dir))
