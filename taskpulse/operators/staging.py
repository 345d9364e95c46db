"""Staging models: rename raw columns and add simple derived fields.

Staging never deduplicates and never drops NULL keys; repeated rows are the
data-quality checks' business.  Each model is a projection, so it fuses into
the scan's whole-stage code and costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.expressions import flag, project_id, task_date

STG_TASKS_COLUMNS = (
    "task_id",
    "worker_id",
    "item_id",
    "insert_time",
    "task_date",
    "task_submission_count",
    "task_acquire_count",
    "estimated_task_time",
    "reviewed_by_rater_in_feedback_portal",
    "is_batch_task",
)

STG_TASK_EVENTS_COLUMNS = (
    "task_id",
    "event_sequence",
    "event_type",
    "event_timestamp",
    "description",
    "additional_description",
    "project_id",
)

STG_WORKERS_COLUMNS = (
    "worker_id",
    "worker_type",
    "employment_cycle",
    "hire_timestamp",
    "fire_timestamp",
    "exam_batch_id",
    "fire_reason",
    "is_terminated",
)


def stg_tasks(task_base: DataFrame) -> DataFrame:
    """Tasks with ``task_id``/``worker_id`` names, the creation date and a
    batch flag (more than one submission; false for NULL, 0 or 1)."""
    return task_base.select(
        F.col("id").alias("task_id"),
        F.col("user_id").alias("worker_id"),
        "item_id",
        "insert_time",
        task_date("insert_time").alias("task_date"),
        "task_submission_count",
        "task_acquire_count",
        "estimated_task_time",
        "reviewed_by_rater_in_feedback_portal",
        flag(F.col("task_submission_count") > 1).alias("is_batch_task"),
    )


def stg_task_events(task_event_raw: DataFrame) -> DataFrame:
    """Events with readable names and the project id of registrations.
    The event time stays text; it is parsed only where durations are needed."""
    return task_event_raw.select(
        F.col("id").alias("task_id"),
        F.col("ix0").alias("event_sequence"),
        F.col("type").alias("event_type"),
        F.col("timestamp").alias("event_timestamp"),
        "description",
        "additional_description",
        project_id("type", "description").alias("project_id"),
    )


def stg_workers(worker_base: DataFrame) -> DataFrame:
    """Employment cycles with readable names.  ``is_terminated`` means a fire
    reason exists, whatever the fire time holds."""
    return worker_base.select(
        F.col("id").alias("worker_id"),
        F.col("type").alias("worker_type"),
        F.col("ix0").alias("employment_cycle"),
        "hire_timestamp",
        "fire_timestamp",
        "exam_batch_id",
        "fire_reason",
        F.col("fire_reason").isNotNull().alias("is_terminated"),
    )


def filter_events(events: DataFrame, event_type: str | None = None, sequence: int | None = None) -> DataFrame:
    """Staged events of one type and/or position.  Matching is exact, so a
    NULL or differently cased type never matches."""
    out = events
    if event_type is not None:
        out = out.filter(F.col("event_type") == F.lit(event_type))
    if sequence is not None:
        out = out.filter(F.col("event_sequence") == F.lit(sequence))
    return out


def filter_batch(task_base: DataFrame) -> DataFrame:
    """Raw tasks split into ``batch`` (more than one submission) and
    ``non_batch`` (exactly one) segments; counts of 0 or NULL are neither."""
    count = F.col("task_submission_count")
    segment = F.when(count > 1, F.lit("batch")).when(count == 1, F.lit("non_batch"))
    return task_base.withColumn("segment", segment).filter(F.col("segment").isNotNull())
