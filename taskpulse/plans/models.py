"""Jobs that stage the raw tables and build the marts from a source folder.

Every job takes ``(spark, source_dir)``: the folder that holds the source
tables as ``<name>.parquet``.  Jobs that store a model also take an output
root, which defaults to a folder under the session's ``spark.checkpoint.dir``
(the cluster's shared storage), and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskpulse.operators import marts, sinks, staging, workforce
from taskpulse.session import default_output_root
from taskpulse.sources.readers import read_source


def staged_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of tasks: renamed columns, creation date, batch flag."""
    return staging.stg_tasks(read_source(spark, source_dir, "task_base"))


def staged_task_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of events: renamed columns and registration project id."""
    return staging.stg_task_events(read_source(spark, source_dir, "task_event_raw"))


def staged_workers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of employment cycles with the termination flag."""
    return staging.stg_workers(read_source(spark, source_dir, "worker_base"))


def task_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The task fact computed from the sources (not stored)."""
    return marts.fct_tasks(staged_tasks(spark, source_dir), staged_task_events(spark, source_dir))


def event_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event fact computed from the sources (not stored)."""
    return marts.fct_task_events(staged_task_events(spark, source_dir))


def worker_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The worker dimension computed from the sources (not stored)."""
    return marts.dim_workers(staged_workers(spark, source_dir))


def calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar table of the source folder."""
    return read_source(spark, source_dir, "dim_dates")


def acquisitions_at_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged acquisition events at position 0."""
    return staging.filter_events(staged_task_events(spark, source_dir), "ACQUIRED", 0)


def batch_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tasks labelled batch or non_batch."""
    return staging.filter_batch(read_source(spark, source_dir, "task_base"))


def fact_with_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Task fact rows with the calendar attributes of their creation date."""
    return marts.join_calendar(task_fact(spark, source_dir), calendar(spark, source_dir))


def duration_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Task fact rows that feed the duration metric."""
    return marts.timed_tasks(task_fact(spark, source_dir))


def _root(spark: SparkSession, output_root: str | None, name: str) -> str:
    return f"{(output_root or default_output_root(spark)).rstrip('/')}/{name}"


def build_fct_tasks(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Build and store the task fact: a new version partitioned by task_date
    with rows clustered by worker_id inside each date.  Returns the stored
    rows."""
    path = sinks.write_version(
        task_fact(spark, source_dir),
        _root(spark, output_root, "fct_tasks"),
        partition_by=("task_date",),
        cluster_by=("worker_id",),
    )
    return spark.read.parquet(path).select(*marts.FCT_TASKS_COLUMNS)


#: Rows of a stored file of the clustered task fact, which one task sorts, and the fewest files.
CLUSTERED_FILE_ROWS = 1_000_000
MIN_CLUSTERED_FILES = 8


def cluster_fct_tasks(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the task fact so that each file holds its own range of workers,
    and report what each file holds: a filter on one worker opens few files."""
    files = max(staged_tasks(spark, source_dir).count() // CLUSTERED_FILE_ROWS, MIN_CLUSTERED_FILES)
    root = _root(spark, output_root, "fct_tasks_by_worker")
    path = sinks.write_clustered(task_fact(spark, source_dir), root, ["worker_id"], files)
    return sinks.file_key_ranges(spark, path, "worker_id").withColumnsRenamed(
        {"null_keys": "null_workers", "first_key": "first_worker", "last_key": "last_worker"}
    )


def build_fct_task_events(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Build and store the event fact, laid out by the earliest task_date of
    each event's task (events of unknown tasks under a NULL date)."""
    path = sinks.write_version(
        marts.dated_task_events(staged_task_events(spark, source_dir), staged_tasks(spark, source_dir)),
        _root(spark, output_root, "fct_task_events"),
        partition_by=("task_date",),
        cluster_by=("task_id", "event_sequence"),
    )
    return spark.read.parquet(path).select(*marts.FCT_TASK_EVENTS_COLUMNS)


def build_dim_workers(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Rebuild and store the worker dimension in full."""
    return sinks.materialize_table(worker_dim(spark, source_dir), _root(spark, output_root, "dim_workers")).select(
        *marts.DIM_WORKERS_COLUMNS
    )


def build_worker_status_history(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Store every state of every worker with its period, to read headcount as
    of any past moment."""
    history = workforce.worker_status_history(staged_workers(spark, source_dir))
    return sinks.materialize_table(history, _root(spark, output_root, "worker_status_history"))
