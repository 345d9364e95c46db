"""Operational metrics over the task fact and the worker dimension.

Every metric takes optional grouping columns; with none it returns one row.
Totals are single aggregations (partial on the map side, final after one
shuffle).  Tables that count several distinct things per period reduce the
fact once to tasks and workers and count these (:func:`_counts`).

Counting rules, kept apart on purpose:

* task counts are distinct non-NULL task ids, so a resubmitted or repeated
  task counts once;
* rates and durations work on rows, so repeated rows each count;
* a worker is *active* in the productivity metrics when it has a submitted
  task, and in the workforce metrics when its current cycle has no fire reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions.expressions import is_datetime_text, parse_event_time, ratio
from taskpulse.operators.marts import join_calendar


def _sub() -> Column:
    return F.col("is_submitted")


def _batch() -> Column:
    return F.col("is_batch_task")


def _minutes() -> Column:
    return F.col("time_to_submit_minutes")


def _timed() -> Column:
    """Rows that feed duration metrics: submitted, not batch, positive."""
    return _sub() & ~_batch() & (_minutes() > 0)


def median(c: Column) -> Column:
    """Exact median, interpolated between the two middle values."""
    return F.percentile(c, F.lit(0.5))


def _non_batch_submission_rate() -> Column:
    return ratio(F.count_if(_sub() & ~_batch()), F.count_if(~_batch()))


def _narrowed(fct: DataFrame, used: Column, by: Sequence[str]) -> DataFrame:
    """Only the rows that a single total uses, so that the filter runs below
    the fact's join; with groups all rows stay, to keep groups without any."""
    return fct if by else fct.filter(used)


def tasks_submitted(fct: DataFrame, dates: DataFrame, by: Sequence[str] = ("year_month", "week")) -> DataFrame:
    """Distinct submitted tasks per calendar period of the creation date,
    batch tasks included.  A week spanning two months gives two rows."""
    return (
        join_calendar(fct, dates)
        .filter(_sub())
        .groupBy(*by)
        .agg(F.count_distinct("task_id").alias("total_tasks_submitted"))
    )


def time_to_submit(fct: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean and median minutes from acquisition to final submission over
    submitted, non-batch tasks with a positive duration."""
    minutes = F.when(_timed(), _minutes())
    return _narrowed(fct, _timed(), by).groupBy(*by).agg(
        F.avg(minutes).alias("avg_minutes"),
        median(minutes).alias("median_minutes"),
    )


def tasks_per_active_worker(fct: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Workers with a submitted task, their distinct submitted tasks (a NULL
    worker's tasks added to the total but the worker not counted) and the
    average per worker."""
    pairs = _narrowed(fct, _sub(), by).groupBy(*by, "worker_id", "task_id").agg(F.bool_or(_sub()).alias("submitted"))
    workers = pairs.groupBy(*by, "worker_id").agg(
        F.bool_or("submitted").alias("active"),
        F.count_if(F.col("submitted") & F.col("task_id").isNotNull()).alias("tasks"),
    )
    out = workers.groupBy(*by).agg(
        F.count_if(F.col("active") & F.col("worker_id").isNotNull()).alias("active_workers"),
        F.coalesce(F.sum("tasks"), F.lit(0)).cast("long").alias("total_tasks"),
    )
    return out.withColumn("tasks_per_worker", ratio(F.col("total_tasks"), F.col("active_workers")))


def submission_rate(fct: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Submitted share of non-batch task rows, from 0 to 1."""
    return _narrowed(fct, ~_batch(), by).groupBy(*by).agg(_non_batch_submission_rate().alias("submission_rate"))


def workforce_status(dim: DataFrame) -> DataFrame:
    """Worker rows by status, termination category and rehire flag, largest
    group first."""
    return (
        dim.groupBy("worker_status", "termination_category", "is_rehired_worker")
        .agg(F.count(F.lit(1)).alias("worker_count"))
        .orderBy(F.desc("worker_count"))
    )


def active_workers(dim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Worker rows whose status is active."""
    return dim.groupBy(*by).agg(F.count_if(F.col("worker_status") == F.lit("active")).alias("active_workers"))


def churn_rate(dim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Inactive share of the worker rows, a snapshot with no period."""
    inactive = F.count_if(F.col("worker_status") == F.lit("inactive"))
    return dim.groupBy(*by).agg(ratio(inactive, F.count(F.lit(1))).alias("churn_rate"))


def _counts(fct: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distinct tasks and workers and numbers of rows per group of ``by``.

    Rows are reduced to (task, worker) pairs.  A task is counted at its first
    worker, so the pairs can then be summed per worker and per group; no row
    is copied for each distinct count.
    """
    pairs = fct.groupBy(*by, "task_id", "worker_id").agg(
        F.bool_or(_sub()).alias("submitted"),
        F.bool_or(_batch()).alias("batch"),
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(_sub()).alias("submitted_rows"),
        F.count_if(~_batch()).alias("non_batch_rows"),
        F.count_if(_sub() & ~_batch()).alias("non_batch_submitted_rows"),
    )
    known = F.col("task_id").isNotNull()
    # Pairs without a task id are no task; keyed by worker they do not meet in one partition.
    task = Window.partitionBy(*by, "task_id", F.when(~known, F.col("worker_id")))
    rows = ("all_rows", "submitted_rows", "non_batch_rows", "non_batch_submitted_rows")
    first = known & (F.row_number().over(task.orderBy("worker_id")) == 1)
    marked = pairs.select(
        *by,
        "worker_id",
        "submitted",
        *rows,
        first.alias("is_task"),
        (first & F.bool_or("submitted").over(task)).alias("is_submitted_task"),
        (first & F.bool_or("batch").over(task)).alias("is_batch"),
        (known & F.col("submitted")).alias("is_pair"),
    )
    sums = ("tasks", "submitted_tasks", "batch_tasks", "pairs", *rows)
    workers = marked.groupBy(*by, "worker_id").agg(
        F.bool_or("submitted").alias("active"),
        F.count_if("is_task").alias("tasks"),
        F.count_if("is_submitted_task").alias("submitted_tasks"),
        F.count_if("is_batch").alias("batch_tasks"),
        F.count_if("is_pair").alias("pairs"),
        *[F.sum(c).alias(c) for c in rows],
    )
    return workers.groupBy(*by).agg(
        F.count_if(F.col("active") & F.col("worker_id").isNotNull()).alias("active_workers"),
        *[F.sum(c).alias(c) for c in sums],
    )


def _with_minutes(counts: DataFrame, timed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the mean and median minutes of the ``timed`` rows to each group."""
    minutes = timed.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(
        F.avg(_minutes()).alias("avg_minutes"), median(_minutes()).alias("median_minutes")
    )
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])
    return counts.join(minutes, same, "left")


def segmented_metrics(fct: DataFrame) -> DataFrame:
    """Volume, submission rate and duration per (batch, resubmitted) segment,
    with the batch filter of the headline metrics lifted."""
    by = ("is_batch_task", "is_resubmitted")
    return _with_minutes(_counts(fct, by), fct.filter(_sub() & (_minutes() > 0)), by).select(
        *by,
        "tasks",
        "submitted_tasks",
        ratio(F.col("submitted_rows"), F.col("all_rows")).alias("submission_rate"),
        "avg_minutes",
        "median_minutes",
    )


def _period_kpis() -> list[Column]:
    return [
        F.col("avg_minutes"),
        F.col("median_minutes"),
        F.col("active_workers"),
        ratio(F.col("pairs"), F.col("active_workers")).alias("tasks_per_worker"),
        ratio(F.col("non_batch_submitted_rows"), F.col("non_batch_rows")).alias("submission_rate"),
    ]


def daily_task_summary(fct: DataFrame) -> DataFrame:
    """Daily reporting table: volume, submissions, batch tasks, time to
    submit, output per active worker and submission rate per creation date
    (tasks without a date form one row)."""
    by = ("task_date",)
    summary = _with_minutes(_counts(fct, by), fct.filter(_timed()), by)
    return summary.select(*by, "tasks", "submitted_tasks", "batch_tasks", *_period_kpis())


def weekly_kpis(fct: DataFrame, dates: DataFrame) -> DataFrame:
    """The headline metrics per calendar month and ISO week of creation."""
    by = ("year_month", "week")
    rows = join_calendar(fct, dates)
    kpis = _with_minutes(_counts(rows, by), rows.filter(_timed()), by)
    return kpis.select(*by, F.col("submitted_tasks").alias("total_tasks_submitted"), *_period_kpis())


def reconcile_submitted(fct: DataFrame, task_event_raw: DataFrame) -> DataFrame:
    """Explain gaps between daily submitted counts.

    ``baseline`` counts distinct submitted tasks by creation date, batch
    included.  Each alternative changes one choice: the submit date instead of
    the creation date (only where the submit time is a full datetime), batch
    tasks left out, or submit events counted instead of tasks.  Days come
    from creation dates of submitted tasks and from submit dates.
    """
    submitted = fct.filter(_sub())
    tid = F.col("task_id")
    zero = F.lit(0).cast("bigint")

    created = (
        submitted.filter(F.col("task_date").isNotNull())
        .groupBy(F.col("task_date").alias("day"))
        .agg(
            F.count_distinct(tid).alias("baseline"),
            F.count_distinct(F.when(~_batch(), tid)).alias("non_batch"),
        )
        .select("day", "baseline", zero.alias("by_submit_date"), "non_batch", zero.alias("submit_events"))
    )
    by_submit = (
        submitted.filter(is_datetime_text("submitted_at"))
        .groupBy(F.to_date(parse_event_time("submitted_at")).alias("day"))
        .agg(F.count_distinct(tid).alias("by_submit_date"))
        .select("day", zero.alias("baseline"), "by_submit_date", zero.alias("non_batch"), zero.alias("submit_events"))
    )
    submits_per_id = (
        task_event_raw.filter((F.col("type") == F.lit("SUBMITTED")) & F.col("id").isNotNull())
        .groupBy(F.col("id").alias("task_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    events = (
        fct.filter(F.col("task_date").isNotNull())
        .select("task_id", "task_date")
        .join(submits_per_id, on="task_id", how="inner")
        .groupBy(F.col("task_date").alias("day"))
        .agg(F.sum("n").alias("submit_events"))
        .select("day", zero.alias("baseline"), zero.alias("by_submit_date"), zero.alias("non_batch"), "submit_events")
    )
    anchored = created.withColumn("_anchor", F.lit(True)).unionByName(by_submit.withColumn("_anchor", F.lit(True)))
    combined = anchored.unionByName(events.withColumn("_anchor", F.lit(False)))
    out = (
        combined.groupBy("day")
        .agg(
            F.bool_or("_anchor").alias("_anchor"),
            F.sum("baseline").cast("bigint").alias("baseline"),
            F.sum("by_submit_date").cast("bigint").alias("by_submit_date"),
            F.sum("non_batch").cast("bigint").alias("non_batch"),
            F.sum("submit_events").cast("bigint").alias("submit_events"),
        )
        .filter(F.col("_anchor"))
    )
    return out.select(
        "day",
        "baseline",
        "by_submit_date",
        (F.col("by_submit_date") - F.col("baseline")).alias("by_submit_date_diff"),
        "non_batch",
        (F.col("non_batch") - F.col("baseline")).alias("non_batch_diff"),
        "submit_events",
        (F.col("submit_events") - F.col("baseline")).alias("submit_events_diff"),
    )
