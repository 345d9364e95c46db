"""Workforce over time: worker output by employment status at task creation,
how long employment cycles last by month of hire, daily headcount, and the
outcomes of each onboarding exam batch.

Whether a worker was employed at a task's creation is a range join: the
task's worker and creation time against the worker's employment cycles
(hire time inclusive, fire time exclusive, a NULL fire time open-ended).

Plan shape, chosen for a worker that may hold a large share of all tasks (a
shared account):

* the workers that hold at least ``1/slices`` of all tasks are found from a
  sample whose size is bounded by ``slices``, so at most about ``slices``
  workers are hot;
* tasks of hot workers join their cycles by broadcast (the hot workers' cycle
  rows, checked against a row bound), so they never meet in one task; the
  other tasks join their cycles by a shuffle on the worker id;
* the joined rows are reduced to one row per (worker, week, status, task),
  which then meets the events reduced to one row per task (so events are
  read once and a hot task id costs one row), and is counted per (worker,
  week, status) with partial aggregation before the current status of each
  worker is attached.

Cohort retention counts cycle rows per month of hire that were still
running a fixed number of days after hire, in one aggregation over the
cycles.  Daily headcount never expands cycles into worker-days: each cycle
adds +1 on its hire day and -1 on its end day, the changes are summed per
day (one row per day after a partial aggregation) and a running total over
the day spine gives the count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions.expressions import ratio
from taskpulse.operators.marts import submitted_task_ids, termination_category
from taskpulse.operators.ranking import exact_quantiles
from taskpulse.operators.sizing import broadcast_if_small, hot_keys

EMPLOYED = "employed"
NOT_EMPLOYED = "not_employed"

WORKER_TASK_OUTPUT_COLUMNS = (
    "worker_id",
    "week_start",
    "employment_status",
    "current_status",
    "tasks_created",
    "tasks_submitted",
)


def _covers(task_time, hire, fire):
    return (hire <= task_time) & (fire.isNull() | (task_time < fire))


def employment_at_creation(
    tasks: DataFrame,
    cycles: DataFrame,
    hot_workers: list | None = None,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Staged task rows (``task_id``, ``worker_id``, ``insert_time``,
    ``task_date``) with ``employment_status``: ``employed`` when some cycle
    of the worker covers the creation time, else ``not_employed`` (also for
    NULL workers, NULL times and workers without cycle rows).

    A task row covered by several cycles comes back once per cycle, all with
    the same status; callers count distinct task ids.
    """
    spans = cycles.filter(F.col("worker_id").isNotNull() & F.col("hire_timestamp").isNotNull()).select(
        F.col("worker_id").alias("_cycle_worker"),
        F.col("hire_timestamp").alias("_hire"),
        F.col("fire_timestamp").alias("_fire"),
    )
    cols = ("task_id", "worker_id", "insert_time", "task_date")
    tasks = tasks.select(*cols)

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        on = (left["worker_id"] == right["_cycle_worker"]) & _covers(left["insert_time"], right["_hire"], right["_fire"])
        status = F.when(F.col("_cycle_worker").isNotNull(), F.lit(EMPLOYED)).otherwise(F.lit(NOT_EMPLOYED))
        return left.join(right, on, "left").select(*cols, status.alias("employment_status"))

    if not hot_workers:
        return joined(tasks, spans)
    hot = F.col("worker_id").isin(hot_workers)
    hot_spans = broadcast_if_small(spans.filter(F.col("_cycle_worker").isin(hot_workers)), max_broadcast_rows)
    ordinary_tasks = tasks.filter(~hot | F.col("worker_id").isNull())
    ordinary = joined(ordinary_tasks, spans.filter(~F.col("_cycle_worker").isin(hot_workers)))
    return ordinary.unionByName(joined(tasks.filter(hot), hot_spans))


def current_status(dim: DataFrame) -> DataFrame:
    """One row per worker of the dimension: ``active`` when any of its
    current-cycle rows is active (tied top cycles can disagree), else
    ``inactive``."""
    return dim.groupBy("worker_id").agg(
        F.when(F.max(F.col("worker_status") == F.lit("active")), F.lit("active"))
        .otherwise(F.lit("inactive"))
        .alias("current_status")
    )


def worker_task_output(
    tasks: DataFrame,
    events: DataFrame,
    cycles: DataFrame,
    dim: DataFrame,
    hot_workers: list | None = None,
) -> DataFrame:
    """Distinct created and submitted task ids per worker, ISO week of
    creation (``week_start``, its Monday) and employment status at creation,
    with the worker's current status (NULL for workers the dimension does
    not know).  NULL workers and NULL creation dates form their own groups.

    ``tasks``, ``events`` and ``cycles`` are the staged models; a task is
    submitted as in the task fact.  Events are reduced to one row per task
    before they meet the tasks, and only after the tasks are reduced to one
    row per (worker, week, status, task)."""
    keys = ("worker_id", "week_start", "employment_status")
    per_task = (
        employment_at_creation(tasks, cycles, hot_workers)
        .withColumn("week_start", F.to_date(F.date_trunc("week", F.col("task_date"))))
        .select(*keys, "task_id")
        .distinct()
    )
    submitted = submitted_task_ids(events).withColumn("_submitted", F.lit(True))
    # A NULL task id keeps its group (with zero counts) but is never counted.
    counts = per_task.join(submitted, on="task_id", how="left").groupBy(*keys).agg(
        F.count("task_id").alias("tasks_created"),
        F.count_if(F.col("task_id").isNotNull() & F.coalesce(F.col("_submitted"), F.lit(False))).alias(
            "tasks_submitted"
        ),
    )
    return counts.join(current_status(dim), on="worker_id", how="left").select(*WORKER_TASK_OUTPUT_COLUMNS)


#: Days after hire at which cohort retention is measured.
RETENTION_HORIZONS = (30, 60, 90)

HIRE_COHORT_RETENTION_COLUMNS = (
    "hire_month",
    "horizon_days",
    "cycles_matured",
    "cycles_retained",
    "retention_rate",
)


def hire_cohort_retention(
    cycles: DataFrame,
    as_of: dt.datetime,
    horizons: Sequence[int] = RETENTION_HORIZONS,
) -> DataFrame:
    """Per month of hire (``yyyy-MM``) and horizon: employment cycle rows
    whose horizon has passed by ``as_of`` (matured), those of them still
    running at hire plus the horizon (no fire time, or a later one), and the
    retained share (NULL when none matured).

    Cycles with a fire reason but no fire time have an unknown end and are
    counted in neither; a fire at or before hire ends the cycle at once.
    Every month with a hire gets a row per horizon.  One aggregation over
    the cycles (partial on the map side, one row per month after it); the
    horizons are spread into rows only after that.
    """
    hire, fire = F.col("hire_timestamp"), F.col("fire_timestamp")
    known_end = ~(F.col("fire_reason").isNotNull() & fire.isNull())
    limit = F.lit(as_of).cast("timestamp_ntz")
    aggs = []
    for h in horizons:
        mark = hire + F.make_interval(days=F.lit(h))
        matured = known_end & (mark <= limit)
        aggs.append(F.count_if(matured).alias(f"_m{h}"))
        aggs.append(F.count_if(matured & (fire.isNull() | (fire > mark))).alias(f"_r{h}"))
    per_month = (
        cycles.filter(hire.isNotNull())
        .groupBy(F.date_format(hire, "yyyy-MM").alias("hire_month"))
        .agg(*aggs)
    )
    spread = F.array(
        *[
            F.struct(
                F.lit(h).alias("horizon_days"),
                F.col(f"_m{h}").alias("cycles_matured"),
                F.col(f"_r{h}").alias("cycles_retained"),
            )
            for h in horizons
        ]
    )
    return (
        per_month.select("hire_month", F.inline(spread))
        .withColumn("retention_rate", ratio(F.col("cycles_retained"), F.col("cycles_matured")))
        .select(*HIRE_COHORT_RETENTION_COLUMNS)
    )


DAILY_HEADCOUNT_COLUMNS = ("date", "hires", "ends", "running_cycles")


def _counted_spans(cycles: DataFrame) -> DataFrame:
    """First and end day of each cycle row that runs at the end of at least
    one day: from its hire day up to, not including, its fire day.  Rows with
    a fire reason but no fire time (unknown end) and rows without a hire time
    are left out."""
    hire_day = F.to_date(F.col("hire_timestamp"))
    fire_day = F.to_date(F.col("fire_timestamp"))
    unknown_end = F.col("fire_reason").isNotNull() & F.col("fire_timestamp").isNull()
    return cycles.filter(
        F.col("hire_timestamp").isNotNull() & ~unknown_end & (fire_day.isNull() | (fire_day > hire_day))
    ).select(hire_day.alias("_start"), fire_day.alias("_end"))


def daily_headcount(cycles: DataFrame, days: DataFrame) -> DataFrame:
    """Per day of ``days`` (a ``date`` column): cycle rows hired that day,
    ended that day, and running at its end, counting hires from before the
    first day.  A worker with two overlapping cycles counts once per cycle.

    Changes and spine days are summed per day (partial aggregation, one row
    per distinct day), so the running total's single-partition window holds
    one row per day, bounded by the date span rather than by the data."""
    spans = _counted_spans(cycles)
    changes = spans.select(
        F.col("_start").alias("day"), F.lit(1).alias("_hire"), F.lit(0).alias("_end"), F.lit(False).alias("_listed")
    ).unionByName(
        spans.filter(F.col("_end").isNotNull()).select(
            F.col("_end").alias("day"), F.lit(0).alias("_hire"), F.lit(1).alias("_end"), F.lit(False).alias("_listed")
        )
    )
    listed = days.select(
        F.col("date").alias("day"), F.lit(0).alias("_hire"), F.lit(0).alias("_end"), F.lit(True).alias("_listed")
    )
    per_day = (
        changes.unionByName(listed)
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.sum("_hire").cast("bigint").alias("hires"),
            F.sum("_end").cast("bigint").alias("ends"),
            F.max("_listed").alias("_listed"),
        )
    )
    running = F.sum(F.col("hires") - F.col("ends")).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        per_day.withColumn("running_cycles", running.cast("bigint"))
        .filter(F.col("_listed"))
        .select(F.col("day").alias("date"), "hires", "ends", "running_cycles")
    )


EXAM_BATCH_OUTCOMES_COLUMNS = (
    "exam_batch_id",
    "cycles",
    "failed_exam",
    "fail_rate",
    "running_cycles",
    "median_days_to_fail",
)


def exam_batch_outcomes(cycles: DataFrame) -> DataFrame:
    """Per onboarding exam batch (NULL batch ids form one group): cycle rows,
    rows ended by a failed exam (the exact reason ``FAILED_EXAM``), their
    share, rows still running (no fire reason), and the exact median of whole
    days from hire to fire over failed-exam rows with both times.  One
    aggregation with partial aggregation on the map side, so a large batch
    costs one row per map task; the median's buffer holds one count per
    distinct day value, not one entry per row."""
    failed = F.col("fire_reason") == F.lit("FAILED_EXAM")
    days = F.when(failed, F.datediff(F.col("fire_timestamp"), F.col("hire_timestamp")))
    return (
        cycles.groupBy("exam_batch_id")
        .agg(
            F.count(F.lit(1)).alias("cycles"),
            F.count_if(failed).alias("failed_exam"),
            F.count_if(F.col("fire_reason").isNull()).alias("running_cycles"),
            F.percentile(days, F.lit(0.5)).alias("median_days_to_fail"),
        )
        .withColumn("fail_rate", ratio(F.col("failed_exam"), F.col("cycles")))
        .select(*EXAM_BATCH_OUTCOMES_COLUMNS)
    )


FIRST_TASK_RAMP_COLUMNS = (
    "hire_month",
    "cycles",
    "cycles_with_task",
    "task_start_rate",
    "median_days_to_first_task",
)


def first_task_ramp(
    tasks: DataFrame,
    cycles: DataFrame,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Per month of hire (``yyyy-MM``): employment cycle rows, those in which
    the worker created at least one task (a task whose creation time the
    cycle covers: hire inclusive, fire exclusive, a NULL fire open-ended),
    their share, and the exact median of whole days from hire to the first
    such task.  Shows how quickly each hiring cohort starts producing.

    ``tasks`` are staged tasks (``worker_id``, ``insert_time``), ``cycles``
    staged employment cycles; cycle rows without a worker or hire time are
    left out, and repeated cycle rows count once each.

    No task row meets a cycle in a shuffle keyed by worker alone, so a
    worker holding a large share of all tasks is not one task's work:

    * tasks are first reduced to the earliest creation time per (worker,
      day), with partial aggregation; a day after the hire day is covered
      exactly when its earliest task is before the fire time, so these rows
      (at most one per worker-day) give the first task after the hire day;
    * on the hire day itself a task may precede the hire time, so the task
      rows are matched to the (worker, hire day) of each cycle directly; the
      distinct cycle spans (dimension-sized) are broadcast when they are at
      most ``max_broadcast_rows`` rows, else joined by a shuffle on (worker,
      day), which bounds a group by one worker-day;
    * the median's buffer holds one count per distinct day value.
    """
    worker, hire, fire = F.col("worker_id"), F.col("hire_timestamp"), F.col("fire_timestamp")
    spans = (
        cycles.filter(worker.isNotNull() & hire.isNotNull())
        .groupBy("worker_id", "hire_timestamp", "fire_timestamp")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    span_keys = spans.select(
        F.col("worker_id").alias("_w"),
        F.col("hire_timestamp").alias("_hire"),
        F.col("fire_timestamp").alias("_fire"),
        F.to_date(F.col("hire_timestamp")).alias("_hire_day"),
    )
    span_keys = broadcast_if_small(span_keys, max_broadcast_rows)
    timed = tasks.filter(worker.isNotNull() & F.col("insert_time").isNotNull()).select(
        "worker_id", "insert_time", F.to_date("insert_time").alias("_day")
    )

    day_first = timed.groupBy("worker_id", "_day").agg(F.min("insert_time").alias("_t"))
    later_days = day_first.join(
        span_keys,
        (F.col("worker_id") == F.col("_w"))
        & (F.col("_day") > F.col("_hire_day"))
        & (F.col("_fire").isNull() | (F.col("_t") < F.col("_fire"))),
    )
    hire_day = timed.join(
        span_keys,
        (F.col("worker_id") == F.col("_w"))
        & (F.col("_day") == F.col("_hire_day"))
        & _covers(F.col("insert_time"), F.col("_hire"), F.col("_fire")),
    ).select("_w", "_hire", "_fire", F.col("insert_time").alias("_t"))

    candidates = later_days.select("_w", "_hire", "_fire", "_t").unionByName(hire_day)
    per_span = (
        spans.select(
            F.col("worker_id").alias("_w"),
            F.col("hire_timestamp").alias("_hire"),
            F.col("fire_timestamp").alias("_fire"),
            "_rows",
            F.lit(None).cast(tasks.schema["insert_time"].dataType).alias("_t"),
        )
        .unionByName(candidates.withColumn("_rows", F.lit(None).cast("long")))
        .groupBy("_w", "_hire", "_fire")
        .agg(F.max("_rows").alias("_rows"), F.min("_t").alias("_first"))
    )
    days = F.datediff(F.col("_first"), F.col("_hire"))
    return (
        per_span.groupBy(F.date_format("_hire", "yyyy-MM").alias("hire_month"))
        .agg(
            F.sum("_rows").alias("cycles"),
            F.sum(F.when(F.col("_first").isNotNull(), F.col("_rows")).otherwise(F.lit(0))).alias("cycles_with_task"),
            F.percentile(days, F.lit(0.5), F.col("_rows")).alias("median_days_to_first_task"),
        )
        .withColumn("task_start_rate", ratio(F.col("cycles_with_task"), F.col("cycles")))
        .select(*FIRST_TASK_RAMP_COLUMNS)
    )


def employment_cycles(workers: DataFrame) -> DataFrame:
    """Staged rows that share worker and cycle as one cycle, with the earliest
    hire, the latest end and the greatest reason; rows without a key drop out."""
    return (
        workers.filter(F.col("worker_id").isNotNull() & F.col("employment_cycle").isNotNull())
        .groupBy("worker_id", "employment_cycle")
        .agg(F.min("hire_timestamp").alias("hired"), F.max("fire_timestamp").alias("fired"), F.max("fire_reason").alias("reason"))
    )


def worker_status_history(workers: DataFrame) -> DataFrame:
    """Every state of a worker with the period it was valid, without gaps from
    the first hire on.

    A worker's current cycle is the highest one hired by then.  It is active, or
    with a fire reason inactive from its end on, or from its hire if the end is
    NULL or earlier.  States that last no time are left out; the last one is open.
    """
    cycles = employment_cycles(workers.filter(F.col("hire_timestamp").isNotNull()))
    higher = Window.partitionBy("worker_id").orderBy(F.desc("employment_cycle")).rowsBetween(Window.unboundedPreceding, -1)
    cycles = cycles.withColumn("until", F.min("hired").over(higher))
    # NULL without a reason, when the cycle never turns inactive.
    ended = F.when(F.col("reason").isNotNull(), F.greatest("hired", "fired"))

    def state(status: str, category: Column, start: Column, end: Column) -> Column:
        return F.struct(
            F.lit(status).alias("worker_status"), category.alias("termination_category"), start.alias("valid_from"), end.alias("valid_to")
        )

    active = state("active", F.lit("active"), F.col("hired"), F.least(ended, F.col("until")))
    inactive = state("inactive", termination_category(F.col("reason")), ended, F.col("until"))
    states = cycles.select("worker_id", "employment_cycle", F.inline(F.array(active, inactive)))
    return states.filter("valid_from is not null and (valid_to is null or valid_from < valid_to)")


def rehire_outcomes(workers: DataFrame) -> DataFrame:
    """What follows the end of an employment cycle, per termination category.

    ``ended`` cycles have a reason; a cycle's next one is the worker's next higher cycle present.
    Returns ended and rehired cycles, their share, the median days from the end
    to the next hire, and rehired cycles whose next one failed the exam.
    """
    following = F.lead(F.struct("hired", "reason")).over(Window.partitionBy("worker_id").orderBy("employment_cycle"))
    ended = employment_cycles(workers).withColumn("next", following).filter(F.col("reason").isNotNull())
    ended = ended.select(
        termination_category(F.col("reason")).alias("termination_category"),
        F.col("next").isNotNull().alias("rehired"),
        F.datediff(F.col("next.hired"), F.col("fired")).alias("days"),
        (F.col("next.reason") == F.lit("FAILED_EXAM")).alias("failed"),
    )
    counts = ended.groupBy("termination_category").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("rehired").alias("rehired"), F.count_if("failed").alias("failed_next")
    )
    days = exact_quantiles(ended, "days", [0.5], ["termination_category"])
    return counts.join(days, "termination_category", "left").select(
        "termination_category",
        "ended",
        "rehired",
        ratio(F.col("rehired"), F.col("ended")).alias("rehired_share"),
        F.col("quantiles")[0].alias("median_days_to_rehire"),
        "failed_next",
    )
