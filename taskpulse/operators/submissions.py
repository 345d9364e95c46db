"""How soon tasks are submitted, how fast workers are, and where submissions
are lost between the raw events and the reported metric."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.expressions import ratio
from taskpulse.operators.marts import timed_tasks
from taskpulse.operators.ranking import exact_quantiles
from taskpulse.operators.sizing import broadcast_if_small
from taskpulse.session import shared_dir

SUBMITTED = "SUBMITTED"
HORIZONS = (5, 15, 60, 1440)
TRACE_STEPS = ("named", "typed", "timed", "matched", "in_calendar", "reported")


def worker_pace(fct: DataFrame) -> DataFrame:
    """One row per worker: timed tasks, median ratio of the time needed to the
    task's estimate, share of tasks over the estimate, and the median relative
    to that of all tasks.

    Tasks without a worker or a finite positive estimate drop out.  Medians are
    exact, and a worker with a large share of the tasks is spread over tasks.
    """
    shared_dir(fct.sparkSession)
    estimate = F.col("estimated_task_time")
    usable = F.col("worker_id").isNotNull() & (estimate > 0) & (estimate < float("inf"))  # NaN is above infinity
    rows = timed_tasks(fct).filter(usable)
    rows = rows.select("worker_id", ratio(F.col("time_to_submit_minutes"), estimate).alias("ratio")).checkpoint()
    overall = exact_quantiles(rows, "ratio", [0.5]).first()  # one row, or none without tasks
    over = rows.groupBy("worker_id").agg(F.avg((F.col("ratio") > 1).cast("double")).alias("over_estimate_share"))
    median = F.col("quantiles")[0]
    return (
        exact_quantiles(rows, "ratio", [0.5], ["worker_id"])
        .join(over, "worker_id")
        .select(
            "worker_id",
            F.col("n").alias("tasks"),
            median.alias("median_ratio"),
            "over_estimate_share",
            ratio(median, F.lit(overall["quantiles"][0] if overall else None)).alias("relative_pace"),
        )
    )


def submission_maturity(
    tasks: DataFrame, restored_events: DataFrame, as_of: dt.datetime | str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """One row per creation week and horizon in minutes: staged non-batch tasks
    that are old enough at ``as_of``, and the share submitted by then.

    ``restored_events`` come from ``restore_event_dates``.  Each task row is
    counted for all horizons in one pass.
    """
    submitted = restored_events.filter((F.col("event_type") == SUBMITTED) & F.col("event_at").isNotNull() & F.col("task_id").isNotNull())
    first = submitted.groupBy("task_id").agg(F.min("event_at").alias("first_submission"))
    created = F.col("insert_time")
    rows = tasks.filter(F.col("task_id").isNotNull() & created.isNotNull() & ~F.col("is_batch_task")).select("task_id", "insert_time")

    per_horizon = []
    for minutes in horizons:
        due = created + F.make_dt_interval(mins=F.lit(minutes))
        old_enough = due <= F.lit(str(as_of)).cast("timestamp_ntz")
        done = old_enough & (F.col("first_submission") <= due)
        per_horizon.append(
            F.struct(F.lit(minutes).alias("horizon_minutes"), F.count_if(old_enough).alias("matured"), F.count_if(done).alias("submitted"))
        )
    weekly = rows.join(first, "task_id", "left").groupBy(F.date_trunc("week", created).cast("date").alias("week_start"))
    return (
        weekly.agg(F.array(*per_horizon).alias("counts"))
        .select("week_start", F.inline("counts"))
        .filter("matured > 0")
        .withColumn("share", ratio(F.col("submitted"), F.col("matured")))
    )


def trace_submitted_count(tasks: DataFrame, events: DataFrame, dates: DataFrame, max_broadcast_days: int = 1_000_000) -> DataFrame:
    """Follow submissions from the staged events to the reported number, in six
    steps that each keep part of the rows of the step before.

    ``named``: the type is SUBMITTED but for case and outer spaces; ``typed``: it
    is exactly that; ``timed``: there is a time text; ``matched``: the id is a
    task's; ``in_calendar``: that task was created on a calendar day;
    ``reported``: the submitted tasks per period, summed.

    Events are read once and reduced to one row per id before they meet tasks.
    """
    typed = F.col("event_type") == SUBMITTED
    timed = typed & F.col("event_timestamp").isNotNull()
    per_id = events.filter(F.upper(F.trim("event_type")) == SUBMITTED).groupBy("task_id")
    per_id = per_id.agg(F.count(F.lit(1)).alias("named"), F.count_if(typed).alias("typed"), F.count_if(timed).alias("timed"))

    days = broadcast_if_small(dates.select(F.col("date").alias("task_date"), "year_month", "week"), max_broadcast_days)
    period = F.when(F.col("year_month").isNotNull(), F.struct("year_month", "week"))
    known = tasks.filter(F.col("task_id").isNotNull()).select("task_id", "task_date").join(days, "task_date", "left")
    known = known.groupBy("task_id").agg(F.count_distinct(period).alias("periods"))

    joined = per_id.join(known, "task_id", "left")
    matched = F.when(F.col("periods").isNotNull(), F.col("timed")).otherwise(0)
    dated = F.when(F.col("periods") > 0, F.col("timed")).otherwise(0)
    rows = {"named": F.col("named"), "typed": F.col("typed"), "timed": F.col("timed"), "matched": matched, "in_calendar": dated}
    left = [F.struct(F.sum(n).alias("rows"), F.count_if((n > 0) & F.col("task_id").isNotNull()).alias("tasks")) for n in rows.values()]
    left.append(F.struct(F.sum(dated).alias("rows"), F.sum(F.when(dated > 0, F.col("periods"))).alias("tasks")))
    steps = joined.agg(F.array(*left).alias("steps")).select(F.posexplode("steps").alias("at", "found"), "steps")
    n_rows = F.coalesce("found.rows", F.lit(0))
    before = F.when(F.col("at") > 0, F.coalesce(F.try_element_at("steps", F.greatest("at", F.lit(1))).getField("rows"), F.lit(0)))
    return steps.select(
        (F.col("at") + 1).alias("step"),
        F.try_element_at(F.array(*[F.lit(s) for s in TRACE_STEPS]), F.col("at") + 1).alias("stage"),
        n_rows.alias("event_rows"),
        (F.coalesce(before, n_rows) - n_rows).alias("lost_rows"),
        F.coalesce("found.tasks", F.lit(0)).alias("tasks"),
    )
