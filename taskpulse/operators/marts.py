"""Star-schema marts: the task fact, the event fact and the worker dimension.

Plan shapes, chosen for very large inputs with hot keys:

* ``fct_tasks`` reads events once and reduces them to one row per task with a
  single fused aggregate (partial aggregation on the map side, so an id that
  carries a large share of all events costs one row per map task), then
  left-joins that to the tasks.  No event row is joined before it is reduced.
* ``previous_event`` needs the event before each event of a task.  A plain
  window partitioned by task id would put a hot id (a damaged id can carry a
  tenth of all rows or more) into one task.  Instead the tasks that hold at
  least one slice's worth of events (found from a sample bounded by the slice
  count) are cut into ranges of their ordering key; the lag runs per (slice,
  task), and the first row of a slice takes its predecessor from the last row
  of the previous slice of the same task, a table with one row per slice that
  is broadcast.  Ordinary tasks stay whole and cost one lookup per row.  The
  slice is a pure function of the row, so recomputing a lost partition gives
  the same answer.
* laying the event fact out by its task's date joins on the slice and task by
  which the events are already dealt out; a hot task's date is repeated per
  slice, so a damaged id stays spread and the events are shuffled once.
* ``dim_workers`` aggregates cycle statistics per worker and joins them back
  to the cycle rows, which lets adaptive execution split a hot worker's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskpulse.functions.expressions import flag, minutes_between_text, zero_if_null
from taskpulse.operators.sizing import broadcast_if_small, hot_keys, sort_partitions

FCT_TASKS_COLUMNS = (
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
    "acquired_at",
    "submitted_at",
    "time_to_submit_minutes",
    "total_event_count",
    "submit_event_count",
    "project_reg_count",
    "results_released_count",
    "project_id",
    "is_submitted",
    "is_resubmitted",
    "has_project_registration",
    "has_results_released",
)

FCT_TASK_EVENTS_COLUMNS = (
    "task_id",
    "event_sequence",
    "event_type",
    "event_timestamp",
    "description",
    "additional_description",
    "project_id",
    "prev_event_type",
    "prev_event_timestamp",
    "minutes_since_prev_event",
    "is_first_event",
)

DIM_WORKERS_COLUMNS = (
    "worker_id",
    "worker_type",
    "current_cycle",
    "current_hire_timestamp",
    "current_fire_timestamp",
    "current_exam_batch_id",
    "current_fire_reason",
    "first_hire_timestamp",
    "total_employment_cycles",
    "failed_exam_count",
    "termination_count",
    "worker_status",
    "termination_category",
    "is_rehired_worker",
)

CALENDAR_COLUMNS = (
    "year",
    "quarter",
    "month",
    "week",
    "day_of_week",
    "year_month",
    "billing_month",
    "is_ytd",
    "is_qtd",
    "age_days",
)

#: Order of events inside a task: position, then time text, then type.
EVENT_ORDER = ("event_sequence", "event_timestamp", "event_type")
#: Further sort keys that only separate otherwise tied events.
EVENT_TIEBREAK = ("description", "additional_description")


# --------------------------------------------------------------------------
# Task fact
# --------------------------------------------------------------------------


#: Event types that the summary tells apart; rows carry their place here, as text takes more room in a shuffle.
_SUMMARY_TYPES = ("ACQUIRED", "SUBMITTED", "PROJECT_REGISTRATION", "RESULTS_RELEASED")


def _summarise(rows: DataFrame) -> DataFrame:
    acquired, submitted, registered, released = [F.col("_type") == i for i in range(len(_SUMMARY_TYPES))]
    return rows.groupBy("task_id").agg(
        F.min(F.when(acquired, F.col("event_timestamp"))).alias("acquired_at"),
        F.max(F.when(submitted, F.col("event_timestamp"))).alias("submitted_at"),
        F.count(F.lit(1)).alias("total_event_count"),
        F.count_if(submitted).alias("submit_event_count"),
        F.count_if(registered).alias("project_reg_count"),
        F.count_if(released).alias("results_released_count"),
        F.max("project_id").alias("project_id"),
    )


def event_summary(events: DataFrame, hot_ids: Sequence = (), partitions: int | None = None) -> DataFrame:
    """One row per non-NULL task id of staged events: first acquisition and
    final submission (smallest and largest time text of exact-type rows),
    event counts per type and the greatest project id (compared as text).

    ``hot_ids`` are ids that hold a large share of all events; their rows are
    reduced where they are read, so that no task gathers them.  The others are
    dealt to ``partitions`` (see ``sort_partitions``), or as Spark chooses."""
    etype = F.col("event_type")
    rows = events.filter(F.col("task_id").isNotNull()).select(
        "task_id",
        F.coalesce(*[F.when(etype == name, F.lit(i)) for i, name in enumerate(_SUMMARY_TYPES)]).alias("_type"),
        F.when(etype.isin("ACQUIRED", "SUBMITTED"), F.col("event_timestamp")).alias("event_timestamp"),
        "project_id",
    )
    # The least and greatest texts need sorted rows.  Gathered by id first, each task sorts a part of
    # bounded size instead of a whole input split, and the summary needs no further shuffle.
    hot = F.col("task_id").isin(list(hot_ids)) if hot_ids else F.lit(False)
    ordinary = rows.filter(~hot)
    summary = _summarise(ordinary.repartition(partitions, "task_id") if partitions else ordinary.hint("rebalance", "task_id"))
    return summary.unionByName(_summarise(rows.filter(hot))) if hot_ids else summary


def submitted_task_ids(events: DataFrame) -> DataFrame:
    """Distinct non-NULL task ids that the task fact marks submitted: those
    with a ``SUBMITTED`` event whose time text is not NULL.  A hash
    aggregate on the id alone, so it is cheaper than the full summary."""
    return (
        events.filter(
            F.col("task_id").isNotNull()
            & (F.col("event_type") == F.lit("SUBMITTED"))
            & F.col("event_timestamp").isNotNull()
        )
        .select("task_id")
        .distinct()
    )


def task_status_flags(joined: DataFrame) -> DataFrame:
    """Zero-fill the event counts and derive the status flags."""
    return (
        joined.withColumn("time_to_submit_minutes", minutes_between_text("acquired_at", "submitted_at"))
        .withColumn("total_event_count", zero_if_null("total_event_count"))
        .withColumn("submit_event_count", zero_if_null("submit_event_count"))
        .withColumn("project_reg_count", zero_if_null("project_reg_count"))
        .withColumn("results_released_count", zero_if_null("results_released_count"))
        .withColumn("is_submitted", F.col("submitted_at").isNotNull())
        .withColumn("is_resubmitted", F.col("submit_event_count") > 1)
        .withColumn("has_project_registration", F.col("project_reg_count") > 0)
        .withColumn("has_results_released", F.col("results_released_count") > 0)
    )


def fct_tasks(tasks: DataFrame, events: DataFrame, hot_ids: Sequence | None = None) -> DataFrame:
    """Task fact: every staged task row (repeats and NULL ids kept) with the
    lifecycle of its events pivoted in.  Tasks without events keep zero counts
    and NULL times; events of unknown tasks are dropped.

    ``hot_ids`` are the ids that hold a large share of all events; they are
    found from a bounded sample of ``events`` unless given."""
    spark, n_events = events.sparkSession, events.count()
    if hot_ids is None:
        hot_ids = hot_keys(events, "task_id", int(spark.conf.get("spark.sql.shuffle.partitions")), total=n_events)
    partitions = sort_partitions(spark, n_events + tasks.count())
    # Rows without an id match no event; in the join they would all meet in one partition.
    known = tasks.filter(F.col("task_id").isNotNull())
    if hot_ids:  # joined apart, as a union of both summaries would have to be shuffled again
        hot = F.col("task_id").isin(list(hot_ids))
        ordinary = known.filter(~hot).join(event_summary(events.filter(~hot), partitions=partitions), on="task_id", how="left")
        crowded = F.broadcast(event_summary(events.filter(hot), hot_ids))
        joined = ordinary.unionByName(known.filter(hot).join(crowded, on="task_id", how="left"))
    else:
        joined = known.join(event_summary(events, partitions=partitions), on="task_id", how="left")
    joined = joined.unionByName(tasks.filter(F.col("task_id").isNull()), allowMissingColumns=True)
    return task_status_flags(joined).select(*FCT_TASKS_COLUMNS)


def timed_tasks(fct: DataFrame) -> DataFrame:
    """Fact rows that feed the duration metrics: submitted, not batch, and
    with a positive time to submit."""
    return fct.filter(
        F.col("is_submitted") & ~F.col("is_batch_task") & (F.col("time_to_submit_minutes") > 0)
    )


def join_calendar(fct: DataFrame, dates: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Attach calendar attributes by creation date; tasks whose date is NULL
    or outside the calendar drop out.  The calendar is broadcast when it is
    no larger than ``max_broadcast_rows`` days, else joined by shuffle."""
    cal = dates.select(F.col("date").alias("task_date"), *CALENDAR_COLUMNS)
    cal = broadcast_if_small(cal, max_broadcast_rows)
    return fct.join(cal, on="task_date", how="inner").select(*FCT_TASKS_COLUMNS, *CALENDAR_COLUMNS)


# --------------------------------------------------------------------------
# Event fact
# --------------------------------------------------------------------------


def _asc(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def _nulls_first_key(values: tuple) -> tuple:
    return tuple((v is not None, v if v is not None else 0) for v in values)


def hot_task_splits(
    events: DataFrame,
    slices: int,
    samples_per_slice: int = 64,
    seed: int = 17,
) -> dict:
    """Split points inside the tasks that hold at least one slice's worth of
    events (about ``1/slices`` of all rows).

    A Bernoulli sample of about ``samples_per_slice`` rows per slice is drawn
    (so its size is bounded by the slice count, not by the data); tasks with
    at least ``samples_per_slice`` sampled rows are hot, and every
    ``samples_per_slice``-th of their sorted sample keys becomes a split point.
    Returns ``{task_id: [split key, ...]}`` with keys over ``EVENT_ORDER``.
    """
    if slices <= 1:
        return {}
    total = events.count()
    if total == 0:
        return {}
    fraction = min(1.0, samples_per_slice * slices / total)
    sampled = events.select("task_id", *EVENT_ORDER).sample(withReplacement=False, fraction=fraction, seed=seed)
    hot_ids = sampled.groupBy("task_id").count().filter(F.col("count") >= samples_per_slice).select("task_id")
    hot_rows = sampled.join(hot_ids, sampled["task_id"].eqNullSafe(hot_ids["task_id"]), "left_semi").collect()
    by_task: dict = {}
    for r in hot_rows:
        by_task.setdefault(r["task_id"], []).append(tuple(r[c] for c in EVENT_ORDER))
    splits = {}
    for task, keys in by_task.items():
        keys.sort(key=_nulls_first_key)
        points = []
        for i in range(samples_per_slice, len(keys), samples_per_slice):
            if not points or points[-1] != keys[i]:
                points.append(keys[i])
        if points:
            splits[task] = points
    return splits


def _hot_tasks(spark: SparkSession, splits: dict) -> DataFrame:
    """The split points of each hot task and the number of its first slice."""
    point_type = "struct<event_sequence:int, event_timestamp:string, event_type:string>"
    rows, base = [], 0
    for task, points in splits.items():
        rows.append((task, base, [dict(zip(EVENT_ORDER, p)) for p in points]))
        base += len(points) + 1
    return spark.createDataFrame(rows, f"_hot_id bigint, _base int, _points array<{point_type}>")


def with_slice(events: DataFrame, splits: dict) -> DataFrame:
    """Add ``_slice``: -1 for events of ordinary tasks (a task stays whole),
    and for a hot task a slice number counted from its split points, with the
    slices of one task numbered consecutively.

    The split points travel as a broadcast table with one row per hot task
    (bounded by the slice count), so each event looks up only its own task's
    points.
    """
    if not splits:
        return events.withColumn("_slice", F.lit(-1))
    hot = _hot_tasks(events.sparkSession, splits)
    joined = events.join(F.broadcast(hot), events["task_id"].eqNullSafe(hot["_hot_id"]), "left")
    key = F.struct(*[F.col(c) for c in EVENT_ORDER])
    position = F.size(F.filter(F.col("_points"), lambda p: p <= key))
    return joined.withColumn(
        "_slice", F.when(F.col("_hot_id").isNull() & F.col("_base").isNull(), F.lit(-1)).otherwise(F.col("_base") + position)
    ).drop("_hot_id", "_base", "_points")


def previous_event(events: DataFrame, slices: int | None = None, samples_per_slice: int = 64) -> DataFrame:
    """Add ``prev_event_type`` and ``prev_event_timestamp``: the type and
    time text of the preceding event of the same task, ordered by position,
    time text and type with NULLs first (then by the descriptions, so ties
    resolve the same way on every run).  NULL task ids form one task.

    ``slices`` sets the hot-task threshold (a task is cut once it holds about
    ``1/slices`` of all events); it defaults to the session's shuffle
    partition count.  ``samples_per_slice`` sets the sample size.  The result
    depends on neither.
    """
    n = slices or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _with_previous(events, hot_task_splits(events, n, samples_per_slice)).drop("_slice")


def _with_previous(events: DataFrame, splits: dict) -> DataFrame:
    """``previous_event`` for known ``splits``; keeps ``_slice``."""
    order = EVENT_ORDER + EVENT_TIEBREAK
    sliced = with_slice(events, splits)

    in_slice = Window.partitionBy("_slice", "task_id").orderBy(*_asc(order))
    local = (
        sliced.withColumn("prev_event_type", F.lag("event_type").over(in_slice))
        .withColumn("prev_event_timestamp", F.lag("event_timestamp").over(in_slice))
        .withColumn("_slice_head", F.row_number().over(in_slice) == 1)
    )

    # Last event of every slice of a hot task, then the one before each
    # slice: at most one row per slice, so the broadcast is bounded by `n`.
    tails = (
        sliced.filter(F.col("_slice") >= 0)
        .groupBy("_slice")
        .agg(
            F.max_by(
                F.struct("task_id", "event_type", "event_timestamp"),
                F.struct(*[F.col(c) for c in ("task_id",) + order]),
            ).alias("_tail")
        )
    )
    carried = tails.select(
        "_slice",
        F.lag("_tail").over(Window.partitionBy(F.lit(0)).orderBy("_slice")).alias("_carry"),
    )

    joined = local.join(F.broadcast(carried), on="_slice", how="left")
    continues = F.col("_slice_head") & F.col("task_id").eqNullSafe(F.col("_carry.task_id"))
    return (
        joined.withColumn(
            "prev_event_type",
            F.when(continues, F.col("_carry.event_type")).otherwise(F.col("prev_event_type")),
        )
        .withColumn(
            "prev_event_timestamp",
            F.when(continues, F.col("_carry.event_timestamp")).otherwise(F.col("prev_event_timestamp")),
        )
        .drop("_slice_head", "_carry")
    )


def _event_fact_columns(with_prev: DataFrame, *more: str) -> DataFrame:
    return with_prev.select(
        *[c for c in FCT_TASK_EVENTS_COLUMNS[:9]],
        minutes_between_text("prev_event_timestamp", "event_timestamp").alias("minutes_since_prev_event"),
        F.col("prev_event_type").isNull().alias("is_first_event"),
        *more,
    )


def fct_task_events(events: DataFrame, slices: int | None = None) -> DataFrame:
    """Event fact: every staged event with its predecessor in the task, the
    minutes since it (negative values stay) and a first-event flag, which is
    true whenever the previous type is NULL."""
    return _event_fact_columns(previous_event(events, slices))


#: Columns of a staged event, the input of the event fact.
STAGED_EVENT_COLUMNS = FCT_TASK_EVENTS_COLUMNS[:7]


def split_for_new_events(
    stored: DataFrame,
    new_events: DataFrame,
    max_broadcast_tasks: int = 100_000,
) -> tuple[DataFrame, DataFrame]:
    """Split the event-fact rows ``stored`` for adding the staged
    ``new_events``: returns ``(kept, to_link)``.

    ``kept`` are the stored rows whose links cannot change: rows of untouched
    tasks and, per touched task, rows ordered before its earliest new event.
    ``to_link`` holds staged events to be linked again: the new events, the
    stored rows at or after that point, and the last kept row of the task
    (``_anchor`` true) as the predecessor of the first one.  NULL task ids
    form one task.  The per-task start points (one row per touched task) are
    broadcast when there are at most ``max_broadcast_tasks`` of them, else
    joined by shuffle.
    """
    order = EVENT_ORDER + EVENT_TIEBREAK
    key = F.struct(*[F.col(c) for c in order])
    staged_new = new_events.select(*STAGED_EVENT_COLUMNS)
    starts = broadcast_if_small(
        staged_new.groupBy(F.col("task_id").alias("_touched")).agg(F.min(key).alias("_from")),
        max_broadcast_tasks,
    )
    marked = stored.select(*FCT_TASK_EVENTS_COLUMNS).join(
        starts, F.col("task_id").eqNullSafe(F.col("_touched")), "left"
    )
    touched = F.col("_from").isNotNull()
    relink = touched & (key >= F.col("_from"))
    kept = marked.filter(~relink)
    anchors = (
        kept.filter(touched)
        .groupBy("task_id")
        .agg(F.max_by(F.struct(*STAGED_EVENT_COLUMNS[1:]), key).alias("_last"))
        .select("task_id", "_last.*")
    )
    to_link = (
        marked.filter(relink)
        .select(*STAGED_EVENT_COLUMNS, F.lit(False).alias("_anchor"))
        .unionByName(staged_new.withColumn("_anchor", F.lit(False)))
        .unionByName(anchors.withColumn("_anchor", F.lit(True)))
    )
    return kept.select(*FCT_TASK_EVENTS_COLUMNS), to_link


def link_events(to_link: DataFrame, slices: int | None = None) -> DataFrame:
    """Event-fact rows of ``to_link`` (from ``split_for_new_events``), linked
    with the event fact's own hot-task slicing; anchor rows drop out."""
    return _event_fact_columns(previous_event(to_link, slices).filter(~F.col("_anchor")))


def add_events_to_fact(
    stored: DataFrame,
    new_events: DataFrame,
    slices: int | None = None,
    max_broadcast_tasks: int = 100_000,
) -> DataFrame:
    """The event fact after the staged ``new_events`` join the event-fact
    rows ``stored``; equal to ``fct_task_events`` over both sets of events.

    Per task, only what can change is linked again: every stored row ordered
    at or after the task's earliest new event, plus the new events, with the
    last earlier row carried along as their predecessor.  Earlier rows and
    rows of untouched tasks pass through as they are, so when events arrive
    in order (the usual case) a long task costs a few rows, not all of its
    history.  Callers that can store an intermediate (a stream's staging
    folder) may write ``to_link`` of ``split_for_new_events`` once and pass
    it to ``link_events``, since the linking reads it several times.
    """
    kept, to_link = split_for_new_events(stored, new_events, max_broadcast_tasks)
    return kept.unionByName(link_events(to_link, slices))


def first_task_dates(tasks: DataFrame) -> DataFrame:
    """Earliest creation date per non-NULL task id, used to lay out the event
    fact by the date of its task."""
    return tasks.filter(F.col("task_id").isNotNull()).groupBy("task_id").agg(F.min("task_date").alias("task_date"))


def join_per_task(
    events: DataFrame,
    per_task: DataFrame,
    hot_ids: Sequence | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Staged events or event fact rows with the columns of ``per_task`` (one
    row per non-NULL task id); they are NULL where the id is not in it.

    One shuffle join on (task id, salt).  Events of ``hot_ids`` (ids holding
    a large share of all events, such as a damaged id) and of NULL ids get a
    salt in ``[0, salts)`` from a hash of the row, so recomputing a partition
    gives the same salt; the ``per_task`` row of each hot id is repeated once
    per salt (at most ``len(hot_ids) * salts`` rows) and every other row takes
    salt 0.  No id lands in one partition, and the events are computed once.
    ``salts`` defaults to the session's shuffle partition count.
    """
    n = salts or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.col("task_id").isin(list(hot_ids)) if hot_ids else F.lit(False)
    row_hash = F.xxhash64(*[F.col(c) for c in ("task_id",) + EVENT_ORDER + EVENT_TIEBREAK])
    salted = events.withColumn(
        "_salt", F.when(F.col("task_id").isNull() | hot, F.pmod(row_hash, F.lit(n))).otherwise(F.lit(0)).cast("bigint")
    )
    spread = per_task.filter(hot).withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))))
    keyed = per_task.filter(~hot).withColumn("_salt", F.lit(0).cast("bigint")).unionByName(spread)
    return salted.join(keyed, on=["task_id", "_salt"], how="left").drop("_salt")


def with_task_date(
    event_fact: DataFrame,
    tasks: DataFrame,
    hot_ids: Sequence | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Event fact rows with the earliest ``task_date`` of their task; events
    of unknown tasks get NULL.  ``hot_ids`` and ``salts`` as in ``join_per_task``."""
    dated = join_per_task(event_fact, first_task_dates(tasks), hot_ids, salts)
    return dated.select(*FCT_TASK_EVENTS_COLUMNS, "task_date")


def dated_task_events(events: DataFrame, tasks: DataFrame, slices: int | None = None) -> DataFrame:
    """``fct_task_events`` with the earliest ``task_date`` of each event's
    task; events of unknown tasks get NULL.

    The dates are dealt out like the events (by slice and task, a hot task's
    date once per slice), so the events are shuffled once for both."""
    n = slices or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = hot_task_splits(events, n)
    dates = tasks.filter(F.col("task_id").isNotNull()).select("task_id", "task_date")
    if splits:
        hot = _hot_tasks(events.sparkSession, splits)
        own = F.sequence(F.col("_base"), F.col("_base") + F.size("_points"))
        dates = dates.join(F.broadcast(hot), dates["task_id"] == hot["_hot_id"], "left").select(
            "task_id", "task_date", F.explode(F.when(F.col("_base").isNull(), F.array(F.lit(-1))).otherwise(own)).alias("_slice")
        )
    else:
        dates = dates.withColumn("_slice", F.lit(-1))
    dates = dates.groupBy("_slice", "task_id").agg(F.min("task_date").alias("task_date"))
    return _event_fact_columns(_with_previous(events, splits).join(dates, ["_slice", "task_id"], "left"), "task_date")


# --------------------------------------------------------------------------
# Worker dimension
# --------------------------------------------------------------------------


def cycle_stats(workers: DataFrame) -> DataFrame:
    """Per non-NULL worker: highest cycle, first hire, cycle rows, failed
    exams and terminations (rows with a fire reason)."""
    reason = F.col("fire_reason")
    return (
        workers.filter(F.col("worker_id").isNotNull())
        .groupBy("worker_id")
        .agg(
            F.max("employment_cycle").alias("_top_cycle"),
            F.min("hire_timestamp").alias("first_hire_timestamp"),
            F.count(F.lit(1)).alias("total_employment_cycles"),
            F.count_if(reason == F.lit("FAILED_EXAM")).alias("failed_exam_count"),
            F.count_if(reason.isNotNull()).alias("termination_count"),
        )
    )


def latest_cycle(workers: DataFrame) -> DataFrame:
    """Cycle rows of each worker at its highest non-NULL cycle number; ties and
    repeats all stay, NULL worker ids and all-NULL cycles give nothing."""
    stats = cycle_stats(workers)
    return (
        workers.join(stats, on="worker_id", how="inner")
        .filter(F.col("employment_cycle") == F.col("_top_cycle"))
    )


def termination_category(reason: Column) -> Column:
    """Category of a cycle's exact fire reason; a cycle without one is active."""
    return (
        F.when(reason.isNull(), F.lit("active"))
        .when(reason == F.lit("FAILED_EXAM"), F.lit("failed_exam"))
        .when(reason == F.lit("FIRED"), F.lit("fired"))
        .when(reason == F.lit("QUIT"), F.lit("quit"))
        .when(reason == F.lit("UNKNOWN"), F.lit("unknown"))
        .otherwise(F.lit("other"))
    )


def classify_workers(current: DataFrame) -> DataFrame:
    """Status, termination category and rehire flag from the current cycle."""
    reason = F.col("current_fire_reason")
    return (
        current.withColumn("worker_status", F.when(reason.isNull(), F.lit("active")).otherwise(F.lit("inactive")))
        .withColumn("termination_category", termination_category(reason))
        .withColumn("is_rehired_worker", flag(F.col("total_employment_cycles") > 1))
    )


def dim_workers(workers: DataFrame) -> DataFrame:
    """Worker dimension: the current cycle of every worker with statistics
    over all of its cycle rows, status and termination category."""
    current = latest_cycle(workers).select(
        "worker_id",
        "worker_type",
        F.col("employment_cycle").alias("current_cycle"),
        F.col("hire_timestamp").alias("current_hire_timestamp"),
        F.col("fire_timestamp").alias("current_fire_timestamp"),
        F.col("exam_batch_id").alias("current_exam_batch_id"),
        F.col("fire_reason").alias("current_fire_reason"),
        "first_hire_timestamp",
        "total_employment_cycles",
        "failed_exam_count",
        "termination_count",
    )
    return classify_workers(current).select(*DIM_WORKERS_COLUMNS)
