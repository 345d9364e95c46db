"""Loads that keep a stored task fact right at the cost of what has changed.

The fact is stored by creation day, and both loads replace single days.

* ``incremental_load`` adds the tasks created after the newest stored one.
* ``repair_days`` finds the days on which the stored fact differs from the
  sources, for example after late tasks or late events, and rebuilds these.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.operators import marts, partitions, sinks
from taskpulse.operators.sizing import broadcast_if_small
from taskpulse.plans.models import staged_task_events, staged_tasks
from taskpulse.session import shared_dir

DAY = "task_date"
CLUSTER_BY = ("worker_id",)
#: Task ids that are broadcast to pick their events or stored rows; more are shuffled.
BROADCAST_IDS = 1_000_000


@dataclass
class LoadResult:
    """What an incremental run did; ``path`` holds the days it wrote, if any."""

    path: str | None
    loaded: int
    quarantined: int


def read_fact_table(spark: SparkSession, target_root: str, days: Collection[dt.date | None] | None = None) -> DataFrame:
    """The stored task fact, or only some days of it, in fact column order."""
    df = partitions.read_days(spark, target_root, DAY, days)
    if df is None:
        raise FileNotFoundError(f"no stored rows under {target_root}")
    return df.select(*marts.FCT_TASKS_COLUMNS)


def store_fact(fact: DataFrame, target_root: str) -> str:
    """Store ``fact`` as the content of its own days."""
    days = [r[DAY] for r in fact.select(DAY).distinct().collect()]
    return partitions.replace_days(fact, target_root, DAY, days, CLUSTER_BY)


def fact_of(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """The task fact of some tasks.  If they are few, events are cut to their
    ids before they are summarised; if not, that would only shuffle them twice."""
    ids = tasks.select("task_id").filter("task_id is not null").distinct()
    if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        events = events.join(F.broadcast(ids), "task_id", "left_semi")
    return marts.fct_tasks(tasks, events)


def newest_insert_time(spark: SparkSession, target_root: str) -> dt.datetime | None:
    """The greatest creation time stored, read from the newest day alone."""
    days = [day for day in partitions.current_folders(spark, target_root) if day is not None]
    return read_fact_table(spark, target_root, [max(days)]).agg(F.max("insert_time")).first()[0] if days else None


def incremental_load(spark: SparkSession, tasks: DataFrame, events: DataFrame, target_root: str) -> LoadResult:
    """Load the staged tasks created after the newest stored creation time,
    or all of them into an empty target.

    Candidates whose task id is NULL or repeated among them are quarantined,
    each row once; the others replace stored rows with their id or are added.
    Only days that gain or lose a row are written.  Tasks created at or before
    the mark are not loaded, by design; ``repair_days`` finds them.
    """
    shared_dir(spark)
    mark = newest_insert_time(spark, target_root)
    if mark is None:
        candidates = marts.fct_tasks(tasks, events)
    else:  # a literal reaches the scan, which skips row groups of older tasks
        candidates = fact_of(tasks.filter(F.col("insert_time") > F.lit(mark)), events)
    accepted, quarantined = sinks.split_upsert_candidates(candidates.checkpoint(), "task_id")

    quarantine_root = f"{target_root.rstrip('/')}_quarantine"
    known = sinks.read_table(spark, quarantine_root)
    rejected = quarantined if known is None else quarantined.exceptAll(known.select(*quarantined.columns))
    rejected = rejected.checkpoint()
    n_rejected = rejected.count()
    if n_rejected:
        sinks.write_version(rejected if known is None else known.unionByName(rejected), quarantine_root)

    accepted = accepted.checkpoint()
    n_accepted = accepted.count()
    if not n_accepted:
        return LoadResult(None, 0, n_rejected)
    touched = {r[DAY] for r in accepted.select(DAY).distinct().collect()}
    stored = partitions.read_days(spark, target_root, DAY)
    if stored is not None:
        ids = broadcast_if_small(accepted.select("task_id"), BROADCAST_IDS)
        replaced = stored.select("task_id", DAY).join(ids, "task_id", "left_semi")
        touched |= {r[DAY] for r in replaced.select(DAY).distinct().collect()}
        stored = partitions.read_days(spark, target_root, DAY, touched)
    merged = sinks.merge_upsert(stored, accepted, "task_id")
    return LoadResult(partitions.replace_days(merged, target_root, DAY, touched, CLUSTER_BY), n_accepted, n_rejected)


def fingerprints(fact: DataFrame) -> DataFrame:
    """Per day, the number of rows and two sums of their hashes, which don't
    depend on the order of the rows."""
    # The hash skips NULLs, so a row's pattern of NULLs is hashed along.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in fact.columns])
    rows = fact.select(DAY, F.xxhash64(*fact.columns, nulls).alias("_hash"))
    return rows.groupBy(DAY).agg(
        F.struct(
            F.count(F.lit(1)), F.sum(F.shiftright("_hash", 32)), F.sum(F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF)))
        ).alias("_print")
    )


def repair_days(spark: SparkSession, tasks: DataFrame, events: DataFrame, target_root: str) -> DataFrame:
    """Make the stored fact equal to the fact of the staged ``tasks`` and
    ``events``, and report each day that differed.

    ``stored`` are the day's rows before, ``removed`` those of them without an
    equal right row, ``added`` the right rows without an equal stored one, and
    ``rebuilt`` the rows afterwards.  Equal rows pair one to one.  Days that
    don't differ keep their files, so a second run reports nothing.
    """
    shared_dir(spark)
    right = marts.fct_tasks(tasks, events)
    stored = partitions.read_days(spark, target_root, DAY)
    stored = right.limit(0) if stored is None else stored.select(*right.columns)
    old, new = fingerprints(stored).alias("old"), fingerprints(right).alias("new")
    differ = old.join(new, F.col(f"old.{DAY}").eqNullSafe(F.col(f"new.{DAY}")), "full").filter("not (old._print <=> new._print)")
    days = [r[0] for r in differ.select(F.coalesce(f"old.{DAY}", f"new.{DAY}")).collect()]  # one row per day at most

    rebuilt = fact_of(tasks.filter(partitions.on_days(F.col(DAY), days)), events).checkpoint()
    before = partitions.read_days(spark, target_root, DAY, days)
    before = right.limit(0) if before is None else before.select(*right.columns)
    sides = before.withColumn("_was", F.lit(1)).unionByName(rebuilt.withColumn("_was", F.lit(0)))
    kinds = sides.groupBy(*right.columns).agg(F.sum("_was").alias("_old"), F.sum(1 - F.col("_was")).alias("_new"))
    report = kinds.groupBy(DAY).agg(
        F.sum("_old").alias("stored"),
        F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))).alias("added"),
        F.sum("_new").alias("rebuilt"),
    )
    report = report.checkpoint()
    if days:
        partitions.replace_days(rebuilt, target_root, DAY, days, CLUSTER_BY)
    return report


def incremental_fct_tasks(spark: SparkSession, source_dir: str, target_root: str) -> DataFrame:
    """One incremental run of the task fact from a source folder into
    ``target_root``; returns the stored target."""
    incremental_load(spark, staged_tasks(spark, source_dir), staged_task_events(spark, source_dir), target_root)
    return read_fact_table(spark, target_root)


def repair_fct_tasks(spark: SparkSession, source_dir: str, target_root: str) -> DataFrame:
    """Repair the task fact under ``target_root`` from a source folder; returns
    the days that differed."""
    return repair_days(spark, staged_tasks(spark, source_dir), staged_task_events(spark, source_dir), target_root)
