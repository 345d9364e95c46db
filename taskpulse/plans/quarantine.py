"""Set aside the source rows that make the data tests fail.

Each row is quarantined for the first reason that applies to it.  Marts built
from the rest pass every test.  Which row of a repeated key stays is decided by
an aggregate over row numbers, so a key with very many rows never fills a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.functions.expressions import flag, minutes_between_text
from taskpulse.operators import marts, sinks, staging
from taskpulse.operators.sizing import broadcast_if_small, hot_keys, sort_partitions
from taskpulse.plans.marts import run_quality_suite
from taskpulse.session import default_output_root
from taskpulse.sources.readers import read_source

_EVENT_NAMES = {"id": "task_id", "ix0": "event_sequence", "type": "event_type", "timestamp": "event_timestamp"}


#: Ids that are broadcast to mark their rows (about 100 MB); for more, the rows are shuffled.
BROADCAST_IDS = 2_000_000


def _with_repeats(rows: DataFrame, key: list[str], latest: str) -> DataFrame:
    """``rows`` with ``reason``; of those without one that share ``key``, all
    but one with the greatest ``latest`` get the reason ``repeated``."""
    numbered = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()  # fixes the row numbers
    last = numbered.filter("reason is null").groupBy(*key).agg(
        F.max(F.struct(F.col(latest), F.col("_row"))).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    repeats = last.filter("_n > 1").select(*key, F.col("_last._row").alias("_stays")).checkpoint()
    repeated = F.when(F.col("_row") != F.col("_stays"), F.lit("repeated"))
    marked = numbered.join(broadcast_if_small(repeats, BROADCAST_IDS), key, "left")
    return marked.withColumn("reason", F.coalesce("reason", repeated)).select(*rows.columns)


def judge_workers(workers: DataFrame) -> DataFrame:
    """Raw employment cycles with the ``reason`` to quarantine them, or NULL."""
    not_after = F.col("fire_reason").isNotNull() & (F.col("hire_timestamp") >= F.col("fire_timestamp"))
    reason = F.when(F.col("id").isNull() | F.col("ix0").isNull(), "missing_key").when(flag(not_after), "fire_not_after_hire")
    return _with_repeats(workers.withColumn("reason", reason), ["id", "ix0"], "hire_timestamp")


def judge_tasks(tasks: DataFrame, events: DataFrame, kept_workers: DataFrame, hot_ids: Sequence = ()) -> DataFrame:
    """Raw tasks with the ``reason`` to quarantine them, or NULL.  ``hot_ids``
    are ids that hold a large share of the events."""
    # The ids at fault are few, so they are looked up first and the tasks stay where they are.
    unknown = tasks.select("user_id").filter("user_id is not null").distinct()
    unknown = unknown.join(kept_workers.select(F.col("id").alias("user_id")), "user_id", "left_anti").checkpoint()
    timed = staging.stg_task_events(events.filter(F.col("type").isin("ACQUIRED", "SUBMITTED")))
    summary = marts.event_summary(timed, hot_ids, sort_partitions(timed.sparkSession, timed.count()))
    backwards = summary.filter(minutes_between_text("acquired_at", "submitted_at") < 0)
    backwards = backwards.select(F.col("task_id").alias("id")).checkpoint()
    judged = tasks.join(broadcast_if_small(unknown.withColumn("_unknown", F.lit(True)), BROADCAST_IDS), "user_id", "left")
    judged = judged.join(broadcast_if_small(backwards.withColumn("_backwards", F.lit(True)), BROADCAST_IDS), "id", "left")
    reason: Column = (
        F.when(F.col("id").isNull() | F.col("user_id").isNull(), "missing_key")
        .when(F.col("_unknown"), "unknown_worker")
        .when(F.col("_backwards"), "negative_duration")
    )
    return _with_repeats(judged.select(*tasks.columns, reason.alias("reason")), ["id"], "insert_time")


def judge_events(events: DataFrame, kept_tasks: DataFrame, hot_ids: Sequence = ()) -> DataFrame:
    """Raw events with the ``reason`` to quarantine them, or NULL.  ``hot_ids``
    are ids that hold a large share of them."""
    slices = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = kept_tasks.select(F.col("id").alias("task_id"), F.lit(True).alias("_known"))
    joined = marts.join_per_task(events.withColumnsRenamed(_EVENT_NAMES), known, hot_ids, slices)
    judged = joined.withColumnsRenamed({new: old for old, new in _EVENT_NAMES.items()})
    return judged.select(*events.columns, F.when(F.col("_known").isNull(), "orphan").alias("reason"))


def quarantine_sources(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the kept rows and the quarantined rows of each source table, run
    the data tests over the kept ones, and count the quarantined rows per table,
    id and reason.  The test results lie under ``quality`` beside the tables."""
    root = f"{(output_root or default_output_root(spark)).rstrip('/')}/quarantine"
    kept, reports = {}, []

    def split(name: str, judged: DataFrame) -> None:
        kept[name] = sinks.materialize_table(judged.filter("reason is null").drop("reason"), f"{root}/kept/{name}")
        aside = sinks.materialize_table(judged.filter("reason is not null"), f"{root}/quarantined/{name}")
        reports.append(aside.groupBy(F.lit(name).alias("table_name"), "id", "reason").agg(F.count(F.lit(1)).alias("rows")))

    events = read_source(spark, source_dir, "task_event_raw")
    hot_ids = hot_keys(events, "id", int(spark.conf.get("spark.sql.shuffle.partitions")))
    split("worker_base", judge_workers(read_source(spark, source_dir, "worker_base")))
    split("task_base", judge_tasks(read_source(spark, source_dir, "task_base"), events, kept["worker_base"], hot_ids))
    judged_events = judge_events(events, kept["task_base"], hot_ids)  # stored, as it is read twice and shuffles all rows
    split("task_event_raw", sinks.materialize_table(judged_events, f"{root}/judged/task_event_raw"))

    tasks, workers = staging.stg_tasks(kept["task_base"]), staging.stg_workers(kept["worker_base"])
    staged_events = staging.stg_task_events(kept["task_event_raw"])
    fact = sinks.materialize_table(marts.fct_tasks(tasks, staged_events, hot_ids), f"{root}/fct_tasks")  # read by several tests
    run_quality_suite(spark, fact, marts.dim_workers(workers), workers, staged_events, root)
    return reduce(DataFrame.unionByName, reports)
