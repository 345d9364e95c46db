"""Data-quality and monitoring jobs over a source folder."""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.functions.expressions import KNOWN_EVENT_TYPES, parse_datetime_text
from taskpulse.operators import monitors, quality
from taskpulse.operators.sizing import hot_keys
from taskpulse.plans.models import staged_tasks, task_fact, worker_dim
from taskpulse.sources.calendar import dim_dates
from taskpulse.sources.readers import read_source, read_sources, try_read_source
from taskpulse.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS, expected_columns
from taskpulse.sources.workbooks import SOURCE_SCHEMAS_FULL

#: Statuses the worker dimension may hold.
WORKER_STATUSES = ("active", "inactive")


def _slices(spark: SparkSession) -> int:
    """The shuffle partition count, which bounds how many hot keys are split out."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: The time the monitors and reports refer to unless told otherwise: the morning the exports end.
AS_OF = dt.datetime(2026, 1, 8)


def calendar_anchor(dates: DataFrame) -> DataFrame:
    """The earliest calendar date whose age is 0 (the as-of day), or no row."""
    return dates.filter(F.col("age_days") == 0).agg(F.min("date").alias("date")).filter(F.col("date").isNotNull())


def calendar_anchor_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The as-of day of the source folder's calendar."""
    return calendar_anchor(read_source(spark, source_dir, "dim_dates"))


def as_of_from_calendar(spark: SparkSession, source_dir: str) -> dt.datetime:
    """Midnight of the calendar's as-of day.  Reads one value."""
    row = calendar_anchor_date(spark, source_dir).first()
    if row is None:
        raise ValueError("the calendar has no day with age 0; pass as_of explicitly")
    return dt.datetime.combine(row["date"], dt.time())


def check_first_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every position-0 event is an acquisition."""
    return quality.check_first_event(read_source(spark, source_dir, "task_event_raw"))


def check_id_truncation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warn when event ids are far fewer than event rows."""
    return quality.check_id_truncation(read_source(spark, source_dir, "task_event_raw"), "id")


def check_null_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether fire time and fire reason are NULL together."""
    return quality.check_null_alignment(read_source(spark, source_dir, "worker_base"))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Task ids on more than one task-fact row.  The fact has one row per
    staged task with the same ids, so the staged tasks answer it."""
    return quality.check_unique(staged_tasks(spark, source_dir), "task_id")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Task-fact rows with a NULL task id or worker id (taken from the staged
    tasks, which carry the same keys)."""
    return quality.check_not_null(
        staged_tasks(spark, source_dir),
        ("task_id", "worker_id"),
        ("task_id", "worker_id", "item_id", "insert_time"),
    )


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Task-fact rows whose worker is missing from the worker dimension."""
    tasks = staged_tasks(spark, source_dir)
    return quality.check_relationship(
        tasks,
        "worker_id",
        worker_dim(spark, source_dir),
        "worker_id",
        ("task_id", "worker_id", "insert_time"),
        hot_keys(tasks, "worker_id", _slices(spark)),
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worker statuses and event types outside their accepted lists."""
    statuses = quality.check_accepted_values(worker_dim(spark, source_dir), "worker_status", WORKER_STATUSES, "worker_status")
    types = quality.check_accepted_values(
        read_source(spark, source_dir, "task_event_raw"), "type", KNOWN_EVENT_TYPES, "event_type"
    )
    return statuses.unionByName(types)


def check_hire_before_fire(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terminated cycles not hired strictly before they ended."""
    return quality.check_hire_before_fire(read_source(spark, source_dir, "worker_base"))


def check_no_orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose task is not in the task fact (whose ids are the task ids)."""
    events = read_source(spark, source_dir, "task_event_raw")
    return quality.check_no_orphan_events(
        events,
        read_source(spark, source_dir, "task_base").select("id"),
        hot_keys(events, "id", _slices(spark)),
    )


def check_no_negative_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Task-fact rows with a negative time to submit."""
    return quality.check_no_negative_durations(task_fact(spark, source_dir))


def check_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each source table has one row per declared key."""
    return quality.check_grain(read_sources(spark, source_dir), SOURCE_KEYS)


def check_timestamp_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Datetime, time-only, invalid and NULL event-time text."""
    return quality.check_timestamp_format(read_source(spark, source_dir, "task_event_raw"), "timestamp")


def monitor_freshness(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime | str = AS_OF,
    max_age_minutes: int = 1440,
) -> DataFrame:
    """Newest time, age and stale flag of each source at ``as_of``."""
    tasks = read_source(spark, source_dir, "task_base")
    events = read_source(spark, source_dir, "task_event_raw")
    workers = read_source(spark, source_dir, "worker_base")
    return (
        monitors.freshness(tasks, "task_base", F.col("insert_time"), as_of, max_age_minutes)
        .unionByName(monitors.freshness(events, "task_event_raw", parse_datetime_text("timestamp"), as_of, max_age_minutes))
        .unionByName(monitors.freshness(workers, "worker_base", F.col("hire_timestamp"), as_of, max_age_minutes))
    )


def monitor_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily task volume against the mean of the seven days before."""
    return monitors.monitor_row_counts(read_source(spark, source_dir, "task_base"), F.to_date("insert_time"))


#: Event-derived fact columns that a broken event join turns NULL.
EVENT_DERIVED_COLUMNS = ("acquired_at", "submitted_at", "time_to_submit_minutes", "project_id")


def monitor_null_rates(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """NULL rate of the event-derived task-fact columns."""
    return monitors.monitor_null_rates(task_fact(spark, source_dir), EVENT_DERIVED_COLUMNS, threshold)


def monitor_new_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event types not among the known four."""
    return monitors.monitor_new_values(read_source(spark, source_dir, "task_event_raw"), "type", KNOWN_EVENT_TYPES)


def monitor_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns added, missing or retyped per source against the declared
    schemas.  A table that cannot be read reports all columns missing."""
    actual = {}
    for name in SOURCE_SCHEMAS:
        df = try_read_source(spark, source_dir, name)
        actual[name] = [] if df is None else [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    expected = {name: expected_columns(schema) for name, schema in SOURCE_SCHEMAS.items()}
    return monitors.monitor_schema_drift(spark, actual, expected)


def id_integrity(task_base: DataFrame, task_event_raw: DataFrame) -> DataFrame:
    """Whether event ids can be trusted before building marts: a truncation
    warning and how many event ids match task ids.

    Task ids and event ids are tagged, unioned and grouped once by id (map-
    side combining absorbs an id repeated on many rows); NULL ids form one
    group that counts towards the rows only.
    """
    tagged = task_event_raw.select(F.col("id"), F.lit(False).alias("_task"), F.lit(1).cast("bigint").alias("_n")).unionByName(
        task_base.filter(F.col("id").isNotNull()).select(F.col("id"), F.lit(True).alias("_task"), F.lit(0).cast("bigint").alias("_n"))
    )
    per_id = tagged.groupBy("id").agg(F.bool_or("_task").alias("is_task"), F.sum("_n").alias("rows"))
    is_event_id = F.col("id").isNotNull() & (F.col("rows") > 0)
    out = per_id.agg(
        F.count_if(is_event_id).alias("event_ids"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("event_rows"),
        F.count_if(is_event_id & F.col("is_task")).alias("matched_ids"),
        F.count_if(is_event_id & ~F.col("is_task")).alias("unmatched_ids"),
        F.max(F.when(is_event_id, F.col("rows"))).alias("largest_id_rows"),
    )
    warning = F.col("event_ids") * 10 < F.col("event_rows")
    return out.select(
        "event_ids",
        "event_rows",
        warning.alias("truncation_warning"),
        "matched_ids",
        "unmatched_ids",
        "largest_id_rows",
        (~warning & (F.col("matched_ids") > 0)).alias("proceed"),
    )


def id_integrity_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The id gate evaluated on a source folder."""
    return id_integrity(read_source(spark, source_dir, "task_base"), read_source(spark, source_dir, "task_event_raw"))


def rebuild_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar generated anew over the span and as-of day of the supplied
    one; a warning lists days on which the two differ.  No rows if no day of
    the supplied calendar has age 0."""
    supplied = read_source(spark, source_dir, "dim_dates", schema=SOURCE_SCHEMAS_FULL["dim_dates"])
    as_of = calendar_anchor(supplied).first()
    span = supplied.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if as_of is None:
        return dim_dates(spark, AS_OF.date(), AS_OF.date(), AS_OF.date()).limit(0)
    rebuilt = dim_dates(spark, span["first"], span["last"], as_of["date"])
    differing = [str(r["date"]) for r in differing_days(rebuilt, supplied).orderBy("date").collect()]
    if differing:
        warnings.warn(f"the supplied calendar differs on {len(differing)} days: {', '.join(differing)}", stacklevel=2)
    return rebuilt


def differing_days(rebuilt: DataFrame, supplied: DataFrame) -> DataFrame:
    """Days whose rows are not the same in both calendars."""
    supplied = supplied.select(rebuilt.columns)
    return rebuilt.exceptAll(supplied).unionByName(supplied.exceptAll(rebuilt)).select("date").distinct()
