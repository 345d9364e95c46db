"""Task lifecycle analyses: event paths, stage funnel, transition times,
project registrations and stuck tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.expressions import minutes_between_timestamps, ratio

#: Named event paths: (position, type) pairs in order.  Any other path is
#: reported as "other".
LIFECYCLE_PATTERNS: dict[str, tuple[tuple[int, str], ...]] = {
    "simple": ((0, "ACQUIRED"), (1, "SUBMITTED")),
    "complex": ((0, "ACQUIRED"), (1, "PROJECT_REGISTRATION"), (2, "SUBMITTED")),
    "resubmit": ((0, "ACQUIRED"), (1, "SUBMITTED"), (2, "SUBMITTED")),
    "reviewed": ((0, "ACQUIRED"), (1, "SUBMITTED"), (2, "RESULTS_RELEASED")),
}
OTHER_PATTERN = "other"


def _pair(pos: int, etype: str) -> Column:
    return (F.col("ix0") == F.lit(pos)) & (F.col("type") == F.lit(etype))


def lifecycle_patterns(task_event_raw: DataFrame, patterns=None) -> DataFrame:
    """Tasks per ordered event path; always one row per pattern plus other.

    Every named path has distinct positions, so a task's ordered path equals
    it exactly when the task has as many rows as the path and each (position,
    type) pair of the path occurs once.  That test needs only counts per task,
    a partial aggregation, so no task's events are ever collected into one
    list, however many rows an id carries.
    """
    patterns = patterns or LIFECYCLE_PATTERNS
    pairs = sorted({p for path in patterns.values() for p in path})
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(_pair(pos, t)).alias(f"_p{i}") for i, (pos, t) in enumerate(pairs)
    ]
    per_task = task_event_raw.filter(F.col("id").isNotNull()).groupBy("id").agg(*aggs)
    label = F.lit(OTHER_PATTERN)
    for name, path in reversed(list(patterns.items())):
        cond = F.col("_n") == len(path)
        for p in path:
            cond = cond & (F.col(f"_p{pairs.index(p)}") == 1)
        label = F.when(cond, F.lit(name)).otherwise(label)
    counts = per_task.groupBy(label.alias("pattern")).agg(F.count(F.lit(1)).alias("tasks"))
    names = list(patterns) + [OTHER_PATTERN]
    spark = task_event_raw.sparkSession
    all_names = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "pattern string, _ord int")
    return (
        all_names.join(counts, on="pattern", how="left")
        .select("pattern", F.coalesce("tasks", F.lit(0).cast("bigint")).alias("tasks"), "_ord")
        .orderBy("_ord")
        .drop("_ord")
    )


def stage_funnel(fct: DataFrame) -> DataFrame:
    """Rows reaching each stage and their share of all fact rows; stages are
    independent, since some are optional."""
    reach = {
        "acquired": F.col("acquired_at").isNotNull(),
        "registered": F.col("has_project_registration"),
        "submitted": F.col("is_submitted"),
        "resubmitted": F.col("is_resubmitted"),
        "results_released": F.col("has_results_released"),
    }
    wide = fct.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(c).alias(n) for n, c in reach.items()])
    pairs = ", ".join(f"'{n}', `{n}`" for n in reach)
    long = wide.selectExpr("_rows", f"stack({len(reach)}, {pairs}) AS (stage, tasks)")
    return long.select("stage", F.col("tasks").cast("bigint").alias("tasks"), ratio(F.col("tasks"), F.col("_rows")).alias("share"))


def transition_times(fct_events: DataFrame) -> DataFrame:
    """Per (previous type, type): transitions, mean, interpolated median
    and maximum minutes since the previous event (negative values kept)."""
    m = F.col("minutes_since_prev_event")
    return (
        fct_events.filter(F.col("prev_event_type").isNotNull())
        .groupBy("prev_event_type", "event_type")
        .agg(
            F.count(F.lit(1)).alias("transitions"),
            F.avg(m).alias("mean_minutes"),
            F.percentile(m, F.lit(0.5)).alias("median_minutes"),
            F.max(m).alias("max_minutes"),
        )
    )


def project_registrations(fct_events: DataFrame) -> DataFrame:
    """Per project: registration events, distinct tasks and mean minutes
    since the previous event."""
    return (
        fct_events.filter(F.col("event_type") == F.lit("PROJECT_REGISTRATION"))
        .groupBy("project_id")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_distinct("task_id").alias("tasks"),
            F.avg("minutes_since_prev_event").alias("mean_gap_minutes"),
        )
    )


def stuck_tasks(fct: DataFrame, as_of: str, min_age_days: int = 7, keep: Sequence[str] | None = None) -> DataFrame:
    """Tasks acquired but never submitted and created at least
    ``min_age_days`` before ``as_of``, with their age in minutes."""
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    cutoff = F.timestamp_add("DAY", F.lit(-min_age_days), as_of_ts)
    keep = list(keep or ("task_id", "worker_id", "item_id", "insert_time", "acquired_at"))
    return fct.filter(
        F.col("acquired_at").isNotNull() & ~F.col("is_submitted") & (F.col("insert_time") <= cutoff)
    ).select(*keep, minutes_between_timestamps(F.col("insert_time"), as_of_ts).alias("age_minutes"))
