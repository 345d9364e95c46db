"""Profiling jobs over a source folder: shapes, NULLs, distinct values,
distributions, samples and key overlaps, and the full profile report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.operators import profiling
from taskpulse.plans import checks
from taskpulse.sources.readers import read_source, read_sources, try_read_source
from taskpulse.sources.schemas import SOURCE_SCHEMAS

#: Key columns whose distinct values the profiler counts, per table.
PROFILED_KEYS = {
    "task_base": ("id", "user_id", "item_id"),
    "task_event_raw": ("id",),
    "worker_base": ("id",),
    "dim_dates": ("date",),
}

#: Time columns whose range the profiler reports, per table.
PROFILED_TIMES = {
    "task_base": ("insert_time",),
    "worker_base": ("hire_timestamp", "fire_timestamp"),
    "dim_dates": ("date",),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_manifest(spark: SparkSession, source_dir: str, expected=tuple(SOURCE_SCHEMAS)) -> DataFrame:
    """Row and column count of each expected table; a table that cannot be
    read is reported as absent and the others are still counted."""
    parts = []
    for name in expected:
        df = try_read_source(spark, source_dir, name)
        if df is None:
            parts.append(
                spark.createDataFrame(
                    [(name, False, None, None)],
                    "table_name string, present boolean, row_count bigint, column_count int",
                )
            )
        else:
            parts.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"),
                    F.lit(True).alias("present"),
                    "row_count",
                    F.lit(len(df.columns)).cast("int").alias("column_count"),
                )
            )
    return _union(parts)


def schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, column names and types of each source table as read."""
    return profiling.schema_profile(read_sources(spark, source_dir, as_read=True))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and non-NULL count of every column of every source table."""
    tables = read_sources(spark, source_dir, as_read=True)
    return _union([profiling.null_counts(df, name) for name, df in tables.items()])


def _distinct(spark: SparkSession, source_dir: str, approx: bool) -> DataFrame:
    tables = read_sources(spark, source_dir, names=PROFILED_KEYS)
    return _union([profiling.distinct_counts(tables[t], t, cols, approx=approx) for t, cols in PROFILED_KEYS.items()])


def distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct non-NULL values of the profiled key columns."""
    return _distinct(spark, source_dir, approx=False)


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct counts (1% relative error) for very large tables."""
    return _distinct(spark, source_dir, approx=True)


def event_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each event type, NULL left out, most common first."""
    return profiling.value_counts(read_source(spark, source_dir, "task_event_raw"), "type")


def fire_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each fire reason with NULL as its own group."""
    return profiling.value_counts(read_source(spark, source_dir, "worker_base"), "fire_reason", keep_null=True)


def fanout_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct tasks per worker and distinct cycles per worker: min,
    median and max."""
    tasks = profiling.fanout_summary(read_source(spark, source_dir, "task_base"), "user_id", "id", "tasks_per_worker")
    cycles = profiling.fanout_summary(read_source(spark, source_dir, "worker_base"), "id", "ix0", "cycles_per_worker")
    return tasks.unionByName(cycles)


def cycle_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workers per number of distinct employment cycles."""
    return profiling.fanout_histogram(read_source(spark, source_dir, "worker_base"), "id", "ix0")


def events_per_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event rows per event id."""
    return profiling.group_sizes(read_source(spark, source_dir, "task_event_raw"), "id")


def _non_batch_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "task_base").filter(F.col("task_submission_count") == 1)


def describe_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of non-batch estimated task time."""
    return profiling.describe_numeric(_non_batch_estimates(spark, source_dir), "estimated_task_time")


def approx_describe_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same summary with memory-bounded approximate quartiles."""
    return profiling.describe_numeric(_non_batch_estimates(spark, source_dir), "estimated_task_time", approx=True)


def column_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest value of the profiled time columns."""
    tables = read_sources(spark, source_dir, names=PROFILED_TIMES)
    return _union([profiling.column_range(tables[t], t, cols) for t, cols in PROFILED_TIMES.items()])


def batch_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and percentage of batch task rows."""
    return profiling.batch_share(read_source(spark, source_dir, "task_base"))


def rehire_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and percentage of workers with more than one cycle."""
    return profiling.rehire_share(read_source(spark, source_dir, "worker_base"))


def active_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and percentage of workers whose newest cycle has no fire reason."""
    return profiling.active_share(read_source(spark, source_dir, "worker_base"))


def submitted_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct submitted event ids over distinct task ids."""
    return profiling.submitted_coverage(
        read_source(spark, source_dir, "task_base"), read_source(spark, source_dir, "task_event_raw")
    )


def submission_count_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each task submission count, by value."""
    return profiling.ordered_histogram(read_source(spark, source_dir, "task_base"), "task_submission_count")


def sorted_event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """All distinct event ids ascending; rounded ids stand out."""
    return profiling.sorted_distinct(read_source(spark, source_dir, "task_event_raw"), "id")


def first_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five task ids with their creation time."""
    return profiling.sample_values(read_source(spark, source_dir, "task_base"), "id", 5, ("insert_time", "id"))


def first_batch_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five distinct batch-task estimates by creation time."""
    batch = read_source(spark, source_dir, "task_base").filter(F.col("task_submission_count") > 1)
    return profiling.sample_distinct(batch, "estimated_task_time", 5, "insert_time")


def task_event_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ids on the task and event sides and the one-sided ones."""
    return profiling.key_overlap(
        read_source(spark, source_dir, "task_base"),
        "id",
        read_source(spark, source_dir, "task_event_raw"),
        "id",
        ("task_ids", "event_ids", "tasks_without_events", "events_without_task"),
    )


def task_worker_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worker ids referenced by tasks against worker ids with cycles."""
    return profiling.key_overlap(
        read_source(spark, source_dir, "task_base"),
        "user_id",
        read_source(spark, source_dir, "worker_base"),
        "id",
        ("task_worker_ids", "worker_ids", "only_in_tasks", "only_in_workers"),
    )


def _as_report(df: DataFrame, section: str, table: str | None, subject: str | None = None) -> DataFrame:
    """Long form of a small profile frame: one row per (row, column) with the
    value as text.  ``subject`` names the column that labels each row."""
    metrics = [c for c in df.columns if c not in (subject, "table_name")]
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS STRING)" for m in metrics)
    table_col = F.col("table_name") if "table_name" in df.columns else F.lit(table)
    subject_col = F.col(subject).cast("string") if subject else F.lit(None).cast("string")
    return df.select(
        F.lit(section).alias("section"),
        table_col.cast("string").alias("table_name"),
        subject_col.alias("subject"),
        F.expr(f"stack({len(metrics)}, {pairs})").alias("metric", "value"),
    )


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole profile of the four sources as one long report with columns
    (section, table_name, subject, metric, value).

    Every part is a small aggregate (per-id tables such as events per id are
    left to their own jobs), so the report stays small however large the
    sources are; Spark runs the parts as one plan.
    """
    parts = [
        _as_report(source_manifest(spark, source_dir), "manifest", None),
        _as_report(schema_profile(spark, source_dir), "schema", None, "column_name"),
        _as_report(null_counts(spark, source_dir), "nulls", None, "column_name"),
        _as_report(distinct_counts(spark, source_dir), "distinct", None, "column_name"),
        _as_report(checks.check_grain(spark, source_dir), "grain", None, "key_columns"),
        _as_report(event_type_counts(spark, source_dir), "event_types", "task_event_raw", "value"),
        _as_report(fire_reason_counts(spark, source_dir), "fire_reasons", "worker_base", "value"),
        _as_report(submission_count_histogram(spark, source_dir), "submission_counts", "task_base", "value"),
        _as_report(fanout_summary(spark, source_dir), "fanout", None, "measure"),
        _as_report(cycle_histogram(spark, source_dir), "cycles_per_worker", "worker_base", "cycles"),
        _as_report(describe_estimates(spark, source_dir), "non_batch_estimates", "task_base"),
        _as_report(column_range(spark, source_dir), "time_range", None, "column_name"),
        _as_report(batch_share(spark, source_dir), "batch_share", "task_base"),
        _as_report(rehire_share(spark, source_dir), "rehire_share", "worker_base"),
        _as_report(active_share(spark, source_dir), "active_share", "worker_base"),
        _as_report(submitted_coverage(spark, source_dir), "submitted_coverage", "task_event_raw"),
        _as_report(checks.check_first_event(spark, source_dir), "first_event", "task_event_raw"),
        _as_report(checks.check_id_truncation(spark, source_dir), "id_truncation", "task_event_raw"),
        _as_report(checks.check_null_alignment(spark, source_dir), "fire_alignment", "worker_base"),
        _as_report(task_event_overlap(spark, source_dir), "task_event_overlap", "task_base"),
        _as_report(task_worker_overlap(spark, source_dir), "task_worker_overlap", "task_base"),
        _as_report(first_tasks(spark, source_dir), "first_tasks", "task_base", "rank"),
        _as_report(first_batch_estimates(spark, source_dir), "first_batch_estimates", "task_base", "rank"),
    ]
    return _union(parts)
