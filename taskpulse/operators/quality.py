"""Data-quality checks.

Row-level checks return the rows that break the rule, so an empty result is
a pass and the failing rows stay available for inspection.  Summary checks
return one row with the counts behind their verdict.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.expressions import flag, is_datetime_text, is_time_text
from taskpulse.operators.sizing import hot_keys

#: Missing parent values that are broadcast to find their rows; for more, the rows are shuffled.
BROADCAST_VALUES = 1_000_000


def check_first_event(task_event_raw: DataFrame) -> DataFrame:
    """Whether every event at position 0 is an exact ``ACQUIRED``; a NULL or
    lower-case type fails.  Passes when there are no position-0 rows."""
    first = task_event_raw.filter(F.col("ix0") == 0)
    out = first.agg(
        F.count(F.lit(1)).alias("first_rows"),
        F.count_if(~flag(F.col("type") == F.lit("ACQUIRED"))).alias("other_rows"),
    )
    return out.withColumn("passed", F.col("other_rows") == 0)


def check_id_truncation(df: DataFrame, col: str = "id") -> DataFrame:
    """Warn when distinct ids are fewer than a tenth of the rows, a sign that
    ids were rounded on export."""
    out = df.agg(F.count_distinct(col).alias("distinct_ids"), F.count(F.lit(1)).alias("row_count"))
    return out.withColumn("warning", F.col("distinct_ids") * 10 < F.col("row_count"))


def check_null_alignment(df: DataFrame, a: str = "fire_timestamp", b: str = "fire_reason") -> DataFrame:
    """Rows where both columns are NULL, both present, or only one NULL."""
    na, nb = F.col(a).isNull(), F.col(b).isNull()
    return df.agg(
        F.count_if(na & nb).alias("both_null"),
        F.count_if(~na & ~nb).alias("both_present"),
        F.count_if(na != nb).alias("mismatched"),
    )


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values found on more than one row, with their row count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def check_not_null(df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (row, NULL column) among ``cols``, labelled by
    ``null_column`` and carrying the ``keep`` columns."""
    parts = [
        df.filter(F.col(c).isNull()).select(F.lit(c).alias("null_column"), *keep)
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_without_parent(child: DataFrame, col: str, keys: DataFrame, hot_values: Sequence | None = None) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``col`` is not among ``keys`` (one
    non-NULL column named ``col``).

    Rows of ``hot_values`` (values holding a large share of the rows) never
    reach the anti join: those values are looked up among the keys, which
    brings at most ``len(hot_values)`` rows to the driver, and the rows of
    the missing ones are kept by a literal filter.  Only the other rows are
    shuffled, so no value lands in one partition.
    """
    present = child.filter(F.col(col).isNotNull())
    if not hot_values:
        return present.join(keys, on=col, how="left_anti")
    hot = F.col(col).isin(list(hot_values))
    known = {r[0] for r in keys.filter(hot).distinct().collect()}
    missing = [v for v in hot_values if v not in known]
    hot_rows = present.filter(F.col(col).isin(missing)) if missing else present.filter(F.lit(False))
    rest = present.filter(~hot).join(keys.filter(~hot), on=col, how="left_anti")
    return rest.unionByName(hot_rows)


def check_relationship(
    child: DataFrame,
    col: str,
    parent: DataFrame,
    field: str,
    keep: Sequence[str],
    hot_values: Sequence | None = None,
) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``field``.

    Few missing values are looked up first and broadcast, so that the child
    rows stay where they are; else ``hot_values`` are decided without a
    shuffle (see ``rows_without_parent``)."""
    keys = parent.select(F.col(field).alias(col)).filter(F.col(col).isNotNull()).distinct()
    missing = child.select(col).filter(F.col(col).isNotNull()).distinct().join(keys, on=col, how="left_anti")
    if missing.limit(BROADCAST_VALUES + 1).count() <= BROADCAST_VALUES:
        return child.join(F.broadcast(missing), on=col, how="left_semi").select(*keep)
    return rows_without_parent(child, col, keys, hot_values).select(*keep)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str], check_name: str) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact comparison) with
    their row counts."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(check_name).alias("check_name"), "value", "rows")
    )


def check_hire_before_fire(worker_base: DataFrame) -> DataFrame:
    """Terminated cycles (a fire reason exists) with a fire time that is not
    strictly after the hire time.  A NULL fire time is left to the alignment
    check."""
    bad = (
        F.col("fire_reason").isNotNull()
        & F.col("fire_timestamp").isNotNull()
        & (F.col("hire_timestamp") >= F.col("fire_timestamp"))
    )
    return worker_base.filter(bad).select(
        F.col("id").alias("worker_id"),
        F.col("ix0").alias("employment_cycle"),
        "hire_timestamp",
        "fire_timestamp",
        "fire_reason",
    )


def check_no_orphan_events(task_event_raw: DataFrame, task_ids: DataFrame, hot_ids: Sequence | None = None) -> DataFrame:
    """Event rows whose id is no task id; a NULL id is an orphan too.

    ``task_ids`` is a one-column frame of task ids.  Rows with a NULL id are
    orphans without a join, and the ids in ``hot_ids`` (such as a damaged id
    carrying many rows) are decided by a lookup of those ids alone, so only
    ordinary ids are shuffled.
    """
    keys = task_ids.select(F.col(task_ids.columns[0]).alias("id")).filter(F.col("id").isNotNull()).distinct()
    orphans = rows_without_parent(task_event_raw, "id", keys, hot_ids).unionByName(
        task_event_raw.filter(F.col("id").isNull())
    )
    return orphans.select(
        F.col("id").alias("task_id"),
        F.col("ix0").alias("event_sequence"),
        F.col("type").alias("event_type"),
        F.col("timestamp").alias("event_timestamp"),
    )


def check_no_negative_durations(fct: DataFrame) -> DataFrame:
    """Fact rows whose time to submit is below 0."""
    return fct.filter(F.col("time_to_submit_minutes") < 0).select(
        "task_id", "acquired_at", "submitted_at", "time_to_submit_minutes"
    )


def check_grain(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Whether each table holds one row per key; a NULL key part or a
    repeated key fails."""
    parts = []
    for name, df in tables.items():
        cols = list(keys[name])
        parts.append(
            df.agg(
                F.count_distinct(*[F.col(c) for c in cols]).alias("distinct_keys"),
                F.count(F.lit(1)).alias("row_count"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(", ".join(cols)).alias("key_columns"),
                "distinct_keys",
                "row_count",
                (F.col("distinct_keys") == F.col("row_count")).alias("passed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_timestamp_format(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """Rows of event-time text that are full datetimes, time-only, invalid or
    NULL: always four rows."""
    t = F.col(col)
    dt, tm = is_datetime_text(t), is_time_text(t)
    wide = df.agg(
        F.count_if(dt).alias("datetime"),
        F.count_if(tm).alias("time_only"),
        F.count_if(t.isNotNull() & ~dt & ~tm).alias("invalid"),
        F.count_if(t.isNull()).alias("null"),
    )
    return wide.selectExpr(
        "stack(4, 'datetime', `datetime`, 'time_only', time_only, 'invalid', invalid, 'null', `null`) AS (format, rows)"
    )


def data_tests(
    fct: DataFrame,
    dim: DataFrame,
    workers: DataFrame,
    events: DataFrame,
    slices: int = 1,
) -> dict[str, Callable[[], DataFrame]]:
    """The model tests of the marts, each a function that returns its failing
    rows, so that a test that cannot even be planned stops no other.

    ``fct`` is the task fact, ``dim`` the worker dimension, ``workers`` the
    staged employment cycles and ``events`` the staged events.  The unique
    tests fail once per repeated value, the others once per row.  Worker and
    event ids that hold over one of ``slices`` parts of the rows are checked
    without a shuffle.
    """
    status_ok = F.col("worker_status").isin(["active", "inactive"])
    return {
        "unique_fct_tasks_task_id": lambda: check_unique(fct, "task_id"),
        "unique_dim_workers_worker_id": lambda: check_unique(dim, "worker_id"),
        "not_null_fct_tasks_task_id": lambda: fct.filter(F.col("task_id").isNull()),
        "not_null_fct_tasks_worker_id": lambda: fct.filter(F.col("worker_id").isNull()),
        "not_null_dim_workers_worker_id": lambda: dim.filter(F.col("worker_id").isNull()),
        "relationships_fct_tasks_worker_id": lambda: check_relationship(
            fct, "worker_id", dim, "worker_id", fct.columns, hot_keys(fct, "worker_id", slices)
        ),
        "accepted_values_dim_workers_worker_status": lambda: dim.filter(F.col("worker_status").isNotNull() & ~status_ok),
        "assert_hire_before_fire": lambda: workers.filter(
            F.col("fire_reason").isNotNull()
            & F.col("fire_timestamp").isNotNull()
            & (F.col("hire_timestamp") >= F.col("fire_timestamp"))
        ),
        "assert_no_orphan_events": lambda: check_no_orphan_events(
            events.select(
                F.col("task_id").alias("id"),
                F.col("event_sequence").alias("ix0"),
                F.col("event_type").alias("type"),
                F.col("event_timestamp").alias("timestamp"),
            ),
            fct.select("task_id"),
            hot_keys(events, "task_id", slices),
        ),
        "assert_no_negative_durations": lambda: check_no_negative_durations(fct),
    }
