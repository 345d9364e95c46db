"""Profiling aggregates: shapes, NULLs, distinct values, distributions,
samples and key overlaps between tables.

Each profile is one pass of aggregates over its table (or one shuffle where
values must be grouped); nothing is collected except schema metadata, whose
size depends on the number of columns, not rows.  Grouping drops NULL keys
unless stated, and NaN counts as missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from taskpulse.functions.expressions import nan_to_null, percent
from taskpulse.operators.ranking import exact_quantiles


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def schema_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, name, Spark SQL type,
    and the table's row and column counts.  The column list comes from the
    schema; the one-row count is spread over it with ``inline``."""
    parts = []
    for name, df in tables.items():
        columns = F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.inline(columns),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
        )
    return _union(parts)


def null_counts(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL (or NaN) and non-NULL count of each column, in one pass."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("_rows", f"stack({len(cols)}, {pairs}) AS (column_name, null_count)")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("_rows") - F.col("null_count")).cast("bigint").alias("non_null_count"),
    )


def distinct_counts(df: DataFrame, table_name: str, cols: Sequence[str], approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Number of distinct non-NULL values per column with the row count.

    ``approx=True`` uses HyperLogLog++ (``approx_count_distinct``) with
    relative standard deviation ``rsd``: memory stays fixed however many
    values there are.
    """
    if approx:
        aggs = [F.approx_count_distinct(c, rsd).cast("double").alias(f"_d{i}") for i, c in enumerate(cols)]
        out_name = "approx_distinct_count"
    else:
        aggs = [F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(cols)]
        out_name = "distinct_count"
    wide = df.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    pairs = ", ".join(f"'{c}', _d{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("row_count", f"stack({len(cols)}, {pairs}) AS (column_name, {out_name})")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", out_name, "row_count")


def value_counts(df: DataFrame, col: str, keep_null: bool = False) -> DataFrame:
    """Frequency of each value, most common first.  NULL is left out unless
    ``keep_null``, in which case it forms a group of its own."""
    src = df if keep_null else df.filter(F.col(col).isNotNull())
    return (
        src.groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("value"))
    )


def ordered_histogram(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value, sorted by value."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("value")
    )


def sorted_distinct(df: DataFrame, col: str) -> DataFrame:
    """All distinct non-NULL values, ascending."""
    return df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col)


def per_key_distinct(df: DataFrame, key: str, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` per non-NULL ``key``."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count_distinct(col).alias("n"))


def fanout_summary(df: DataFrame, key: str, col: str, measure: str) -> DataFrame:
    """Groups, minimum, interpolated median and maximum of the number of
    distinct values per key."""
    per_key = per_key_distinct(df, key, col)
    return per_key.agg(
        F.lit(measure).alias("measure"),
        F.count(F.lit(1)).alias("keys"),
        F.min("n").alias("min_value"),
        F.percentile(F.col("n"), F.lit(0.5)).alias("median_value"),
        F.max("n").alias("max_value"),
    )


def fanout_histogram(df: DataFrame, key: str, col: str, label: str = "cycles", count_label: str = "workers") -> DataFrame:
    """How many keys have 0, 1, 2, ... distinct values, ascending."""
    return (
        per_key_distinct(df, key, col)
        .groupBy(F.col("n").alias(label))
        .agg(F.count(F.lit(1)).alias(count_label))
        .orderBy(label)
    )


def group_sizes(df: DataFrame, key: str, label: str = "events") -> DataFrame:
    """Rows per non-NULL key, as a table."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(label))


def describe_numeric(df: DataFrame, col: str, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of a numeric
    column, NULL and NaN ignored.  Quartiles interpolate between order
    statistics, found by rank so that no task holds all values;
    ``approx=True`` uses ``percentile_approx``, which needs no sort."""
    x = nan_to_null(F.col(col).cast("double"))
    shares = [0.25, 0.5, 0.75]
    wide = df.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        *([F.percentile_approx(x, shares, accuracy).alias("_q")] if approx else []),
    )
    if not approx:  # joins one row to one row, or to none if there are no values
        quartiles = exact_quantiles(df.select(x.alias("_x")), "_x", shares).select(F.lit(1).alias("_row"), F.col("quantiles").alias("_q"))
        wide = wide.withColumn("_row", F.lit(1)).join(quartiles, "_row", "left")
    return wide.select(
        "count",
        "mean",
        "std",
        "min",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
        "max",
    )


def column_range(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Smallest and largest non-NULL value per column, as text (timestamps as
    ``yyyy-MM-dd HH:mm:ss``, dates as ``yyyy-MM-dd``)."""
    aggs = []
    for i, c in enumerate(cols):
        kind = df.schema[c].dataType.simpleString()
        fmt = "yyyy-MM-dd" if kind == "date" else "yyyy-MM-dd HH:mm:ss"
        aggs.append(F.date_format(F.min(c), fmt).alias(f"_lo{i}"))
        aggs.append(F.date_format(F.max(c), fmt).alias(f"_hi{i}"))
    wide = df.agg(*aggs)
    triples = ", ".join(f"'{c}', _lo{i}, _hi{i}" for i, c in enumerate(cols))
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(cols)}, {triples}) AS (column_name, min_value, max_value)",
    )


def batch_share(task_base: DataFrame) -> DataFrame:
    """Raw task rows that are batch tasks (more than one submission), the
    total and the percentage."""
    batch = F.count_if(F.col("task_submission_count") > 1)
    total = F.count(F.lit(1))
    return task_base.agg(batch.alias("batch_tasks"), total.alias("total_tasks")).withColumn(
        "batch_pct", percent(F.col("batch_tasks"), F.col("total_tasks"))
    )


def rehire_share(worker_base: DataFrame) -> DataFrame:
    """Workers with more than one distinct cycle number, the total and the
    percentage.  The fire reason plays no part."""
    per = per_key_distinct(worker_base, "id", "ix0")
    return per.agg(
        F.count(F.lit(1)).alias("workers"),
        F.count_if(F.col("n") > 1).alias("rehired_workers"),
    ).withColumn("rehired_pct", percent(F.col("rehired_workers"), F.col("workers")))


def newest_cycle(worker_base: DataFrame) -> DataFrame:
    """Exactly one newest cycle row per non-NULL worker: highest cycle, then
    latest hire, then greatest reason, NULL lowest at every step."""
    return (
        worker_base.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("ix0", "hire_timestamp", "fire_reason")).alias("newest"))
    )


def active_share(worker_base: DataFrame) -> DataFrame:
    """Workers whose single newest cycle has no fire reason, the total and
    the percentage."""
    return (
        newest_cycle(worker_base)
        .agg(
            F.count(F.lit(1)).alias("workers"),
            F.count_if(F.col("newest.fire_reason").isNull()).alias("active_workers"),
        )
        .withColumn("active_pct", percent(F.col("active_workers"), F.col("workers")))
    )


def submitted_coverage(task_base: DataFrame, task_event_raw: DataFrame) -> DataFrame:
    """Distinct event ids with a submission over distinct task ids.  Orphan
    event ids count too, so coverage can pass 100%.

    Both id sets go through one union and one grouped distinct count per
    side, which keeps the partial aggregation map-side.
    """
    ids = task_event_raw.filter(F.col("type") == F.lit("SUBMITTED")).select(
        F.col("id").alias("_id"), F.lit(1).alias("_side")
    ).unionByName(task_base.select(F.col("id").alias("_id"), F.lit(0).alias("_side")))
    per_side = ids.groupBy("_side").agg(F.count_distinct("_id").alias("_n"))
    return (
        per_side.agg(
            F.coalesce(F.max(F.when(F.col("_side") == 1, F.col("_n"))), F.lit(0)).alias("submitted_ids"),
            F.coalesce(F.max(F.when(F.col("_side") == 0, F.col("_n"))), F.lit(0)).alias("task_ids"),
        )
        .withColumn("coverage_pct", percent(F.col("submitted_ids"), F.col("task_ids")))
    )


def key_overlap(left: DataFrame, left_col: str, right: DataFrame, right_col: str, names: Sequence[str]) -> DataFrame:
    """Distinct non-NULL keys on each side and how many appear on one side only.

    Both sides are tagged, unioned and grouped once by key, so one shuffle
    (with map-side combining, which absorbs a key repeated on many rows)
    yields all four counts.  ``names`` labels (left, right, left only, right
    only).
    """
    tagged = left.select(F.col(left_col).alias("_k"), F.lit(True).alias("_l"), F.lit(False).alias("_r")).unionByName(
        right.select(F.col(right_col).alias("_k"), F.lit(False).alias("_l"), F.lit(True).alias("_r"))
    )
    keys = tagged.filter(F.col("_k").isNotNull()).groupBy("_k").agg(F.bool_or("_l").alias("l"), F.bool_or("_r").alias("r"))
    a, b, a_only, b_only = names
    return keys.agg(
        F.count_if("l").alias(a),
        F.count_if("r").alias(b),
        F.count_if(F.col("l") & ~F.col("r")).alias(a_only),
        F.count_if(F.col("r") & ~F.col("l")).alias(b_only),
    )


def top_n(df: DataFrame, n: int, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """First ``n`` rows in ``order`` with their rank 1..n.  Spark plans the
    ordered limit as a per-partition top-n and a merge of n rows each, so
    only n rows per partition ever leave their task."""
    head = df.orderBy(*order).limit(n)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns).orderBy("rank")


def sample_values(df: DataFrame, col: str, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (ascending, NULLs last) with
    ``col`` and the ordering columns."""
    order = [F.col(c).asc_nulls_last() for c in order_by]
    cols = [col] + [c for c in order_by if c != col]
    return top_n(df, n, order, cols)


def sample_distinct(df: DataFrame, col: str, n: int, order_by: str) -> DataFrame:
    """The first ``n`` distinct non-NULL values of ``col`` in order of first
    appearance by ``order_by`` (NULL appearance last, ties by value)."""
    firsts = (
        df.filter(nan_to_null(F.col(col)).isNotNull() if isinstance(df.schema[col].dataType, (DoubleType, FloatType)) else F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.min(order_by).alias("first_seen"))
    )
    return top_n(firsts, n, [F.col("first_seen").asc_nulls_last(), F.col("value").asc()], ["value", "first_seen"])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
