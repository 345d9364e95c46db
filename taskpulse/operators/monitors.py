"""Monitors: freshness, volume anomalies, NULL rates, new values and schema
drift.  Time is always an explicit ``as_of`` argument, never the clock."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskpulse.functions.expressions import flag, minutes_between_timestamps, ratio


def _ts_literal(as_of: dt.datetime | str) -> Column:
    text = as_of.strftime("%Y-%m-%d %H:%M:%S") if isinstance(as_of, dt.datetime) else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def freshness(df: DataFrame, table_name: str, time_col: Column, as_of, max_age_minutes: int) -> DataFrame:
    """Newest time of a source, its age at ``as_of`` in minute boundaries
    crossed (negative for future times), and whether it is stale: no time at
    all, or older than ``max_age_minutes``."""
    newest = df.agg(F.max(time_col).alias("newest"))
    age = minutes_between_timestamps(F.col("newest"), _ts_literal(as_of))
    return newest.select(
        F.lit(table_name).alias("table_name"),
        "newest",
        age.alias("age_minutes"),
        (F.col("newest").isNull() | flag(age > max_age_minutes)).alias("stale"),
    )


def monitor_row_counts(df: DataFrame, date_col: Column, window_days: int = 7, tolerance: float = 0.3) -> DataFrame:
    """Daily row counts on a gap-free day spine with the mean of the
    ``window_days`` days before each day (the day itself excluded, NULL until
    that many days exist) and an anomaly flag beyond ``tolerance``.

    The heavy part is the daily count (a partial aggregation); the window then
    runs over one row per day, whose number is bounded by the date span.
    """
    daily = df.select(date_col.alias("day")).filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows")
    )
    spine = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    days = spine.join(daily, on="day", how="left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("bigint")))
    before = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(-window_days, -1)
    trailing = F.when(F.count(F.lit(1)).over(before) == window_days, F.avg("rows").over(before))
    out = days.withColumn("trailing_avg", trailing)
    anomaly = flag(
        F.col("trailing_avg").isNotNull()
        & (F.abs(F.col("rows") - F.col("trailing_avg")) > F.lit(tolerance) * F.col("trailing_avg"))
    )
    return out.withColumn("anomaly", anomaly).select("day", "rows", "trailing_avg", "anomaly").orderBy("day")


def monitor_null_rates(df: DataFrame, cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """NULL rows and rate per column in one pass, with an alert above
    ``threshold``."""
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("_rows", f"stack({len(cols)}, {pairs}) AS (column_name, null_rows)")
    rate = ratio(F.col("null_rows"), F.col("_rows"))
    return long.select(
        "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        rate.alias("null_rate"),
        flag(rate > threshold).alias("alert"),
    )


def monitor_new_values(df: DataFrame, col: str, known: Sequence[str]) -> DataFrame:
    """Non-NULL values not among ``known`` (exact comparison), with counts."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(known)))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def monitor_schema_drift(
    spark: SparkSession,
    actual: Mapping[str, Sequence[tuple[str, str]]],
    expected: Mapping[str, Sequence[tuple[str, str]]],
) -> DataFrame:
    """Columns added, missing or retyped per table, comparing (name, type)
    lists.  Only schema metadata is involved, one row per column."""
    rows_a = [(t, c, ty) for t, cols in actual.items() for c, ty in cols]
    rows_e = [(t, c, ty) for t, cols in expected.items() for c, ty in cols]
    a = spark.createDataFrame(rows_a, "table_name string, column_name string, actual_type string")
    e = spark.createDataFrame(rows_e, "table_name string, column_name string, expected_type string")
    both = e.join(a, on=["table_name", "column_name"], how="full")
    change = (
        F.when(F.col("expected_type").isNull(), F.lit("added"))
        .when(F.col("actual_type").isNull(), F.lit("missing"))
        .when(F.col("expected_type") != F.col("actual_type"), F.lit("retyped"))
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "table_name", "column_name", "change", "expected_type", "actual_type"
    )
