"""Size checks that guard broadcasts, and detection of hot keys.

A side is broadcast only when its size has been measured below a bound; past
the bound the join falls back to a shuffle join, which scales with the data.
Hot keys (values that hold a large share of the rows) are found from a sample
whose size is bounded by the requested slice count, never by the data.
Rows that are sorted after a shuffle are dealt to as many partitions as keep
the memory of a task the same for tables of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that a task sorts on average at most, about 200 MB of them.
SORTED_ROWS = 1_000_000


def sort_partitions(spark: SparkSession, rows: int, sorted_rows: int = SORTED_ROWS) -> int | None:
    """Partitions to deal ``rows`` to before each is sorted, or None if they
    fit in one task, so that Spark may choose."""
    if rows <= sorted_rows:
        return None
    return max(-(-rows // sorted_rows), spark.sparkContext.defaultParallelism)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    Counting needs one pass over ``df``; use this only for dimension-sized
    inputs (a calendar, a list of known values), never for a fact.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def hot_keys(df: DataFrame, key: str, slices: int, samples_per_slice: int = 64, seed: int = 23, total: int | None = None) -> list:
    """Non-NULL values of ``key`` that hold about ``1/slices`` of the rows or
    more, found from a Bernoulli sample of about ``samples_per_slice * slices``
    rows.  At most about ``slices`` values come back, whatever the data size.
    ``total`` is the number of rows, which are counted unless it is given."""
    if slices <= 1:
        return []
    total = df.count() if total is None else total
    if total == 0:
        return []
    fraction = min(1.0, samples_per_slice * slices / total)
    counts = (
        df.select(key)
        .filter(F.col(key).isNotNull())
        .sample(withReplacement=False, fraction=fraction, seed=seed)
        .groupBy(key)
        .count()
        .filter(F.col("count") >= samples_per_slice)
    )
    return [r[key] for r in counts.collect()]
