"""Ranks and exact quantiles over a total order, without one task holding it.

Rows are range partitioned and sorted once and stored in the shared checkpoint
folder, which fixes the slice of every row.  What a slice must know of the
slices before it is one small row per slice and group, so a group that holds a
large share of the rows is spread over many slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.session import shared_dir


def sliced(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` sorted by ``order`` over all partitions, with ``_slice``, the
    number of the partition, and ``_at``, the position in it from 0."""
    shared_dir(rows.sparkSession)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.withColumns({"_slice": F.spark_partition_id(), "_at": position}).checkpoint()


def with_rank(rows: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the place of each row in ``order``, counted from 1.

    Rows equal in ``order`` share a slice, so end it with a column that tells
    most rows apart.
    """
    placed = sliced(rows, order)
    sizes = placed.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))  # one row per partition
    before = sizes.select("_slice", (F.sum("_n").over(Window.orderBy("_slice")) - F.col("_n")).alias("_before"))
    ranked = placed.join(F.broadcast(before), "_slice")
    return ranked.withColumn(name, F.col("_before") + F.col("_at") + 1).drop("_slice", "_at", "_before")


def exact_quantiles(
    rows: DataFrame, value: str, shares: Sequence[float], group_by: Sequence[str] = ()
) -> DataFrame:
    """One row per group of ``group_by`` with ``n``, the non-NULL values, and
    ``quantiles``, an array with the quantile of each share in ``shares``,
    interpolated between the two values next to it.

    Equal values are counted first, on the map side too.  NULL is a group like
    any other; groups without a value give no row.
    """
    keys = list(group_by) or ["_all"]
    groups = [F.col(k) for k in keys] if group_by else [F.lit(0).alias("_all")]
    counted = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*groups, F.col(value).cast("double").alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    placed = sliced(counted, [F.col(k).asc_nulls_first() for k in keys] + [F.col("_value")]).drop("_at")

    parts = placed.groupBy("_slice", *keys).agg(F.sum("_n").alias("_part"))
    in_group = Window.partitionBy(*keys)
    parts = parts.withColumn("_before", F.sum("_part").over(in_group.orderBy("_slice")) - F.col("_part"))
    parts = parts.withColumn("_total", F.sum("_part").over(in_group))
    # The renamed slice keeps NULL groups together: it is joined on with a null-safe match of the groups.
    other = parts.select(F.col("_slice").alias("_s"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_before", "_total")
    same = F.col("_slice") == F.col("_s")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    reached = F.sum("_n").over(Window.partitionBy("_slice", *keys).orderBy("_value")) + F.col("_before")
    ranked = placed.join(other, same).withColumn("_reached", reached)

    def at(position: Column) -> Column:
        """The value at a position from 0 in the sorted group."""
        return F.min(F.when(F.col("_reached") > position, F.col("_value")))

    found = []
    for share in shares:
        place = (F.col("_total") - 1) * F.lit(float(share))
        low, high = at(F.floor(place)), at(F.ceil(place))
        found.append(low + (high - low) * F.max(place - F.floor(place)))
    return ranked.groupBy(*keys).agg(F.max("_total").alias("n"), F.array(*found).alias("quantiles")).select(
        *group_by, "n", "quantiles"
    )
