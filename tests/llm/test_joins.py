"""Joins with lookup rows that are repeated for each part of a key."""

from __future__ import annotations

from pyspark.sql import functions as F

from taskpulse.llm.joins import join_salted


def test_repeated_lookup_rows_are_not_broadcast(spark):
    rows = spark.range(3000).select((F.col("id") % 700).alias("key"), "id")
    lookup = spark.range(0, 1400, 2).select(F.col("id").alias("key"), (F.col("id") * 3).alias("value"))
    joined = join_salted(rows, lookup, "key")
    assert sorted(map(tuple, joined.collect())) == sorted((i % 700, i, i % 700 * 3) for i in range(3000) if i % 700 % 2 == 0)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
