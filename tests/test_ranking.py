"""Ranks and exact quantiles over several slices, against plain sorting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from taskpulse.operators.ranking import exact_quantiles, with_rank


def test_ranks_follow_the_order(spark):
    rows = spark.range(5000).withColumn("score", F.pmod(F.xxhash64("id"), F.lit(40)))
    got = with_rank(rows, [F.desc("score"), F.asc("id")]).collect()
    expected = sorted(((r["score"], r["id"]) for r in rows.collect()), key=lambda r: (-r[0], r[1]))
    assert [(r["score"], r["id"]) for r in sorted(got, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in got) == list(range(1, 5001))


def test_quantiles_interpolate(spark):
    rows = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_quantiles(rows, "x", [0.25, 0.5, 0.75]).collect() == [(4, [1.75, 2.5, 4.75])]


def test_quantiles_of_groups_with_one_hot_group(spark):
    rng = np.random.default_rng(3)
    values = [(0 if i % 2 else int(rng.integers(1, 40)), float(rng.integers(0, 900)) / 7) for i in range(4000)]
    values += [(None, 1.0), (None, 2.0), (99, None)]
    got = {r[0]: (r[1], r[2]) for r in exact_quantiles(spark.createDataFrame(values, "k int, x double"), "x", [0.0, 0.5, 0.9], ["k"]).collect()}
    assert got.keys() == {k for k, _ in values} - {99}
    for key, (n, quantiles) in got.items():
        own = [x for k, x in values if k == key and x is not None]
        assert n == len(own)
        assert np.allclose(quantiles, np.quantile(own, [0.0, 0.5, 0.9]))


def test_no_rows(spark):
    empty = spark.createDataFrame([], "x double")
    assert exact_quantiles(empty, "x", [0.5]).count() == 0
    assert with_rank(empty, [F.asc("x")]).count() == 0
