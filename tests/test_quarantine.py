"""What is set aside, and that the rest passes all data tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from taskpulse.operators import sinks
from taskpulse.plans.duckdb_sql import QUARANTINE_SOURCES
from taskpulse.plans.quarantine import quarantine_sources
from tests.conftest import as_multiset, duck_rows

@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_report_and_tests_over_kept_rows(spark, request, sample, scratch_dir):
    folder = request.getfixturevalue(sample)
    report = quarantine_sources(spark, folder, scratch_dir).collect()
    assert as_multiset(report) == as_multiset(duck_rows(folder, QUARANTINE_SOURCES)[1])
    root = os.path.join(scratch_dir, "quarantine")
    results = sinks.read_table(spark, f"{root}/quality/_results").collect()
    assert Counter(r["failures"] for r in results) == {0: 10}
    for name in ("worker_base", "task_base", "task_event_raw"):
        kept, aside = (sinks.read_table(spark, f"{root}/{part}/{name}") for part in ("kept", "quarantined"))
        whole = spark.read.parquet(f"{folder}/{name}.parquet")
        assert kept.unionByName(aside.drop("reason")).count() == whole.count()
