"""Building the marts when a source, a data test or the event ids are broken."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from taskpulse.operators import marts as operators
from taskpulse.operators import quality, sinks, sizing
from taskpulse.operators.marts import event_summary
from taskpulse.operators.staging import stg_task_events, stg_tasks
from taskpulse.plans import marts
from taskpulse.plans.loads import incremental_load
from tests.fixtures import EVENTS, events_df, tasks_df, workers_df


def _sources(spark, folder, events=None, workers=True):
    tasks_df(spark).write.parquet(f"{folder}/task_base.parquet")
    events_df(spark, events).write.parquet(f"{folder}/task_event_raw.parquet")
    if workers:
        workers_df(spark).write.parquet(f"{folder}/worker_base.parquet")
    return folder


def _built(result):
    return {r["model"] for r in result.collect() if r["rows"] is not None}


def test_missing_source_stops_only_its_models(spark, scratch_dir):
    source = _sources(spark, os.path.join(scratch_dir, "in"), workers=False)
    result = marts.build_all_marts(spark, source, os.path.join(scratch_dir, "out"))
    assert _built(result) == {"stg_tasks", "stg_task_events", "fct_tasks", "fct_task_events"}
    with pytest.raises(marts.MartBuildError):
        marts.build_all_marts(spark, source, os.path.join(scratch_dir, "strict"), strict=True)


def test_no_mart_is_built_on_rounded_event_ids(spark, scratch_dir):
    rounded = [(1000, *e[1:]) for e in EVENTS * 20]  # made-up damage: every event has the same id
    source = _sources(spark, os.path.join(scratch_dir, "in"), rounded)
    root = os.path.join(scratch_dir, "out")
    assert _built(marts.build_all_marts(spark, source, root)) == {"stg_tasks", "stg_task_events", "stg_workers"}
    with pytest.raises(marts.MartBuildError):
        marts.quality_test_suite(spark, source, root)
    assert not os.path.exists(root)


def test_a_broken_data_test_leaves_the_others_running(spark, scratch_dir, monkeypatch):
    def broken(*args):
        raise ValueError("broken for the test")

    monkeypatch.setattr(quality, "check_relationship", broken)
    source = _sources(spark, os.path.join(scratch_dir, "in"))
    result = {r["test_name"]: r for r in marts.quality_test_suite(spark, source, os.path.join(scratch_dir, "out")).collect()}
    assert len(result) == 10
    assert [n for n, r in result.items() if r["failures"] is None] == ["relationships_fct_tasks_worker_id"]
    assert result["assert_no_orphan_events"]["failures"] == 2
    stored = sinks.read_table(spark, os.path.join(scratch_dir, "out/quality/assert_no_orphan_events"))
    assert {r["task_id"] for r in stored.collect()} == {8}


def test_quarantine_keeps_every_rejected_row_once(spark, scratch_dir):
    target, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "t_quarantine")
    events = stg_task_events(events_df(spark))
    row = lambda task_id, day: (task_id, 1, 1, f"2025-12-{day} 10:00:00", 1, 1, 1.0, None)
    rows = [row(1, "01"), row(None, "05")]
    for _ in range(2):
        incremental_load(spark, stg_tasks(tasks_df(spark, rows)), events, target)
        assert sinks.list_versions(spark, quarantine) == [1]
    rows += [row(2, "06"), row(None, "07")]
    assert incremental_load(spark, stg_tasks(tasks_df(spark, rows)), events, target).quarantined == 1
    assert sinks.read_table(spark, quarantine).count() == 2


def test_clustered_files_hold_separate_key_ranges(spark, scratch_dir):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        path = sinks.write_clustered(spark.range(1000).selectExpr("(id * 37) % 1000 AS k"), os.path.join(scratch_dir, "c"), ["k"])
    finally:
        spark.conf.set(setting, before)
    spans = spark.read.parquet(path).selectExpr("_metadata.file_name AS f", "k").groupBy("f").agg({"k": "max", "*": "count"}).collect()
    lows = {r["f"]: r["min(k)"] for r in spark.read.parquet(path).selectExpr("_metadata.file_name AS f", "k").groupBy("f").min("k").collect()}
    assert len(spans) > 1
    assert all(r["max(k)"] - lows[r["f"]] + 1 == r["count(1)"] for r in spans)


def test_event_summary_sorts_gathered_parts_not_input_splits(spark):
    columns = "task_id long, event_type string, event_timestamp string, project_id string"
    rows = [(1, "ACQUIRED", "09:00", None), (1, "ACQUIRED", "08:00", None), (1, "SUBMITTED", "10:00", None)]
    rows += [(1, "PROJECT_REGISTRATION", "07:00", "p2"), (2, "RESULTS_RELEASED", "11:00", None), (None, "SUBMITTED", "12:00", None)]
    summary = event_summary(spark.createDataFrame(rows, columns))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("partial_min") < plan.index("REBALANCE")  # children stand below their parents
    assert sorted(map(tuple, summary.collect())) == [(1, "08:00", "10:00", 4, 1, 1, 0, "p2"), (2, None, None, 1, 0, 0, 1, None)]


def test_event_summary_shuffles_events_once(spark):
    columns = "task_id long, event_type string, event_timestamp string, project_id string"
    # made-up events: task 1 holds most of them
    rows = [(1, "ACQUIRED", f"08:{i:02}", None) for i in range(50)] + [(2, "SUBMITTED", "10:00", None), (None, "SUBMITTED", "12:00", None)]
    events = spark.createDataFrame(rows, columns)
    assert event_summary(events)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    plain = sorted(map(tuple, event_summary(events).collect()))
    assert plain == sorted(map(tuple, event_summary(events, [1]).collect())) and len(plain) == 2


def test_more_rows_mean_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(operators, "sort_partitions", lambda session, rows: sizing.sort_partitions(session, rows, sorted_rows=300))
    tasks = tasks_df(spark, [(i, 1, 1, "2025-12-01 10:00:00", 1, 1, 1.0, None) for i in range(3000)])
    events = stg_task_events(events_df(spark, [(i, 0, "ACQUIRED", "2025-12-01 10:00:00", None, None) for i in range(3000)]))
    plan = operators.fct_tasks(stg_tasks(tasks), events)._jdf.queryExecution().executedPlan().toString()
    assert ", 20), REPARTITION_BY_NUM" in plan  # 6000 rows in all
    parts = event_summary(events, partitions=20).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 3000 and max(r["count"] for r in parts) < 300
    assert sizing.sort_partitions(spark, 300, 300) is None


def test_rows_without_parent_stay_where_they_are(spark):
    child = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, v string")
    orphans = quality.check_relationship(child, "k", spark.createDataFrame([(2,)], "id long"), "id", ["k", "v"])
    assert sorted(map(tuple, orphans.collect())) == [(1, "a"), (1, "b")]
    assert "BroadcastHashJoin" in orphans._jdf.queryExecution().executedPlan().toString()
