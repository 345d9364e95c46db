"""Versioned tables, incremental upserts and the streaming load."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from taskpulse.operators import marts, partitions, sinks, staging
from taskpulse.plans.loads import LoadResult, incremental_load, read_fact_table, repair_days, store_fact
from taskpulse.streaming.fct_task_events_stream import (
    EventFactStreamWriter,
    EventStreamLayout,
    read_event_stream_target,
    start_fct_task_events_stream,
)
from taskpulse.streaming.fct_tasks_stream import FactStreamWriter, StreamLayout, read_stream_target, start_fct_tasks_stream
from tests.conftest import as_multiset
from tests.fixtures import EVENTS, TASKS, events_df, tasks_df


def _fact(spark, tasks=None, events=None):
    return marts.fct_tasks(staging.stg_tasks(tasks_df(spark, tasks)), staging.stg_task_events(events_df(spark, events)))


def test_versions_replace_and_keep_history(spark, scratch_dir):
    root = os.path.join(scratch_dir, "t")
    assert sinks.read_table(spark, root) is None
    sinks.write_version(spark.range(3), root)
    sinks.write_version(spark.range(5), root)
    assert sinks.list_versions(spark, root) == [1, 2]
    assert sinks.read_table(spark, root).count() == 5


def test_merge_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    once = sinks.merge_upsert(target, updates, "k")
    twice = sinks.merge_upsert(once, updates, "k")
    expected = [(1, "a"), (2, "B"), (3, "C"), (None, "n")]
    assert as_multiset(once.collect()) == as_multiset(expected) == as_multiset(twice.collect())


def test_quarantine_of_ambiguous_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k long, v string")
    accepted, quarantined = sinks.split_upsert_candidates(rows, "k")
    assert as_multiset(accepted.collect()) == as_multiset([(2, "d")])
    assert quarantined.count() == 3


def _staged(spark, tasks=None, events=None):
    return staging.stg_tasks(tasks_df(spark, tasks)), staging.stg_task_events(events_df(spark, events))


def _files(root):
    return {os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_incremental_load_two_runs_and_rerun(spark, scratch_dir):
    target = os.path.join(scratch_dir, "fct")
    tasks, events = _staged(spark)
    first = incremental_load(spark, tasks.filter(F.col("insert_time") < F.lit("2025-12-02").cast("timestamp_ntz")), events, target)
    assert first.loaded == 3  # tasks 1, 2 and 5 were created on the first day
    stored = _files(target)
    assert incremental_load(spark, tasks, events, target).loaded == 4
    assert stored < _files(target)
    folders = partitions.current_folders(spark, target)
    assert folders[dt.date(2025, 12, 1)].startswith(first.path)  # the stored day was left in place
    again = incremental_load(spark, tasks, events, target)
    assert again == LoadResult(None, 0, 0) and partitions.current_folders(spark, target) == folders
    assert as_multiset(read_fact_table(spark, target).collect()) == as_multiset(_fact(spark).collect())


def test_incremental_load_moves_a_task_to_its_new_day(spark, scratch_dir):
    target = os.path.join(scratch_dir, "fct")
    incremental_load(spark, *_staged(spark), target)
    moved = (3, 20, 101, "2026-02-01 09:00:00", 2, 1, 6.0, None)  # made up: task 3, alone on its day, exported again
    doubtful = [(60, 1, 1, "2026-02-02 00:00:00", 1, 1, 1.0, None)] * 2 + [(None, 1, 1, "2026-02-02 00:00:00", 1, 1, 1.0, None)]
    result = incremental_load(spark, *_staged(spark, [*TASKS, moved, *doubtful]), target)
    assert (result.loaded, result.quarantined) == (1, 3)
    days = partitions.current_folders(spark, target)
    assert dt.date(2025, 12, 31) not in days and dt.date(2026, 2, 1) in days
    expected = _fact(spark, [t for t in TASKS if t[0] != 3] + [moved])
    assert as_multiset(read_fact_table(spark, target).collect()) == as_multiset(expected.collect())


def test_late_rows_are_skipped_and_then_repaired(spark, scratch_dir):
    target = os.path.join(scratch_dir, "fct")
    incremental_load(spark, *_staged(spark), target)
    # made-up late rows: a task, a task without creation time, and a submission
    late = [*TASKS, (50, 10, 200, "2025-11-01 00:00:00", 1, 1, 3.0, None), (51, 10, 200, None, 1, 1, None, None)]
    late_events = [*EVENTS, (6, 1, "SUBMITTED", "08:05:00", None, None)]
    incremental_load(spark, *_staged(spark, late, late_events), target)
    assert read_fact_table(spark, target).filter("task_id >= 50").count() == 0

    before = partitions.current_folders(spark, target)
    report = repair_days(spark, *_staged(spark, late, late_events), target).collect()
    assert {tuple(r) for r in report} == {
        (dt.date(2025, 11, 1), 0, 0, 1, 1),
        (None, 0, 0, 1, 1),
        (dt.date(2025, 12, 2), 2, 1, 1, 2),
    }
    after = partitions.current_folders(spark, target)
    assert {day for day in after if after[day] != before.get(day)} == {r["task_date"] for r in report}
    assert as_multiset(read_fact_table(spark, target).collect()) == as_multiset(_fact(spark, late, late_events).collect())
    assert repair_days(spark, *_staged(spark, late, late_events), target).count() == 0
    assert partitions.current_folders(spark, target) == after


def test_repair_pairs_equal_rows_one_to_one_and_empties_days(spark, scratch_dir):
    target = os.path.join(scratch_dir, "fct")
    store_fact(_fact(spark, [TASKS[0], TASKS[0], TASKS[2]]), target)
    report = repair_days(spark, *_staged(spark, [TASKS[0]]), target).collect()
    assert {tuple(r) for r in report} == {(dt.date(2025, 12, 1), 2, 1, 0, 1), (dt.date(2025, 12, 31), 1, 1, 0, 0)}
    assert read_fact_table(spark, target).count() == 1


def _land(spark, rows, schema_df, folder):
    schema_df(spark, rows).coalesce(1).write.parquet(folder)


def test_stream_equals_batch_fact_after_late_and_early_arrivals(spark, scratch_dir):
    land_t, land_e, store = (os.path.join(scratch_dir, p) for p in ("tasks", "events", "store"))
    null_task = (None, 10, 300, "2025-12-03 10:00:00", 1, 1, 1.0, None)  # made-up task without id
    waves = [
        (TASKS[:3], EVENTS[:4] + EVENTS[-2:]),  # events of task 8 never match a task
        ([], EVENTS[4:9] + EVENTS[12:14]),  # events of task 5 arrive before the task
        (TASKS[3:] + [null_task], EVENTS[9:12] + EVENTS[14:15]),
        ([], [(1, 2, "SUBMITTED", "10:30:00", None, None)]),  # a late resubmit of task 1
    ]
    for i, (tasks, events) in enumerate(waves):
        if tasks:
            _land(spark, tasks, tasks_df, f"{land_t}/wave-{i}")
        if events:
            _land(spark, events, events_df, f"{land_e}/wave-{i}")
        q = start_fct_tasks_stream(spark, f"{land_t}/*", f"{land_e}/*", store, buckets=4)
        q.awaitTermination()
    all_tasks = TASKS + [null_task]
    all_events = EVENTS + waves[3][1]
    expected = _fact(spark, all_tasks, all_events)
    assert as_multiset(read_stream_target(spark, store).collect()) == as_multiset(expected.collect())
    # a restart with nothing new changes nothing
    start_fct_tasks_stream(spark, f"{land_t}/*", f"{land_e}/*", store, buckets=4).awaitTermination()
    assert as_multiset(read_stream_target(spark, store).collect()) == as_multiset(expected.collect())


def test_event_stream_equals_batch_event_fact(spark, scratch_dir):
    land, store = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "store")
    # made-up rows: events without a task id, and a late event that lands
    # between two stored events of task 2, so the later one's link changes
    null_events = [(None, 0, "ACQUIRED", "08:00:00", None, None), (None, 1, "SUBMITTED", "08:05:00", None, None)]
    late_middle = (2, 1, "ACQUIRED", "11:00:07", None, None)
    waves = [
        EVENTS[:5] + null_events[:1],
        EVENTS[5:12],
        EVENTS[12:] + null_events[1:] + [late_middle],
        [EVENTS[0]],  # an exact repeat arriving late
    ]
    for i, rows in enumerate(waves):
        _land(spark, rows, events_df, f"{land}/wave-{i}")
        start_fct_task_events_stream(spark, f"{land}/*", store, buckets=4).awaitTermination()
    everything = [r for wave in waves for r in wave]
    expected = marts.fct_task_events(staging.stg_task_events(events_df(spark, everything)))
    got = read_event_stream_target(spark, store)
    assert got.columns == expected.columns
    assert as_multiset(got.collect()) == as_multiset(expected.collect())
    assert not os.listdir(os.path.join(store, "staging"))
    start_fct_task_events_stream(spark, f"{land}/*", store, buckets=4).awaitTermination()
    assert as_multiset(read_event_stream_target(spark, store).collect()) == as_multiset(expected.collect())


def test_event_stream_batch_retries_add_events_once(spark, scratch_dir):
    """A micro-batch run again after it was applied, or after its staged copy
    was written but not swapped in, leaves the same target."""
    layout = EventStreamLayout(os.path.join(scratch_dir, "store"))
    writer = EventFactStreamWriter(layout, buckets=4)
    first, second = events_df(spark, EVENTS[:8]), events_df(spark, EVENTS[8:])
    writer(first, 0)
    writer(first, 0)  # retried after it was applied
    writer._stage(second, 1, f"{layout.staging}/batch=1")  # stopped before the swap
    writer(second, 1)
    writer(second, 1)
    expected = marts.fct_task_events(staging.stg_task_events(events_df(spark, EVENTS)))
    assert as_multiset(read_event_stream_target(spark, layout.root).collect()) == as_multiset(expected.collect())
    assert not os.listdir(layout.staging)
    writer(events_df(spark, []), 2)
    writer(events_df(spark, []), 3)
    assert sorted(os.listdir(layout.applied)) == ["batch=2", "batch=3"]


def test_event_stream_builds_buckets_anew_when_many_tasks_are_touched(spark, scratch_dir):
    layout = EventStreamLayout(os.path.join(scratch_dir, "store"))
    writer = EventFactStreamWriter(layout, buckets=4, relink_tasks=0)
    null_event = (None, 0, "ACQUIRED", "08:00:00", None, None)  # made-up event without a task id
    for number, wave in enumerate([EVENTS[::2], [*EVENTS[1::2], null_event]]):
        writer(events_df(spark, wave), number)
        os.rmdir(f"{layout.applied}/batch={number}")  # stopped before the batch was marked, so it runs again
        writer(events_df(spark, wave), number)
    expected = marts.fct_task_events(staging.stg_task_events(events_df(spark, [*EVENTS, null_event])))
    assert as_multiset(read_event_stream_target(spark, layout.root).collect()) == as_multiset(expected.collect())
    assert not os.path.exists(layout.staging)


def test_timestamps_of_fixture_are_naive():
    assert TASKS[0][3] == "2025-12-01 10:00:00" and dt.datetime.fromisoformat(TASKS[0][3]).tzinfo is None


def _micro_batch(spark, tasks, events):
    tasks, events = tasks_df(spark, tasks), events_df(spark, events)
    return tasks.select(F.lit("task").alias("_source"), F.struct("*").alias("task")).unionByName(
        events.select(F.lit("event").alias("_source"), F.struct("*").alias("event")), allowMissingColumns=True
    )


def test_task_stream_batches_write_what_they_touch_and_can_be_retried(spark, scratch_dir):
    layout = StreamLayout(os.path.join(scratch_dir, "store"))
    writer = FactStreamWriter(layout, buckets=2, merge_every=3)
    null_task = (None, 10, 300, "2025-12-03 10:00:00", 1, 1, 1.0, None)  # made-up task without id
    late = [(6, 1, "SUBMITTED", "08:05:00", None, None)]
    waves = [([*TASKS, null_task], EVENTS), ([], late), ([null_task], []), ([TASKS[0]], [])]
    tasks, events = [], []
    for number, wave in enumerate(waves):
        tasks, events = tasks + wave[0], events + wave[1]
        for _ in range(2):  # each batch is retried after it was applied
            writer(_micro_batch(spark, *wave), number)
        stored = read_stream_target(spark, layout.root)
        assert as_multiset(stored.collect()) == as_multiset(_fact(spark, tasks, events).collect())
    assert [spark.read.parquet(f"{layout.changes}/batch={n}").count() for n in range(4)] == [8, 1, 1, 2]
    assert os.listdir(layout.bases) == ["through=2"]
    os.remove(f"{layout.changes}/batch=3/_SUCCESS")  # as if the last batch had not finished
    assert read_stream_target(spark, layout.root).count() == 9


def test_task_stream_builds_the_fact_anew_for_large_batches(spark, scratch_dir):
    layout = StreamLayout(os.path.join(scratch_dir, "store"))
    large, small = FactStreamWriter(layout, buckets=2, rebuild_rows=0), FactStreamWriter(layout, buckets=2)
    waves = [(large, TASKS[:3], EVENTS[::2]), (small, TASKS[3:4], []), (large, TASKS[4:], EVENTS[1::2]), (small, [TASKS[0]], [])]
    tasks, events = [], []
    for number, (writer, *wave) in enumerate(waves):
        tasks, events = tasks + list(wave[0]), events + list(wave[1])
        for _ in range(2):  # each batch is retried after it was applied
            writer(_micro_batch(spark, *wave), number)
        assert as_multiset(read_stream_target(spark, layout.root).collect()) == as_multiset(_fact(spark, tasks, events).collect())
    assert sorted(os.listdir(layout.bases)) == ["through=0", "through=2"]
    assert sorted(n for n in os.listdir(layout.changes)) == ["batch=1", "batch=3"]


def test_tasks_without_id_stay_out_of_the_join(spark):
    rows = [(None, *t[1:]) for t in TASKS] * 3 + list(TASKS)
    fact = marts.fct_tasks(staging.stg_tasks(tasks_df(spark, rows)), staging.stg_task_events(events_df(spark, EVENTS)))
    assert fact.count() == len(rows)
    without = fact.filter("task_id is null").select("total_event_count", "is_submitted", "acquired_at").distinct().collect()
    assert [tuple(r) for r in without] == [(0, False, None)]
