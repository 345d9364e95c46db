"""The sliced lag of the event fact equals a plain per-task window, however
the events are cut, including a task that spans many slices."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from taskpulse.operators import marts, staging
from taskpulse.sources.schemas import TASK_EVENT_RAW
from tests.conftest import as_multiset


def _events(seed: int):
    """Made-up events: one hot id with most rows, ties, repeats, NULL ids,
    NULL positions and NULL times."""
    rng = random.Random(seed)
    types = ["ACQUIRED", "SUBMITTED", "PROJECT_REGISTRATION", None, "submitted "]
    rows = []
    for i in range(400):
        tid = 7 if i % 3 else rng.choice([1, 2, 3, None, 11, 12])
        seq = rng.choice([0, 1, 2, 3, None])
        ts = rng.choice(["10:00:00", "10:05:00", "2025-01-01 09:00:00", None, "junk"])
        rows.append((tid, seq, rng.choice(types), ts, rng.choice([None, "Project 5", "note"]), None))
    rows += rows[:20]  # exact repeats
    return rows


def _plain(events):
    order = [F.col(c).asc_nulls_first() for c in marts.EVENT_ORDER + marts.EVENT_TIEBREAK]
    w = Window.partitionBy("task_id").orderBy(*order)
    return events.withColumn("prev_event_type", F.lag("event_type").over(w)).withColumn(
        "prev_event_timestamp", F.lag("event_timestamp").over(w)
    )


@pytest.mark.parametrize("slices", [1, 2, 7, 40])
def test_sliced_lag_matches_plain_window(spark, slices):
    events = staging.stg_task_events(spark.createDataFrame(_events(3), TASK_EVENT_RAW))
    got = marts.previous_event(events, slices=slices)
    cols = ["task_id", "event_sequence", "event_type", "event_timestamp", "description", "prev_event_type", "prev_event_timestamp"]
    assert as_multiset(got.select(*cols).collect()) == as_multiset(_plain(events).select(*cols).collect())


def test_only_the_hot_task_is_split(spark):
    events = staging.stg_task_events(spark.createDataFrame(_events(5), TASK_EVENT_RAW))
    splits = marts.hot_task_splits(events, slices=8, samples_per_slice=8)
    assert list(splits) == [7] and len(splits[7]) >= 2  # the id holding two thirds of the rows
    sliced = marts.with_slice(events, splits)
    assert sliced.filter("task_id = 7").select("_slice").distinct().count() >= 2
    assert sliced.filter("task_id <> 7 OR task_id IS NULL").select("_slice").distinct().collect()[0][0] == -1


@pytest.mark.parametrize("samples_per_slice", [1, 2, 5])
def test_sliced_lag_with_many_small_slices(spark, samples_per_slice):
    events = staging.stg_task_events(spark.createDataFrame(_events(9), TASK_EVENT_RAW))
    splits = marts.hot_task_splits(events, slices=40, samples_per_slice=samples_per_slice)
    assert len(splits) > 1  # several tasks, the NULL id among them, are hot at this threshold
    got = marts.previous_event(events, slices=40, samples_per_slice=samples_per_slice)
    cols = ["task_id", "event_sequence", "event_type", "event_timestamp", "description", "prev_event_type", "prev_event_timestamp"]
    assert as_multiset(got.select(*cols).collect()) == as_multiset(_plain(events).select(*cols).collect())


def test_event_fact_on_empty_input(spark):
    events = staging.stg_task_events(spark.createDataFrame([], TASK_EVENT_RAW))
    assert marts.fct_task_events(events, slices=4).count() == 0


def test_task_dates_with_salted_hot_ids_equal_a_plain_join(spark):
    events = staging.stg_task_events(spark.createDataFrame(_events(5), TASK_EVENT_RAW))
    fact = marts.fct_task_events(events)
    # made-up tasks: id 7 (the hot id) twice with different days, id 1 once,
    # a NULL id; ids 2, 3, 11 and 12 have no task
    tasks = spark.createDataFrame(
        [(7, "2025-06-02"), (7, "2025-06-01"), (1, "2025-06-03"), (None, "2025-06-04")],
        "task_id bigint, task_date string",
    ).withColumn("task_date", F.to_date("task_date"))
    plain = fact.join(marts.first_task_dates(tasks), on="task_id", how="left").select(
        *marts.FCT_TASK_EVENTS_COLUMNS, "task_date"
    )
    expected = as_multiset(plain.collect())
    for hot in (None, [7], [7, 1, 99]):
        got = marts.with_task_date(fact, tasks, hot_ids=hot, salts=5)
        assert got.columns == [*marts.FCT_TASK_EVENTS_COLUMNS, "task_date"]
        assert as_multiset(got.collect()) == expected


def _fact_rows(df):
    return as_multiset(df.select(*marts.FCT_TASK_EVENTS_COLUMNS).collect())


@pytest.mark.parametrize("slices", [1, 7])
@pytest.mark.parametrize("seed", [3, 9])
def test_adding_events_equals_building_from_all(spark, slices, seed):
    """Events added in three waves (random order, so new rows land before,
    between and after stored ones) give the fact built from all events."""
    rows = _events(seed)
    rng = random.Random(seed)
    waves = [[], [], []]
    for r in rows:
        waves[rng.randrange(3)].append(r)

    def staged(part):
        return staging.stg_task_events(spark.createDataFrame(part, TASK_EVENT_RAW))

    fact = marts.fct_task_events(staged(waves[0]), slices=slices)
    for part in waves[1:]:
        fact = spark.createDataFrame(fact.collect(), fact.schema)
        fact = marts.add_events_to_fact(fact, staged(part), slices=slices)
    assert _fact_rows(fact) == _fact_rows(marts.fct_task_events(staged(rows), slices=slices))


def test_adding_events_with_shuffled_start_points(spark):
    """The start points joined by shuffle (bound 0) give the same fact."""
    rows = _events(6)
    old = staging.stg_task_events(spark.createDataFrame(rows[::2], TASK_EVENT_RAW))
    new = staging.stg_task_events(spark.createDataFrame(rows[1::2], TASK_EVENT_RAW))
    got = marts.add_events_to_fact(marts.fct_task_events(old), new, slices=5, max_broadcast_tasks=0)
    assert _fact_rows(got) == _fact_rows(marts.fct_task_events(old.unionByName(new), slices=5))


def test_adding_events_to_an_empty_fact_and_without_new_events(spark):
    events = staging.stg_task_events(spark.createDataFrame(_events(4), TASK_EVENT_RAW))
    empty = marts.fct_task_events(events.limit(0))
    built = marts.fct_task_events(events)
    assert _fact_rows(marts.add_events_to_fact(empty, events)) == _fact_rows(built)
    assert _fact_rows(marts.add_events_to_fact(built, events.limit(0))) == _fact_rows(built)


def test_in_order_arrivals_relink_only_the_tail(spark):
    """When new events follow every stored event of their task, the stored
    rows pass through untouched and only the new rows are linked."""
    rows = [(5, i, "ACQUIRED" if i == 0 else "SUBMITTED", f"10:{i:02d}:00", None, None) for i in range(30)]
    stored = marts.fct_task_events(staging.stg_task_events(spark.createDataFrame(rows[:25], TASK_EVENT_RAW)))
    new = staging.stg_task_events(spark.createDataFrame(rows[25:], TASK_EVENT_RAW))
    got = marts.add_events_to_fact(stored, new).filter("event_sequence = 25").collect()
    assert [(r.prev_event_type, r.prev_event_timestamp, r.minutes_since_prev_event, r.is_first_event) for r in got] == [
        ("SUBMITTED", "10:24:00", 1.0, False)
    ]


@pytest.mark.parametrize("slices", [1, 40])
def test_dates_are_dealt_out_like_the_events(spark, slices):
    events = staging.stg_task_events(spark.createDataFrame(_events(5), TASK_EVENT_RAW))
    # made-up tasks: the hot id 7 twice with different days, and a NULL id
    rows = [(7, "2025-06-02"), (7, "2025-06-01"), (1, "2025-06-03"), (None, "2025-06-04")]
    tasks = spark.createDataFrame(rows, "task_id bigint, task_date string").withColumn("task_date", F.to_date("task_date"))
    got = marts.dated_task_events(events, tasks, slices)
    assert as_multiset(got.collect()) == as_multiset(marts.with_task_date(marts.fct_task_events(events), tasks, [7], 5).collect())
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = marts.dated_task_events(events, tasks, slices)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    joined = plan[plan.index("SortMergeJoin") :]
    assert joined.index("Window") < joined.index("Exchange hashpartitioning")  # no shuffle between the two
