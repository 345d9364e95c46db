"""Worker output by employment status at task creation, checked against a
brute-force scan of the cycles on small hand-built rows (NULL workers, NULL
times, a worker without cycles, a fire before its hire, overlapping and
repeated cycles, repeated task ids), and with hot workers split out."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from taskpulse.operators import marts, staging, workforce
from taskpulse.plans import reports

T = dt.datetime

TASKS = [
    # id, user_id, item_id, insert_time, submissions, acquires, estimate, review
    (1, 10, 1, T(2025, 6, 2, 9), 1, 1, 5.0, None),
    (2, 10, 1, T(2025, 6, 20, 9), 1, 1, 5.0, None),
    (3, 10, 2, T(2025, 7, 1, 9), 1, 1, 5.0, None),
    (3, 10, 2, T(2025, 7, 1, 9), 1, 1, 5.0, None),
    (4, 11, 3, T(2025, 6, 3, 12), 2, 1, 0.667, None),
    (5, 11, 3, T(2025, 6, 4, 12), 1, 1, 5.0, None),
    (6, None, 4, T(2025, 6, 4, 12), 1, 1, 5.0, None),
    (7, 12, 5, None, 1, 1, 5.0, None),
    (8, 13, 6, T(2025, 6, 5, 8), 1, 1, 5.0, None),
    (None, 10, 7, T(2025, 6, 2, 10), 1, 1, 5.0, None),
    (9, 14, 8, T(2025, 6, 10, 8), 1, 1, 5.0, None),
    (9, 14, 8, T(2025, 6, 30, 8), 2, 1, 5.0, None),
]

EVENTS = [
    (1, 0, "ACQUIRED", "2025-06-02 09:00:00", None, None),
    (1, 1, "SUBMITTED", "2025-06-02 09:10:00", None, None),
    (3, 0, "ACQUIRED", "2025-07-01 09:00:00", None, None),
    (3, 1, "SUBMITTED", "2025-07-01 09:05:00", None, None),
    (5, 1, "SUBMITTED", "2025-06-04 12:30:00", None, None),
    (6, 1, "SUBMITTED", "2025-06-04 12:30:00", None, None),
    (9, 1, "SUBMITTED", "2025-06-10 08:30:00", None, None),
]

WORKERS = [
    # id, type, ix0, hire, fire, exam batch, reason
    (10, "standard", 0, T(2025, 5, 1), T(2025, 6, 15), 1, "QUIT"),
    (10, "standard", 1, T(2025, 6, 25), None, 1, None),
    (11, "standard", 0, T(2025, 6, 3, 12), T(2025, 6, 4, 12), 1, "FIRED"),
    (11, "standard", 0, T(2025, 6, 3, 12), T(2025, 6, 4, 12), 1, "FIRED"),
    (12, "standard", 0, T(2025, 1, 1), None, 1, None),
    (14, "contractor", 0, T(2025, 6, 20), T(2025, 6, 1), 2, "FIRED"),
    (14, "contractor", 1, T(2025, 6, 1), T(2025, 7, 1), 2, None),
    (None, "standard", 0, T(2025, 1, 1), None, 1, None),
]

TASK_SCHEMA = (
    "id bigint, user_id bigint, item_id bigint, insert_time timestamp, task_submission_count int, "
    "task_acquire_count int, estimated_task_time double, reviewed_by_rater_in_feedback_portal boolean"
)
EVENT_SCHEMA = (
    "id bigint, ix0 int, type string, timestamp string, description string, additional_description string"
)
WORKER_SCHEMA = (
    "id bigint, type string, ix0 int, hire_timestamp timestamp, fire_timestamp timestamp, "
    "exam_batch_id bigint, fire_reason string"
)


def _frames(spark):
    tasks = staging.stg_tasks(spark.createDataFrame(TASKS, TASK_SCHEMA))
    events = staging.stg_task_events(spark.createDataFrame(EVENTS, EVENT_SCHEMA))
    cycles = staging.stg_workers(spark.createDataFrame(WORKERS, WORKER_SCHEMA))
    return tasks, events, cycles, marts.dim_workers(cycles)


def _brute_force():
    submitted = {e[0] for e in EVENTS if e[2] == "SUBMITTED"}
    top = {}
    for w in WORKERS:
        if w[0] is not None and w[2] is not None:
            top[w[0]] = max(top.get(w[0], w[2]), w[2])
    current = {}
    for w in WORKERS:
        if w[0] is not None and w[2] == top.get(w[0]):
            current[w[0]] = current.get(w[0], False) or w[6] is None
    groups: dict = {}
    for t in TASKS:
        task_id, worker, created = t[0], t[1], t[3]
        employed = any(
            w[0] == worker and worker is not None and created is not None and w[3] is not None
            and w[3] <= created and (w[4] is None or created < w[4])
            for w in WORKERS
        )
        week = None if created is None else created.date() - dt.timedelta(days=created.weekday())
        key = (worker, week, "employed" if employed else "not_employed")
        ids, subs = groups.setdefault(key, (set(), set()))
        if task_id is not None:
            ids.add(task_id)
            if task_id in submitted:
                subs.add(task_id)
    rows = []
    for (worker, week, status), (ids, subs) in groups.items():
        cur = None if worker not in current else ("active" if current[worker] else "inactive")
        rows.append((worker, week, status, cur, len(ids), len(subs)))
    return Counter(rows)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_matches_brute_force(spark):
    tasks, events, cycles, dim = _frames(spark)
    out = workforce.worker_task_output(tasks, events, cycles, dim)
    assert tuple(out.columns) == workforce.WORKER_TASK_OUTPUT_COLUMNS
    assert _rows(out) == _brute_force()


def test_hot_workers_split_gives_same_rows(spark):
    tasks, events, cycles, dim = _frames(spark)
    split = workforce.worker_task_output(tasks, events, cycles, dim, hot_workers=[10, 14, 99])
    assert _rows(split) == _brute_force()


def test_hot_workers_without_broadcast_give_same_rows(spark):
    tasks, _, cycles, _ = _frames(spark)
    plain = workforce.employment_at_creation(tasks, cycles)
    capped = workforce.employment_at_creation(tasks, cycles, hot_workers=[10, 11], max_broadcast_rows=0)
    assert _rows(plain) == _rows(capped)


def test_hot_keys_finds_dominant_worker(spark):
    rows = [(i, 1 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "task_id bigint, worker_id bigint")
    assert workforce.hot_keys(df, "worker_id", slices=8) == [1]
    assert workforce.hot_keys(df, "worker_id", slices=1) == []


def test_job_on_sample_keeps_every_task(spark, small_dir):
    out = reports.worker_task_output(spark, small_dir)
    fct = reports.task_fact(spark, small_dir)
    distinct_pairs = (
        fct.filter("task_id IS NOT NULL")
        .selectExpr("worker_id", "to_date(date_trunc('week', task_date)) AS w", "task_id")
        .distinct()
        .count()
    )
    created = out.groupBy().sum("tasks_created").collect()[0][0]
    assert created >= distinct_pairs


def test_cohort_retention_by_hand(spark):
    # made-up cycles, all hired in June 2025, looked at on 2025-09-01
    rows = [
        (1, "standard", 0, T(2025, 6, 1), None, 1, None),  # running: retained at every horizon
        (2, "standard", 0, T(2025, 6, 1), T(2025, 7, 15), 1, "QUIT"),  # ends between day 30 and 60
        (3, "standard", 0, T(2025, 6, 1), T(2025, 5, 1), 1, "FIRED"),  # fire before hire: never retained
        (4, "standard", 0, T(2025, 6, 1), None, 1, "UNKNOWN"),  # unknown end: left out
        (5, "standard", 0, T(2025, 6, 10), T(2025, 7, 10), 1, "QUIT"),  # fired exactly at day 30
        (6, "standard", 0, None, None, 1, None),  # no hire time: no cohort
        (7, "standard", 0, T(2025, 8, 20), None, 1, None),  # too recent to mature
    ]
    cycles = staging.stg_workers(spark.createDataFrame(rows, WORKER_SCHEMA))
    out = workforce.hire_cohort_retention(cycles, dt.datetime(2025, 9, 1))
    assert tuple(out.columns) == workforce.HIRE_COHORT_RETENTION_COLUMNS
    got = {(r["hire_month"], r["horizon_days"]): (r["cycles_matured"], r["cycles_retained"]) for r in out.collect()}
    assert got == {
        ("2025-06", 30): (4, 2),
        ("2025-06", 60): (4, 1),
        ("2025-06", 90): (3, 1),
        ("2025-08", 30): (0, 0),
        ("2025-08", 60): (0, 0),
        ("2025-08", 90): (0, 0),
    }
    rate = {(r["hire_month"], r["horizon_days"]): r["retention_rate"] for r in out.collect()}
    assert rate[("2025-06", 30)] == 0.5 and rate[("2025-08", 30)] is None


def test_daily_headcount_by_hand(spark):
    # made-up cycles around a four-day calendar, 2025-06-02 to 2025-06-05
    rows = [
        (1, "standard", 0, T(2025, 5, 1, 9), None, 1, None),  # hired before the calendar, still running
        (2, "standard", 0, T(2025, 5, 1, 9), T(2025, 6, 3, 12), 1, "QUIT"),  # ends on day 2
        (3, "standard", 0, T(2025, 6, 4, 9), None, 1, None),  # hired on day 3
        (4, "standard", 0, T(2025, 6, 4, 9), T(2025, 6, 4, 17), 1, "FAILED_EXAM"),  # same-day end: never counted
        (5, "standard", 0, T(2025, 6, 2, 9), T(2025, 6, 1), 1, "FIRED"),  # fire before hire: never counted
        (6, "standard", 0, T(2025, 5, 1, 9), None, 1, "UNKNOWN"),  # unknown end: left out
        (7, "standard", 0, T(2025, 6, 9, 9), None, 1, None),  # after the calendar
        (8, "standard", 0, None, None, 1, None),  # no hire time
    ]
    cycles = staging.stg_workers(spark.createDataFrame(rows, WORKER_SCHEMA))
    days = spark.createDataFrame([(dt.date(2025, 6, d),) for d in (2, 3, 4, 5)], "date date")
    out = workforce.daily_headcount(cycles, days)
    assert tuple(out.columns) == workforce.DAILY_HEADCOUNT_COLUMNS
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        (dt.date(2025, 6, 2), 0, 0, 2),
        (dt.date(2025, 6, 3), 0, 1, 1),
        (dt.date(2025, 6, 4), 1, 0, 2),
        (dt.date(2025, 6, 5), 0, 0, 2),
    ]


def test_exam_batch_outcomes_by_hand(spark):
    # made-up cycles in two exam batches and one without a batch
    rows = [
        (1, "standard", 0, T(2025, 6, 1, 9), T(2025, 6, 3, 8), 7, "FAILED_EXAM"),  # 2 days
        (2, "standard", 0, T(2025, 6, 1, 9), T(2025, 6, 11, 8), 7, "FAILED_EXAM"),  # 10 days
        (3, "standard", 0, T(2025, 6, 1, 9), None, 7, "FAILED_EXAM"),  # no fire time: no days
        (4, "standard", 0, T(2025, 6, 1, 9), None, 7, None),  # running
        (5, "standard", 0, T(2025, 6, 1, 9), T(2025, 6, 2), 7, "failed_exam"),  # other spelling: not counted
        (6, "standard", 0, T(2025, 6, 1, 9), None, 8, None),
        (7, "standard", 0, T(2025, 6, 1, 9), T(2025, 7, 1), None, "QUIT"),
    ]
    cycles = staging.stg_workers(spark.createDataFrame(rows, WORKER_SCHEMA))
    out = workforce.exam_batch_outcomes(cycles)
    assert tuple(out.columns) == workforce.EXAM_BATCH_OUTCOMES_COLUMNS
    got = {r["exam_batch_id"]: tuple(r)[1:] for r in out.collect()}
    assert got == {
        7: (5, 3, 0.6, 1, 6.0),
        8: (1, 0, 0.0, 1, None),
        None: (1, 0, 0.0, 0, None),
    }


# made-up rows: hire-day tasks before and after the hire time, a worker whose
# only hire-day task precedes the hire, and a repeated cycle row
RAMP_TASKS = TASKS + [
    (20, 20, 9, T(2025, 3, 5, 9), 1, 1, 5.0, None),
    (21, 20, 9, T(2025, 3, 5, 16), 1, 1, 5.0, None),
    (22, 21, 9, T(2025, 3, 5, 9), 1, 1, 5.0, None),
    (23, 21, 9, T(2025, 3, 7, 10), 1, 1, 5.0, None),
    (24, 22, 9, T(2025, 3, 9, 10), 1, 1, 5.0, None),
]
RAMP_WORKERS = WORKERS + [
    (20, "standard", 0, T(2025, 3, 5, 15), None, 3, None),
    (21, "standard", 0, T(2025, 3, 5, 15), None, 3, None),
    (21, "standard", 0, T(2025, 3, 5, 15), None, 3, None),
    (22, "standard", 0, T(2025, 3, 1), T(2025, 3, 9, 10), 3, "QUIT"),
]


def _ramp_brute_force():
    months: dict = {}
    for w in RAMP_WORKERS:
        worker, hire, fire = w[0], w[3], w[4]
        if worker is None or hire is None:
            continue
        covered = [
            t[3] for t in RAMP_TASKS
            if t[1] == worker and t[3] is not None and hire <= t[3] and (fire is None or t[3] < fire)
        ]
        cycles, started, days = months.setdefault(hire.strftime("%Y-%m"), [0, 0, []])
        months[hire.strftime("%Y-%m")][0] += 1
        if covered:
            months[hire.strftime("%Y-%m")][1] += 1
            days.append((min(covered).date() - hire.date()).days)
    rows = []
    for month, (cycles, started, days) in months.items():
        days.sort()
        n = len(days)
        median = None if not n else (days[(n - 1) // 2] + days[n // 2]) / 2
        rows.append((month, cycles, started, started / cycles, median))
    return Counter(rows)


def test_first_task_ramp_matches_brute_force(spark):
    tasks = staging.stg_tasks(spark.createDataFrame(RAMP_TASKS, TASK_SCHEMA))
    cycles = staging.stg_workers(spark.createDataFrame(RAMP_WORKERS, WORKER_SCHEMA))
    want = _ramp_brute_force()
    assert want[("2025-03", 4, 3, 0.75, 2.0)] == 1  # the hire-day rules are exercised
    for bound in (1_000_000, 0):  # broadcast spans, then the shuffle join
        got = workforce.first_task_ramp(tasks, cycles, max_broadcast_rows=bound)
        assert list(got.columns) == list(workforce.FIRST_TASK_RAMP_COLUMNS)
        assert _rows(got) == want
