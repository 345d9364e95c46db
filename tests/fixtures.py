"""Hand-made rows with known answers.

All rows here are made up for the tests: seven tasks, the events of six of
them plus one orphan id, and four workers.  Together they pin down minute
boundaries, ties, resubmits, batch tasks, midnight crossings, abandoned
tasks, tasks without events and the worker classification.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from taskpulse.sources.schemas import TASK_BASE, TASK_EVENT_RAW, WORKER_BASE


def _ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


TASKS = [
    (1, 10, 100, "2025-12-01 10:00:00", 1, 1, 2.0, None),
    (2, 10, 100, "2025-12-01 11:00:00", 1, 1, 4.0, None),
    (3, 20, 101, "2025-12-31 09:00:00", 1, 1, 6.0, True),
    (4, 20, 102, "2026-01-01 09:00:00", 3, 3, 0.667, None),
    (5, 30, 103, "2025-12-01 23:50:00", 1, 1, 8.0, None),
    (6, 30, 104, "2025-12-02 08:00:00", 1, 1, 10.0, None),
    (7, 99, 105, "2025-12-02 09:00:00", None, 1, 5.0, None),
]

EVENTS = [
    (1, 0, "ACQUIRED", "10:00:59", None, None),
    (1, 1, "SUBMITTED", "10:01:01", None, None),
    (2, 0, "ACQUIRED", "11:00:05", None, None),
    (2, 1, "PROJECT_REGISTRATION", "11:00:10", "Project 99", None),
    (2, 2, "PROJECT_REGISTRATION", "11:00:50", "Project 100", None),
    (2, 2, "SUBMITTED", "11:00:50", None, None),
    (3, 0, "ACQUIRED", "09:00:00", None, None),
    (3, 1, "SUBMITTED", "09:04:00", None, None),
    (3, 2, "SUBMITTED", "09:10:00", None, None),
    (4, 0, "ACQUIRED", "09:00:00", None, None),
    (4, 1, "SUBMITTED", "09:02:00", None, None),
    (4, 2, "RESULTS_RELEASED", "09:30:00", None, None),
    (5, 0, "ACQUIRED", "23:58:00", None, None),
    (5, 1, "SUBMITTED", "00:03:00", None, None),
    (6, 0, "ACQUIRED", "08:00:00", None, None),
    (8, 0, "ACQUIRED", "12:00:00", None, None),
    (8, 1, "SUBMITTED", "12:05:00", None, None),
]

WORKERS = [
    (10, "standard", 0, "2024-01-01 00:00:00", None, 1, None),
    (20, "standard", 0, "2024-01-01 00:00:00", "2024-02-01 00:00:00", 1, "FAILED_EXAM"),
    (20, "standard", 1, "2024-03-01 00:00:00", None, 2, None),
    (30, "standard", 0, "2024-01-01 00:00:00", "2024-01-01 00:00:00", 1, "QUIT"),
    (40, "standard", 0, "2024-01-01 00:00:00", None, 1, "CONTRACT_END"),
]


def tasks_df(spark: SparkSession, rows=None) -> DataFrame:
    rows = TASKS if rows is None else rows
    return spark.createDataFrame([(r[0], r[1], r[2], _ts(r[3]), *r[4:]) for r in rows], TASK_BASE)


def events_df(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(EVENTS if rows is None else rows, TASK_EVENT_RAW)


def workers_df(spark: SparkSession, rows=None) -> DataFrame:
    rows = WORKERS if rows is None else rows
    return spark.createDataFrame([(r[0], r[1], r[2], _ts(r[3]), _ts(r[4]), r[5], r[6]) for r in rows], WORKER_BASE)
