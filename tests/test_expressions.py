"""Parsing of event-time text, minute arithmetic and project ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskpulse.functions import expressions as X


@pytest.mark.parametrize(
    "start, end, minutes",
    [
        ("10:00:59", "10:01:01", 1),  # boundaries crossed, not whole minutes
        ("10:00:00", "10:00:59", 0),
        ("23:58:00", "00:03:00", -1435),  # time-only text crossing midnight
        ("2025-12-31 23:59:59", "2026-01-01 00:00:00", 1),
        ("2024-02-28 12:00:00", "2024-03-01 12:00:00", 2880),  # leap day
        ("09:00:00", "2025-01-01 09:00:00", 20089 * 1440),  # time-only text sits on 1970-01-01
        ("24:61:00", "10:00:00", None),
        ("N/A", "10:00:00", None),
        ("", "10:00:00", None),
        (None, "10:00:00", None),
        ("2025-13-01 00:00:00", "2025-12-01 00:00:00", None),
        ("2025-02-29 00:00:00", "2025-03-01 00:00:00", None),
        (" 10:00:00", "10:05:00", None),
    ],
)
def test_minutes_between_text(spark, start, end, minutes):
    df = spark.createDataFrame([(start, end)], "a string, b string")
    assert df.select(X.minutes_between_text("a", "b").alias("m")).first().m == minutes


def test_timestamp_format_classes(spark):
    texts = ["2025-06-01 06:58:25", "06:58:25", "", "#VALUE!", "2025-13-01 00:00:00", "24:00:00", None, "06:58:25\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.f for r in df.select(X.timestamp_format("t").alias("f")).collect()]
    assert got == ["datetime", "time_only", "invalid", "invalid", "invalid", "invalid", "null", "invalid"]


def test_parse_event_time(spark):
    df = spark.createDataFrame([("2025-06-01 06:58:25",), ("06:58:25",), ("junk",)], "t string")
    got = [r.p for r in df.select(X.parse_event_time("t").alias("p")).collect()]
    assert got == [dt.datetime(2025, 6, 1, 6, 58, 25), dt.datetime(1970, 1, 1, 6, 58, 25), None]


def test_minutes_between_timestamps_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 9, 1, 59), dt.datetime(2025, 3, 9, 2, 30))], "a timestamp_ntz, b timestamp_ntz"
        )
        assert df.select(X.minutes_between_timestamps("a", "b").alias("m")).first().m == 31
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "etype, description, expected",
    [
        ("PROJECT_REGISTRATION", "Project 189022838", "189022838"),
        ("PROJECT_REGISTRATION", "Project Project 7", "7"),
        ("PROJECT_REGISTRATION", "project-7", "project-7"),
        ("PROJECT_REGISTRATION", "project 7", "project 7"),
        ("PROJECT_REGISTRATION", None, None),
        ("project_registration", "Project 7", None),
        ("SUBMITTED", "Project 7", None),
        (None, "Project 7", None),
    ],
)
def test_project_id(spark, etype, description, expected):
    df = spark.createDataFrame([(etype, description)], "t string, d string")
    assert df.select(X.project_id("t", "d").alias("p")).first().p == expected


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (6, 7), (0, 0)], "a long, b long")
    got = [r.p for r in df.select(X.percent(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [12.5, 85.7, None]
