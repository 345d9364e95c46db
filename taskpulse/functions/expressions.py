"""Column expressions shared by the models, metrics and checks.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; nothing here calls Python per row.

Event times arrive as text.  Two layouts are legal: a full
``yyyy-MM-dd HH:mm:ss`` and a time-only ``HH:mm:ss``, which is placed on
1970-01-01.  Anything else (padding, ``24:61:00``, month 13, ``N/A``) is not a
time.  Durations are counted as minute boundaries crossed, so 10:00:59 to
10:01:01 is one minute; the arithmetic works on whole-minute indexes and never
touches a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The four event types the task lifecycle knows.
KNOWN_EVENT_TYPES = ("ACQUIRED", "SUBMITTED", "PROJECT_REGISTRATION", "RESULTS_RELEASED")

#: Prefix stripped from registration descriptions to give the project id.
PROJECT_PREFIX = "Project "

_DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_TIME_TEXT = r"^\d{2}:\d{2}:\d{2}\z"
MINUTES_PER_DAY = 1440


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """A two-valued boolean: NULL becomes false."""
    return F.coalesce(predicate, F.lit(False))


def zero_if_null(count: Column | str) -> Column:
    """A count missed by a left join becomes 0."""
    return F.coalesce(_col(count), F.lit(0).cast("bigint"))


def task_date(ts: Column | str) -> Column:
    """The calendar date of a zone-less timestamp."""
    return _col(ts).cast("date")


def ratio(num: Column, den: Column) -> Column:
    """True division as a double; NULL instead of an error when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column, decimals: int = 1) -> Column:
    """100 * num / den rounded half up; NULL when den is 0."""
    return F.round(F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double")), decimals)


def project_id(event_type: Column | str, description: Column | str) -> Column:
    """Project id of a registration event: its description with every
    ``'Project '`` removed.  NULL on other event types.  Matching is exact,
    so lower-case or hyphenated descriptions pass through unchanged."""
    return F.when(
        _col(event_type) == F.lit("PROJECT_REGISTRATION"),
        F.replace(_col(description), F.lit(PROJECT_PREFIX), F.lit("")),
    )


def _clock_ok(text: Column, start: int) -> Column:
    hh = F.substring(text, start, 2).try_cast("int")
    mm = F.substring(text, start + 3, 2).try_cast("int")
    ss = F.substring(text, start + 6, 2).try_cast("int")
    return (hh <= 23) & (mm <= 59) & (ss <= 59)


def is_datetime_text(text: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real
    date and time; false otherwise, also on NULL."""
    t = _col(text)
    shaped = t.rlike(_DATETIME_TEXT)
    real_date = F.substring(t, 1, 10).try_cast("date").isNotNull()
    return flag(shaped & real_date & _clock_ok(t, 12))


def is_time_text(text: Column | str) -> Column:
    """True when the text is exactly ``HH:mm:ss`` with a valid clock."""
    t = _col(text)
    return flag(t.rlike(_TIME_TEXT) & _clock_ok(t, 1))


def timestamp_format(text: Column | str) -> Column:
    """Classify event-time text as datetime, time_only, invalid or null."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(is_datetime_text(t), F.lit("datetime"))
        .when(is_time_text(t), F.lit("time_only"))
        .otherwise(F.lit("invalid"))
    )


def text_minute_index(text: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of event-time text, or NULL.

    Time-only text counts from 1970-01-01, so it is just ``h * 60 + m``.
    """
    t = _col(text)
    full = (
        F.unix_date(F.substring(t, 1, 10).try_cast("date")).cast("bigint") * MINUTES_PER_DAY
        + F.substring(t, 12, 2).try_cast("bigint") * 60
        + F.substring(t, 15, 2).try_cast("bigint")
    )
    clock = F.substring(t, 1, 2).try_cast("bigint") * 60 + F.substring(t, 4, 2).try_cast("bigint")
    return F.when(is_datetime_text(t), full).when(is_time_text(t), clock)


def timestamp_minute_index(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zone-less timestamp."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * MINUTES_PER_DAY
        + F.hour(t).cast("bigint") * 60
        + F.minute(t).cast("bigint")
    )


def minutes_between_text(start: Column | str, end: Column | str) -> Column:
    """Signed minute boundaries crossed from ``start`` to ``end`` (event-time
    text).  NULL when either side is NULL or not a time.  Time-only text that
    crosses midnight gives a negative value, which the checks report."""
    return text_minute_index(end) - text_minute_index(start)


def minutes_between_timestamps(start: Column | str, end: Column | str) -> Column:
    """Signed minute boundaries crossed between two zone-less timestamps."""
    return timestamp_minute_index(end) - timestamp_minute_index(start)


def parse_event_time(text: Column | str) -> Column:
    """Event-time text as ``timestamp_ntz`` (time-only text on 1970-01-01),
    NULL when it is not a valid time."""
    t = _col(text)
    full = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).try_cast("int"),
        F.substring(t, 6, 2).try_cast("int"),
        F.substring(t, 9, 2).try_cast("int"),
        F.substring(t, 12, 2).try_cast("int"),
        F.substring(t, 15, 2).try_cast("int"),
        F.substring(t, 18, 2).try_cast("int"),
    )
    clock = F.try_make_timestamp_ntz(
        F.lit(1970),
        F.lit(1),
        F.lit(1),
        F.substring(t, 1, 2).try_cast("int"),
        F.substring(t, 4, 2).try_cast("int"),
        F.substring(t, 7, 2).try_cast("int"),
    )
    return F.when(is_datetime_text(t), full).when(is_time_text(t), clock)


def parse_datetime_text(text: Column | str) -> Column:
    """Only full ``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``, else NULL."""
    t = _col(text)
    return F.when(is_datetime_text(t), parse_event_time(t))


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes NULL, so profiles count it as missing."""
    x = _col(c)
    return F.when(~F.isnan(x), x)
