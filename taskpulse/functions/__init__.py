"""Column-level building blocks: parsing, durations, flags and ratios."""

from taskpulse.functions.expressions import (
    KNOWN_EVENT_TYPES,
    flag,
    is_datetime_text,
    is_time_text,
    minutes_between_text,
    minutes_between_timestamps,
    nan_to_null,
    parse_datetime_text,
    parse_event_time,
    percent,
    project_id,
    ratio,
    task_date,
    text_minute_index,
    timestamp_format,
    timestamp_minute_index,
    zero_if_null,
)

__all__ = [
    "KNOWN_EVENT_TYPES",
    "flag",
    "is_datetime_text",
    "is_time_text",
    "minutes_between_text",
    "minutes_between_timestamps",
    "nan_to_null",
    "parse_datetime_text",
    "parse_event_time",
    "percent",
    "project_id",
    "ratio",
    "task_date",
    "text_minute_index",
    "timestamp_format",
    "timestamp_minute_index",
    "zero_if_null",
]
