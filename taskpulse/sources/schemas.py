"""Explicit schemas of the raw source tables.

Every field is nullable: the exports are not cleaned, keyed or typed beyond
what Parquet holds, and the models keep NULL keys and repeated rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TASK_BASE = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("insert_time", TimestampNTZType()),
    ("task_submission_count", IntegerType()),
    ("task_acquire_count", IntegerType()),
    ("estimated_task_time", DoubleType()),
    ("reviewed_by_rater_in_feedback_portal", BooleanType()),
)

TASK_EVENT_RAW = _schema(
    ("id", LongType()),
    ("ix0", IntegerType()),
    ("type", StringType()),
    ("timestamp", StringType()),
    ("description", StringType()),
    ("additional_description", StringType()),
)

WORKER_BASE = _schema(
    ("id", LongType()),
    ("type", StringType()),
    ("ix0", IntegerType()),
    ("hire_timestamp", TimestampNTZType()),
    ("fire_timestamp", TimestampNTZType()),
    ("exam_batch_id", LongType()),
    ("fire_reason", StringType()),
)

#: The calendar columns the models and metrics rely on.  A calendar may carry
#: more (day_name, is_weekend, ...); they pass through untouched.
DIM_DATES = _schema(
    ("date", DateType()),
    ("year", IntegerType()),
    ("quarter", IntegerType()),
    ("month", IntegerType()),
    ("week", IntegerType()),
    ("day_of_week", IntegerType()),
    ("year_month", StringType()),
    ("billing_month", StringType()),
    ("is_ytd", BooleanType()),
    ("is_qtd", BooleanType()),
    ("age_days", IntegerType()),
)

#: Source tables by name, with the schema each is read with.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "task_base": TASK_BASE,
    "task_event_raw": TASK_EVENT_RAW,
    "worker_base": WORKER_BASE,
    "dim_dates": DIM_DATES,
}

#: Declared grain of each source table.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "task_base": ("id",),
    "task_event_raw": ("id", "ix0", "type"),
    "worker_base": ("id", "ix0"),
    "dim_dates": ("date",),
}


def expected_columns(schema: StructType) -> list[tuple[str, str]]:
    """(name, Spark SQL type name) pairs of a schema, in order."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
