"""Full moments for task events whose time text lacks the day.

Exports often give only ``HH:mm:ss``.  Events of a task are in order, and its
creation time is known, so each clock time belongs to the earliest day on which
it does not come before the event ahead of it.  The day thus grows by one
wherever the clock runs backwards, starting from the last event with a recorded
day or from the task's creation.

That day count is a running sum, so it composes: a task that holds a large
share of all events is cut into slices, each slice counts on its own, and a
table with one row per slice carries clock and day from one slice to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions.expressions import is_datetime_text, is_time_text, parse_datetime_text
from taskpulse.operators.marts import hot_task_splits, join_per_task, with_slice

RESTORED_EVENT_COLUMNS = ("task_id", "event_sequence", "event_type", "event_timestamp", "event_at", "origin")


def _text_clock(text: Column, start: int) -> Column:
    """Seconds since midnight of the clock time at ``start`` in the text."""
    part = [F.substring(text, start + at, 2).try_cast("int") for at in (0, 3, 6)]
    return part[0] * 3600 + part[1] * 60 + part[2]


def first_insert_times(tasks: DataFrame) -> DataFrame:
    """Earliest creation time of each non-NULL task id that has one."""
    known = tasks.filter(F.col("task_id").isNotNull() & F.col("insert_time").isNotNull())
    return known.groupBy("task_id").agg(F.min("insert_time").alias("_created"))


def restore_event_dates(events: DataFrame, tasks: DataFrame, slices: int | None = None) -> DataFrame:
    """Every staged event with ``event_at`` and its ``origin``.

    * ``recorded``: the time text is a full date and time;
    * ``restored``: it is a clock time and the task has a creation time;
    * ``unknown``: anything else; ``event_at`` is NULL.

    Events of a task follow each other by position (NULL first), then time
    text.  ``slices`` is the number of parts a task with all events would be cut
    into, by default the shuffle partitions; the result does not depend on it.
    """
    slices = slices or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = hot_task_splits(events, slices)
    placed = join_per_task(events, first_insert_times(tasks), [t for t in splits if t is not None], slices)

    text, created = F.col("event_timestamp"), F.col("_created")
    origin = (
        F.when(is_datetime_text(text), F.lit("recorded"))
        .when(is_time_text(text) & created.isNotNull(), F.lit("restored"))
        .otherwise(F.lit("unknown"))
    )
    placed = placed.withColumn("origin", origin)
    recorded, restored = F.col("origin") == "recorded", F.col("origin") == "restored"
    # A creation time between two seconds counts as the later one, since clock times are whole seconds.
    created_clock = F.hour(created) * 3600 + F.minute(created) * 60 + F.ceil(F.extract(F.lit("SECOND"), created)).cast("int")
    placed = placed.withColumns(
        {
            "_clock": F.when(recorded, _text_clock(text, 12)).when(restored, _text_clock(text, 1)),
            "_day": F.when(recorded, F.unix_date(F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))),
            "_first_clock": created_clock,
            "_first_day": F.unix_date(F.to_date(created)),
        }
    )
    sliced = with_slice(placed, splits)

    if splits:
        key = F.struct("event_sequence", "event_timestamp")
        ends = sliced.filter((F.col("_slice") >= 0) & F.col("_clock").isNotNull()).groupBy("task_id", "_slice")
        before = Window.partitionBy("task_id").orderBy("_slice")
        clocks = ends.agg(F.max_by("_clock", key).alias("_end")).select("_slice", F.lag("_end").over(before).alias("_carried_clock"))
        sliced = sliced.join(F.broadcast(clocks), "_slice", "left")  # one row per slice
    else:
        sliced = sliced.withColumn("_carried_clock", F.lit(None).cast("int"))

    in_task = Window.partitionBy("_slice", "task_id").orderBy(F.asc_nulls_first("event_sequence"), F.asc_nulls_first("event_timestamp"))
    up_to_here = in_task.rangeBetween(Window.unboundedPreceding, Window.currentRow)  # equal rows get equal sums
    earlier = F.last("_clock", ignorenulls=True).over(in_task.rowsBetween(Window.unboundedPreceding, -1))
    backwards = restored & (F.col("_clock") < F.coalesce(earlier, "_carried_clock", "_first_clock"))
    counted = sliced.withColumn("_backwards", backwards.cast("int"))
    counted = counted.withColumn("_midnights", F.sum("_backwards").over(up_to_here))
    # The day that the count starts from, as the last recorded day implies it.
    counted = counted.withColumn("_base", F.last(F.col("_day") - F.col("_midnights"), ignorenulls=True).over(up_to_here))

    if splits:
        ends = counted.filter(F.col("_slice") >= 0).groupBy("task_id", "_slice")
        ends = ends.agg(F.sum("_backwards").alias("_sum"), F.max_by("_base", "_midnights").alias("_base"), F.first("_first_day").alias("_first_day"))
        order = Window.partitionBy("task_id").orderBy("_slice")
        ends = ends.withColumn("_total", F.sum("_sum").over(order))
        base = F.last(F.col("_base") + F.col("_sum") - F.col("_total"), ignorenulls=True).over(order)
        ends = ends.withColumn("_end_day", F.coalesce(base, "_first_day") + F.col("_total"))
        days = ends.select("_slice", F.lag("_end_day").over(order).alias("_carried_day"))
        counted = counted.join(F.broadcast(days), "_slice", "left")
    else:
        counted = counted.withColumn("_carried_day", F.lit(None).cast("int"))

    day = F.coalesce("_base", "_carried_day", "_first_day") + F.col("_midnights")
    moment = F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.lit(" "), text).try_cast("timestamp_ntz")
    event_at = F.when(restored, moment).otherwise(parse_datetime_text(text))
    return counted.withColumn("event_at", event_at).select(*RESTORED_EVENT_COLUMNS)
