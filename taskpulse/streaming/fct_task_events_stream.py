"""Keep the event fact current while event files arrive.

The event fact depends on the events alone, so one file stream of raw events
feeds one ``foreachBatch``.  For each micro-batch:

1. the new raw rows are stored, bucketed by a hash of the task id and tagged
   with the batch id (overwriting that batch's folders, so a retried batch
   stores them once); the raw store keeps every arrival, so the fact can be
   rebuilt from it;
2. if the batch touches many tasks, the touched buckets are built anew from the
   raw store and written straight to the target, which can be repeated at will;
   if few, the stored fact rows of the touched buckets are read and the new events
   are added with ``add_events_to_fact``: per touched task only the rows at
   or after its earliest new event are re-linked, with the last earlier row
   as their predecessor, so a late event inserted mid-task relinks its
   successor while a task's older history is not recomputed (NULL ids form
   one task, as in the fact);
3. the target keeps the same bucket layout; added content of the touched
   buckets is staged and then swapped in by dynamic partition overwrite, so
   untouched buckets are never rewritten; a marker then records the batch as
   applied and the batch removes its staged copy (markers older than the
   previous batch are removed too, as only the newest batch can be retried).

Adding events is not idempotent, so a retried batch must not add them twice:
a batch whose marker exists is skipped, and a batch whose staged copy was
completely written repeats only the swap from that copy (which gives the same
target however often it runs).  The streaming checkpoint records which files
were processed, so a restart resumes without loss or double counting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskpulse.operators.marts import FCT_TASK_EVENTS_COLUMNS, fct_task_events, link_events, split_for_new_events
from taskpulse.operators.staging import stg_task_events
from taskpulse.sources.schemas import TASK_EVENT_RAW
from taskpulse.streaming.store import (
    bucket_of,
    make_marker,
    path_exists,
    remove_staged,
    stored_raw_schema,
    write_buckets,
)


@dataclass(frozen=True)
class EventStreamLayout:
    """Folders the event stream keeps under one store root."""

    root: str

    @property
    def raw_events(self) -> str:
        return f"{self.root}/raw/task_event_raw"

    @property
    def target(self) -> str:
        return f"{self.root}/fct_task_events"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def applied(self) -> str:
        return f"{self.root}/applied"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


class EventFactStreamWriter:
    """The ``foreachBatch`` function that folds one micro-batch of raw events
    into the bucketed event fact.  Batches that touch more than ``relink_tasks``
    tasks build the touched buckets anew."""

    def __init__(self, layout: EventStreamLayout, buckets: int, relink_tasks: int = 100_000):
        self.layout = layout
        self.buckets = buckets
        self.relink_tasks = relink_tasks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lay = self.layout
        done = f"{lay.applied}/batch={batch_id}"
        staged = f"{lay.staging}/batch={batch_id}"
        if path_exists(spark, done):
            if path_exists(spark, staged):
                remove_staged(spark, staged)
            return
        if not path_exists(spark, f"{staged}/complete"):
            if not self._stage(batch, batch_id, staged):
                make_marker(spark, done)
                self._drop_old_marker(spark, batch_id)
                return
        write_buckets(spark.read.parquet(f"{staged}/content"), lay.target, ["bucket"])
        make_marker(spark, done)
        remove_staged(spark, staged)
        self._drop_old_marker(spark, batch_id)

    def _drop_old_marker(self, spark: SparkSession, batch_id: int) -> None:
        """Only the newest batch can be retried (every earlier one is in the
        checkpoint's commit log), so the marker of two batches back, which
        this stream wrote, is no longer needed."""
        old = f"{self.layout.applied}/batch={batch_id - 2}"
        if batch_id >= 2 and path_exists(spark, old):
            remove_staged(spark, old)

    def _stage(self, batch: DataFrame, batch_id: int, staged: str) -> bool:
        """Store the batch's raw rows and write the new content of the
        touched target buckets to ``staged``; False when nothing is left to swap
        in, as the batch is empty or its buckets were built anew."""
        spark = batch.sparkSession
        lay = self.layout
        tag = F.lit(batch_id).cast("bigint")
        write_buckets(
            batch.withColumn("bucket", bucket_of(F.col("id"), self.buckets)).withColumn("batch_id", tag),
            lay.raw_events,
            ["bucket", "batch_id"],
        )
        raw = spark.read.schema(stored_raw_schema(TASK_EVENT_RAW)).parquet(lay.raw_events)
        arrived = raw.filter(F.col("batch_id") == tag)
        # At most `buckets` + 1 values reach the driver.
        buckets = [r["bucket"] for r in arrived.select("bucket").distinct().collect()]
        if not buckets:
            return False

        new_events = stg_task_events(arrived.drop("bucket", "batch_id"))
        if new_events.select("task_id").distinct().limit(self.relink_tasks + 1).count() > self.relink_tasks:
            events = stg_task_events(raw.filter(F.col("bucket").isin(buckets)))
            write_buckets(self._with_bucket(fct_task_events(events)), lay.target, ["bucket"])
            return False
        if path_exists(spark, lay.target):
            old = spark.read.parquet(lay.target).filter(F.col("bucket").isin(buckets))
            kept, to_link = split_for_new_events(old, new_events)
            # written once, as the linking reads it several times
            to_link.write.mode("overwrite").parquet(f"{staged}/to_link")
            linked = link_events(spark.read.parquet(f"{staged}/to_link"))
            content = kept.unionByName(linked)
        else:
            content = fct_task_events(new_events)
        self._with_bucket(content).write.mode("overwrite").parquet(f"{staged}/content")
        make_marker(spark, f"{staged}/complete")
        return True

    def _with_bucket(self, fact: DataFrame) -> DataFrame:
        return fact.select(*FCT_TASK_EVENTS_COLUMNS, bucket_of(F.col("task_id"), self.buckets).alias("bucket"))


def start_fct_task_events_stream(
    spark: SparkSession,
    events_dir: str,
    store_root: str,
    buckets: int = 64,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that keeps ``<store_root>/fct_task_events`` current.

    With ``available_now`` the query processes every file present at start
    and stops (a scheduled run); otherwise it triggers every
    ``processing_time``.  Keep ``buckets`` fixed for the life of a store.
    """
    layout = EventStreamLayout(store_root.rstrip("/"))
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    writer = (
        spark.readStream.schema(TASK_EVENT_RAW)
        .options(**opts)
        .parquet(events_dir)
        .writeStream.foreachBatch(EventFactStreamWriter(layout, buckets))
        .option("checkpointLocation", layout.checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_event_stream_target(spark: SparkSession, store_root: str) -> DataFrame:
    """The event fact kept by the stream, in fact column order."""
    return spark.read.parquet(EventStreamLayout(store_root.rstrip("/")).target).select(*FCT_TASK_EVENTS_COLUMNS)
