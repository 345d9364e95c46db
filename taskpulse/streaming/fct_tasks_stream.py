"""Keep the task fact current while task and event files arrive.

Both raw tables are read as file streams and unioned into one stream, so a
single ``foreachBatch`` sees every arrival in order and the target is never
written by two queries at once.  For each micro-batch:

1. the new raw rows are stored, bucketed by a hash of the task id and tagged
   with the batch id (overwriting that batch's folders, so a retried batch
   stores them once);
2. the task ids the batch touches, as task id or event id, are rebuilt from
   every raw row stored so far, read only from the touched buckets; touched
   ids whose events match no stored task are skipped, since they add no
   rows, so the stored events of a damaged id are never re-read;
3. the rebuilt rows, and nothing else, are written to a folder of the batch.

A large batch that holds a good part of all stored rows touches most tasks; it
builds the whole fact anew from the raw rows, as a new base (see below), which
costs less than to pick and later merge the touched ones.

So a batch writes in proportion to the rows it touches.  Readers merge: of each
task id, the rows that the newest batch wrote count.  Every so many batches the
merged rows are stored as a new base, which readers start from.  A batch that is
retried writes its own folder again, and readers take no folder that is not
complete.  Older folders stay for running readers; removing them is up to the
operator of the storage.

A task row with a NULL id can match no event, so it is added once, as it
arrives, and rows without an id are never merged.  The streaming checkpoint records which files were
processed, so a restart resumes without loss or double counting, and late
events for old tasks or events that arrive before their task are reflected
when they (or the task) arrive.  Events of ids with no task never add rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskpulse.operators.marts import FCT_TASKS_COLUMNS, fct_tasks
from taskpulse.operators.sinks import file_system
from taskpulse.operators.staging import stg_task_events, stg_tasks
from taskpulse.plans.loads import fact_of
from taskpulse.sources.schemas import TASK_BASE, TASK_EVENT_RAW
from taskpulse.streaming.store import bucket_of, path_exists, stored_raw_schema, write_buckets

@dataclass(frozen=True)
class StreamLayout:
    """Folders the stream keeps under one store root."""

    root: str

    @property
    def raw_tasks(self) -> str:
        return f"{self.root}/raw/task_base"

    @property
    def raw_events(self) -> str:
        return f"{self.root}/raw/task_event_raw"

    @property
    def changes(self) -> str:
        """One folder per batch with the rows it rebuilt."""
        return f"{self.root}/fct_tasks/changes"

    @property
    def bases(self) -> str:
        """The merged rows up to a batch, one folder per merge."""
        return f"{self.root}/fct_tasks/bases"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


class FactStreamWriter:
    """The ``foreachBatch`` function that folds one micro-batch into the task
    fact, and stores a new base after every ``merge_every`` batches.  A batch of
    more than ``rebuild_rows`` rows and a tenth of all stored ones builds the
    whole fact anew."""

    def __init__(self, layout: StreamLayout, buckets: int, merge_every: int = 50, rebuild_rows: int = 1_000_000):
        self.layout = layout
        self.buckets = buckets
        self.merge_every = merge_every
        self.rebuild_rows = rebuild_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lay = self.layout
        tag = F.lit(batch_id).cast("bigint")

        tasks = batch.filter(F.col("_source") == "task").select("task.*")
        events = batch.filter(F.col("_source") == "event").select("event.*")
        write_buckets(
            tasks.withColumn("bucket", bucket_of(F.col("id"), self.buckets)).withColumn("batch_id", tag),
            lay.raw_tasks,
            ["bucket", "batch_id"],
        )
        write_buckets(
            events.withColumn("bucket", bucket_of(F.col("id"), self.buckets)).withColumn("batch_id", tag),
            lay.raw_events,
            ["bucket", "batch_id"],
        )

        raw_tasks = spark.read.schema(stored_raw_schema(TASK_BASE)).parquet(lay.raw_tasks)
        raw_events = spark.read.schema(stored_raw_schema(TASK_EVENT_RAW)).parquet(lay.raw_events)
        this_tasks = raw_tasks.filter(F.col("batch_id") == tag)
        this_events = raw_events.filter(F.col("batch_id") == tag)

        arrived = this_tasks.count() + this_events.count()
        if arrived > self.rebuild_rows and arrived * 10 > raw_tasks.count() + raw_events.count():
            whole = fct_tasks(stg_tasks(raw_tasks), stg_task_events(raw_events))
            whole.write.mode("overwrite").parquet(f"{lay.bases}/through={batch_id}")
            return

        touched = (
            this_tasks.select("id", "bucket")
            .unionByName(this_events.select("id", "bucket"))
            .filter(F.col("id").isNotNull())
            .distinct()
        )
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]

        # Events of an id without a stored task row (however many it carries) add no rows.
        keyed_tasks = raw_tasks.filter(F.col("bucket").isin(buckets)).join(touched.select("id"), on="id", how="left_semi")
        keyed_events = raw_events.filter(F.col("bucket").isin(buckets))
        rebuilt = fact_of(stg_tasks(keyed_tasks), stg_task_events(keyed_events))
        no_events = spark.createDataFrame([], TASK_EVENT_RAW)
        null_rows = fct_tasks(stg_tasks(this_tasks.filter(F.col("id").isNull())), stg_task_events(no_events), [])
        rebuilt.unionByName(null_rows).write.mode("overwrite").parquet(f"{lay.changes}/batch={batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            merge_changes(spark, lay.root)


def _complete(spark: SparkSession, path: str) -> dict[int, str]:
    """The completely written folders ``<name>=<number>`` in ``path``, by number."""
    fs, folder = file_system(spark, path)
    found = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    paths = {int(p.getName().split("=")[1]): f"{path}/{p.getName()}" for p in found}
    return {number: p for number, p in sorted(paths.items()) if path_exists(spark, f"{p}/_SUCCESS")}


def merge_changes(spark: SparkSession, store_root: str) -> None:
    """Store the current task fact as a new base, so that readers merge less,
    unless there is one for the newest batch."""
    layout = StreamLayout(store_root.rstrip("/"))
    newest = max(_complete(spark, layout.changes), default=-1)
    if newest > max(_complete(spark, layout.bases), default=-1):
        read_stream_target(spark, store_root).write.mode("overwrite").parquet(f"{layout.bases}/through={newest}")


def arrivals(spark: SparkSession, tasks_dir: str, events_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Task and event file streams unioned into one stream of tagged rows."""
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    tasks = spark.readStream.schema(TASK_BASE).options(**opts).parquet(tasks_dir)
    events = spark.readStream.schema(TASK_EVENT_RAW).options(**opts).parquet(events_dir)
    task_struct = F.struct(*[F.col(c) for c in tasks.columns])
    event_struct = F.struct(*[F.col(c) for c in events.columns])
    return tasks.select(
        F.lit("task").alias("_source"),
        task_struct.alias("task"),
        F.lit(None).cast(TASK_EVENT_RAW).alias("event"),
    ).unionByName(
        events.select(
            F.lit("event").alias("_source"),
            F.lit(None).cast(TASK_BASE).alias("task"),
            event_struct.alias("event"),
        )
    )


def start_fct_tasks_stream(
    spark: SparkSession,
    tasks_dir: str,
    events_dir: str,
    store_root: str,
    buckets: int = 64,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    merge_every: int = 50,
) -> StreamingQuery:
    """Start the stream that keeps ``<store_root>/fct_tasks`` current.

    With ``available_now`` the query processes every file present at start
    and stops (a scheduled run); otherwise it triggers every
    ``processing_time``.  Keep ``buckets`` fixed for the life of a store.
    """
    layout = StreamLayout(store_root.rstrip("/"))
    writer = (
        arrivals(spark, tasks_dir, events_dir, max_files_per_trigger)
        .writeStream.foreachBatch(FactStreamWriter(layout, buckets, merge_every))
        .option("checkpointLocation", layout.checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_target(spark: SparkSession, store_root: str) -> DataFrame:
    """The task fact kept by the stream, in fact column order."""
    layout = StreamLayout(store_root.rstrip("/"))
    bases, changes = _complete(spark, layout.bases), _complete(spark, layout.changes)
    through = max(bases, default=-1)
    if through >= 0:
        changes = {through: bases[through], **{n: path for n, path in changes.items() if n > through}}
    if not changes:
        raise FileNotFoundError(f"the stream has stored nothing under {store_root}")
    if len(changes) == 1:
        return spark.read.parquet(*changes.values()).select(*FCT_TASKS_COLUMNS)
    parts = [spark.read.parquet(path).withColumn("_batch", F.lit(n)) for n, path in changes.items()]
    rows = reduce(DataFrame.unionByName, parts)
    newest = F.max("_batch").over(Window.partitionBy("task_id"))
    merged = rows.filter(F.col("task_id").isNotNull()).withColumn("_newest", newest).filter(F.col("_batch") == F.col("_newest"))
    return merged.drop("_newest").unionByName(rows.filter(F.col("task_id").isNull())).select(*FCT_TASKS_COLUMNS)
