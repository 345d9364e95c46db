"""Bucketed parquet stores shared by the streaming loads.

Raw rows and targets are kept in folders partitioned by a hash bucket of the
task id, so a micro-batch reads and rewrites only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

NULL_BUCKET = -1


def bucket_of(task_id: Column, buckets: int) -> Column:
    """Hash bucket of a task id; NULL ids get a bucket of their own."""
    return F.when(task_id.isNull(), F.lit(NULL_BUCKET)).otherwise(F.pmod(F.xxhash64(task_id), F.lit(buckets)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system the session writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder or marker that the stream wrote itself, once
    it is no longer needed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create the empty folder ``path``, a marker that a step has finished."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def write_buckets(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for.

    Rows are gathered by partition value with a rebalance hint, so adaptive
    execution splits a partition value that holds a large share of the rows
    over several writer tasks instead of one."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def stored_raw_schema(base: StructType) -> StructType:
    """Schema of a raw store: the source columns, the bucket and the batch id."""
    return StructType(list(base.fields) + [StructField("bucket", IntegerType()), StructField("batch_id", LongType())])
