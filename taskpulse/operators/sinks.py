"""Storing models: views, versioned tables, layouts and incremental loads.

Tables are stored as a series of immutable versions under one root
(``<root>/version-000001``, ``version-000002`` ...).  A run writes a new
version and readers take the newest complete one, so a rerun replaces the
table without ever overwriting files that a running reader (or the same job)
is reading, and a failed write leaves the previous version in place.
Old versions are kept; retention is up to the operator of the storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_PREFIX = "version-"


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model as a temporary view without storing it."""
    df.createOrReplaceTempView(name)
    return df


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions stored under ``root`` (those with a success marker)."""
    fs, hroot = file_system(spark, root)
    if not fs.exists(hroot):
        return []
    versions = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(_VERSION_PREFIX) :]))
    return sorted(versions)


def _all_version_numbers(spark: SparkSession, root: str) -> list[int]:
    fs, hroot = file_system(spark, root)
    if not fs.exists(hroot):
        return []
    return sorted(
        int(s.getPath().getName()[len(_VERSION_PREFIX) :])
        for s in fs.listStatus(hroot)
        if s.getPath().getName().startswith(_VERSION_PREFIX)
    )


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version, or None for a new table."""
    versions = list_versions(spark, root)
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{versions[-1]:06d}" if versions else None


def read_table(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest version of a stored table, or None when none exists."""
    path = latest_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_version(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    files: int | None = None,
) -> str:
    """Write ``df`` as the next version of the table at ``root``.

    ``partition_by`` lays files out in one folder per value, so filters on
    those columns prune whole folders.  ``cluster_by`` sorts rows inside each
    file, so Parquet row-group statistics skip data on those columns.  Rows
    are shuffled with a rebalance on the partition columns: adaptive
    execution sizes the write tasks from the actual data, splitting a large
    partition value over several tasks and merging small ones, so each folder
    gets a few well-sized files without a separate sampling pass.  With
    ``cluster_by`` alone, rows are range partitioned on it, so every file holds
    its own key range; a frequent key spreads over several files.
    """
    spark = df.sparkSession
    taken = _all_version_numbers(spark, root)
    path = f"{root.rstrip('/')}/{_VERSION_PREFIX}{(taken[-1] + 1 if taken else 1):06d}"
    out = df
    if partition_by or cluster_by:
        order = [F.col(c).asc_nulls_first() for c in (*partition_by, *cluster_by)]
        if partition_by:
            out = out.hint("rebalance", *partition_by)
        else:
            out = out.repartitionByRange(*([files] if files else []), *order, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
        out = out.sortWithinPartitions(*order)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize_table(df: DataFrame, root: str) -> DataFrame:
    """Rebuild a table in full: write a new version and read it back."""
    path = write_version(df, root)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, root: str, by: Sequence[str]) -> str:
    """Store a new version laid out in one folder per value of ``by``."""
    return write_version(df, root, partition_by=by)


def write_clustered(df: DataFrame, root: str, by: Sequence[str], files: int | None = None) -> str:
    """Store a new version with rows clustered (range partitioned and
    sorted) by ``by``."""
    return write_version(df, root, cluster_by=by, files=files)


def file_key_ranges(spark: SparkSession, path: str, key: str) -> DataFrame:
    """One row per stored file: its name, rows, rows without ``key``, and the
    smallest and largest ``key`` in it."""
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys"), F.min(key).alias("first_key"), F.max(key).alias("last_key")
    )


def split_upsert_candidates(candidates: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split candidate rows into (accepted, quarantined).

    A candidate is quarantined when its key is NULL or appears more than once
    among the candidates, since an upsert by that key would be ambiguous.
    """
    # Rows without a key are known to be rejected; in the join they would all meet in one partition.
    keyed = candidates.filter(F.col(key).isNotNull())
    counted = keyed.join(keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")), on=key)
    accepted = counted.filter(F.col("_n") == 1).select(*candidates.columns)
    repeated = counted.filter(F.col("_n") > 1).select(*candidates.columns)
    return accepted, repeated.unionByName(candidates.filter(F.col(key).isNull()))


def merge_upsert(target: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Replace every target row whose key matches an update and insert the
    other updates.  ``updates`` must hold each key at most once (see
    :func:`split_upsert_candidates`)."""
    if target is None:
        return updates
    kept = target.join(updates.select(key), on=key, how="left_anti")
    return kept.select(*updates.columns).unionByName(updates)
