"""Stored tables whose partitions are replaced one at a time.

Each load writes only the partitions that it changes, to a folder of its own
(``<root>/load=000002/task_date=2025-12-01/...``).  A partition's content is
what the newest complete load with a folder for it wrote, so all other
partitions keep their files, a failed load changes nothing, and an empty folder
stands for a partition without rows.  Older folders stay for running readers;
removing them is up to the operator of the storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.operators.sinks import file_system

_LOAD_PREFIX = "load="
_NULL_NAME = "__HIVE_DEFAULT_PARTITION__"


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``."""
    fs, folder = file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def current_folders(spark: SparkSession, root: str) -> dict[dt.date | None, str]:
    """The folder of each day that has rows, NULL included."""
    newest: dict[dt.date | None, str] = {}
    for load in _children(spark, root):
        names = _children(spark, f"{root}/{load}") if load.startswith(_LOAD_PREFIX) else []
        if "_SUCCESS" in names:
            for name in names:
                if "=" in name:
                    value = name.split("=", 1)[1]
                    newest[None if value == _NULL_NAME else dt.date.fromisoformat(value)] = f"{root}/{load}/{name}"
    return {day: path for day, path in newest.items() if _children(spark, path)}


def read_days(spark: SparkSession, root: str, by: str, days: Collection[dt.date | None] | None = None) -> DataFrame | None:
    """The stored rows, of ``days`` only if given; None if there are none."""
    paths = [path for day, path in current_folders(spark, root).items() if days is None or day in days]
    if not paths:
        return None
    stored = spark.read.option("basePath", root).parquet(*sorted(paths))
    return stored.drop(_LOAD_PREFIX[:-1]).withColumn(by, F.col(by).cast("date"))


def on_days(day: Column, days: Collection[dt.date | None]) -> Column:
    """Whether ``day`` is one of ``days``, which may hold None for NULL."""
    known = [d for d in days if d is not None]
    found = F.coalesce(day.isin(known), F.lit(False)) if known else F.lit(False)
    return found | day.isNull() if None in days else found


def replace_days(
    df: DataFrame, root: str, by: str, days: Collection[dt.date | None], cluster_by: Sequence[str] = ()
) -> str:
    """Make ``df`` the whole content of ``days``; other days keep their files.
    ``df`` must hold no other days.  Days without rows become empty."""
    spark = df.sparkSession
    taken = [int(name[len(_LOAD_PREFIX) :]) for name in _children(spark, root) if name.startswith(_LOAD_PREFIX)]
    path = f"{root}/{_LOAD_PREFIX}{max(taken, default=0) + 1:06d}"
    for day in days:
        fs, folder = file_system(spark, f"{path}/{by}={day or _NULL_NAME}")
        fs.mkdirs(folder)
    rows = df.hint("rebalance", by).sortWithinPartitions(by, *cluster_by)
    rows.write.mode("append").partitionBy(by).parquet(path)
    return path
