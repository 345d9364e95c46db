"""Reading the source tables.

Sources are Parquet datasets named after their table under one root folder
(``<root>/task_base.parquet`` and so on, each a file or a folder of files).
Reads are lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from taskpulse.sources.schemas import SOURCE_SCHEMAS


def source_path(root: str, name: str) -> str:
    """Location of a source table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    as_read: bool = False,
) -> DataFrame:
    """Scan one source table.

    By default the table is read with its declared schema, so a missing column
    arrives as NULL and types are fixed.  ``as_read=True`` keeps the types the
    files carry; the schema-drift monitor and the profiler use that.
    """
    reader = spark.read
    if not as_read:
        declared = schema if schema is not None else SOURCE_SCHEMAS.get(name)
        if declared is not None:
            reader = reader.schema(declared)
    return reader.parquet(source_path(root, name))


def read_sources(spark: SparkSession, root: str, names=None, as_read: bool = False) -> dict[str, DataFrame]:
    """All named sources as a dict of lazy DataFrames."""
    names = list(names or SOURCE_SCHEMAS)
    return {n: read_source(spark, root, n, as_read=as_read) for n in names}


def try_read_source(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Scan a source table as it is stored, or None when it cannot be read."""
    try:
        df = spark.read.parquet(source_path(root, name))
        df.schema  # resolves the file listing now
        return df
    except AnalysisException:
        return None
