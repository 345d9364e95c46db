"""A training corpus from raw documents: quality, copies, mix, sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``.  All but the
last stage return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from taskpulse.llm.exact_dedup import drop_exact_copies
from taskpulse.llm.mixing import mix_documents
from taskpulse.llm.outliers import drop_low_quality
from taskpulse.llm.packing import pack_documents
from taskpulse.llm.simhash import drop_near_copies
from taskpulse.session import shared_dir


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the plain limits and are no outlier of their source."""
    return drop_low_quality(docs)


def exact(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def near(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The sources mixed to their target weights; documents can repeat."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every piece of every document in a training sequence."""
    return pack_documents(docs)


STAGES = [("quality", quality), ("exact copies", exact), ("near copies", near), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``.

    Every stage's output stays under the shared folder, one folder per run.
    """
    root = f"{shared_dir(spark)}/taskpulse/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
