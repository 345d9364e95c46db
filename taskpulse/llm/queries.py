"""The corpus operators applied to the tables of a source folder."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm import (
    alignment,
    exact_dedup,
    importance,
    mixing,
    outliers,
    packing,
    pseudonyms,
    repeated_bytes,
    repeated_words,
    sharding,
    simhash,
    toxicity,
    warc,
)
from taskpulse.session import shared_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return outliers.judge_quality(_table(spark, source_dir, "documents"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.mark_exact_copies(_table(spark, source_dir, "documents"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, its fingerprint and group of near copies."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the words that the weighted mix takes of it."""
    return mixing.mix_counts(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every piece of every document, its place in a training sequence."""
    return packing.pack_documents(_table(spark, source_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Every document with pseudonyms for personal numbers and dates.  Without
    a ``secret`` of your own, the key is drawn anew and values stay linked
    within this run only."""
    return pseudonyms.pseudonymise(_table(spark, source_dir, "documents"), secret or secrets.token_hex(16))


def without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the bytes removed as repeated and a digest of the rest."""
    kept = repeated_bytes.drop_repeated_bytes(_table(spark, source_dir, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def without_repeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the words removed as repeated and a digest of the rest."""
    kept = repeated_words.drop_repeated_words(_table(spark, source_dir, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document.  Labels of a fifth of the ids are
    never learnt from, so that the scores can be tested on them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, source_dir, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as read back from the web archives it was written to."""
    folder = f"{shared_dir(spark)}/taskpulse/archives-{uuid.uuid4().hex}"
    archives = warc.write_archives(_table(spark, source_dir, "pages"), folder)
    whole = warc.read_chunks(archives, with_data=False).filter("last")
    return whole.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how well it fits the benchmark texts and its place
    among the tenth that is drawn to resemble them."""
    return importance.resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how the tokens of two vocabularies line up."""
    return alignment.align_tokenizers(_table(spark, source_dir, "documents"))


def sharded_documents(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """For every document, its shard and place there; shards are balanced by
    bytes, so adding a shard moves documents between all of them."""
    placed = sharding.place_documents(_table(spark, source_dir, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
