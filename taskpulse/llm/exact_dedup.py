"""Exact deduplication behind a two-pass Bloom filter.

The first pass sets the bits of every text's hash and keeps the bits that were
set at least twice.  The second pass tests each text against them: a text with
any bit set only once has no copy and passes straight through; only the rest
is shuffled and compared by SHA-256.

The filter has one 64-bit word per slot, and a text sets three bits of one
word.  It is broadcast, and holds at most ``filter_words`` rows of 16 bytes
whatever the size of the corpus.  A fuller filter lets more unique texts into
the exact comparison and never changes the result; raise ``filter_words`` with
the number of texts (about one word for every four).

Texts are equal when identical after lower-casing A-Z only; NULL counts as
empty.  Of equal texts the one with the largest id stays, NULL ids last.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.joins import join_salted
from taskpulse.session import shared_dir

FILTER_WORDS = 1 << 21


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def _word(key: Column, filter_words: int) -> Column:
    return F.pmod(key, F.lit(filter_words))


def _bits(key: Column) -> list[Column]:
    """Three bits of the word, from the upper part of the hash."""
    return [F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(63)).cast("int") for shift in (46, 52, 58)]


def _mask(bits: list[Column]) -> Column:
    one = [F.expr("1L")] * len(bits)
    a, b, c = (F.call_function("shiftleft", o, bit) for o, bit in zip(one, bits))
    return a.bitwiseOR(b).bitwiseOR(c)


def repeated_bits(keys: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """First pass: the bits that at least two rows of ``keys.key`` set, as one
    (``word``, ``mask``) row per word that has any."""
    bits = keys.select(
        _word(F.col("key"), filter_words).alias("word"), F.explode(F.array_distinct(F.array(*_bits(F.col("key"))))).alias("bit")
    )
    twice = bits.groupBy("word", "bit").count().filter("count > 1")
    return twice.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))


def flag_possible_copies(rows: DataFrame, filter_words: int = FILTER_WORDS, seen_twice: DataFrame | None = None) -> DataFrame:
    """Second pass: ``rows`` with ``possible``, false where ``key`` is surely unique."""
    if seen_twice is None:
        seen_twice = repeated_bits(rows.select("key"), filter_words)
    mask = _mask(_bits(F.col("key")))
    return (
        rows.withColumn("word", _word(F.col("key"), filter_words))
        .join(F.broadcast(seen_twice), "word", "left")
        .withColumn("possible", F.coalesce(F.col("mask").bitwiseAND(mask) == mask, F.lit(False)))
        .drop("word", "mask")
    )


def mark_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_words: int = FILTER_WORDS
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id that stays of
    its group), ``group_size``, ``kept`` and ``text_sha256``.

    Rows that repeat both id and text are each marked as kept when their id is
    the one that stays.  Texts are read once; their hashes are stored in the
    shared folder and both passes run over those.
    """
    shared_dir(docs.sparkSession)
    hashed = docs.select(F.col(id_col).alias("doc_id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    hashed = hashed.withColumn("key", F.xxhash64("text_sha256")).checkpoint()
    flagged = flag_possible_copies(hashed, filter_words).drop("key")
    unique = flagged.filter(~F.col("possible")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    possible = flagged.filter("possible").select("doc_id", "text_sha256")
    groups = possible.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    compared = join_salted(possible, groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return unique.unionByName(compared)


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_words: int = FILTER_WORDS
) -> DataFrame:
    """``docs`` with one row for each distinct text, columns unchanged.

    Whole rows of surely unique texts pass without a shuffle.  The others are
    reduced to the row with the largest id per SHA-256, first inside each map
    task, so a text with very many copies costs one row per task.
    """
    # Lower-casing every letter can only merge more texts than A-Z alone, so no copy is missed, and it is faster.
    coarse = F.xxhash64(F.lower(F.coalesce(F.col(text_col), F.lit(""))))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), coarse.alias("key"))
    flagged = flag_possible_copies(rows, filter_words, repeated_bits(docs.select(coarse.alias("key")), filter_words))
    text, order = F.col("row").getField(text_col), F.struct(F.col("row").getField(id_col))
    compared = (
        flagged.filter("possible")
        .groupBy(F.sha2(normalised(text), 256).alias("sha"))
        .agg(F.max_by("row", order).alias("row"))
    )
    return flagged.filter(~F.col("possible")).select("row.*").unionByName(compared.select("row.*"))
