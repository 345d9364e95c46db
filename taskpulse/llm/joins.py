"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one key are spread over.
SALTS = 32
#: Rows of a lookup table that is broadcast, at some hundred bytes each.
BROADCAST_ROWS = 20_000


def join_salted(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join ``rows`` to ``lookup`` (one row per ``key``) on ``key``.

    The rows of a key are dealt over ``salts`` parts by a hash of the whole
    row, and each lookup row is repeated once per part, so a key that holds a
    third of all rows never meets in one task.  A NULL key matches nothing.
    Both sides are shuffled: Spark does not count the repeats when it estimates
    the lookup's size, and would broadcast tables of ``salts`` times its limit.
    """
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(salts)).cast("int")
    repeated = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_part", part).join(repeated.hint("merge"), [key, "_part"], how).drop("_part")


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, lookup_rows: int) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has ``lookup_rows`` rows, one per
    ``key``: by broadcast up to ``BROADCAST_ROWS``, else salted."""
    return rows.join(F.broadcast(lookup), key) if lookup_rows <= BROADCAST_ROWS else join_salted(rows, lookup, key)


def as_rows(docs: DataFrame) -> DataFrame:
    """Every row packed in one column ``row``, so that columns added beside it
    cannot clash with any name in ``docs``; ``select("row.*")`` unpacks it."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def without_ids(docs: DataFrame, id_col: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped.doc_id`` (NULL matches NULL)."""
    own = F.col("row").getField(id_col)
    return as_rows(docs).join(dropped, own.eqNullSafe(dropped["doc_id"]), "left_anti").select("row.*")
