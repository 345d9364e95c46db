"""Mixing sources to target weights with an exact splitting tree.

Each source's documents are dealt to hashed blocks, a random permutation of the
source.  A source's target is met by taking all its blocks as often as the
target holds the source, then blocks in order until the rest is met; the last
block is cut at a document.  The number of blocks that each output shard gets
from each source is drawn by a tree: a node splits its exact block quotas
between its halves by a multivariate hypergeometric draw, down to the shards.
Every shard then takes its own run of the source's permuted draws and shuffles
its documents locally.

Only one total per source reaches the driver, where the targets and the tree
are computed; the texts move once, to their shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.joins import as_rows
from taskpulse.operators.sizing import broadcast_if_small
from taskpulse.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating; NULL comes last.
WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
BLOCKS = 1024
#: Totals of at most so many sources fit the driver; more raise an error.
MAX_SOURCES = 200_000


@dataclass
class Mix:
    """``totals``: ``key``, ``source_size`` and ``target`` of each source.
    ``draws``: for each ``key`` and ``block``, an array of (``shard``,
    ``copy``, ``cut``); a draw takes the block's documents up to ``cut``."""

    totals: DataFrame
    draws: DataFrame


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """The source's name, or for NULL a key that sorts after all names."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _place(doc_id: Column, seed: int) -> Column:
    """Position of a document in its source's permutation: block and cut."""
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(BLOCKS * BLOCKS)).cast("int")


def targets(sizes: list[float], weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, most: float = MAX_REPEATS) -> list[float]:
    """Words to take from each source: ``share`` of all by weight, at most
    ``most`` times a source's size, the excess dealt again by weight."""
    caps = np.asarray(sizes, float) * most
    weight = np.resize(np.asarray(weights, float), len(sizes))
    out, full = np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    while not full.all():
        rest = max(share * sum(sizes) - caps[full].sum(), 0.0)
        out = np.where(full, caps, rest * weight / weight[~full].sum())
        over = ~full & (out >= caps)
        if not over.any():
            break
        full |= over
        out = np.where(full, caps, out)
    return out.tolist()


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Block quotas of each shard; they add up to ``quotas`` exactly."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return split_quotas(taken, left, rng) + split_quotas(quotas - taken, shards - left, rng)


def plan_mix(sized: DataFrame, shards: int, weights: tuple[float, ...] = WEIGHTS, seed: int = 11) -> Mix:
    """Plan the mix of ``sized`` (``key``, ``place``, ``size``)."""
    spark = sized.sparkSession
    found = sorted((r["key"], r["words"]) for r in sized.groupBy("key").agg(F.sum("size").alias("words")).limit(MAX_SOURCES + 1).collect())
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    wanted = targets([words for _, words in found], weights)
    whole = [int(t // s) if s else 0 for (_, s), t in zip(found, wanted)]
    totals = spark.createDataFrame(
        [(k, s, t, w, t - w * s) for (k, s), t, w in zip(found, wanted, whole)],
        "key string, source_size long, target double, whole int, rest double",
    )

    # The rest of a target is met by a prefix of the permutation, found from the blocks and then inside one block.
    block, cut = F.floor(F.col("place") / BLOCKS).cast("int"), (F.col("place") % BLOCKS).cast("int")
    sums = sized.groupBy("key", block.alias("block")).agg(F.sum("size").alias("words")).join(totals, "key")
    order = Window.partitionBy("key").orderBy("block")
    sums = sums.withColumn("before", F.sum("words").over(order) - F.col("words")).checkpoint()
    edge = sums.filter("before < rest and before + words >= rest")
    inside = sized.withColumn("block", block).join(edge.select("key", "block", "before", "rest"), ["key", "block"])
    inside = inside.groupBy("key", "block", "before", "rest", cut.alias("cut")).agg(F.sum("size").alias("words"))
    reached = F.col("before") + F.sum("words").over(Window.partitionBy("key").orderBy("cut"))
    miss = F.abs(F.col("rest") - F.col("reached"))
    ends = inside.withColumn("reached", reached).groupBy("key", "block").agg(
        F.min(F.struct(miss.alias("miss"), "cut")).alias("best"), F.first(F.col("rest") - F.col("before")).alias("none")
    )
    ends = ends.select("key", "block", F.when(F.col("best.miss") <= F.col("none"), F.col("best.cut")).otherwise(-1).alias("end"))

    all_copies = F.expr("transform(sequence(0, whole), c -> struct(c as copy, if(c < whole, %d, part) as cut))" % (BLOCKS - 1))
    part = F.when(F.col("before") + F.col("words") < F.col("rest"), BLOCKS - 1).otherwise(F.coalesce("end", F.lit(-1)))
    draws = sums.join(ends, ["key", "block"], "left").withColumn("part", part).select("key", "block", F.inline(all_copies))
    by_chance = Window.partitionBy("key").orderBy(F.xxhash64("block", "copy", F.lit(seed)), "block", "copy")
    draws = draws.filter("cut >= 0").withColumn("rank", F.row_number().over(by_chance) - 1).checkpoint()

    counts = {r["key"]: r["count"] for r in draws.groupBy("key").count().collect()}
    keys = sorted(counts)
    tree = split_quotas(np.array([counts[k] for k in keys], np.int64), shards, np.random.default_rng(seed)) if keys else []
    ends_at = np.cumsum(tree, axis=0) if keys else np.zeros((0, 0), int)
    runs = spark.createDataFrame([(k, ends_at[:, i].tolist()) for i, k in enumerate(keys)], "key string, ends array<long>")
    shard = F.expr("size(filter(ends, e -> e <= rank))")
    dealt = draws.join(runs, "key").withColumn("shard", shard)
    return Mix(totals, dealt.groupBy("key", "block").agg(F.collect_list(F.struct("shard", "copy", "cut")).alias("draws")))


def _with_draws(rows: DataFrame, mix: Mix) -> DataFrame:
    """Add ``taken``: the draws that take each row (``key``, ``place``)."""
    draws = broadcast_if_small(mix.draws, BLOCKS * 256)
    rows = rows.withColumn("block", F.floor(F.col("place") / BLOCKS).cast("int")).join(draws, ["key", "block"], "left")
    return rows.withColumn("taken", F.expr(f"coalesce(filter(draws, d -> d.cut >= place % {BLOCKS}), array())")).drop("draws", "block")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    shared_dir(docs.sparkSession)
    return docs.select(
        F.col(id_col).alias("doc_id"), _key(F.col(source_col)).alias("key"), _place(F.col(id_col), seed).alias("place"), n_words(F.col(text_col)).alias("size")
    ).checkpoint()


def _shards(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def mix_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", shards: int | None = None, seed: int = 11) -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` in words, the size and
    target of its source, ``taken``, the words that the mix takes of it, and
    ``shards``, the output shard of each time that it is taken.

    NULL texts have size zero; NULL sources form one source.  A row is taken
    whole, at most twice.
    """
    sized = _sized(docs, id_col, text_col, source_col, seed)
    mix = plan_mix(sized, shards or _shards(docs), seed=seed)
    return _with_draws(sized, mix).join(F.broadcast(mix.totals), "key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("taken")).alias("taken"), F.col("taken.shard").alias("shards")
    )


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", shards: int | None = None, seed: int = 11) -> DataFrame:
    """The mixed corpus: rows of ``docs`` in training order, columns unchanged,
    one partition per output shard; a row that is taken twice appears twice."""
    shards = shards or _shards(docs)
    mix = plan_mix(_sized(docs, id_col, text_col, source_col, seed), shards, seed=seed)
    row = F.col("row")
    rows = as_rows(docs).withColumns({"key": _key(row.getField(source_col)), "place": _place(row.getField(id_col), seed)})
    drawn = _with_draws(rows, mix).select("row", "place", F.inline("taken"))
    return (
        drawn.repartitionByRange(shards, "shard", F.xxhash64("place", "copy"))
        .sortWithinPartitions("shard", F.xxhash64("place", "copy", F.lit(seed)))
        .select("row.*")
    )
