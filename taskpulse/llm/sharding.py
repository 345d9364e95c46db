"""Shards of near equal size by minimax contiguous partition.

Rows with equal texts are one group that stays in one shard.  Groups stand in
the order of their text's hash, and the shards are runs of that order.  A
binary search finds the smallest capacity with which a greedy pass, which
fills one shard after the other, needs no more than the wanted number; the
order is cut where that pass changes shards.

The search runs over sums of hash ranges.  Where a cut could fall inside a
range, and only there, the range is divided further, until every possible cut
lies between two groups.  So the result is exact, and what reaches the driver
at a time is some ten thousand sums whatever the number of documents.

A group larger than a fair share would leave other shards empty, so it gets a
shard of its own first, and the rest is divided among the remaining shards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.session import shared_dir

#: Each division splits a hash range in this power of two.
DIVIDE_BITS = 9
#: Rows that are numbered in one task.
NUMBERED_ROWS = 100_000


@dataclass(frozen=True)
class Cuts:
    """``last``: the last key of every shard but the final one of the runs;
    ``own``: keys whose group has a shard of its own, after the runs."""

    last: list[int]
    own: list[int]


def text_key(text: Column) -> Column:
    """Hash that orders the groups; NULL counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_bytes(text: Column) -> Column:
    """Bytes of the text in UTF-8 and one for its end, so that no row is free."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def greedy_ends(ends: list[int], whole: list[bool], capacity: int, shards: int, divisible: bool) -> list[int]:
    """Where each shard ends when shards are filled up to ``capacity`` in turn.

    ``ends`` are the running sums of the ranges.  A range that is not ``whole``
    holds several groups; if ``divisible``, a cut may fall anywhere in it.
    """
    at, found = 0, []
    for _ in range(shards):
        reach = min(at + capacity, ends[-1])
        i = bisect_right(ends, reach)
        at = reach if divisible and i < len(ends) and not whole[i] else (ends[i - 1] if i else 0)
        found.append(at)
    return found


def smallest_capacity(ends: list[int], whole: list[bool], shards: int, divisible: bool) -> int:
    """The smallest capacity with which ``shards`` shards hold everything."""
    low, high = 0, ends[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(ends, whole, middle, shards, divisible)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def find_cuts(groups: DataFrame, shards: int) -> Cuts:
    """Cut ``groups`` (``key``, ``size``; one row per key) into ``shards`` runs."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    left = groups.agg(F.sum("size").alias("size")).first()["size"] or 0
    own: list[int] = []
    for row in groups.orderBy(F.desc("size"), "key").limit(shards - 1).collect():
        if row["size"] * (shards - len(own)) <= left:
            break
        own.append(row["key"])
        left -= row["size"]
    if not left:
        return Cuts([], own)

    runs = shards - len(own)
    shift = 64
    rest = groups.filter(~F.col("key").isin(own)) if own else groups
    ranges: list[tuple[int, int, int]] = []  # first key, last key, size
    divide = F.lit(True)
    while True:
        shift = max(shift - DIVIDE_BITS, 0)
        found = rest.filter(divide).groupBy(F.shiftright("key", shift)).agg(F.min("key"), F.max("key"), F.sum("size"))
        ranges = sorted(ranges + [tuple(r)[1:] for r in found.collect()])
        ends, total = [], 0
        for _, _, size in ranges:
            total += size
            ends.append(total)
        whole = [first == last for first, last, _ in ranges]
        # The true ends lie between those of the two searches, as ranges can be cut somewhere, but not anywhere.
        least, most = (smallest_capacity(ends, whole, runs, divisible) for divisible in (True, False))
        from_ends, to_ends = greedy_ends(ends, whole, least, runs, False), greedy_ends(ends, whole, most, runs, True)
        # One span of ranges for each cut, so that the filter stays short however many ranges lie in it.
        spans = []
        for low, high in zip(from_ends[:-1], to_ends[:-1]):
            found_in = [i for i in range(bisect_right(ends, low), min(bisect_left(ends, high) + 1, len(ends))) if not whole[i]]
            if found_in:
                spans.append((found_in[0], found_in[-1]))
        if not spans:
            last = [ranges[bisect_left(ends, end)][1] for end in greedy_ends(ends, whole, most, runs, False)[:-1]]
            return Cuts(last, own)
        divide = F.lit(False)
        for first, last in spans:
            divide = divide | F.col("key").between(ranges[first][0], ranges[last][1])
        unsure = {i for first, last in spans for i in range(first, last + 1)}
        ranges = [r for i, r in enumerate(ranges) if i not in unsure]


def shard_of(key: Column, cuts: Cuts) -> Column:
    """The shard of a text's key."""
    shard = F.lit(0)
    for last in cuts.last:
        shard = shard + (key > last).cast("int")
    for i, own in enumerate(cuts.own):
        shard = F.when(key == own, F.lit(len(cuts.last) + 1 + i)).otherwise(shard)
    return shard.cast("int")


def plan_shards(docs: DataFrame, shards: int, text_col: str = "text") -> Cuts:
    """The cuts for the texts of ``docs``."""
    shared_dir(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    sized = docs.select(text_key(text).alias("key"), text_bytes(text).alias("size"))
    return find_cuts(sized.groupBy("key").agg(F.sum("size").alias("size")).checkpoint(), shards)


def write_shards(docs: DataFrame, path: str, shards: int, text_col: str = "text") -> Cuts:
    """Store ``docs``, all columns, in one folder per shard.

    The shard follows from the text alone, so it needs no join, and equal texts
    lie in one folder.  ``docs`` must not have a column named ``shard``.
    """
    cuts = plan_shards(docs, shards, text_col)
    placed = docs.withColumn("shard", shard_of(text_key(F.col(f"`{text_col}`")), cuts))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return cuts


def place_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, its place in the shard from 0 without gaps.

    NULL texts count as empty and form one group with empty ones.  Repeated ids
    and NULL ids are placed like all others.  Slots follow a hash of id and
    text, so a rerun gives the same; of fully equal rows, either may come first.
    """
    shared_dir(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    sized = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        text_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        text_key(text).alias("key"),
    ).checkpoint()
    cuts = find_cuts(sized.groupBy("key").agg(F.sum("size").alias("size")).checkpoint(), shards)

    parts = sized.count() // NUMBERED_ROWS + 1
    chance = F.xxhash64("doc_id", "key")
    placed = sized.withColumns({"shard": shard_of(F.col("key"), cuts), "part": F.pmod(chance, F.lit(parts))})
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    at = F.row_number().over(Window.partitionBy("shard", "part").orderBy(chance, "doc_id", "key"))
    numbered = placed.withColumn("at", at).join(counts.select("shard", "part", before.alias("before")), ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("at") - 1).alias("slot"))
