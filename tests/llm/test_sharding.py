"""Shards against an exhaustive search for the smallest capacity."""

from __future__ import annotations

import os
import random
import zlib

from pyspark.sql import functions as F

from taskpulse.llm.sharding import find_cuts, place_documents, text_key, write_shards


def smallest(sizes, shards):
    """Smallest capacity that lets ``shards`` runs hold ``sizes``, by trying all cuts."""
    total = [0]
    for size in sizes:
        total.append(total[-1] + size)
    best = total[:]
    for _ in range(shards - 1):
        best = [min(max(best[j], total[i] - total[j]) for j in range(i + 1)) for i in range(len(total))]
    return best[-1]


def groups_of(docs):
    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("key")).collect()
    sizes = {}
    for r in rows:
        sizes[r["key"]] = sizes.get(r["key"], 0) + len((r["text"] or "").encode()) + 1
    return {r["doc_id"]: r["key"] for r in rows}, sizes


def test_capacity_is_the_smallest_possible(spark):
    rng = random.Random(5)
    rows = [(i, "é" * rng.randrange(40) + str(i % 150), "x") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", None)], "doc_id long, text string, shard string")
    got = place_documents(docs, 5).collect()
    keys, sizes = groups_of(docs)
    filled, slots, found = {}, {}, {}
    for r in got:
        filled[r["shard"]] = filled.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert found.setdefault(keys[r["doc_id"]], r["shard"]) == r["shard"]  # equal texts stay together
    assert len(got) == 402 and set(filled) == set(range(5))
    assert max(filled.values()) == smallest([sizes[k] for k in sorted(sizes)], 5)
    assert [found[k] for k in sorted(found)] == sorted(found.values())  # runs of the order
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = {i: t or "" for i, t, _ in docs.collect()}
    assert all(r["text_crc32"] == zlib.crc32(text[r["doc_id"]].encode()) for r in got)


def test_a_hot_text_has_a_shard_of_its_own(spark):
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.expr("if(id % 3 = 0, 'copied', concat('text ', id))").alias("text"))
    got = place_documents(docs, 4)
    shards = {tuple(r) for r in got.groupBy("shard").agg(F.count("*"), F.count_if(F.expr("doc_id % 3 = 0"))).collect()}
    assert len(shards) == 4
    assert [r for r in shards if r[2]] == [(3, 300, 300)]
    assert all(190 <= n <= 210 for _, n, copied in shards if not copied)


def test_a_large_text_leaves_many_possible_cuts(spark):
    small = spark.range(60_000).select(F.col("id").alias("key"), F.lit(10).cast("long").alias("size"))
    groups = small.select(F.xxhash64("key").alias("key"), "size")
    large = spark.createDataFrame([(5, 70_000)], "key long, size long")
    cuts = find_cuts(groups.unionByName(large).checkpoint(), 8)
    sizes = dict(map(tuple, groups.unionByName(large).collect()))
    filled = [0] * 8
    for key, size in sizes.items():
        filled[sum(key > last for last in cuts.last)] += size
    ordered, best = [sizes[k] for k in sorted(sizes)], max(filled)
    assert not cuts.own and len(cuts.last) == 7

    def shards_needed(capacity):
        needed, room = 1, capacity
        for size in ordered:
            if size > room:
                needed, room = needed + 1, capacity
            room -= size
        return needed

    assert shards_needed(best) <= 8 < shards_needed(best - 1)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    assert place_documents(docs, 8).count() == 4
    assert place_documents(docs, 1).agg(F.max("shard"), F.max("slot")).first() == (0, 3)
    assert place_documents(docs.limit(0), 8).count() == 0


def test_files_hold_all_columns(spark, scratch_dir):
    docs = spark.range(300).select("id", F.concat(F.lit("text "), F.col("id") % 50).alias("text"), F.lit("x").alias("size"))
    path = os.path.join(scratch_dir, "shards")
    write_shards(docs, path, 3)
    stored = spark.read.parquet(path)
    assert stored.columns == [*docs.columns, "shard"]
    assert sorted(stored.drop("shard").collect()) == sorted(docs.collect())
    assert stored.groupBy("text").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
