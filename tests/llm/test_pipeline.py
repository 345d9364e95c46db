"""The pipeline on a small made-up corpus with known copies and junk."""

from __future__ import annotations

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_copies_and_junk_go_and_clean_documents_stay(spark, scratch_dir):
    rng = random.Random(12)
    common = ["the", "of", "and", "to", "in", "a", "is", "that"]
    words = common * 12 + ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(3, 9))) for _ in range(900)]
    texts = {i: " ".join(rng.choice(words) for _ in range(rng.randrange(150, 260))) + "." for i in range(240)}
    clean = set(texts)
    texts |= {300 + i: texts[i].upper() for i in range(10)}  # exact copies but for case; the larger id stays
    texts |= {400 + i: texts[20 + i] + " end" for i in range(10)}  # near copies
    junk = {500: None, 501: "", 502: "too short", 503: "again and again the same " * 60}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in (texts | junk).items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(os.path.join(scratch_dir, "documents.parquet"))

    docs, kept = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir).checkpoint()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = {r["doc_id"] for r in docs.collect()}
    assert not kept["quality"] & set(junk)
    assert len(kept["quality"] & clean) >= 0.95 * len(clean)
    for i in range(10):
        if {i, 300 + i} <= kept["quality"]:
            assert {i, 300 + i} & kept["exact copies"] == {300 + i}
    for i in range(20, 30):
        assert len({i, 380 + i} & kept["near copies"]) <= 1
    assert kept["near copies"] >= kept["exact copies"] & set(range(30, 240))

    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= kept["near copies"]
    filled = packed.groupBy("sequence_id").sum("length").collect()
    assert filled and all(r[1] <= 2048 for r in filled)
