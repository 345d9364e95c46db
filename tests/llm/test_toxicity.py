"""The classifier learns made-up insults and is tested on texts it has not seen."""

from __future__ import annotations

import random

from taskpulse.llm.toxicity import features, fit, score_toxicity


def test_held_out_accuracy(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(3, 8)))
    rows = []
    for i in range(600):
        words, toxic = [word() for _ in range(60)], int(i % 4 == 0)
        if toxic:
            words[5:8] = [rng.choice(["zorkface", "quibblor"]) for _ in range(3)]
        rows.append((i, " ".join(words), toxic))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit(labelled.drop("label"), labelled.filter("doc_id < 400").select("doc_id", "label"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "long " * 300_000), (1003, "a")], "doc_id long, text string")
    scored = {r.doc_id: r for r in score_toxicity(labelled.drop("label").unionByName(odd), model).collect()}
    right = sum(scored[i].predicted == toxic for i, _, toxic in rows[400:])
    assert right >= 190 and all(0 <= r.score <= 1 for r in scored.values())
    assert scored[1000].score == scored[1001].score


def test_without_labels_every_score_is_zero(spark):
    docs = spark.createDataFrame([(1, "a b c", 0)], "doc_id long, text string, label int")
    strange = spark.createDataFrame([(1, 0), (1, 2), (None, 1), (7, 1), (8, None)], "doc_id long, label int")
    for labels in (docs, docs.limit(0), strange):
        assert [r.score for r in score_toxicity(docs, fit(docs, labels)).collect()] == [0.0]
    assert len(features("")) == 0
