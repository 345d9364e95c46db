"""Source targets, exact shard quotas, and full sequences without gaps."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from taskpulse.llm.mixing import mix_counts, mix_documents, split_quotas, targets
from taskpulse.llm.packing import default_rank_file, fill, load_encoder, pack_documents, token_pieces


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "a", "a", "b", "é", None])) for i in range(3000)]
    rows += [(3000, None, "a"), (3001, "", "empty"), (3002, "long " * 40_000, "b"), (5, rows[5][1], rows[5][2]), (None, "no id", "b")]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int").cache()


def test_targets_share_the_excess():
    assert targets([100, 100, 100]) == pytest.approx([200, 250 / 3, 500 / 3])
    assert targets([10, 1000]) == pytest.approx([20, 1495])
    assert targets([0, 0]) == [0, 0] and targets([]) == []


def test_quotas_add_up():
    quotas = np.array([5, 0, 1000, 33])
    parts = split_quotas(quotas, 7, np.random.default_rng(1))
    assert len(parts) == 7 and (sum(parts) == quotas).all()
    assert max(p.sum() for p in parts) - min(p.sum() for p in parts) <= 3


def test_mix_meets_its_targets(docs):
    rows = mix_counts(docs).collect()
    assert len(rows) == docs.count()
    totals = defaultdict(int)
    for r in rows:
        assert r.size == 0 or r.taken in (0, r.size, 2 * r.size)
        totals[r.source_size, r.target] += r.taken
    for (size, target), taken in totals.items():
        assert abs(taken - target) <= max(60, 0.01 * size) or size > 40_000 and abs(taken - target) <= 40_000
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in mix_counts(docs).collect()}


def test_every_shard_gets_its_part_of_each_source(docs):
    per_shard = defaultdict(Counter)
    for r in mix_counts(docs, shards=4).collect():
        assert len(r.shards) * r.size == r.taken
        per_shard[r.source_size].update(r.shards)
    for shards in per_shard.values():
        if sum(shards.values()) > 500:
            assert set(shards) == {0, 1, 2, 3} and max(shards.values()) < 1.5 * min(shards.values())


def test_mixed_documents_repeat_as_counted(docs):
    mixed = mix_documents(docs, shards=5)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    want = Counter()
    for r in mix_counts(docs).collect():
        want[r.doc_id] += r.taken // r.size if r.size else copies[r.doc_id]
    assert copies == +want
    assert mix_counts(docs.limit(0)).count() == mix_documents(docs.limit(0)).count() == 0


def test_bins_are_never_overfull():
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    bins, offsets = fill(lengths, 100)
    held = defaultdict(list)
    for n, b, o in zip(lengths, bins, offsets):
        held[b].append((o, n))
    for pieces in held.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at <= 100
    assert len(held) <= 1.01 * lengths.sum() / 100 + 1
    assert [len(x) for x in fill(np.zeros(0, np.int64), 100)] == [0, 0]


def test_pieces_cover_every_text(docs):
    pieces = defaultdict(list)
    for r in token_pieces(docs.filter("doc_id > 2900")).collect():
        pieces[r.doc_id].append(r)
    for own in pieces.values():
        own.sort(key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert all(r.length == 2048 for r in own[1:]) and own[-1].ids[-1] == 0 and all(len(r.ids) == r.length for r in own)
    assert len(pieces[3002]) > 10 and pieces[3000][0].length == pieces[3001][0].length == 1
    packed = pack_documents(docs)
    assert packed.count() == token_pieces(docs, with_ids=False).count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).agg({"sum(length)": "max"}).first()[0] == 2048
    assert pack_documents(docs.limit(0)).count() == 0


def test_every_text_gets_the_ids_of_the_tokenizer():
    rng = random.Random(8)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u180e", "\u3000", "a", "The", "é", "中文", "'s", "'", "12", "²", "!", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    texts += ["a" + " " * 1_200_000 + "b", "\n" * 3_000_000]
    whole, encode = Tokenizer.from_file(default_rank_file().replace(".tiktoken", ".json")), load_encoder(default_rank_file())
    assert all(encode(text) == whole.encode(text, add_special_tokens=False).ids for text in texts)
    assert encode("<|endoftext|>") == [50256]
