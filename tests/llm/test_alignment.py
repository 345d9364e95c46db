"""Token alignment against a comparison of all byte ranges.

The texts are made up for the test.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from taskpulse.llm.alignment import Aligner, ByteTokens, PieceTokens, align_tokenizers, aligned_texts, default_files

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "Unglaublich! Straßenbahnhaltestelle 12345 東京都 naïve",
    "two  spaces\n\nand\ttabs   ",
    " <|endoftext|> <s> <0x41> text",
    "unbreakable" * 300,
    "ﬁ ligature that the pieces change?",
    "a ▁ b",
    "",
    None,
    "word " * 20_000,
]


@pytest.fixture(scope="module")
def vocabularies():
    rank_file, model_file = default_files()
    return ByteTokens(rank_file), PieceTokens(model_file)


def ranges(ids, tokens):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(tokens[i]), i))
        at += len(tokens[i])
    return out


def by_ranges(text, a, b):
    """Groups as text and all links, from every pair of byte ranges."""
    if not text:
        return None
    ids_a, ids_b = a.whole.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    want = (" " + text).encode()
    if b"".join(a.tokens[i] for i in ids_a) != want or b"".join(b.tokens[i] for i in ids_b) != want:
        return None
    left, right = ranges(ids_a, a.tokens), ranges(ids_b, b.tokens)
    ends = sorted({r[1] for r in left} & {r[1] for r in right})
    groups = []
    for start, end in zip([0, *ends], ends):
        inside = [",".join(str(i) for s, e, i in side if start < e <= end) for side in (left, right)]
        groups.append("|".join(inside))
    return ids_a, ids_b, groups, [(i, j) for s, e, i in left for u, v, j in right if max(s, u) < min(e, v)]


def test_matches_all_byte_ranges(spark, vocabularies):
    short = [t if t is None or len(t) < 5000 else t[:2000] for t in TEXTS]
    found = [by_ranges(t, *vocabularies) for t in short]
    assert found[3] and not found[6]  # names of special tokens are plain text; a literal U+2581 comes back as a space
    held = Counter(pair for f in found if f for pair in set(f[3]))
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(highest.get(a, 0), n)
    expected = set()
    for i, f in enumerate(found):
        if f is None:
            expected.add((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        digest = hashlib.sha256(";".join(f[2]).encode()).hexdigest()
        best = sum(held[p] == highest[p[0]] for p in f[3])
        expected.add((i, len(f[0]), len(f[1]), len(f[2]), len(f[3]), best, sum(held[p] for p in f[3]), digest))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(short)], "doc_id long, text string, links string").repartition(3)
    assert {tuple(r) for r in align_tokenizers(docs).collect()} == expected
    assert {tuple(r) for r in align_tokenizers(docs, table_pairs=40).collect()} == expected  # dealt to several tables


def test_a_full_memo_changes_nothing(vocabularies, monkeypatch):
    text = " ".join(TEXTS[:3])
    first = Aligner(*vocabularies).align(text)
    monkeypatch.setattr("taskpulse.llm.alignment.MEMO_WINDOWS", 2)
    assert Aligner(*vocabularies).align(text) == first


def test_known_words_are_not_encoded_again(vocabularies, monkeypatch):
    aligner = Aligner(*vocabularies)
    aligner.align("new words are encoded once")
    expected = Aligner(*vocabularies).align("once words are new")
    encoded = []
    monkeypatch.setattr(PieceTokens, "encode", lambda self, text: encoded.append(text))
    assert aligner.align("once words are new") == expected and not encoded


def test_words_give_what_the_whole_text_gives(vocabularies, monkeypatch):
    texts = [*TEXTS[:8], "a  b \n c", " x ", "it 's\x1c y", "é ́ x"]
    by_word = list(map(Aligner(*vocabularies).align, texts))
    monkeypatch.setattr(vocabularies[1], "by_word", False)
    assert list(map(Aligner(*vocabularies).align, texts)) == by_word


def test_groups_long_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(None, TEXTS[-1]), (None, "word")], "doc_id long, text string")
    long, short = aligned_texts(docs).orderBy("n_a", ascending=False).collect()
    assert long["doc_id"] is None and long["n_groups"] > 20_000
    assert short["groups"].count(";") + 1 == short["n_groups"]
    assert align_tokenizers(docs.limit(0)).count() == 0
