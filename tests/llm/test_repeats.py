"""Repeated words and bytes against brute force over all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from taskpulse.llm.repeated_bytes import BYTES, drop_repeated_bytes, equal_neighbours, suffix_array
from taskpulse.llm.repeated_words import WORDS, drop_repeated_words, sorted_windows
from taskpulse.llm import repeats


def covered(sequences, window):
    """Mask of covered units per sequence."""
    seen = Counter(tuple(s[i : i + window]) for s in sequences for i in range(len(s) - window + 1))
    out = []
    for s in sequences:
        mask = [False] * len(s)
        for i in range(len(s) - window + 1):
            if seen[tuple(s[i : i + window])] > 1:
                mask[i : i + window] = [True] * window
        out.append(mask)
    return out


def made_up_texts():
    rng = random.Random(11)
    word = lambda: rng.choice(["é", "Ab", "the", f"w{rng.randrange(3000)}", f"x{rng.randrange(3000)}"])
    passage = " ".join(word() for _ in range(130))
    line = " ".join(word() for _ in range(12))
    own = lambda n: " ".join(word() for _ in range(n))
    texts = [f"{own(rng.randrange(200))} {passage[rng.randrange(60):]}\n{own(30)}" for _ in range(12)]
    texts += [f"{own(60)} {line} {own(60)}" for _ in range(90)]
    texts += [None, "", " ", own(34), own(35), own(300), "a " * 120, "ab" * 900, passage, passage, own(2000)]
    copy = texts[-1].split()
    copy[1000] = "changed"
    return [*texts, "\t".join(copy)]


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(2)
    for n in [*range(12), 100, 101, 102, 400]:
        for letters in (1, 2, 5, 3_000_000):
            values = [rng.randrange(1, letters + 1) for _ in range(n)]
            assert suffix_array(np.array(values, np.int64)).tolist() == sorted(range(n), key=lambda i: values[i:])


@pytest.mark.parametrize("find", [equal_neighbours, sorted_windows])
def test_windows_inside_a_bucket(find):
    rng = random.Random(4)
    base = [rng.choice("abc") for _ in range(60)]
    strings = [" ".join(base[i : i + rng.randrange(16, 40)]).encode() for i in range(0, 40, 3)]
    units = strings if find is equal_neighbours else [s.split() for s in strings]
    seen = Counter(tuple(u[i : i + 10]) for u in units for i in range(len(u) - 9))
    got = [m.tolist() for m in find(strings, 10)]
    assert got == [[seen[tuple(u[i : i + 10])] > 1 for i in range(len(u) - 9)] for u in units]


def test_words_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    words = [(t or "").split() for t in texts]
    want = {
        (i, len(w), sum(m), " ".join(x for x, gone in zip(w, m) if not gone)) for i, (w, m) in enumerate(zip(words, covered(words, 35)))
    }
    assert {tuple(r) for r in drop_repeated_words(docs).collect()} == want
    assert drop_repeated_words(docs.limit(0)).count() == 0


def test_bytes_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    raw = [(t or "").encode() for t in texts]
    want = set()
    for i, (r, m) in enumerate(zip(raw, covered(raw, 400))):
        spans = sum(gone and not before for gone, before in zip(m, [False, *m]))
        want.add((i, len(r), sum(m), spans, bytes(x for x, gone in zip(r, m) if not gone)))
    assert {(*r[:4], bytes(r[4])) for r in drop_repeated_bytes(docs).collect()} == want
    assert drop_repeated_bytes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("drop, split, window", [(drop_repeated_words, str.split, 35), (drop_repeated_bytes, str.encode, 400)])
def test_a_passage_between_own_words_of_many_texts(spark, monkeypatch, drop, split, window):
    """All strings with the passage share a key, so they are counted by window."""
    rng = random.Random(6)
    own = lambda: " ".join(f"v{rng.randrange(10**6)}" for _ in range(50))
    passage = " ".join(f"w{rng.randrange(10**6)}" for _ in range(70))
    texts = [f"{own()} {passage} {own()}" for _ in range(60)] + [own()] * 2
    monkeypatch.setattr(repeats, "KEY_STRINGS", 10)
    groups = []
    by_window = repeats._runs_by_window
    monkeypatch.setattr(repeats, "_runs_by_window", lambda strings, units: groups.append(strings.count()) or by_window(strings, units))
    got = {r["doc_id"]: r["n_removed"] for r in drop(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert groups[0] > 10
    assert got == {i: sum(mask) for i, mask in enumerate(covered([split(t) for t in texts], window))}


def test_long_texts_are_cut_into_overlapping_slices(monkeypatch):
    texts = made_up_texts()
    for units in (WORDS, BYTES):
        whole = [len(units.codes((t or "").encode())[0]) for t in texts]
        monkeypatch.setattr(repeats, "SLICE_UNITS", 100)
        windows = Counter()
        for pieces, (piece, first, last, *_) in repeats._strings(units, texts, np.zeros(0, np.uint64)):
            for p, a, b in zip(piece, first, last):
                row, start, _ = pieces[p]
                windows.update((row, start + i) for i in range(a, b + 1))
        assert windows == Counter((row, i) for row, n in enumerate(whole) for i in range(n - units.window + 1))
