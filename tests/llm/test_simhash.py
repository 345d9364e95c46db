"""SimHash fingerprints and links against brute force."""

from __future__ import annotations

import random

import pandas as pd
import xxhash

from taskpulse.llm.components import components
from taskpulse.llm.simhash import close_links, drop_near_copies, fingerprint, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, linked):
    """Smallest index reachable from each index, by brute force."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if root[i] != root[j] and linked(values[i], values[j]):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_fingerprint_matches_its_definition():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("Ab cd ÉF gh  x".split(" "), k=k)) for k in (1, 2, 3, 4, 50, 700)]
    for text in [*texts, None, "", " \n\t", "one\x0btwo\x0cthree"]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_close_fingerprints_are_all_linked(spark):
    rng = random.Random(5)
    values = [0, 1, 0b111, (1 << 64) - 1]
    for _ in range(25):
        base = rng.getrandbits(64)
        values += [base] + [base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4, 5)]
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = components(close_links(spark.createDataFrame(pd.DataFrame({"fp": signed})))).collect()
    component = {r.node: r.component for r in found}
    got = [component.get(v, v) for v in signed]
    want = groups(values, lambda x, y: (x ^ y).bit_count() <= 3)
    assert {(i, j) for i in range(len(got)) for j in range(i) if got[i] == got[j]} == {
        (i, j) for i in range(len(want)) for j in range(i) if want[i] == want[j]
    }


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(300), 300)
    chain = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components(chain).collect()}
    assert found == {**{i: 0 for i in range(1, 300)}, 901: 900}


def test_documents_with_odd_rows(spark):
    rng = random.Random(7)
    base = [f"w{rng.randrange(900)}" for _ in range(800)]
    rows = [(i, " ".join(base[:-1] + [f"end{i}"])) for i in range(30)]
    rows += [(100, None), (101, ""), (102, "  "), (103, "one"), (104, " ".join(base[::-1])), (105, "b " * 60_000), (105, "b " * 60_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect())
    fps = [plain_fingerprint(t) for _, t in rows]
    root = groups(fps, lambda x, y: (x ^ y).bit_count() <= 3)
    assert got == sorted((rows[i][0], f"{fps[i]:016x}", rows[root[i]][0]) for i in range(len(rows)))
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {rows[r][0] for r in root}
    assert near_duplicates(docs.limit(0)).count() == 0
