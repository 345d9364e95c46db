"""Near-duplicate detection by SimHash with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most three bits share a variant that lies
within one flipped bit of one and two of the other.  If they differ in an odd
number of bits, one has an even and the other an odd number of ones.  So every
fingerprint emits its variants within one bit, those with an even number of
ones also the variants within two, and each close pair meets on one of them.

Variants are shuffled packed: they are dealt to buckets by folding their bits
with XOR, and a fingerprint travels once to each bucket that holds any of its
variants and is expanded there.  A bucket sorts its variants; fingerprints
that share one are linked to the nearest of them, after a check of the bit
distance, never pair by pair.  Only distinct fingerprints take part, so
thousands of copies count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.components import components
from taskpulse.llm.joins import join_salted, without_ids
from taskpulse.session import shared_dir

MAX_DISTANCE = 3
#: Variants that one bucket holds on average; bounds a task's memory to some 100 MB.
BUCKET_VARIANTS = 2_000_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z in lower case.

    A bit is set if it is set in over half of the shingles' XXH64 hashes.  A
    text with fewer words than a shingle counts as one shingle; one without
    words, or NULL, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), signed(F.col(text_col)).alias("fp"))


def _flips(fold_bits: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each change of the bucket number: the masks of at most one flipped
    bit and those of two that cause it."""
    near: dict[int, list[int]] = {0: [0]}
    far: dict[int, list[int]] = {}
    for i in range(64):
        near.setdefault(1 << i % fold_bits, []).append(1 << i)
    for i, j in combinations(range(64), 2):
        far.setdefault((1 << i % fold_bits) ^ (1 << j % fold_bits), []).append(1 << i | 1 << j)
    return {k: (np.array(near.get(k, []), np.uint64), np.array(far.get(k, []), np.uint64)) for k in {*near, *far}}


def _fold(values: np.ndarray, fold_bits: int) -> np.ndarray:
    """XOR of the ``fold_bits``-wide parts of each value: the bucket number."""
    out = np.zeros_like(values)
    for shift in range(0, 64, fold_bits):
        out ^= values >> np.uint64(shift)
    return out & np.uint64((1 << fold_bits) - 1)


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node that it is connected to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return np.flatnonzero(root != np.arange(size)), root[root != np.arange(size)]
        root = new


def close_links(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of ``distinct.fp``
    within three bits of each other, directly or through others as close."""
    fold_bits = max(4, ceil(log2(max(distinct.count(), 1) * 1073 / BUCKET_VARIANTS + 1)))
    flips = _flips(fold_bits)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = batch["fp"].to_numpy().view(np.uint64)
            home, even = _fold(fps, fold_bits), np.bitwise_count(fps) % 2 == 0
            for change, (near, _) in flips.items():
                take = slice(None) if len(near) else even
                yield pd.DataFrame({"bucket": (home[take] ^ np.uint64(change)).view(np.int64), "fp": fps[take].view(np.int64)})

    def meet(bucket: pd.DataFrame) -> pd.DataFrame:
        fps = np.sort(bucket["fp"].to_numpy().view(np.uint64))
        change = _fold(fps, fold_bits) ^ np.uint64(bucket["bucket"].iloc[0])
        even = np.bitwise_count(fps) % 2 == 0
        variants, owners = [], []
        for far in (0, 1):  # nearer variants first, so that each run below starts with one if it has any
            for c in np.unique(change):
                own = np.flatnonzero((change == c) & (even | (far == 0)))
                masks = flips[int(c)][far]
                variants.append((fps[own, None] ^ masks).ravel())
                owners.append(np.repeat(own.astype(np.int32), len(masks)))
            if not far:
                n_near = sum(map(len, variants))
        variant, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variant, kind="stable")
        variant = variant[order]
        start = np.concatenate(([True], variant[1:] != variant[:-1])) if len(variant) else np.zeros(0, bool)
        first = order[np.flatnonzero(start)][np.cumsum(start) - 1] if len(variant) else order
        use = ~start & (first < n_near)
        a, b = owner[first[use]], owner[order[use]]
        close = np.bitwise_count(fps[a] ^ fps[b]) <= MAX_DISTANCE
        node, root = _forest(a[close], b[close], len(fps))
        return pd.DataFrame({"a": fps[node].view(np.int64), "b": fps[root].view(np.int64)})

    emitted = distinct.select("fp").mapInPandas(emit, "bucket long, fp long")
    return emitted.groupBy("bucket").applyInPandas(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over fingerprints
    that differ in at most three bits, itself included.

    Texts without words all have fingerprint zero and are linked like any
    other.  NULL ids never name a component unless no member has an id.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = components(close_links(distinct))
    named = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_fp = join_salted(named.select("fp", "component"), least, "component").select("fp", "component_id")
    return join_salted(marked, by_fp, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` without near copies of other rows, columns unchanged.

    Of each group the row whose id names it stays.  Rows that repeat an id are
    judged together and stay if the id names any group; drop exact copies
    first.  Rows without an id stay only where their whole group has none.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words)
    names = F.col("doc_id").eqNullSafe(F.col("component_id"))
    dropped = groups.groupBy("doc_id").agg(F.bool_or(names).alias("names")).filter("not names").select("doc_id")
    return without_ids(docs, id_col, dropped)
