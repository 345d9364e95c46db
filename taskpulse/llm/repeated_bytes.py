"""Removal of repeated byte strings, found with suffix arrays.

Every byte covered by a string of fixed length that also starts anywhere else
is removed.  Strings are judged on the input, and never cross documents.

Candidate passages are dealt to buckets so that equal strings always meet, and
each bucket is sorted by the difference-cover algorithm: the suffixes at two of
three positions are sorted by triples, recursing on the triples' names where
these repeat; the rest is sorted by first byte and the rank behind it and
merged in.  Repeated strings are then neighbours whose prefixes are equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.repeats import Units, merged, with_runs

WINDOW_BYTES = 400


def _codes(raw: bytes) -> tuple[np.ndarray, Callable[[int, int], bytes]]:
    return np.frombuffer(raw, np.uint8), lambda a, b: raw[a:b]


def _names(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Dense names from 1 in the order of the keys."""
    ranked = keys[order]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    return names


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``values`` (positive, below 2**31) in order."""
    n = len(values)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: values[i:].tolist()), np.int64)
    s = np.concatenate((values.astype(np.int64), [0, 0, 0]))
    if int(s.max()) >= 1 << 20:
        s[:n] = _names(s[:n], np.argsort(s[:n]))
    # With n of the form 3k + 1, one empty sample keeps the two runs of names apart.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate((ones, twos))
    heads, seconds, thirds = (np.concatenate((s[1 + i :: 3][: len(ones)], s[2 + i :: 3][: len(twos)])) for i in range(3))
    if int(s.max()) < 1 << 20:
        triples = heads << 42 | seconds << 21 | thirds
        order = np.argsort(triples)
        names = _names(triples, order)
    else:
        pairs = heads << 31 | seconds
        pairs = _names(pairs, np.argsort(pairs)) << 31 | thirds
        order = np.argsort(pairs)
        names = _names(pairs, order)
    if int(names.max()) < len(sample):
        order = suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)

    order = order[int(n % 3 == 1) :]  # without the empty sample, which comes first
    sampled, from_ones = sample[order], order < len(ones)
    rest = np.arange(0, n, 3)
    key = s[:n:3] << 32 | rank[1::3][: len(rest)]
    by_key = np.argsort(key)
    rest, key = rest[by_key], key[by_key]
    # Each of the rest comes behind all sampled suffixes that are smaller; the two kinds need different keys.
    first, second = sampled[from_ones], sampled[~from_ones]
    smaller = np.searchsorted(s[first] << 32 | rank[first + 1], key)
    bits, rank_bits = int(s.max()).bit_length(), len(sample).bit_length()
    both = np.concatenate((second, rest))
    pair = s[both] << bits | s[both + 1]
    if 2 * bits + rank_bits > 63:
        pair = _names(pair, np.argsort(pair))
    pair = pair << rank_bits | rank[both + 2]
    smaller = smaller + np.searchsorted(pair[: len(second)], pair[len(second) :])
    out = np.empty(n, np.int64)
    place = smaller + np.arange(len(rest))
    free = np.ones(n, bool)
    free[place] = False
    out[place], out[free] = rest, sampled
    return out


def equal_neighbours(strings: list[bytes], window: int = WINDOW_BYTES) -> list[np.ndarray]:
    """For each string, which of its windows occur in more than one place."""
    lengths = np.array([len(s) for s in strings])
    # Bytes become 2 to 257, so that the 1 between strings sorts before all.
    joined = np.frombuffer(b"".join(s + b"\0" for s in strings), np.uint8).astype(np.int64) + 2
    ends = np.cumsum(lengths + 1)
    joined[ends - 1] = 1
    order = suffix_array(joined)
    left = np.repeat(ends - 1, lengths + 1) - np.arange(len(joined))
    a, b = order[:-1], order[1:]
    use = (left[a] >= window) & (left[b] >= window)
    a, b = a[use], b[use]
    packed = np.lib.stride_tricks.sliding_window_view(np.concatenate(((joined - 2).astype(np.uint8), np.zeros(8, np.uint8))), 8)
    packed = np.ascontiguousarray(packed).view(np.uint64).ravel()
    for at in [*range(0, window - 8, 8), window - 8]:
        same = packed[a + at] == packed[b + at]
        a, b = a[same], b[same]
    found = np.zeros(len(joined), bool)
    found[a] = found[b] = True
    return [found[end - 1 - n : end - window] for end, n in zip(ends, lengths)]


BYTES = Units(_codes, WINDOW_BYTES, 64, equal_neighbours)


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the bytes left.

    A NULL text is empty.  A cut can split a character, so ``kept`` is binary.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, runs):
            raw = (text or "").encode("utf-8", "surrogatepass")
            if found is None or not len(found):
                out.append((len(raw), 0, 0, raw))
                continue
            gone = merged(found, len(raw))
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    found = with_runs(docs, BYTES, id_col, text_col)
    return found.select("doc_id", cut("text", "runs").alias("c")).select("doc_id", "c.*")
