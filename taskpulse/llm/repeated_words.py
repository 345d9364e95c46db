"""Removal of repeated word windows, found by super-k-mer partitioning.

Every word covered by a window whose word sequence also starts anywhere else is
removed.  Windows are judged on the input, and never cross documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.repeats import Units, merged, with_runs

WINDOW_WORDS = 35
_BLANK = np.zeros(256, bool)
_BLANK[list(b" \t\n\r\x0b\x0c")] = True
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SLICE_WORDS = 1 << 17


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    powers = np.full((2, size), [[base], [pow(base, -1, 1 << 64)]], np.uint64)
    powers[:, 0] = 1
    return tuple(np.cumprod(powers, axis=1, dtype=np.uint64))


def _codes(raw: bytes) -> tuple[np.ndarray, Callable[[int, int], bytes]]:
    """A hash of every word, from running sums over the bytes.  Different
    words can share a code, which only means that more windows are compared."""
    data = np.frombuffer(raw, np.uint8)
    blank = np.concatenate(([True], _BLANK[data], [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1]).reshape(-1, 2)
    starts, ends = edges[:, 0], edges[:, 1]
    codes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _SLICE_WORDS):
        a, b = starts[at : at + _SLICE_WORDS], ends[at : at + _SLICE_WORDS]
        part = data[a[0] : b[-1]]
        up, down = _powers(1 << int(len(part)).bit_length())
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTERS[part] * up[: len(part)], out=sums[1:])
        codes[at : at + len(a)] = (sums[b - a[0]] - sums[a - a[0]]) * down[a - a[0]]
    return codes, lambda i, j: b" ".join(raw[starts[i] : ends[j - 1]].split())


def sorted_windows(strings: list[bytes], window: int = WINDOW_WORDS) -> list[np.ndarray]:
    """For each string, which of its windows occur in more than one place.

    Words get numbers, and sorting groups of numbers names ever longer windows,
    so equal names mean equal words.
    """
    split = [s.split() for s in strings]
    known = {w: i for i, w in enumerate({w for words in split for w in words})}
    lengths = np.array([len(words) for words in split])
    names = np.fromiter((known[w] for words in split for w in words), np.int64, lengths.sum())
    width = 1
    while width < window:
        # Two or, where their numbers fit one integer, three names at once.
        count = int(names.max()) + 1
        step = min(width, window - width)
        longer = names[:-step] * count + names[step:]
        if width + step < window and count < 1 << 21:
            more = min(width, window - width - step)
            longer = longer[:-more] * count + names[step + more :]
            step += more
        names = np.unique(longer, return_inverse=True)[1]
        width += step
    starts = np.cumsum(lengths) - lengths
    inside = [np.arange(a, a + n - window + 1) for a, n in zip(starts, lengths)]
    own = np.concatenate(inside)
    often = np.bincount(names[own], minlength=int(names.max()) + 1) > 1
    return [often[names[at]] for at in inside]


WORDS = Units(_codes, WINDOW_WORDS, 8, sorted_windows)


def drop_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by single spaces.

    A NULL text has no words.  All copies of a text of at least one window are
    removed whole.
    """

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, runs):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            kept = words
            if found is not None and len(found):
                kept = [words[i] for i in np.flatnonzero(~merged(found, len(words)))]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    found = with_runs(docs, WORDS, id_col, text_col)
    return found.select("doc_id", cut("text", "runs").alias("c")).select("doc_id", "c.*")
