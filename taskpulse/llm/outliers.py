"""Quality filter by robust multivariate outliers.

Every text gets counts of its words, symbols, repeated lines, repeated word
windows and words that repeat the one before.  Texts that fail plain limits on these are rejected first.  For the
rest, the transformed statistics of each language and source are described by
a minimum-covariance-determinant estimate: centre and covariance of the
tightest three quarters of its rows, found by concentration steps that start
from the medians.  A group's estimate is blended with that of its language, and
this with that of all rows, by their numbers of rows, so that small groups are
judged too.  Rows too far from the centre in Mahalanobis distance are rejected.  All rows take part in every step; a step is one aggregate, and the
rows of a large group stay spread over all tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.joins import as_rows, join_lookup
from taskpulse.session import shared_dir

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

#: A group of so many rows counts as much as the wider group around it.
PRIOR_ROWS = 50
#: Spread that is expected before any row is seen, as a multiple of ``_FLOORS``.
PRIOR_SPREAD = 3.0
#: Share of a group's rows that the estimate describes.
CORE_SHARE = 0.75
CONCENTRATION_STEPS = 5
#: Standard normal quantile of the rejection limit (far out, as short texts spread wider).
LIMIT_Z = 7.0

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_stutters")
#: Spread that each transformed statistic has at least; it keeps a group whose
#: texts hardly vary in it from rejecting ordinary ones.
_FLOORS = {"word_length": 0.03, "symbols": 0.03, "capitals": 0.03, "marks": 0.03, "repeats": 0.07, "dup_lines": 0.06, "stutters": 0.05}
_DIM = len(_FLOORS)


def repeated_window_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + (hashes[k : k + n] ^ (hashes[k : k + n] >> np.uint64(29)))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[window : window + n] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def _without(raw: bytes, characters: str) -> int:
    return len(raw) - len(raw.translate(None, characters.encode()))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``_COUNTS``; NULL counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in raw.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip():
            seen.add(line)
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "surrogatepass")),
        _without(raw, SYMBOLS),
        repeated_lines,
        repeated_window_words(words),
        _without(raw, string.ascii_uppercase),
        _without(raw, string.punctuation),
        sum(map(eq, words, words[1:])),
    )


def text_statistics(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Counts of every text beside its id, language and source, and a
    ``row_key`` that tells rows with the same id apart."""

    @F.pandas_udf(", ".join(f"{c} long" for c in _COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=list(_COUNTS), dtype="int64")

    text, lang, source = (F.col(f"`{c}`") for c in (text_col, lang_col, source_col))
    return docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), _row_key(text, lang, source).alias("row_key"), lang.alias("lang"), source.alias("source"), counts(text).alias("c")
    ).select("doc_id", "row_key", "lang", "source", "c.*")


def _row_key(text: Column, lang: Column, source: Column) -> Column:
    return F.xxhash64(text, F.lit(0), lang, F.lit(1), source)


def _transformed() -> Column:
    """Mean word length and shares, on scales where clean texts spread evenly."""
    per_char = lambda c: F.sqrt(F.col(c) / F.col("word_chars"))
    return F.array(
        F.log(F.col("word_chars") / F.col("n_words")), per_char("n_symbols"), per_char("n_capitals"), per_char("n_marks"),
        F.sqrt(F.col("n_repeat_words") / F.col("n_words")), F.sqrt(F.col("n_dup_lines") / F.col("n_words")),
        F.sqrt(F.col("n_stutters") / F.col("n_words")),
    )


def _levels() -> list[Column]:
    """Keys of the groups that a row belongs to, from the widest: all rows, its
    language, and its language and source."""
    return [F.lit("all"), F.concat(F.lit("lang "), F.to_json(F.struct("lang"))), F.concat(F.lit("source "), F.to_json(F.struct("lang", "source")))]


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``center`` under ``inverse``."""
    off = [F.col("x")[i] - F.col("center")[i] for i in range(_DIM)]
    total = F.lit(0.0)
    for i in range(_DIM):
        for j in range(i, _DIM):
            total = total + F.col("inverse")[i * _DIM + j] * off[i] * off[j] * (1 if i == j else 2)
    return total


def _inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums."""
    floors = np.square(list(_FLOORS.values()))
    upper = np.triu_indices(_DIM)
    for batch in batches:
        out = []
        for grp, n, sums, products in zip(batch["grp"], batch["n"], batch["sums"], batch["products"]):
            center, square = np.array(sums) / n, np.zeros((_DIM, _DIM))
            square[upper] = np.array(products) / n
            square = square + np.triu(square, 1).T - np.outer(center, center)
            out.append((grp, center.tolist(), np.linalg.inv(square + np.diag(floors)).ravel().tolist()))
        yield pd.DataFrame(out, columns=["grp", "center", "inverse"])


def estimates(rows: DataFrame) -> DataFrame:
    """``grp``, ``center``, ``inverse`` and ``scale`` from rows with ``grp`` and ``x``."""
    medians = F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(_DIM)])
    identity = (np.eye(_DIM) / np.square(list(_FLOORS.values()))).ravel().tolist()
    found = rows.groupBy("grp").agg(medians.alias("center")).withColumn("inverse", F.array(*map(F.lit, identity))).checkpoint()
    groups = found.count()
    pairs = [(i, j) for i in range(_DIM) for j in range(i, _DIM)]
    for _ in range(CONCENTRATION_STEPS):
        far = join_lookup(rows, found, "grp", groups).withColumn("d", _distance())
        limits = far.groupBy("grp").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("limit"))
        core = join_lookup(far, limits, "grp", groups).filter("d <= limit")
        sums = core.groupBy("grp").agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(F.col("x")[i]) for i in range(_DIM)]).alias("sums"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("products"),
        )
        found = sums.mapInPandas(_inverted, "grp string, center array<double>, inverse array<double>").checkpoint()
    middle = _DIM * (1 - 2 / (9 * _DIM)) ** 3  # median of the chi-squared distribution
    scale = join_lookup(rows, found, "grp", groups).groupBy("grp").agg(
        F.greatest(F.percentile_approx(_distance(), 0.5, 1000) / middle, F.lit(1.0)).alias("scale"), F.count("*").alias("size")
    )
    return found.join(scale, "grp").checkpoint()


def _blended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from those of its levels."""
    expected = np.diag(np.square(PRIOR_SPREAD * np.array(list(_FLOORS.values()))))
    for batch in batches:
        out = []
        for grp, levels in zip(batch["grp"], batch["levels"]):
            mean = None
            for level in levels:
                _, size, scale = level[:3]
                center, inverse = level[3 : 3 + _DIM], level[3 + _DIM :].reshape(_DIM, _DIM)
                if mean is None:
                    mean, square = center, expected + np.outer(center, center)
                own = size / (size + PRIOR_ROWS)
                mean = own * center + (1 - own) * mean
                square = own * (scale * np.linalg.inv(inverse) + np.outer(center, center)) + (1 - own) * square
            out.append((grp, mean.tolist(), np.linalg.inv(square - np.outer(mean, mean)).ravel().tolist()))
        yield pd.DataFrame(out, columns=["grp", "center", "inverse"])


def blended_estimates(rows: DataFrame) -> DataFrame:
    """``grp``, ``center`` and ``inverse`` for every language and source of
    ``rows`` (``lang``, ``source``, ``x``)."""
    found = estimates(rows.select("x", F.explode(F.array(*_levels())).alias("grp")))
    pairs = rows.select("lang", "source").distinct().select(_levels()[-1].alias("own"), F.posexplode(F.array(*_levels())).alias("level", "grp"))
    described = F.concat(F.array(*[F.col(c).cast("double") for c in ("level", "size", "scale")]), "center", "inverse")
    levels = join_lookup(pairs, found, "grp", found.count()).groupBy(F.col("own").alias("grp"))
    levels = levels.agg(F.sort_array(F.collect_list(described)).alias("levels"))
    return levels.mapInPandas(_blended, "grp string, center array<double>, inverse array<double>").checkpoint()


def _verdicts(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    shared_dir(docs.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = text_statistics(docs, id_col, text_col, lang_col, source_col).withColumn("base_failed", failed).checkpoint()
    rows = stats.filter("not base_failed").withColumn("x", _transformed())
    limit = _DIM * (1 - 2 / (9 * _DIM) + LIMIT_Z * (2 / (9 * _DIM)) ** 0.5) ** 3  # chi-squared quantile
    found = blended_estimates(rows)
    judged = join_lookup(rows.withColumn("grp", _levels()[-1]), found, "grp", found.count())
    judged = judged.withColumn("distance", F.sqrt(_distance() / limit))
    columns = ["doc_id", *_COUNTS[:5], "base_failed"]
    return judged.select(*columns, (F.col("distance") <= 1).alias("kept"), "distance", "row_key").unionByName(
        stats.filter("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"), "row_key")
    )


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """One row per row of ``docs``: its id, counts, ``base_failed``, ``kept``
    and ``distance`` (Mahalanobis distance over the rejection limit).

    Empty and NULL texts fail the plain limits.  NULL languages and sources
    are groups like any other.  Repeated rows each count and get one verdict.
    """
    return _verdicts(docs, id_col, text_col, lang_col, source_col).drop("row_key")


def drop_low_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """``docs`` without the rejected rows, columns unchanged.  Rows that share
    an id, or have none, are judged one by one."""
    row = F.col("row")
    rejected = _verdicts(docs, id_col, text_col, lang_col, source_col).filter("not kept").select("doc_id", "row_key").distinct()
    same_text = _row_key(*[row.getField(c) for c in (text_col, lang_col, source_col)]) == rejected["row_key"]
    return as_rows(docs).join(rejected, same_text & row.getField(id_col).eqNullSafe(rejected["doc_id"]), "left_anti").select("row.*")
