"""Drawing documents that resemble a target text collection.

Texts become runs of words, hashed into buckets.  A bucket's gain compares its
share in the target texts with its share in the corpus; a document's weight is
the sum of the gains of its runs.  Adding Gumbel noise to the weights and
keeping the highest scores draws documents without replacement, each with a
chance in proportion to its weight.

A whole text is reduced to lower-case words with one space between them, and a
regular expression with overlapping matches then finds every run as a span.
Each text is scanned once: its bucket numbers are stored, two bytes each, and
both the corpus counts and the weights are computed from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.operators.ranking import with_rank
from taskpulse.session import shared_dir

BUCKETS = 10_000
MAX_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

#: Lower-case letters, digits and all bytes of other scripts stay; the rest separates words.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


@cache
def run_pattern(words: int) -> regex.Pattern:
    """Matches each run of ``words`` whole words where single spaces separate them."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (words - 1))


def run_buckets(text: str | None, max_run: int = MAX_RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a whole text, and the bucket of each of its runs of
    1 to ``max_run`` words."""
    line = b" ".join((text or "").encode("utf-8", "replace").lower().translate(WORD_BYTES).split())
    found = []
    for words in range(1, max_run + 1):
        spans = run_pattern(words).finditer(line, overlapped=True)
        found.append(np.fromiter((crc32(span[0]) for span in spans), np.uint32))
    return len(found[0]), np.concatenate(found) % np.uint32(buckets)


def scan_texts(texts: DataFrame, id_col: str | None, text_col: str, max_run: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and ``runs`` (the packed bucket numbers) per row."""
    packed = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at : at + 512]
                scanned = [run_buckets(text, max_run, buckets) for text in part["text"]]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].array, "n_words": [n for n, _ in scanned], "runs": [r.astype(packed).tobytes() for _, r in scanned]}
                )

    doc_id = F.col(f"`{id_col}`").cast("long") if id_col else F.lit(None).cast("long")
    rows = texts.select(doc_id.alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(scan, "doc_id long, n_words long, runs binary")


def _unpacked(runs: bytes, buckets: int) -> np.ndarray:
    return np.frombuffer(runs, "<u2" if buckets <= 1 << 16 else "<u4")


def bucket_counts(scanned: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all of ``scanned``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch["runs"]:
                total += np.bincount(_unpacked(runs, buckets), minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})

    summed = scanned.select("runs").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in summed.collect():  # one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    s, t, buckets = corpus.astype(float), target.astype(float), len(corpus)
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """A thousand times the Gumbel noise that id and seed give, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    max_run: int = MAX_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``, the place among the documents drawn, else NULL.

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn, by score, then by smaller id.  NULL and empty texts have
    no features and weight 0.  A NULL id draws no noise, so such a row has no
    score and comes after all others.  Rows with one id draw the same noise and
    are ranked each on its own.
    """
    shared_dir(docs.sparkSession)
    scanned = scan_texts(docs, id_col, text_col, max_run, buckets).checkpoint()
    corpus = bucket_counts(scanned, buckets)
    gain = gains(corpus, bucket_counts(scan_texts(target, None, target_text_col, max_run, buckets), buckets))

    @F.pandas_udf("n_features long, weight long")
    def weigh(runs: pd.Series) -> pd.DataFrame:
        found = [_unpacked(r, buckets) for r in runs]
        return pd.DataFrame({"n_features": [len(f) for f in found], "weight": [int(gain[f].sum()) for f in found]})

    weighed = scanned.select("doc_id", "n_words", weigh("runs").alias("w")).select("doc_id", "n_words", "w.*")
    scored = weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)).checkpoint()
    enough = F.col("n_words") >= min_words
    drawn = scored.filter(enough).count() * percent // 100
    ranked = with_rank(scored.filter(enough), [F.desc_nulls_last("score"), F.asc("doc_id")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.filter(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def drawn_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, columns unchanged."""
    chosen = resample(docs, target, id_col, **settings).filter("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return docs.join(chosen.distinct(), F.col(f"`{id_col}`") == F.col("_drawn"), "left_semi")
