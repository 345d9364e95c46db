"""Toxicity scores from character n-grams with naive Bayes scaling.

Texts become sets of hashed character n-grams.  Each n-gram is scaled by its
naive Bayes log-count ratio between toxic and clean labelled texts, and a
logistic regression is fitted to the scaled features.  Both learn from a bounded
number of labelled texts, so training costs the same at any size of the corpus;
every text is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.session import shared_dir

ORDERS = (4, 6, 8)
FEATURES = 1 << 20
#: Labelled texts of each class that the log-count ratios are counted over.
LABELLED_ROWS = 20_000
#: Labelled texts of each class that the regression is fitted to.
SAMPLE_ROWS = 1500
#: Tasks that count the labelled texts; each sends its counts to the driver, some megabytes.
COUNTING_TASKS = 12
#: Features with a smaller absolute log-count ratio tell the classes too little apart to keep.
MIN_RATIO = 1.0
#: Features in fewer labelled texts are left out.
MIN_TEXTS = 3
SLICE_CHARS = 1 << 20
STEPS = 100


@dataclass(frozen=True)
class Model:
    """``weights`` by feature, already scaled; ``bias``; for an empty training set both are empty."""

    weights: np.ndarray
    bias: float


def features(text: str | None) -> np.ndarray:
    """The distinct features of a whole text in lower case, with its edges marked as blanks."""
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for start in range(0, len(chars), SLICE_CHARS):
        part = chars[start : start + SLICE_CHARS + max(ORDERS) - 1]
        key = np.zeros(len(part), np.uint32)
        for order in range(1, min(max(ORDERS), len(part)) + 1):
            key = (key[: len(part) - order + 1] ^ part[order - 1 :]) * np.uint32(0x9E3779B1)
            key ^= key >> np.uint32(15)
            if order in ORDERS:
                found.append(key % np.uint32(FEATURES))
    return np.unique(np.concatenate([*found, np.zeros(0, np.uint32)])).astype(np.int32)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most about ``LABELLED_ROWS``
    labelled texts of each class, chosen by a hash of the id.

    The chosen labels are few enough to be broadcast at any size of the corpus,
    so texts without a label are not shuffled; the others are stored once.
    """
    known = labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    limit = F.when(F.col("label") == 1, LABELLED_ROWS / sizes.get(1, 1)).otherwise(LABELLED_ROWS / sizes.get(0, 1))
    chosen = F.broadcast(known.filter(_place(5) < limit).select("doc_id", "label"))
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return texts.join(chosen, "doc_id").repartition(COUNTING_TASKS, "doc_id").checkpoint()


def _place(seed: int) -> Column:
    """A share from 0 to 1 that the id gives."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1e6


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """Log ratio of every feature's share among toxic and clean texts of
    ``labelled`` (``text``, ``label``); zero for features that are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((2, FEATURES), np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                held[int(label), features(text)] += 1
        yield pd.DataFrame({"held": [zlib.compress(held.tobytes(), 1)]})

    counts = np.ones((2, FEATURES))
    for row in labelled.select("text", "label").mapInPandas(count, "held binary").collect():  # one row per counting task
        counts += np.frombuffer(zlib.decompress(row["held"]), np.int32).reshape(counts.shape)
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    ratios[(np.abs(ratios) < MIN_RATIO) | (counts.sum(axis=0) < MIN_TEXTS + 2)] = 0
    return ratios


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit to the texts of ``docs`` that ``labels`` (``doc_id``, ``label`` 0 or
    1) names.  Other labels, and labels of unknown ids, are left out.

    The ratios come from at most about ``LABELLED_ROWS`` texts of each class,
    the regression from ``sample_rows`` of these, weighted so that both classes
    count alike.  Without texts of both classes the model is empty.
    """
    shared_dir(docs.sparkSession)
    labelled = labelled_texts(docs, labels, id_col, text_col)
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return Model(np.zeros(0), 0.0)
    ratios = log_count_ratios(labelled)

    @F.pandas_udf("array<int>")
    def telling(texts: pd.Series) -> pd.Series:
        return pd.Series([found[ratios[found] != 0] for found in map(features, texts)])

    share = F.when(F.col("label") == 1, sample_rows / sizes[1]).otherwise(sample_rows / sizes[0])
    sample = labelled.filter(_place(6) < share).select("label", telling("text").alias("found")).toArrow().to_pandas()
    label = sample["label"].to_numpy(float)
    rows = sample["found"].tolist()
    # Scores of texts that a fit has not seen set the scale and the bias.
    half = np.arange(len(rows)) % 2 == 0
    unseen = np.zeros(len(rows))
    for part in (half, ~half):
        weights = _regression(rows, label, ratios, part)
        unseen[~part] = [weights[f].sum() for f in np.array(rows, object)[~part]]
    slope, bias = _calibrated(unseen, label)
    return Model((slope * _regression(rows, label, ratios, np.ones(len(rows), bool))).astype(np.float32), bias)


def _regression(rows: list[np.ndarray], label: np.ndarray, ratios: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Weights of all features from the rows in ``use``, both classes weighing alike."""
    rows, label = [r for r, used in zip(rows, use) if used], label[use]
    lengths = np.array([len(r) for r in rows])
    row = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)
    feature, column = np.unique(np.concatenate([*rows, np.zeros(0, np.int32)]), return_inverse=True)
    size = max(np.sqrt(lengths).mean(), 1.0)
    column = column.astype(np.int32)
    scaled = (ratios[feature][column] / size).astype(np.float32)
    weight = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    w, speed, bias, bias_speed = np.zeros(len(feature)), np.zeros(len(feature)), 0.0, 0.0
    for _ in range(STEPS):
        score = np.bincount(row, scaled * w[column], len(rows)) + bias
        miss = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label)
        speed = 0.9 * speed - np.bincount(column, scaled * miss[row], len(feature)) - 1e-4 * w
        bias_speed = 0.9 * bias_speed - miss.sum()
        w, bias = w + speed, bias + bias_speed
    weights = np.zeros(FEATURES)
    weights[feature] = w * ratios[feature] / size
    return weights


def _calibrated(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and bias that turn scores into log odds, by Newton's method."""
    center, spread = score.mean(), score.std() or 1.0
    x = np.stack(((score - center) / spread, np.ones(len(score))), axis=1)
    soft = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / ((1 - label).sum() + 2))
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (soft - p) - 1e-3 * fit)
        fit = fit + np.clip(step, -2, 2)
    slope = max(fit[0], 0.0) / spread
    return float(slope), float(fit[1] - slope * center)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``score`` (0 to 1) and ``predicted``.

    NULL and empty texts are scored by the bias alone.  A model without
    training texts of both classes scores every text 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = shared.value
        if not len(known.weights):
            return pd.Series(np.zeros(len(texts)))
        total = np.array([known.weights[features(t)].sum() + known.bias for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    scored = docs.select(F.col(id_col).alias("doc_id"), score(text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
