"""Quality classifier: a linear support vector machine on naive Bayes features.

A text is the set of its character n-grams and of its word-echo patterns (which
of the last words repeat the word before them).  Each n-gram present counts as
its log-count ratio between good and bad training texts; a hinge-loss linear
model on these, of unit length per text, is fitted by dual coordinate descent
and its margin is mapped to a probability.

Fitting reads at most ``train_rows`` labelled texts, chosen by a hash of their
id; scoring reads every text.  A null or empty text has no n-grams and gets the
score of the bias alone.  Without labels of both classes the score is the share
of good labels (0.5 without any).  Repeated label rows count once; a document
labelled both ways counts as bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdock.llm.words import use_small_batches

HASH_BITS = 18
GRAM_SIZES = (1, 2, 3)
TRAIN_ROWS = 16_000

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACE = (np.arange(64, dtype=np.uint32) * np.uint32(0x9E3779B1)) | np.uint32(1)
_CHUNK = 1 << 20


def _chunk_grams(raw: np.ndarray) -> list[np.ndarray]:
    shift = np.uint32(32 - HASH_BITS)
    found, wide = [], raw.astype(np.uint32) + np.uint32(1)
    rolled = np.zeros(len(wide), np.uint32)
    for size in range(1, min(max(GRAM_SIZES), len(wide)) + 1):
        rolled = rolled[: len(wide) - size + 1] * _FACTORS[0] + wide[size - 1 :] * _FACTORS[1]
        if size in GRAM_SIZES:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * _FACTORS[size % 5]
            found.append(mixed >> shift)
    blank = _SPACE[raw]
    begins = ~blank & np.concatenate(([True], blank[:-1]))
    starts = np.flatnonzero(begins)
    if len(starts) > 3:
        place = np.arange(len(raw)) - starts[np.cumsum(begins) - 1]
        words = np.add.reduceat(np.where(blank, np.uint32(0), wide * _PLACE[place & 63]), starts)
        echo = (words[1:] == words[:-1]).astype(np.uint32)
        found.append((echo[:-2] + 2 * echo[1:-1] + 4 * echo[2:] + np.uint32(1)) * _FACTORS[2] >> shift)
    return found


def gram_ids(text: str | None, seen: np.ndarray) -> np.ndarray:
    """Distinct hashed n-grams of a whole text; ``seen`` is a blank work array
    of ``2 ** HASH_BITS`` flags and is left blank."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    overlap = max(GRAM_SIZES)
    for at in range(0, len(raw), _CHUNK):
        for part in _chunk_grams(raw[at : at + _CHUNK + overlap]):
            seen[part] = True
    ids = np.flatnonzero(seen)
    seen[ids] = False
    return ids.astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Ratios and weights by n-gram, and the map from margin to probability."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, ids: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ids) + self.offset, -30, 30))))

    def margin(self, ids: np.ndarray) -> float:
        values = self.ratios[ids]
        length = float(np.sqrt(values @ values)) or 1.0
        return float(self.weights[ids] @ values) / length + self.bias


def _constant(share: float) -> QualityModel:
    blank = np.zeros(1 << HASH_BITS, np.float32)
    share = min(max(share, 1e-6), 1 - 1e-6)
    return QualityModel(blank, blank, 0.0, 0.0, float(np.log(share / (1 - share))))


def _descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: np.ndarray, passes: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the squared hinge loss; every row has length 1
    and a constant feature of 1 for the bias."""
    weights, bias = np.zeros(1 << HASH_BITS), 0.0
    duals, order = np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            ids, x, sign, soft = rows[i], values[i], signs[i], 0.5 / cost[i]
            slope = sign * (weights[ids] @ x + bias) - 1 + soft * duals[i]
            moved = max(duals[i] - slope / (2 + soft), 0.0) - duals[i]
            if moved:
                duals[i] += moved
                weights[ids] += moved * sign * x
                bias += moved * sign
    return weights, bias


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins, by Newton steps."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    design, found = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), design.T @ (target - p) - 1e-3 * found)
        found = found + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


def fit_rows(rows: list[np.ndarray], good: np.ndarray, passes: int = 8, cost: float = 1.0) -> QualityModel:
    """Fit on n-gram sets with their labels; a fifth of them sets the probabilities."""
    if not len(rows) or good.all() or not good.any():
        return _constant(float(good.mean()) if len(rows) else 0.5)
    counts = np.ones((2, 1 << HASH_BITS))
    for ids, label in zip(rows, good.astype(int), strict=True):
        counts[label, ids] += 1
    ratios = (np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())).astype(np.float32)
    values = []
    for ids in rows:
        x = ratios[ids].astype(np.float64)
        values.append(x / (np.sqrt(x @ x) or 1.0))
    signs = np.where(good, 1.0, -1.0)
    # Both classes weigh the same, however rare one is.
    costs = cost * np.where(good, len(good) / (2 * good.sum()), len(good) / (2 * (~good).sum()))
    held = np.arange(len(rows)) % 5 == 0 if min(good.sum(), (~good).sum()) >= 50 else np.zeros(len(rows), bool)
    learn = np.flatnonzero(~held)
    weights, bias = _descend([rows[i] for i in learn], [values[i] for i in learn], signs[learn], costs[learn], passes)
    judged = np.flatnonzero(held) if held.any() else learn
    margins = np.array([weights[rows[i]] @ values[i] + bias for i in judged])
    slope, offset = _calibrate(margins, good[judged])
    return QualityModel(ratios, weights.astype(np.float32), float(bias), slope, offset)


def _gram_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = np.zeros(1 << HASH_BITS, bool)
    for batch in batches:
        yield pd.DataFrame({"good": batch["good"], "ids": [gram_ids(text, seen).tobytes() for text in batch["text"]]})


def fit(documents: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit on ``documents`` (doc_id, text) with ``labels`` (doc_id, quality)."""
    use_small_batches(documents.sparkSession)
    picked = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
        .select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 1).alias("good"))
    )
    # At most train_rows ids: small enough to broadcast whatever the input.
    sample = documents.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id")).select("text", "good")
    found = sample.mapInPandas(_gram_rows, "good boolean, ids binary").toPandas()
    return fit_rows([np.frombuffer(x, np.int32) for x in found["ids"]], found["good"].to_numpy(bool))


def score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is good, from 0 to 1; never null."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(1 << HASH_BITS, bool)
        for batch in texts:
            yield pd.Series([shared.value.probability(gram_ids(x, seen)) for x in batch], dtype="float64")

    return probability(text)
