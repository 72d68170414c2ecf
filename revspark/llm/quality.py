"""Scoring the quality of texts with naive-Bayes features and a linear support vector machine.

A text is the set of its runs of three bytes, and of marks for how often a word follows
itself. Each of these weighs as the logarithm of how
much more often it occurs in good texts than in bad ones; a linear model with hinge loss
is fitted on these weights by dual coordinate descent, and its margin is turned into a
probability on examples it was not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

BITS = 17
AGAIN = (0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8, 0.9)  # shares of words that equal the one before; the first places mark them
EXAMPLES = 4096
PENALTY = 1.0
EPOCHS = 8
FOLDS = 4


class RunsOfText:
    """Finds the distinct hashed byte runs of texts."""

    def __init__(self):
        self._seen = np.zeros(1 << BITS, bool)

    def of(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
        if len(data) < 3:
            return np.zeros(0, np.int32)
        runs = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - BITS)
        words = (text or "").lower().split()
        again = sum(map(eq, words, islice(words, 1, None))) / len(words) if words else 0.0
        self._seen[runs] = True
        self._seen[[i for i, share in enumerate(AGAIN) if again >= share]] = True
        found = np.flatnonzero(self._seen).astype(np.int32)
        self._seen[found] = False
        return found


@dataclass
class Model:
    ratio: np.ndarray  # log-count ratio of each run
    weight: np.ndarray  # its learned weight
    bias: float
    slope: float
    shift: float

    def margin(self, runs: np.ndarray) -> float:
        ratio = self.ratio[runs]
        return float(ratio @ self.weight[runs]) / max(float(np.sqrt(ratio @ ratio)), 1e-9) + self.bias

    def score(self, runs: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(runs) + self.shift, -500, 500))))


def _support_vectors(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model, by dual coordinate descent."""
    weight, bias = np.zeros(len(ratio)), 0.0
    values = [ratio[runs] / max(np.sqrt(ratio[runs] @ ratio[runs]), 1e-9) for runs in rows]
    alpha, rng = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            runs, value, y = rows[i], values[i], labels[i]
            gradient = y * (weight[runs] @ value + bias) - 1
            new = min(max(alpha[i] - gradient / (value @ value + 1), 0.0), PENALTY)
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weight[runs] += step * value
                bias += step
                alpha[i] = new
    return weight, bias


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities, by Newton's method."""
    x = np.column_stack([margins, np.ones(len(margins))])
    n_good = good.sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (len(good) - n_good + 2))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (at - [1.0, 0.0]))
    return float(at[0]), float(at[1])


def _fitted(rows: list[np.ndarray], good: np.ndarray) -> Model:
    counts = np.ones((2, 1 << BITS))
    for runs, label in zip(rows, good, strict=True):
        counts[int(label), runs] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weight, bias = _support_vectors(rows, np.where(good, 1.0, -1.0), ratio)
    return Model(ratio, weight, bias, 1.0, 0.0)


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit on all examples; calibrate on the margins each gets from a model fitted without it."""
    if good.all() or not good.any():  # nothing to tell apart
        flat, share = np.zeros(1 << BITS), (good.sum() + 1) / (len(good) + 2)
        return Model(flat, flat, 0.0, 0.0, float(np.log(share / (1 - share))))
    model, margins = _fitted(rows, good), np.zeros(len(rows))
    fold = np.arange(len(rows)) % FOLDS
    for k in range(FOLDS):
        own = np.flatnonzero(fold == k)
        others = np.flatnonzero(fold != k)
        without = _fitted([rows[i] for i in others], good[others])
        margins[own] = [without.margin(rows[i]) for i in own]
    model.slope, model.shift = _calibrated(margins, good)
    return model


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples: int = EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Model:
    """Fit the model on at most ``examples`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ids and 1 for good or 0 for bad; rows with a null id or label are
    left out. The bound on examples also bounds what is broadcast and collected.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")).where("id IS NOT NULL AND good IS NOT NULL")
    chosen = known.orderBy(F.xxhash64("id"), "id", "good").limit(examples)

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = RunsOfText()
        for batch in batches:
            runs = [finder.of(text.as_py()).tobytes() for text in batch["text"]]
            yield pa.record_batch([batch["id"], batch["good"], pa.array(runs, pa.binary())], names=["id", "good", "runs"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    found = texts.select(F.col("id").cast("long"), "good", "text").mapInArrow(runs_of, "id long, good boolean, runs binary")
    rows = sorted(found.collect())
    return fit([np.frombuffer(row.runs, np.int32) for row in rows], np.array([row.good for row in rows], bool))


def with_quality(docs: DataFrame, model: Model, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a text is good; a null or empty text is judged by the bias alone.

    A column named like ``score_col`` is replaced; all others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = RunsOfText()
        for texts in batches:
            yield pa.array([shared.value.score(finder.of(text.as_py())) for text in texts], pa.float64())

    return docs.withColumn(score_col, score(F.col(f"`{text_col}`")))
