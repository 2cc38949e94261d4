"""Labelled texts to learn from, and the small models fitted to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_remainder(key: Column, of: int) -> Column:
    """crc32 of the key as text, modulo ``of``: a fixed split into folds."""
    return F.crc32(key.cast("string").cast("binary")) % of


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, the same ones on every run.

    Only the chosen keys are sent to the tasks that read the texts, so the
    limit also bounds the broadcast.  Rows without a label are left out.
    """
    chosen = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna() \
        .orderBy(F.xxhash64("key"), "key", "label").limit(rows)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), "key").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Adam:
    """Adaptive gradient steps on a list of arrays, in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def move(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.step)) / (np.sqrt(s / (1 - 0.999 ** self.step)) + 1e-8)


def fit_logistic(x: np.ndarray, y: np.ndarray, rate: float = 0.05, steps: int = 400, shrink: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression, the last one being the constant term."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    w = np.zeros(x.shape[1], x.dtype)
    adam = Adam([w], rate)
    for _ in range(steps if len(x) else 0):
        adam.move([x.T @ (sigmoid(x @ w) - y) / len(x) + shrink * w])
    return w
