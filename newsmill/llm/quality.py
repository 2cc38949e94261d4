"""Text quality by attention over passages.

A document is a bag of passages of about 500 bytes.  Every passage is encoded
by how its characters follow one another and how often its words repeat; a
small network turns that into a representation, gives it a gated attention
weight, and scores the weighted sum.  Only document labels are needed: the
attention finds the passages that decide.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmill.llm.labelled import Adam, key_remainder, labelled_sample, sigmoid
from newsmill.llm.packed import BLANKS, Block, annotate, blocks, byte_class, hasher, spans
from newsmill.sources.tables import read_table

PASSAGE = 512
#: Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 12_000

#: Kinds of bytes: letters, capitals, digits, space, line break, sentence ends, commas, quotes and brackets, marks, beyond ASCII.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".!?", b",;:", b"'\"()-"]
KIND = np.full(256, len(KINDS), np.int64)
KIND[128:] = len(KINDS) + 1
for _number, _members in enumerate(KINDS):
    KIND[list(_members)] = _number
N_KINDS = len(KINDS) + 2
WIDTH = N_KINDS * N_KINDS + 3


def passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(encoding of each passage, bounds of each text's passages); an empty text has one empty passage."""
    lengths = np.diff(block.bounds)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(1, -(-lengths // PASSAGE)))])
    count = int(bounds[-1])
    of_text = np.repeat(np.arange(len(block)), lengths)
    of_byte = bounds[of_text] + (np.arange(len(block.data)) - block.bounds[of_text]) // PASSAGE
    kind = KIND[block.data]
    same = np.flatnonzero(of_text[1:] == of_text[:-1])  # a pair lies within one text
    follow = np.bincount(of_byte[same + 1] * N_KINDS ** 2 + kind[same] * N_KINDS + kind[same + 1], minlength=count * N_KINDS ** 2)
    follow = follow[:count * N_KINDS ** 2].reshape(count, -1)
    starts, ends = spans(block.data, block.bounds, byte_class(BLANKS, False))
    words = hasher(block.data)(starts, ends)
    at = of_byte[starts]
    size = np.bincount(at, minlength=count)
    repeats = np.bincount(at[1:][(words[1:] == words[:-1]) & (of_text[starts[1:]] == of_text[starts[:-1]])], minlength=count)
    spread = np.bincount(at, ends - starts, minlength=count)
    size1 = np.maximum(size, 1)
    total = np.maximum(follow.sum(axis=1, keepdims=True), 1)
    return np.column_stack([np.sqrt(follow / total), repeats / size1, np.log1p(spread / size1), np.log1p(size)]).astype(np.float32), bounds


class AttentionModel:
    """Gated attention over encoded passages, fitted to labels of whole documents."""

    def __init__(self, hidden: int = 16, gates: int = 8):
        random = np.random.default_rng(5)
        shape = [(WIDTH, hidden), (hidden,), (hidden, gates), (hidden, gates), (gates,), (hidden,), (1,)]
        self.weights = [(random.normal(0, s[0] ** -0.5, s) if len(s) > 1 or s == (gates,) else np.zeros(s)).astype(np.float32)
                        for s in shape]
        self.mean, self.scale = np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32)

    def _forward(self, x, bounds):
        w, b, v, u, attend, out, constant = self.weights
        h = np.tanh(x @ w + b)
        t, s = np.tanh(h @ v), sigmoid(h @ u)
        e = (t * s) @ attend
        starts, lengths = bounds[:-1], np.diff(bounds)
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), lengths))
        a = e / np.repeat(np.add.reduceat(e, starts), lengths)
        z = np.add.reduceat(a[:, None] * h, starts)
        return h, t, s, a, z, sigmoid(z @ out + constant)

    def score(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.scale, bounds)[-1]

    def fit(self, x: np.ndarray, bounds: np.ndarray, y: np.ndarray, epochs: int = 20, batch: int = 256) -> AttentionModel:
        """Without rows every document scores one half."""
        if not len(y):
            self.weights[5][:] = 0
            return self
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.05
        x = (x - self.mean) / self.scale
        adam, random = Adam(self.weights, 0.005), np.random.default_rng(6)
        for _ in range(epochs):
            order = random.permutation(len(y))
            for first in range(0, len(y), batch):
                own = order[first:first + batch]
                lengths = np.diff(bounds)[own]
                part = np.concatenate([[0], np.cumsum(lengths)])
                rows = np.repeat(bounds[own] - part[:-1], lengths) + np.arange(part[-1])
                adam.move(self._gradients(x[rows], part, y[own]))
        return self

    def _gradients(self, x, bounds, y):
        w, b, v, u, attend, out, constant = self.weights
        h, t, s, a, z, p = self._forward(x, bounds)
        starts, lengths = bounds[:-1], np.diff(bounds)
        g = (p - y) / len(y)
        dz = np.repeat(g[:, None] * out, lengths, axis=0)
        da = (h * dz).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, starts), lengths))
        dts = de[:, None] * attend
        dt, ds = dts * s * (1 - t * t), dts * t * s * (1 - s)
        dh = (a[:, None] * dz + dt @ v.T + ds @ u.T) * (1 - h * h)
        new = [x.T @ dh, dh.sum(axis=0), h.T @ dt, h.T @ ds, (t * s).T @ de, z.T @ g, np.array([g.sum()])]
        return [d + 1e-4 * m for d, m in zip(new, self.weights)]


def fit_quality(labelled: DataFrame) -> AttentionModel:
    """Fit to a bounded DataFrame of (text, label); the tasks encode, the driver gets encodings only."""

    def encode(batches):
        import pyarrow as pa

        for block in blocks(batches, "text"):
            x, bounds = passages(block)
            yield pa.RecordBatch.from_pydict({
                "label": block.rows.column("label"),
                "x": [x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]})

    rows = sorted(labelled.mapInArrow(encode, "label double, x binary").collect(), key=lambda r: (r.x, r.label))  # however they arrive
    x = [np.frombuffer(r.x, np.float32).reshape(-1, WIDTH) for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in x])]).astype(np.int64)
    return AttentionModel().fit(np.concatenate(x) if x else np.zeros((0, WIDTH), np.float32), bounds,
                                np.array([r.label for r in rows], np.float32))


SCORE = T.StructType([T.StructField("score", T.DoubleType())])


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` between 0 and 1, higher for better text; null and empty texts are scored as one empty passage."""
    return annotate(docs, text, SCORE, lambda: lambda block: [model.score(*passages(block)).astype(float)], keep)


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document by a model that has seen no document of the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = key_remainder(F.col("doc_id"), 5) == 0
    model = fit_quality(labelled_sample(docs, labels.filter(~held_out), "quality", TRAINING_ROWS))
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
