"""Linear classifiers on hashed n-grams, trained online on Spark.

A text's features are its n-grams, hashed into a fixed number of slots; the
value of a slot is its share of the text's n-grams. A score is then the mean
weight of all n-grams, which needs no table of distinct ones.

Training follows the regularised leader (FTRL-Proximal): per slot, it keeps the
sum of gradients and of their squares, and derives the weight from both, so
rare slots still learn fast and useless ones stay at exactly zero. Several
outputs are learned side by side. The training rows are dealt to a few shards,
which train on their own; the model is the mean of their weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vertexload.llm.text_blocks import row_blocks

#: From the bytes and row starts of a block: slots of n-grams, and each row's first and end place in them; once for each kind of n-gram.
Features = Callable[[np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray, np.ndarray]]]
#: The values of a text's slots have this sum.
SCALE = 30.0


@dataclass(frozen=True)
class Model:
    """``weights`` has a row for each slot and a column for each output."""

    weights: np.ndarray
    bias: np.ndarray


@dataclass
class Ftrl:
    """One learner. ``alpha`` sets the pace, ``l1`` and ``l2`` pull weights to zero."""

    slots: int
    outputs: int
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1

    def __post_init__(self) -> None:
        self.gradients = np.zeros((self.slots + 1, self.outputs))
        self.squares = np.zeros((self.slots + 1, self.outputs))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.gradients[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, targets: np.ndarray) -> None:
        """One step on one text; the last slot is the bias."""
        at, values = np.append(at, self.slots), np.append(values, 1.0)
        weights = self.weights(at)
        gradient = values[:, None] * (1 / (1 + np.exp(-np.clip(values @ weights, -30, 30))) - targets)
        squares = self.squares[at]
        self.gradients[at] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / self.alpha * weights
        self.squares[at] = squares + gradient**2


def fit(rows: DataFrame, features: Features, slots: int, outputs: int, shards: int = 4, passes: int = 3) -> Model:
    """Train on ``text`` and ``targets`` (an array of 0 and 1, one for each output).

    The caller bounds the number of rows. Only the shards' weights, whose size
    doesn't depend on the rows, reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, starts in row_blocks(batch.column(1)):
                kinds, out = features(data, starts), []
                for i in range(hi - lo):
                    at, n = np.unique(np.concatenate([slot[a[i] : max(a[i], b[i])] for slot, a, b in kinds]), return_counts=True)
                    out.append((at.astype("<u4").tobytes(), (n * (SCALE / max(1, n.sum()))).astype("<f4").tobytes()))
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array([x[0] for x in out], pa.binary()), pa.array([x[1] for x in out], pa.binary())], ["place", "targets", "at", "values"])

    def train(table: pa.Table) -> pa.Table:
        learner = Ftrl(slots, outputs)
        rows = table.sort_by("place").to_pylist()
        for _ in range(passes):
            for row in rows:
                learner.learn(np.frombuffer(row["at"], "<u4"), np.frombuffer(row["values"], "<f4"), np.array(row["targets"], float))
        return pa.table({"weights": pa.array([learner.weights(slice(None)).astype("<f4").tobytes()], pa.binary())})

    placed = rows.select(F.xxhash64("text", "targets").alias("place"), "text", F.col("targets").cast("array<double>").alias("targets"))
    counted = placed.mapInArrow(count, "place long, targets array<double>, at binary, values binary")
    trained = counted.groupBy(F.pmod("place", F.lit(shards))).applyInArrow(train, "weights binary").collect()
    if not trained:
        return Model(np.zeros((slots, outputs), np.float32), np.zeros(outputs))
    mean = np.mean([np.frombuffer(row.weights, "<f4").reshape(-1, outputs) for row in trained], axis=0)
    return Model(mean[:-1].astype(np.float32), mean[-1].astype(float))


def outputs(texts: pa.Array, model: Model, features: Features) -> np.ndarray:
    """The model's outputs (log odds) for each whole text, a row each."""
    parts = [np.zeros((0, len(model.bias)))]
    for _, _, data, starts in row_blocks(texts):
        total, n = np.zeros((len(starts) - 1, len(model.bias))), np.zeros(len(starts) - 1)
        for slot, first, end in features(data, starts):
            end = np.maximum(first, end)
            n += end - first
            for k in range(total.shape[1]):
                sums = np.concatenate([[0.0], np.cumsum(model.weights[:, k][slot], dtype=float)])
                total[:, k] += sums[end] - sums[first]
        parts.append(total * (SCALE / np.maximum(n, 1))[:, None] + model.bias)
    return np.concatenate(parts)
