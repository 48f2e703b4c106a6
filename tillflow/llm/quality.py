"""Quality scores by naive Bayes support vectors.

A text is the set of its word and shape n-grams.  Each indicator is scaled
by the log-ratio of its smoothed counts in the two classes, and a linear
hinge-loss model is fitted on the scaled indicators by dual coordinate
descent.  The margin becomes a score between 0 and 1 through a logistic
curve fitted on rows that the model has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.labelled import labelled_sample
from tillflow.llm.texts import grams, runs, shapes, text_bytes, words

#: Hashed indicators: the model is this many weights, whatever the size of the corpus.
FEATURES = 1 << 18
#: Labelled documents that the model is fitted on at most.
SAMPLE = 12_000


def indicators(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, features): the distinct hashed n-grams of each text, whose own lie between two offsets."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.int64)
    plain, shape = words(data, offsets), shapes(data, offsets)
    parts = [grams(plain.hashes, plain.text, 1), *(grams(shape.hashes, shape.text, n) for n in (1, 2, 3))]
    keys = np.concatenate([text * FEATURES + ((h + np.uint64(k)) % np.uint64(FEATURES)).astype(np.int64)
                           for k, (h, text) in enumerate(parts)])
    keys = np.unique(keys)
    return np.searchsorted(keys, np.arange(len(column) + 1) * FEATURES), keys % FEATURES


def descend(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: np.ndarray, rounds: int = 12,
            seed: int = 0) -> np.ndarray:
    """Weights of the linear hinge-loss model, by coordinate descent on its dual.

    A row has the value ``scale`` at each of its indicators, divided by the row's norm.  ``cost`` bounds each
    row's dual variable.
    """
    rng = np.random.default_rng(seed)
    weights, dual = np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[x] / max(np.linalg.norm(scale[x]), 1e-9) for x in rows]
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            x, v = rows[i], values[i]
            gradient = signs[i] * (weights[x] @ v) - 1
            moved = min(max(dual[i] - gradient, 0.0), cost[i]) - dual[i]
            if moved:
                dual[i] += moved
                weights[x] += moved * signs[i] * v
    return weights


@dataclass
class QualityModel:
    """Weights per indicator, their class log-count ratios, and the logistic curve (slope, shift) of the margin."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    shift: float

    def scores(self, column: pa.Array) -> np.ndarray:
        offsets, features = indicators(column)
        sums = np.concatenate([[0.0], np.cumsum((self.weights * self.ratios)[features])])
        squares = np.concatenate([[0.0], np.cumsum((self.ratios ** 2)[features])])
        norm = np.sqrt(np.maximum(squares[offsets[1:]] - squares[offsets[:-1]], 1e-12))
        margin = (sums[offsets[1:]] - sums[offsets[:-1]]) / norm
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def fit_curve(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve of the least weighted log-loss, by Newton's method."""
    x = np.stack([margins, np.ones_like(margins)])
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        gradient = x @ (weights * (p - labels)) + 1e-3 * (at - [1.0, 0.0])
        curvature = (x * (weights * p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return max(float(at[0]), 1e-3), float(at[1])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE, id_col: str = "doc_id",
                  text_col: str = "text") -> QualityModel | None:
    """Fits on at most ``most`` labelled documents; raises ValueError unless both classes occur among them.

    Without any labelled document there is no model.
    """
    def gathered(batches):
        for batch in batches:
            for run in runs(batch):
                offsets, features = indicators(run.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(features, pa.int32())), run.column("label")],
                    ["features", "label"])

    sample = labelled_sample(docs, labels, label, most, id_col, text_col).mapInArrow(gathered, "features array<int>, label double").toArrow()
    if not len(sample):
        return None
    rows = [np.asarray(x.values) for x in sample.column("features")]
    good = sample.column("label").to_numpy() == 1
    order = sorted(range(len(rows)), key=lambda i: (rows[i].sum(), len(rows[i]), good[i]))  # Spark returns rows in any order
    rows, good = [rows[i] for i in order], good[order]
    if good.all() or not good.any():
        raise ValueError("labelled documents of both classes are needed")
    counts = [1 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side]), minlength=FEATURES) for side in (False, True)]
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(good, 1.0, -1.0)
    balance = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    test = np.arange(len(rows)) % 5 == 0
    if len(set(good[test])) < 2 or len(set(good[~test])) < 2:
        test[:] = True
        fitted = test
    else:
        fitted = ~test
    chosen = np.flatnonzero(fitted)
    weights = descend([rows[i] for i in chosen], signs[chosen], ratios, balance[chosen])
    margins = np.array([(weights[r] @ ratios[r]) / max(np.linalg.norm(ratios[r]), 1e-6) for r in rows])
    return QualityModel(weights, ratios, *fit_curve(margins[test], good[test].astype(float), balance[test]))


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: the higher, the likelier good.

    Null and empty texts score the curve's value at margin 0, and every text 0 without a model; null ids and repeated
    rows are kept, and other columns are ignored.
    """
    if model is None:
        return docs.select(id_col, F.lit(0.0).alias("score"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scored(batches):
        for batch in batches:
            for run in runs(batch):
                yield pa.RecordBatch.from_arrays([run.column("id"), pa.array(model.scores(run.column("text")))], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
