"""Whitening of embedding vectors: uncorrelated components of unit variance.

Vectors are read on a fixed grid of whole numbers, so that every sum is exact
in whatever order tasks add it up.  No products of two dimensions are summed:
tasks add up the squares of each dimension and of each sum of two dimensions,
centred first, and the covariance of two dimensions is half of what the
variance of their sum exceeds their own variances by.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.graph import ensure_checkpoint_dir, settle

#: Steps of the grid within one unit, and where its zero lies.
STEPS, ORIGIN = 64, 1_000_000
COMPONENTS = 16
#: Centred values up to this are squared and added up in 64 bits; larger ones as Python numbers.
_SMALL = 1 << 20


def on_grid(vector: Column) -> Column:
    """The whole numbers that stand for a vector of finite entries; null for any other vector."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    broken = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~broken & (F.size(vector) > 0), F.transform(entries, lambda c: F.floor(c * STEPS) + ORIGIN))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pairs(dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Every dimension with itself and with each later one."""
    return np.triu_indices(dims)


def squared_sums(rows: np.ndarray) -> list[int]:
    """Exact sums over the rows of the squares of each dimension and, in the places of two, of their sum."""
    dims = rows.shape[1]
    wide = np.abs(rows).max(axis=1, initial=0) > _SMALL
    total = np.zeros(dims * (dims + 1) // 2, object)
    for part in (rows[~wide], rows[wide].astype(object)):
        if len(part):
            sums = [((part[:, i:] + part[:, i:i + 1]) ** 2).sum(axis=0) for i in range(dims)]
            total = total + np.concatenate(sums).astype(object)
    first, second = _pairs(dims)
    return [int(x) // 4 if i == j else int(x) for x, i, j in zip(total, first, second)]


class Whitening(NamedTuple):
    """What turns a vector on the grid into uncorrelated components."""

    n: int
    sums: list[int]        # of each dimension over the distinct vectors
    axes: np.ndarray       # (dimensions, components) unit eigenvectors by falling eigenvalue
    variances: np.ndarray  # (components,)
    explained: np.ndarray  # (components,) share of all variance

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """(vectors, components)"""
        centred = self.centred(rows).astype(np.float64) / self.n
        return centred @ self.axes / np.sqrt(self.variances)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Each entry's exact distance from its mean, times ``n``."""
        sums = np.array(self.sums, object)
        if np.abs(rows).max(initial=0) < 2 ** 62 // self.n and max(map(abs, self.sums)) < 2 ** 62:
            return rows * self.n - sums.astype(np.int64)
        return rows.astype(object) * self.n - sums

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Exact squared distance of each vector from the mean, times ``n`` squared."""
        centred = self.centred(rows)
        if np.abs(centred).max(initial=0) ** 2 * rows.shape[1] >= 2 ** 63:
            centred = centred.astype(object)
        return (centred * centred).sum(axis=1).tolist()


def covariances(n: int, shifted: list[int], squares: list[int]) -> np.ndarray:
    """Covariance matrix from the variances of single dimensions and of sums of two.

    ``shifted`` has the sum of each dimension after centring, and ``squares`` what ``squared_sums`` returns.
    """
    dims = len(shifted)
    first, second = _pairs(dims)
    spread = {}
    for i, j, square in zip(first.tolist(), second.tolist(), squares):
        total = shifted[i] if i == j else shifted[i] + shifted[j]
        spread[i, j] = n * square - total * total
    out = np.zeros((dims, dims))
    for (i, j), value in spread.items():
        out[i, j] = out[j, i] = value / n ** 2 if i == j else (value - spread[i, i] - spread[j, j]) / (2 * n ** 2)
    return out


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits on all rows of ``distinct``, whose column ``x`` has vectors of one length on the grid; None without variance.

    Eigenvalues that rounding alone could have made have no component.
    """
    dims = distinct.select(F.size("x")).first()
    if dims is None:
        return None
    sums = distinct.agg(F.count("*"), *[F.sum(F.get("x", F.lit(k)).cast("decimal(38,0)")) for k in range(dims[0])]).first()
    n, sums = sums[0], [int(x) for x in sums[1:]]
    middle = [round(x / n) for x in sums]

    def added(batches):
        total = None
        for batch in batches:
            squares = squared_sums(_matrix(batch.column("x")) - np.array(middle))
            total = squares if total is None else [a + b for a, b in zip(total, squares)]
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([str(x) for x in total])], ["place", "square"])

    squares = distinct.mapInArrow(added, "place int, square string").groupBy("place").agg(F.sum(F.col("square").cast("decimal(38,0)")))
    squares = [int(x) for _, x in sorted(squares.collect())]  # one number for each pair of dimensions
    matrix = covariances(n, [s - n * m for s, m in zip(sums, middle)], squares)
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values[-1], 0) * len(matrix) * 1e-14]
    if not len(order):
        return None
    return Whitening(n, sums, vectors[:, order], values[order], values[order] / np.trace(matrix))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the whitened vectors' covariance, measured over all rows of ``distinct``, is from the identity matrix at most."""
    size = len(model.variances)

    def added(batches):
        sums, products = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            white = model.apply(_matrix(batch.column("x")))
            sums += white.sum(axis=0)
            products += white.T @ white
        values = np.concatenate([sums, products.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values)], ["place", "value"])

    totals = distinct.mapInArrow(added, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
    totals = np.array([x for _, x in sorted(totals)]) / model.n
    mean, products = totals[:size], totals[size:].reshape(size, size)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, fallback_dir: str, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every vector and each of its components.

    The model is fitted on each distinct vector once (``n`` of them).  ``deviation`` is the vector's squared distance
    from their mean times ``n`` squared, exact, ``explained`` the component's share of all variance, and
    ``identity_error`` how far the measured covariance of the whitened vectors is from the identity.  Vectors that
    are null, empty or hold null or non-finite entries are left out, and so are those of another length than
    most have.  Null ids and repeated rows are kept; other columns are ignored.  Without variance, as in an empty table or one
    of equal vectors, nothing is returned.  ``fallback_dir`` takes checkpoints where the session names no folder.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark, fallback_dir)
    rows = vectors.select(F.col(id_col).alias("id"), on_grid(F.col(vector_col)).alias("x")).where(F.col("x").isNotNull())
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kind = f"{rows.schema['id'].dataType.simpleString()}"
    schema = f"id {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = rows.where(F.size("x") == (length["size"] if length else 0))
    distinct = settle(rows.select("x").distinct())
    model = fit_whitening(distinct, components)
    if model is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    error, size = identity_error(distinct, model), len(model.variances)

    def projected(batches):
        for batch in batches:
            x = _matrix(batch.column("x"))
            each = np.repeat(np.arange(len(x)), size)
            deviations = pa.array([str(d) for d in model.deviations(x)]).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)), deviations.take(pa.array(each)), pa.array(model.apply(x).ravel()),
                pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(each), error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, schema).withColumnRenamed("id", id_col)
