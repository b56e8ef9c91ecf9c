"""Whitening of vectors along the principal axes of their covariance.

Spark gathers the covariance, whose size depends on the number of dimensions only. Its
eigenvectors come from spectral divide and conquer: the polar factor of the covariance less a
shift is the projector on the eigenvalues above it, which splits the space into two
invariant parts; each is split again until single directions are left. The polar
factor is found by dynamically weighted Halley iterations (QDWH; Nakatsukasa and Higham 2013).
The axes are then sent to every task and each vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
_EPS = np.finfo(np.float64).eps
#: Shares of the eigenvalues' spread, all inside it, tried as shifts until one falls into a gap.
_SHIFTS = (0.0, 0.31, -0.47, 0.73, -0.11, 0.59, -0.83, 0.17, -0.67, 0.43, -0.29, 0.89)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its sign function.

    It isn't orthogonal if ``matrix`` is singular to working precision.
    """
    x, low, eye = matrix / np.linalg.norm(matrix), _EPS, np.eye(len(matrix))
    for _ in range(12):
        square = min(1.0, low * low)
        root = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.concatenate((np.sqrt(c) * x, eye)))
        before, x = x, b / c * x + (a - b / c) / np.sqrt(c) * q[: len(x)] @ q[len(x) :].T
        x = (x + x.T) / 2
        low = low * (a + b * square) / (1 + c * square)
        if np.linalg.norm(x - before) <= np.cbrt(_EPS) and 1 - low < 1e-12:
            break
    return x


def _range(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of a projector's range."""
    basis = np.random.default_rng(rank).standard_normal((len(projector), rank))
    for _ in range(3):
        basis, _ = np.linalg.qr(projector @ basis)
    return basis


def eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix as columns, by falling eigenvalue."""
    least = 4 * _EPS * np.linalg.norm(matrix)
    found, parts = [], [np.eye(len(matrix))]
    while parts:
        basis = parts.pop()
        size = basis.shape[1]
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        middle = np.trace(inner) / size
        spread = np.linalg.norm(inner - middle * np.eye(size))
        if size == 1 or spread <= least:  # one direction, or all directions are alike
            found.append(basis)
            continue
        for share in _SHIFTS:
            # The eigenvalues reach from the mean this far in both directions, so no part is empty.
            sign = polar_factor(inner - (middle + share * spread / size) * np.eye(size))
            rank = round((size + np.trace(sign)) / 2)
            if 0 < rank < size and np.linalg.norm(sign @ sign - np.eye(size)) <= 1e-10 * size:
                break
        else:
            raise ArithmeticError("no gap between eigenvalues found")
        projector = (np.eye(size) + sign) / 2
        parts += [basis @ _range(projector, rank), basis @ _range(np.eye(size) - projector, size - rank)]
    vectors, _ = np.linalg.qr(np.concatenate(found, axis=1))
    return vectors[:, np.argsort(-np.einsum("ij,ik,kj->j", vectors, matrix, vectors), kind="stable")]


@dataclass(frozen=True)
class Model:
    """What whitening needs: ``rows`` fitted, their ``sums`` by dimension, and for each component its axis, variance and share of all variance."""

    rows: int
    sums: tuple
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _gathered(vectors: DataFrame, vector_col: str, size: int, kind: str, summed) -> np.ndarray:
    """Sums over all vectors of the ``size`` numbers that ``summed`` returns for a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(summed(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "total"])

    parts = vectors.select(vector_col).mapInArrow(run, f"at long, total {kind}")
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for at, total in parts.groupBy("at").agg(F.sum("total")).collect():  # one row per number
        out[at] = total
    return out


def complete(vectors: DataFrame, vector_col: str = "vector") -> DataFrame:
    """The rows whose vector can be whitened: not missing or empty, all entries finite, and of the most common length."""
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    rows = vectors.where(finite & (F.size(vector_col) > 0))
    lengths = rows.groupBy(F.size(vector_col).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector_col) == (most["length"] if most else 0))


def covariance(vectors: DataFrame, vector_col: str, centre: np.ndarray, rows: int) -> np.ndarray:
    """The covariance of vectors whose mean is near ``centre``; they are centred before they are multiplied."""
    size = len(centre)

    def summed(found: np.ndarray) -> np.ndarray:
        centred = found - centre
        return np.concatenate((centred.sum(axis=0), (centred.T @ centred).ravel()))

    sums = _gathered(vectors, vector_col, size + size * size, "double", summed)
    off = sums[:size] / rows
    return sums[size:].reshape(size, size) / rows - np.outer(off, off)


def fit(vectors: DataFrame, vector_col: str = "vector", components: int = COMPONENTS) -> Model | None:
    """Principal axes of all ``vectors``, the ``components`` with the largest variance; None without vectors.

    Vectors are arrays of long or double as :func:`complete` leaves them. Sums of whole numbers are exact. Directions in which the vectors don't vary cannot be whitened and are no components.
    """
    kind = vectors.schema[vector_col].dataType.elementType.simpleString().replace("bigint", "long")
    counted = vectors.agg(F.count(F.lit(1)), F.max(F.size(vector_col))).first()
    rows, size = counted
    if not rows or not size:
        return None
    sums = _gathered(vectors, vector_col, size, kind, lambda found: found.sum(axis=0))
    found = covariance(vectors, vector_col, sums / rows, rows)
    axes = eigenvectors(found)
    variances = np.einsum("ij,ik,kj->j", axes, found, axes)
    kept = np.flatnonzero(variances > 1e-12 * np.trace(found))[:components]
    return Model(rows, tuple(sums.tolist()), axes[:, kept], variances[kept], variances[kept] / max(np.trace(found), _EPS))


def whiten(vectors: DataFrame, model: Model, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``vectors`` with the column ``whitened``: each vector less the mean, projected on the components and scaled to unit variance."""
    centre, scaled = np.array(model.sums) / model.rows, model.axes / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_matrix(batch.column(1)) - centre) @ scaled if batch.num_rows else np.zeros((0, scaled.shape[1]))
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * scaled.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], [id_col, vector_col, "whitened"])

    rows = vectors.select(id_col, vector_col)
    types = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{types}, whitened array<double>")
