"""Embedding whitening: uncorrelated components of variance 1, by spectral divide and conquer.

Spark sums the vectors and their centred products; only tables as wide and high as a vector is long
reach the driver. There the covariance is split again and again: the polar factor of the shifted
matrix (found by the QDWH iteration, which needs QR factorisations only) is +1 on the eigenvectors
above the shift and -1 on those below. This gives projectors on two smaller invariant subspaces, and
in the end single components. Their directions are sent to all tasks, which whiten every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_PARTS = 16


# ---------------------------------------------------------------- sums over all vectors

def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _add_up(rows: DataFrame, column: str, length: int, table_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``table_of(vectors)`` over all batches: one table a task, then added in a few tasks and on the driver."""
    def total(tables: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = reduce(np.add, tables, 0)
        if np.ndim(found):
            yield pa.record_batch({"total": pa.array([found.reshape(-1)])})

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(table_of(_matrix(batch[column], length)) for batch in batches if len(batch))

    def of_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(row.values.to_numpy() for batch in batches for row in batch["total"])

    schema = f"total array<{kind}>"
    parts = rows.select(column).mapInArrow(of_vectors, schema).repartition(SUM_PARTS).mapInArrow(of_tables, schema).toArrow()
    return np.sum([row.values.to_numpy() for row in parts["total"]], axis=0)


def sums(rows: DataFrame, column: str, length: int) -> np.ndarray:
    """The sum of all vectors by dimension; that of whole numbers is exact."""
    kind = rows.schema[column].dataType.elementType.simpleString()
    return _add_up(rows, column, length, lambda x: x.sum(axis=0), kind)


def covariance(rows: DataFrame, column: str, total: np.ndarray, n: int) -> np.ndarray:
    """The covariance matrix of ``n`` vectors with these sums: centred before they are multiplied, with divisor ``n``."""
    mean, length = total / n, len(total)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    spread = _add_up(rows, column, length, products, "double").reshape(length, length) / n
    return (spread + spread.T) / 2


# ---------------------------------------------------------------- spectral divide and conquer

def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by dynamically weighted Halley steps in their QR form.

    Singular values down to 1e-16 of the largest one reach 1 in six steps.
    """
    x, low, size = matrix / np.linalg.norm(matrix), 1e-16, len(matrix)
    while abs(1 - low) > 1e-15:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(low * (a + b * square) / (1 + c * square), 1.0)
    return (x + x.T) / 2


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None where all eigenvalues are equal."""
    size, level = len(matrix), np.trace(matrix) / len(matrix)
    spread = np.linalg.norm(matrix - level * np.eye(size)) / np.sqrt(size)
    if spread <= 1e-15 * np.linalg.norm(matrix):
        return None
    rng = np.random.default_rng(size)
    for shift in (0.0, *(x * y for y in (0.01, 0.1, 0.3, 0.6, 0.9) for x in (1, -1))):
        signs = polar_factor(matrix - (level + shift * spread) * np.eye(size))
        above = round((size + np.trace(signs)) / 2)
        if 0 < above < size and np.abs(signs @ signs - np.eye(size)).max() < 1e-10:  # no eigenvalue lies on the shift
            # The projector applied to random vectors spans its subspace; a second turn makes the basis exact.
            upper, lower = (np.eye(size) + signs) / 2, (np.eye(size) - signs) / 2
            bases = []
            for projector, width in ((upper, above), (lower, size - above)):
                basis, _ = np.linalg.qr(projector @ rng.standard_normal((size, width)))
                bases.append(np.linalg.qr(projector @ basis)[0])
            return bases[0], bases[1]
    return None


def spectral_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    values: list[float] = []
    vectors: list[np.ndarray] = []
    open_parts = [np.eye(len(matrix))]
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ matrix @ basis
        halves = _split((part + part.T) / 2) if len(part) > 1 else None
        if halves:
            open_parts += [np.linalg.qr(basis @ half)[0] for half in halves]
        else:
            values += np.diag(part).tolist()
            vectors.append(basis)
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.hstack(vectors)[:, order]


# ---------------------------------------------------------------- whitening

@dataclass
class Whitening:
    """What whitens a vector: the mean, the component directions (columns) and their variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable_vectors(table: DataFrame, column: str) -> DataFrame:
    """``table`` without vectors that are null or empty, hold null or non-finite numbers, or differ from the most common length."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = table.where((F.size(column) > 0) & ~bad)
    length = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size(column) == length.length) if length else usable


def fit_whitening(rows: DataFrame, column: str, most_components: int | None = None) -> Whitening | None:
    """Fit on all ``rows``, usable vectors (array<bigint> or array<double>) of one length; None for an empty table.

    Directions without variance cannot be whitened and are left out.
    """
    n, length = rows.agg(F.count(F.lit(1)), F.max(F.size(column))).first()
    if not n:
        return None
    total = sums(rows, column, length)
    spread = covariance(rows, column, total, n)
    values, directions = spectral_components(spread)
    kept = np.flatnonzero(values > max(values[0], 0) * 1e-13)[:most_components]
    return Whitening(n, total, directions[:, kept], values[kept], float(np.trace(spread)))


def whiten(column: Column | str, fitted: Whitening) -> Column:
    """The whitened components (array<double>) of each vector."""
    mean, scaled = fitted.sums / fitted.n, fitted.directions / np.sqrt(fitted.variances)

    @F.arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        out = (_matrix(vectors, len(mean)) - mean) @ scaled
        ends = pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(out.reshape(-1)))

    return apply(column)


def squared_deviation(column: Column | str, fitted: Whitening) -> Column:
    """The exact sum over dimensions of (n * x - S)^2; null where it exceeds 64 bits."""
    n, total = fitted.n, fitted.sums

    @F.arrow_udf("bigint")
    def apply(vectors: pa.Array) -> pa.Array:
        apart = n * _matrix(vectors, len(total)) - total
        size = (apart.astype(np.float64) ** 2).sum(axis=1)
        return pa.array((apart * apart).sum(axis=1), pa.int64(), mask=size > 9.2e18)

    return apply(column)
