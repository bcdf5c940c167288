"""Whiten embeddings: rotate them to their principal components and give each the variance 1.

Spark sums the products of the centred vectors; what reaches the driver is one
number per pair of dimensions, however many vectors there are.  The leading
eigenvalues of that matrix are found by spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = float(np.finfo(float).eps)


class Spectrum:
    """Leading eigenvalues and unit eigenvectors of a symmetric matrix.

    The LDLᵀ factors of ``matrix - shift`` have as many positive pivots as there
    are eigenvalues above the shift.  Such counts isolate each eigenvalue in an
    interval of its own, Rayleigh quotient iteration finds it there, and the
    counts on both sides prove its number.
    """

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.size = len(matrix)
        self.diagonal, self.beside = self._tridiagonal()
        reach = np.abs(np.append(self.beside, 0)) + np.abs(np.append(0, self.beside))
        self.top = float(np.max(self.diagonal + reach, initial=0.0))
        self.scale = max(self.top, float(-np.min(self.diagonal - reach, initial=0.0)))
        self.exact = 8 * EPS * max(self.size, 1) * self.scale

    def _tridiagonal(self) -> tuple[np.ndarray, np.ndarray]:
        """Bring the matrix to three diagonals by reflections.

        This changes no eigenvalue, and each count then takes one pass over the pivots.
        """
        a = self.matrix.astype(float)
        for k in range(self.size - 2):
            v = a[k + 1:, k].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            length = np.linalg.norm(v)
            if length:
                v /= length
                a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
                a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        return a.diagonal().copy(), a.diagonal(-1).copy()

    def above(self, shift: float) -> int:
        """How many eigenvalues are larger than ``shift``: the positive pivots of the LDLᵀ factors."""
        count, pivot = 0, 1.0
        for d, b in zip((self.diagonal - shift).tolist(), [0.0, *(self.beside ** 2).tolist()]):
            pivot = d - b / pivot
            if abs(pivot) < EPS * EPS * self.scale:
                pivot = -EPS * EPS * self.scale
            count += pivot > 0
        return count

    def isolate(self, number: int, high: float) -> tuple[float, float]:
        """An interval below ``high`` that holds eigenvalue ``number`` (from 1, largest first) alone.

        Where equal eigenvalues cannot be told apart, it is as narrow as rounding allows.
        """
        low = -self.scale - self.exact
        while high - low > self.exact:
            if self.above(low) == number and self.above(high) == number - 1:
                break
            middle = (low + high) / 2
            if self.above(middle) >= number:
                low = middle
            else:
                high = middle
        return low, high

    def _solve(self, shift: float, vector: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
        """One step of inverse iteration, kept at right angles to the vectors found before."""
        for nudge in (0.0, self.exact / 8, self.exact):
            try:
                out = np.linalg.solve(self.matrix - (shift + nudge) * np.eye(self.size), vector)
            except np.linalg.LinAlgError:
                continue
            if np.isfinite(out).all():
                break
        out = out / np.linalg.norm(out)
        for _ in range(2):
            for other in found:
                out -= (other @ out) * other
            out /= np.linalg.norm(out)
        return out

    def leading(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """At most ``count`` positive eigenvalues, largest first, and their eigenvectors as columns."""
        values, vectors = [], []
        draw = np.random.default_rng(0)
        for number in range(1, min(count, self.size) + 1):
            if not self.scale or self.above(self.exact) < number:
                break
            low, high = self.isolate(number, self.top + self.exact)
            while True:
                vector = self._solve((low + high) / 2, draw.standard_normal(self.size), vectors)
                vector = self._solve((low + high) / 2, vector, vectors)
                for _ in range(8):
                    value = float(vector @ self.matrix @ vector)
                    if np.linalg.norm(self.matrix @ vector - value * vector) <= self.exact:
                        break
                    vector = self._solve(value, vector, vectors)
                value = float(vector @ self.matrix @ vector)
                certain = self.above(value - 4 * self.exact) >= number > self.above(value + 4 * self.exact)
                if certain or high - low <= self.exact:
                    break
                middle = (low + high) / 2
                low, high = (middle, high) if self.above(middle) >= number else (low, middle)
            values.append(value)
            vectors.append(vector)
        return np.array(values), np.array(vectors).reshape(len(vectors), self.size).T


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """A batch of vectors as the rows of a matrix; entries that a vector lacks are 0."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _summed(rows: DataFrame, vector: str, terms: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """Add up an array of numbers, one per batch, over all rows: each task sends one array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = terms(batch.column(0))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    sums = (rows.select(F.col(vector).alias("vector")).mapInArrow(run, f"place long, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place"))
    return sums["value"].to_numpy()


@dataclass
class Whitening:
    """A fitted whitening: ``n`` vectors with sums ``sums``; components are the columns of ``vectors``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    def rows(self, vectors: pa.Array) -> np.ndarray:
        return (_matrix(vectors, len(self.sums)) - self.sums / self.n) @ self.vectors / np.sqrt(self.values)

    def apply(self, vector: str | Column) -> Column:
        """The whitened vector (``array<double>``), one entry per component."""
        @F.arrow_udf("array<double>")
        def whitened(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                found = self.rows(batch)
                ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
        return whitened(vector)

    def identity_error(self, rows: DataFrame, vector: str) -> float:
        """How far the covariance of all whitened vectors is from the identity, at its worst entry."""
        k = len(self.values)

        def products(batch: pa.Array) -> np.ndarray:
            white = self.rows(batch)
            return np.concatenate([white.sum(0), (white.T @ white).ravel()])

        sums = _summed(rows, vector, products, "double") / self.n
        centred = sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k])
        return float(np.abs(centred - np.eye(k)).max(initial=0.0))


def is_finite_vector(vector: str | Column) -> Column:
    """True where a vector exists and all of its entries are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, lambda e: e.isNotNull() & (F.abs(e) < float("inf"))), F.lit(False))


def fit_whitening(rows: DataFrame, vector: str, components: int = 32) -> Whitening | None:
    """Fit on the whole numbers in column ``vector`` of all ``rows`` (see ``is_finite_vector``).

    The vectors are centred on their rounded mean before they are multiplied.
    The products are whole numbers and their sums exact (for entries within
    2**19 of the mean), so the fit is the same however the rows are dealt out.
    Repeated rows count as often as they occur, and a vector shorter than the
    longest has zeros at its end.  Components without variance are left out.
    No rows give None.
    """
    n, size = rows.agg(F.count(F.lit(1)), F.max(F.size(vector))).first()
    if not n:
        return None
    sums = _summed(rows, vector, lambda v: _matrix(v, size).sum(0).astype(np.int64), "long").astype(np.int64)
    centre = np.rint(sums / n)

    def products(batch: pa.Array) -> np.ndarray:
        centred = _matrix(batch, size) - centre
        return (centred.T @ centred).ravel().astype(np.int64)

    whole = _summed(rows, vector, products, "long")
    left = [int(s) - n * int(c) for s, c in zip(sums, centre)]
    exact = [n * int(p) - left[i // size] * left[i % size] for i, p in enumerate(whole)]
    covariance = np.array([p / n ** 2 for p in exact], float).reshape(size, size)
    values, vectors = Spectrum(covariance).leading(components)
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)))
