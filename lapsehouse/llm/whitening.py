"""Whitening of embeddings along their principal components, from an incremental eigendecomposition.

1. Entries are scaled to whole numbers, and equal vectors are fitted once.
2. Each task goes through its vectors and keeps the spectrum of their scatter: its
   eigenvalues and eigenvectors. A vector is a rank-one update by its distance from
   the mean so far. The new eigenvalues are the roots of the secular equation;
   directions that the vector doesn't touch, or that share an eigenvalue, are
   deflated and stay as they are.
3. Spectra are combined, a few dozen at a time, by one rank-one update for each
   eigenvector of the smaller one and one for the distance of the means.
4. All vectors together then refine the result: their covariance within the basis
   found (Rayleigh-Ritz) gives the components to double precision.

A task holds one square matrix of the vectors' length, never a group of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsehouse.operators.materialize import materialize

#: Whole numbers for each unit of an entry.
SCALE = 256
#: Vectors that one task takes up into a spectrum, about, and spectra that one task combines.
TASK_VECTORS, TASK_SPECTRA = 20_000, 32
#: Components whose share of the variance is below this can't be told from rounding, and aren't used.
LEAST_SHARE = 1e-12

_SPECTRUM = "n long, sums array<long>, values array<double>, vectors array<double>"
_EPS = np.finfo(float).eps


def secular_roots(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve ``1 + sum(weights / (values - x)) = 0`` for rising, distinct values and positive weights.

    One root lies above each value and below the next. It is returned as the number
    of the nearer one and the distance from it, which keeps close roots apart.
    """
    m, rows = len(values), np.arange(len(values))
    gaps = np.append(np.diff(values), weights.sum())
    middle = values + gaps / 2
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        above = 1 + (weights / (values - middle[:, None])).sum(1) < 0
        above[-1] = False
        near = rows + above
        poles = values - values[near][:, None]
        low, high = np.where(above, -gaps / 2, 0.0), np.where(above, 0.0, gaps / 2)
        low[-1], high[-1] = 0.0, gaps[-1]
        x = (low + high) / 2
        upper, lower = np.minimum(rows + 1, m - 1), np.tri(m, dtype=bool)
        for _ in range(60):
            inverse = 1 / (poles - x[:, None])
            terms = weights * inverse
            f = 1 + terms.sum(1)
            slopes = terms * inverse
            slope = slopes.sum(1)
            # What rounding alone can make of the sum counts as nought.
            if np.all(np.abs(f) <= len(values) * _EPS * (1 + np.abs(terms).sum(1))):
                break
            low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
            # Fit a function with the two poles next to the root, and take its root; the last one has a pole on one side.
            left, right = poles[rows, rows] - x, poles[rows, upper] - x
            below = np.where(lower, slopes, 0).sum(1)
            a = (left + right) * f - left * right * slope
            b = left * right * f
            c = f - left * below - right * (slope - below)
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = left[-1] * f[-1] / (f[-1] - left[-1] * slope[-1])
            new = x + step
            x = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
    return near, x


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues, rising, and eigenvectors (columns) after adding the outer product of ``v`` with itself."""
    z = v @ vectors
    size = max(values[-1], z @ z)
    if not z.any():
        return values, vectors
    same = np.diff(values) <= 8 * _EPS * size
    if same.any():
        # Turn the eigenvectors of equal values so that only the last of them touches v.
        vectors = vectors.copy()
        edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
        for start, end in zip(edges[::2], edges[1::2] + 1):
            part = z[start:end].copy()
            length = np.linalg.norm(part)
            if length:
                mirror = part.copy()
                mirror[-1] += np.copysign(length, part[-1])
                mirror /= np.linalg.norm(mirror)
                vectors[:, start:end] -= 2 * np.outer(vectors[:, start:end] @ mirror, mirror)
                z[start:end] = 0
                z[end - 1] = -np.copysign(length, part[-1])
    moved = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > 8 * _EPS * size)
    if not len(moved):
        return values, vectors
    old, touched = values[moved], z[moved]
    near, x = secular_roots(old, touched * touched)
    distance = (old - old[near][:, None]) - x[:, None]  # from each root to each old value
    # Weights for which the roots are exact keep the eigenvectors at right angles.
    spread = old - old[:, None]
    np.fill_diagonal(spread, 1)
    ratio = -distance / np.where(spread == 0, 1, -spread)
    np.fill_diagonal(ratio, -np.diagonal(distance))
    exact = np.copysign(np.sqrt(np.abs(np.prod(ratio, 0))), touched)
    turn = exact / distance
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[moved] = old[near] + x
    vectors[:, moved] = vectors[:, moved] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """The number, sum and scatter around the mean of some vectors of whole numbers."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    def add(self, x: np.ndarray) -> None:
        if self.n:
            away = np.sqrt(self.n / (self.n + 1)) * (x - self.sums / self.n)
            self.values, self.vectors = rank_one_update(self.values, self.vectors, away)
        self.n, self.sums = self.n + 1, self.sums + x

    def combine(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, np.sqrt(value) * vector)
        away = np.sqrt(self.n * other.n / (self.n + other.n)) * (self.sums / self.n - other.sums / other.n)
        self.values, self.vectors = rank_one_update(self.values, self.vectors, away)
        self.n, self.sums = self.n + other.n, self.sums + other.sums

    def batch(self) -> pa.RecordBatch:
        columns = [pa.array([self.n]), *(pa.array([x.ravel()]) for x in (self.sums, self.values, self.vectors))]
        return pa.RecordBatch.from_arrays(columns, names=["n", "sums", "values", "vectors"])


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def spectrum(vectors: DataFrame, n: int, width: int) -> Spectrum:
    """The spectrum of the ``n`` rows of ``vectors(x)``, each with ``width`` whole numbers."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))
        for batch in batches:
            for x in _matrix(batch.column(0), width):
                found.add(x)
        if found.n:
            yield found.batch()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Spectrum]:
        for batch in batches:
            for row in batch.to_pylist():
                sums, values, found = (np.array(row[k]) for k in ("sums", "values", "vectors"))
                yield Spectrum(row["n"], sums, values, found.reshape(width, width))

    def merge(spectra: Iterator[Spectrum]) -> Spectrum | None:
        whole = next(spectra, None)
        for other in spectra:
            if other.n > whole.n:
                whole, other = other, whole
            whole.combine(other)
        return whole

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (whole := merge(read(batches))) is not None:
            yield whole.batch()

    parts = max(-(-n // TASK_VECTORS), min(n, int(vectors.sparkSession.sparkContext.defaultParallelism)))
    found = vectors.select("x").repartition(parts).mapInArrow(fit, _SPECTRUM)
    while parts > TASK_SPECTRA:
        parts = -(-parts // TASK_SPECTRA)
        found = found.repartition(parts).mapInArrow(combine, _SPECTRUM)
    return merge(read(found.toArrow().to_batches()))


def _gram(vectors: DataFrame, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The sum over ``vectors(x)`` of the outer product of ``(x - centre) @ basis`` with itself."""
    width, size = basis.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = (_matrix(batch.column(0), width) - centre) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "total"])

    cells = vectors.select("x").mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    rows, out = cells.toArrow(), np.zeros(size * size)
    out[rows["cell"].to_numpy()] = rows["total"].to_numpy()
    return out.reshape(size, size)


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Whiten every vector of ``embeddings(vec_id, embedding, ...)`` along the leading components.

    Each entry becomes the whole number ``floor(256 * entry)``. Components are the
    eigenvectors of the covariance of the distinct vectors, numbered from 1 by
    falling variance. Rows without a vector, or with null, infinite or undefined
    entries, are left out, and so are those whose length isn't the most frequent
    one among distinct vectors (of equally frequent ones, the longest counts).

    Returns for each remaining row and component: ``vec_id``, ``component``, ``n``
    (distinct vectors), ``deviation`` (the exact sum of ``(n * x - sum of all)**2``
    over the entries; the job fails where that exceeds a long), ``whitened`` (the
    vector's place on the component, with mean 0 and variance 1), ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the covariance
    of the whitened distinct vectors is from the identity). Components without
    variance have no rows: there is none where all vectors are equal. Repeated rows
    are returned each, but fitted once.
    """
    spark = embeddings.sparkSession
    entries = F.col("embedding")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    scaled = F.transform(entries, lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    rows = embeddings.where(entries.isNotNull() & (F.size(entries) > 0) & usable).select("vec_id", scaled.alias("x"))
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    distinct = materialize(rows.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None or lengths["count"] < 2:
        return spark.createDataFrame([], schema)
    width, n = lengths
    fitted = distinct.where(F.size("x") == width)

    first = spectrum(fitted, n, width)
    sums = first.sums
    basis = np.linalg.qr(first.vectors)[0]
    values, turn = np.linalg.eigh(_gram(fitted, sums / n, basis) / n)
    used = [k for k in range(width)[::-1] if values[k] > LEAST_SHARE * values.sum()][:components]
    if not used:
        return spark.createDataFrame([], schema)
    scale = (basis @ turn[:, used]) / np.sqrt(values[used])
    error = float(np.abs(_gram(fitted, sums / n, scale) / n - np.eye(len(used))).max())
    shares = values[used] / values.sum()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = _matrix(batch.column(1), width), len(used)
            if len(x) and (np.square(n * x.astype(float) - sums).sum(1) >= 2.0**63).any():
                raise OverflowError("a vector's deviation doesn't fit in a long")
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, n)),
                pa.array(np.repeat(np.square(n * x - sums).sum(1), k)),
                pa.array(((x - sums / n) @ scale).ravel()),
                pa.array(np.tile(shares, len(x))),
                pa.array(np.full(len(x) * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x") == width).mapInArrow(project, schema)
