"""Whitening of embeddings: their main components, each scaled to variance one.

Entries become integers first, so counts, sums and squared distances are exact
at any size. Spark adds up the covariance; what is left is one small matrix,
whose main components are found interval by interval: the sum of shifted
inverses along a contour around an interval projects onto the eigenvectors with
values inside it (FEAST), and a small eigenproblem within these (Rayleigh-Ritz)
separates them. The signs of the pivots of a shifted matrix (its inertia) tell
how many eigenvalues lie below the shift, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
#: An entry c counts as the integer floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Eigenvalues of an interval that are sought at once, and points on half a contour.
TOGETHER, POINTS = 8, 8
OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` are less than ``shift``.

    Rows are eliminated by the largest pivot on the diagonal or, where entries
    beside it are much larger, by two rows at once, which then stand for one
    negative and one positive eigenvalue.
    """
    a, below = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        beside = np.abs(a - np.diag(np.diag(a)))
        i = int(diagonal.argmax())
        j, k = np.unravel_index(int(beside.argmax()), a.shape)
        if diagonal[i] >= 0.64 * beside[j, k]:
            if diagonal[i] == 0:
                break  # nothing but zeros is left
            pivots, below = [i], below + (a[i, i] < 0)
        else:
            pivots, below = [j, k], below + 1
        rest = np.delete(np.arange(len(a)), pivots)
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, pivots)] @ np.linalg.solve(a[np.ix_(pivots, pivots)], a[np.ix_(pivots, rest)])
    return int(below)


def _within(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``matrix`` within the span of ``basis`` (Rayleigh-Ritz)."""
    left, sizes, _ = np.linalg.svd(basis, full_matrices=False)
    q = left[:, sizes > 1e-13 * sizes[0]]
    small = q.T @ matrix @ q
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    return values, q @ vectors


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` eigenvalues of a symmetric ``matrix`` in [low, high) with their eigenvectors."""
    size = len(matrix)
    basis = np.random.default_rng(11).normal(size=(size, min(size, 2 * n + 4)))
    points, weights = np.polynomial.legendre.leggauss(POINTS)
    radius, least, norm = (high - low) / 2, np.inf, np.abs(matrix).max()
    directions = np.exp(-0.5j * np.pi * (points - 1))
    for _ in range(60):
        solved = [np.linalg.solve(((low + high) / 2 + radius * d) * np.eye(size) - matrix, basis.astype(complex)) for d in directions]
        values, basis = _within(matrix, sum(w * (d * s).real for w, d, s in zip(weights, directions, solved)))
        inside = (values >= low) & (values < high)
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        # Rounding ends the improvement somewhere below this.
        if inside.sum() == n and error < 1e-11 * norm and error >= least / 2:
            return values[inside], basis[:, inside]
        least = min(least, error) if inside.sum() == n else np.inf
    raise ArithmeticError(f"{n} eigenvalues lie in [{low}, {high}), but {inside.sum()} were found")


def main_components(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance ``matrix``, falling, and
    their eigenvectors as columns. Those that are zero but for rounding are left out."""
    size, norm = len(matrix), np.abs(matrix).sum(axis=0).max(initial=0)
    floor = 1e-13 * size * norm
    found: list[tuple[np.ndarray, np.ndarray]] = []
    # Intervals from the top; each is halved until it holds few eigenvalues.
    intervals, n = [(floor, 1.01 * norm, count_below(matrix, floor), size)], 0
    while intervals and n < most and norm > 0:
        low, high, under_low, under_high = intervals.pop()
        inside = under_high - under_low
        middle = (low + high) / 2
        if inside > TOGETHER and high - low > 1e-10 * norm:
            under = count_below(matrix, middle)
            intervals += [(low, middle, under_low, under), (middle, high, under, under_high)]
        elif inside:
            found.append(eigenvectors_between(matrix, low, high, inside))
            n += inside
    if not found:
        return np.zeros(0), np.zeros((size, 0))
    # Vectors of different intervals are made orthogonal to the last digit.
    values, vectors = _within(matrix, np.concatenate([v for _, v in found], axis=1))
    return values[::-1][:most], vectors[:, ::-1][:, :most]


def _integers(batch: pa.RecordBatch, size: int | None = None) -> tuple[pa.Array, np.ndarray]:
    """Ids and integer entries of the vectors of a batch that are whole.

    Shorter vectors are filled up with zeros."""
    ids, lists = batch.column(0), batch.column(1)
    present = pc.greater(pc.fill_null(pc.list_value_length(lists), 0), 0)
    ids, lists = ids.filter(present), lists.filter(present)
    lengths = pc.list_value_length(lists).to_numpy()
    values = np.zeros((len(ids), size or lengths.max(initial=0)))
    values[np.arange(values.shape[1]) < lengths[:, None]] = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    whole = np.isfinite(values).all(axis=1)
    return ids.filter(pa.array(whole)), np.floor(SCALE * values[whole]).astype(np.int64) + SHIFT


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of each of their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = _integers(batch)
            # Shorter vectors of this batch lack the places behind its longest one.
            yield pa.RecordBatch.from_pydict({"place": np.arange(-1, x.shape[1]), "total": np.append(len(x), x.sum(axis=0)), "n": np.full(x.shape[1] + 1, len(x))})

    rows = vectors.mapInArrow(run, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").collect()
    n = rows[0].total if rows else 0
    return n, np.array([r.total + (n - r.n) * SHIFT for r in rows[1:]], np.int64)


def _covariance(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int, size: int, width: int) -> np.ndarray:
    """Sum over all vectors of the products of their ``width`` centred entries, by n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            c = centred(_integers(batch, size)[1])
            total += c.T @ c
        rows = pa.FixedSizeListArray.from_arrays(pa.array(total.ravel()), width).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), rows], names=["row", "entries"])

    parts = vectors.mapInArrow(run, "row long, entries array<double>")  # one matrix for each task
    rows = parts.groupBy("row").agg(F.array(*[F.sum(F.col("entries")[i]) for i in range(width)]).alias("entries")).orderBy("row").collect()
    return np.array([r.entries for r in rows]).reshape(-1, width) / n


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """Project all vectors on their ``most`` main components, scaled to variance one.

    Returns a row for each vector and component: ``vec_id``, ``component``
    (from 1), ``n`` (vectors in the fit), ``deviation`` (n squared times the
    vector's squared distance from the mean, exact while it fits 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``, the largest difference between the covariance of all
    whitened vectors and the identity.

    Vectors that are null, empty or hold a null or non-finite entry are left
    out; shorter ones are filled up with zeros. Repeated rows and ids count each
    time. There are no more components than directions in which the vectors
    differ, so a table without two different vectors gives no rows. Other
    columns are ignored.
    """
    vectors = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    n, sums = _sums(vectors)
    size = len(sums)
    empty = vectors.sparkSession.createDataFrame([], OUTPUT)
    if not size:
        return empty
    # n * x - sums is exact, so the mean is taken away before anything is rounded.
    variances = _covariance(vectors, lambda x: (n * x - sums) / n, n, size, size)
    values, directions = main_components(variances, most)
    if not len(values):
        return empty
    scaled, explained, width = directions / np.sqrt(values), values / np.trace(variances), len(values)
    error = float(np.abs(_covariance(vectors, lambda x: (n * x - sums) / n @ scaled, n, size, width) - np.eye(width)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = _integers(batch, size)
            far, rows = n * x - sums, len(x)
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids.take(pa.array(np.repeat(np.arange(rows), width))), "component": np.tile(np.arange(1, width + 1, dtype=np.int32), rows),
                "n": np.full(rows * width, n), "deviation": np.repeat((far * far).sum(axis=1), width), "whitened": (far / n @ scaled).ravel(),
                "explained": np.tile(explained, rows), "identity_error": np.full(rows * width, error)})

    return vectors.mapInArrow(run, OUTPUT)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` on their main components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
