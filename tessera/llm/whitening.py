"""Whitening of embeddings: uncorrelated components of unit variance.

Spark reduces the vectors to their covariance matrix, whose size depends on the number
of dimensions alone.  Its leading eigenvectors are found by contour integration (FEAST).
Counts of the eigenvalues below a shift (inertia) cut the spectrum into intervals of a
few eigenvalues.  Around each interval runs a circle in the complex plane, and a
quadrature of solved shifted systems along it projects random vectors onto the
interval's eigenvectors.  The matrix restricted to that space (Rayleigh-Ritz) gives
the components, and the counts verify that none is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructField, StructType

from tessera.session import run_dir

#: Eigenvalues in an interval, unless they are too close to part.
INTERVAL = 6
#: Points of the quadrature on the upper half of the circle.
POINTS = 8
#: Rows that a task multiplies at once.
ROWS = 4096
#: Share of the largest eigenvalue below which a component has no variance but rounding errors.
NO_VARIANCE = 1e-13


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``.

    By Sylvester's law they are as many as the negative pivots of a symmetric
    elimination.  A pivot is the largest diagonal entry, or a block of two around a much
    larger other entry, which then has one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(rest):
        sizes = np.abs(rest)
        diagonal = int(sizes.diagonal().argmax())
        i, j = divmod(int(sizes.argmax()), len(rest))
        one = i == j or sizes[diagonal, diagonal] >= 0.64 * sizes[i, j]
        pivot = [diagonal] if one else [i, j]
        block = rest[np.ix_(pivot, pivot)]
        below += int(block[0, 0] < 0) if one else 1
        others = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)]
        if block.any():
            rest = rest - across @ np.linalg.solve(block, across.T)
            rest = (rest + rest.T) / 2
    return below


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, wanted: int) -> np.ndarray:
    """The unit eigenvectors, as columns, of the ``wanted`` eigenvalues between two shifts."""
    size = len(matrix)
    angles, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.exp(0.5j * np.pi * (angles + 1))
    center, radius = (low + high) / 2, (high - low) / 2
    space = np.random.default_rng(7).normal(size=(size, min(size, 2 * wanted + 8)))
    inverses = [np.linalg.inv((center + radius * z) * np.eye(size) - matrix) for z in angles]
    scale = np.abs(matrix).max() * size
    for _ in range(30):
        # the lower half of the circle gives the conjugate, so the real part is enough
        projected = sum(w * radius * (z * (inverse @ space)).real / 2
                        for w, z, inverse in zip(weights, angles, inverses))
        basis = np.linalg.qr(projected)[0]
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ turn
        inside = (values > low) & (values < high)
        error = np.abs(matrix @ space - space * values)[:, inside].max(initial=0)
        if inside.sum() == wanted and error <= 1e-15 * scale:
            break
    if inside.sum() != wanted:
        raise ArithmeticError(f"{wanted} eigenvalues lie between {low} and {high}, found {inside.sum()}")
    return space[:, inside]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix and their unit eigenvectors.

    There are fewer if the others have no variance.
    """
    norm = float(np.abs(matrix).sum(1).max())
    least, found = norm * NO_VARIANCE, [np.zeros((len(matrix), 0))]
    # each span has its ends and how many eigenvalues lie below them
    spans = [(least, eigenvalues_below(matrix, least), norm * 1.01, len(matrix))] if norm else []
    while spans and sum(part.shape[1] for part in found) < count:
        low, below, high, until = spans.pop()
        if until - below > INTERVAL and high - low > 1e-9 * norm:
            border = low + 0.4871 * (high - low)  # seldom an eigenvalue itself
            between = eigenvalues_below(matrix, border)
            spans += [(low, below, border, between), (border, between, high, until)]
        elif until > below:
            found.append(eigenvectors_between(matrix, low, high, until - below))
    # intervals may part eigenvalues that lie close together, so make all of them orthogonal
    basis = np.linalg.qr(np.hstack(found))[0]
    values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:count], (basis @ turn)[:, ::-1][:, :count]


class Whitening(NamedTuple):
    """Takes a vector to its leading components, each scaled to unit variance."""

    count: int  # distinct vectors that it was fitted on
    sums: np.ndarray  # of each dimension, exact for whole numbers
    components: np.ndarray  # unit eigenvectors as columns
    variances: np.ndarray
    total_variance: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.count) @ (self.components / np.sqrt(self.variances))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, term: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
    """The sum of ``term`` over all rows of the only column, as one flat array.

    Each task adds up its own rows, and Spark adds up the tasks' sums place by place.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                more = term(_rows(batch.column(0).slice(first, ROWS))).ravel()
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             names=["place", "amount"])

    kind = "long" if whole else "double"
    sums = vectors.mapInArrow(add, f"place long, amount {kind}").groupBy("place").agg(F.sum("amount"))
    return np.array([amount for _, amount in sorted(map(tuple, sums.collect()))])


def _usable(column: str, size: int) -> Column:
    """Whether a vector has ``size`` entries, all of them finite."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(column) == size) & finite, F.lit(False))


def _common_size(vectors: DataFrame, column: str) -> int:
    """The number of entries that most vectors have, the larger one on a tie; 0 without vectors."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    most = sizes.agg(F.max(F.struct("count", "size")).alias("m")).first().m
    return most["size"] if most else 0


def fit_whitening(vectors: DataFrame, column: str = "embedding", most: int = 16) -> tuple[Whitening, float]:
    """Up to ``most`` components of the distinct vectors in ``column``, and how well they fit.

    The second value is the largest difference between the covariance of the whitened
    vectors and the identity.  Covariances divide by the number of vectors, which are
    centred before they are multiplied.

    Vectors take no part if they are null, hold null or non-finite entries or have another
    size than most of the others.  Directions without variance give no component, so a
    table without two different vectors gives none at all.
    """
    spark = vectors.sparkSession
    size = _common_size(vectors, column)
    path = run_dir(spark, "distinct-vectors")
    vectors.where(_usable(column, size)).select(F.col(column).alias("v")).distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    count = distinct.count()
    if not size or not count:
        return Whitening(0, np.zeros(size), np.zeros((size, 0)), np.zeros(0), 0.0), 0.0
    whole = isinstance(distinct.schema["v"].dataType.elementType, IntegralType)
    sums = _total(distinct, lambda rows: rows.sum(0), whole)
    mean = sums / count

    def product(rows: np.ndarray) -> np.ndarray:
        return (rows - mean).T @ (rows - mean)

    matrix = _total(distinct, product).reshape(size, size) / count
    variances, components = leading_components(matrix, most)
    model = Whitening(count, sums, components, variances, float(np.trace(matrix)))
    if not len(variances):
        return model, 0.0
    again = _total(distinct, lambda rows: model(rows).T @ model(rows)).reshape(len(variances), -1) / count
    return model, float(np.abs(again - np.eye(len(variances))).max())


def whitened_vectors(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """``vec_id``, ``column`` and its ``whitened`` components, for every vector that can take part.

    Vectors that ``fit_whitening`` leaves out are missing here too; repeated rows stay.  Other
    columns are left out.
    """
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts = model(_rows(batch[column]))
                ends = np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]
                yield batch.append_column("whitened", pa.ListArray.from_arrays(ends, parts.ravel()))

    usable = vectors.where(_usable(column, len(model.sums))).select("vec_id", column)
    return usable.mapInArrow(turn, StructType([*usable.schema, StructField("whitened", ArrayType(DoubleType()))]))
