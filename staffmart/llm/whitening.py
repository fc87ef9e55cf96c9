"""Whitening of embeddings with shifted CholeskyQR.

The centred rows form a tall matrix that is factored into an orthonormal one
and a small triangular one, R.  Each pass over the rows solves a triangular
system for every row with the factor known so far, adds up the products of the
results (their Gram matrix) and multiplies R by the Cholesky factor of the sum.
A small shift of the diagonal keeps the first pass stable for any condition
number; two more make the rows orthonormal to machine precision.  R then has
the singular values and right singular vectors of the centred rows, which are
the scales and directions of whitening.

A pass returns one small matrix for each group of tasks, whatever the number of
rows.  Directions without any variance are no components.  Vectors that are null,
hold null or non-finite entries or differ in length from most others are no rows.
Repeated vectors count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

PASSES = 3
GROUPS = 16  # matrices that reach the driver after each pass


@dataclass
class Whitening:
    """Sums of the vectors, their number, and the leading directions of their variance."""

    n: int
    totals: np.ndarray  # of each dimension
    components: np.ndarray  # a column for each direction, of length 1
    variances: np.ndarray  # along each direction
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors less their mean; whole numbers are subtracted before anything is rounded."""
        return (x * self.n - self.totals) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Projections on each direction, with variance 1 over the fitted vectors."""
        return self.centred(x) @ (self.components / np.sqrt(self.variances))


def usable(column: str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    return F.coalesce((F.size(column) > 0) & F.forall(column, lambda c: F.coalesce(
        ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")), F.lit(False))), F.lit(False))


def solved(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """The rows q with q @ r = rows for an upper triangular r, by forward substitution."""
    out = np.empty_like(rows)
    for i in range(len(r)):
        out[:, i] = (rows[:, i] - out[:, :i] @ r[:i, i]) / r[i, i]
    return out


def _upper_factor(products: np.ndarray, shifted: bool) -> np.ndarray:
    """The Cholesky factor of a Gram matrix, with its diagonal shifted if asked for or needed."""
    if not shifted:
        try:
            return np.linalg.cholesky(products).T
        except np.linalg.LinAlgError:  # some direction has no variance
            pass
    size = len(products)
    shift = 11 * (size + 1) * np.finfo(float).eps * np.trace(products)
    return np.linalg.cholesky(products + shift * np.eye(size)).T


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _summed(vectors: DataFrame, column: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum over all batches of the small matrix that ``of`` makes of each."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"values": pa.array([total.ravel().tolist()])})

    kind = vectors.schema[column].dataType.elementType.simpleString() if of is _totals else "double"
    schema = f"values array<{'bigint' if kind in ('tinyint', 'smallint', 'int', 'bigint') else 'double'}>"
    partial = vectors.select(column).mapInArrow(add, schema)
    merged = partial.repartition(GROUPS, F.xxhash64("values")).mapInArrow(_merge, schema).collect()
    return np.sum([r["values"] for r in merged], axis=0) if merged else None


def _totals(x: np.ndarray) -> np.ndarray:
    return x.sum(axis=0)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            part = matrix(batch.column(0)).sum(axis=0)
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_pydict({"values": pa.array([total.tolist()])})


def rows_of_one_length(df: DataFrame, column: str) -> DataFrame:
    """The rows with a usable vector of the most frequent length (of several, the greatest)."""
    good = df.where(usable(column))
    sizes = good.groupBy(F.size(column).alias("size")).agg(F.count("*").alias("n"))
    most = sizes.agg(F.max(F.struct("n", "size"))["size"].alias("size")).first()[0]
    return good.where(F.size(column) == (most or 0))


def fit(vectors: DataFrame, column: str, n_components: int | None = None) -> Whitening | None:
    """Directions of the greatest variance over all vectors, or None if there is none.

    ``column`` holds usable vectors of one length, see ``rows_of_one_length``.
    """
    n = vectors.count()
    totals = _summed(vectors, column, _totals)
    if totals is None:
        return None
    size = len(totals)
    model = Whitening(n, totals, np.eye(size), np.ones(size), 0.0)
    factors: list[np.ndarray] = []
    composed = np.eye(size)
    for _ in range(PASSES):
        def gram(x: np.ndarray, known: tuple[np.ndarray, ...] = tuple(factors)) -> np.ndarray:
            rows = model.centred(x)
            for r in known:
                rows = solved(rows, r)
            return rows.T @ rows

        products = _summed(vectors, column, gram).reshape(size, size)
        if not factors:
            model.total_variance = float(np.trace(products)) / n
            if not model.total_variance:
                return None
        factors.append(_upper_factor(products, shifted=not factors))
        composed = factors[-1] @ composed
    _, scales, directions = np.linalg.svd(composed)
    real = np.flatnonzero(scales > 1e-10 * scales[0])[:n_components]
    model.components, model.variances = directions[real].T, scales[real] ** 2 / n
    return model


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    def gram(x: np.ndarray) -> np.ndarray:
        rows = model.whitened(x)
        return rows.T @ rows

    k = len(model.variances)
    return float(np.abs(_summed(vectors, column, gram).reshape(k, k) / model.n - np.eye(k)).max())


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """All rows with their whitened vector as ``name``, in place of any column of that name."""
    kept = vectors.drop(name)
    columns = kept.columns
    at = columns.index(column)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = shared.value.whitened(matrix(batch.column(at))) if batch.num_rows else np.zeros((0, 0))
            ends = pa.array(np.arange(batch.num_rows + 1) * len(shared.value.variances), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))],
                                             names=[*columns, name])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(name, ArrayType(DoubleType()))]))
