"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are given on a grid of whole numbers, so that copies are equal and sums
exact. The mean and the covariance count every distinct vector once, so a vector
that occurs a million times doesn't bend the result. Spark adds up both over the
partitions; only sums as large as the covariance matrix reach the driver, which
computes its eigenvectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.eigenvectors import symmetric_eigenvectors
from tickflow.llm.tables import stored

COMPONENTS = 16
_NO_VARIANCE = 1e-12  # share of the largest eigenvalue below which a component only holds rounding errors
_LONG_LIMIT = 9.2e18

WHITENED_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                   "identity_error double")


def is_usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and has only finite entries."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed_products(vectors: DataFrame, dims: int, transform, size: int) -> np.ndarray:
    """The sum over all vectors of the outer product of ``transform(vectors)`` with itself, a ``size`` x ``size`` matrix."""
    def add_up(batches):
        total = np.zeros((size, size))
        for batch in batches:
            rows = transform(_matrix(batch.column(0), dims))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(size), pa.int32()), "sums": pa.array(list(total))})

    cells = vectors.mapInArrow(add_up, "i int, sums array<double>").select("i", F.posexplode("sums").alias("j", "value"))
    total = np.zeros((size, size))
    for i, j, value in cells.groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = value
    return (total + total.T) / 2


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``vectors (vec_id, vector)``, whose vectors are arrays of whole numbers.

    Returns for each row and each of the leading ``components`` (or all
    dimensions, if fewer), numbered from 1: ``n`` (distinct vectors), ``deviation``
    (squared distance from the mean times n squared, exact; null beyond 64 bits),
    ``whitened`` (the vector less the mean, projected on the component, over its
    standard deviation), ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest entry by which the covariance of the whitened
    distinct vectors differs from the identity).

    Rows with a null or empty vector, a null entry, or another length than most
    vectors give no result. Repeated rows and rows without vec_id are whitened like
    any other. A component without variance has a null ``whitened``; if all vectors
    are equal, ``explained`` is null too. An empty table gives an empty result.
    """
    usable = vectors.select("vec_id", "vector").where("size(vector) > 0 and forall(vector, c -> c is not null)")
    lengths = usable.groupBy(F.size("vector").alias("dims")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], WHITENED_SCHEMA)
    dims = most["dims"]
    usable = usable.where(F.size("vector") == dims)
    fitted = stored(usable.select("vector").distinct(), "distinct-vectors")
    n = fitted.count()
    sums = np.zeros(dims, np.int64)
    for i, total in fitted.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x")).collect():
        sums[i] = total

    def centred(rows):
        return (n * rows - sums) / n

    covariance = _summed_products(fitted, dims, centred, dims) / n
    values, axes = symmetric_eigenvectors(covariance)
    count = min(components, dims)
    varies = values[:count] > _NO_VARIANCE * max(values[0], 0.0)
    scaled = np.where(varies, axes[:, :count] / np.sqrt(np.where(varies, values[:count], 1.0)), np.nan)
    shown = np.flatnonzero(varies)
    error = None
    if len(shown):
        of_whitened = _summed_products(fitted, dims, lambda rows: centred(rows) @ scaled[:, shown], len(shown)) / n
        error = float(np.abs(of_whitened - np.eye(len(shown))).max())
    explained = [float(v / np.trace(covariance)) if len(shown) else None for v in values[:count]]

    def whiten(batches):
        for batch in batches:
            rows = n * _matrix(batch.column(1), dims) - sums
            far = (rows.astype(float) ** 2).sum(axis=1) >= _LONG_LIMIT
            whitened = ((rows / n) @ scaled).ravel()
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                "n": pa.array(np.full(len(whitened), n)),
                "deviation": pa.array(np.repeat((rows * rows).sum(axis=1), count), mask=np.repeat(far, count)),
                "whitened": pa.array(whitened, mask=np.isnan(whitened)),
                "explained": pa.array(explained * len(rows), pa.float64()),
                "identity_error": pa.array([error] * len(whitened), pa.float64())})

    return usable.mapInArrow(whiten, WHITENED_SCHEMA)
