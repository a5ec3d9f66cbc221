"""Whitening of embeddings: pivoted Cholesky, then one-sided Jacobi.

The centred scatter of the distinct vectors is factored by a pivoted Cholesky
decomposition.  One-sided Jacobi rotations then make the columns of the
triangular factor orthogonal: their squared norms are the eigenvalues and the
normalised columns are the components.  The scatter itself is never
diagonalised, which keeps small eigenvalues accurate.

Vectors lie on an integer grid, so that sums and products over all rows are
exact at any size; only the small matrix reaches the driver.

Vectors that are null, empty, of another length than most, or that hold null,
non-finite or enormous entries (beyond ``LARGEST``) are left out.  Copies are
fitted once and all returned, rows without an id too.  There are at most as
many components as directions in which the vectors vary: an empty table, or one
with a single distinct vector, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskframe.operators.blocks import summed_blocks
from riskframe.session import staged
from riskframe.sources.tables import read_table

#: Grid steps in a unit of the embedding, and the grid's offset.
STEPS = 64
OFFSET = 1_000_000
#: Largest entry, in the embedding's units, whose products still add up exactly.
LARGEST = 1 << 20
COMPONENTS = 16


def grid_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = STEPS,
                 offset: int = OFFSET) -> DataFrame:
    """Usable vectors as rows of (id, x), where x = floor(steps * entry) + offset as longs."""
    entries = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c))
    rows = vectors.select(F.col(id_col).alias("id"), entries.alias("x")).where(F.size("x") > 0).where(usable)
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("x") == F.lit(lengths["length"] if lengths else 0))
    return rows.withColumn("x", F.transform("x", lambda c: F.floor(c * steps).cast("long") + F.lit(offset).cast("long")))


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """Factor L with L @ L.T equal to the positive semi-definite matrix; one column for each pivot used."""
    rest, columns = a.astype(np.float64).copy(), []
    smallest = len(a) * np.finfo(np.float64).eps * max(np.diag(a).max(initial=0.0), 0.0)
    for _ in range(len(a)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= smallest:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
    return np.array(columns).T.reshape(len(a), len(columns))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; disjoint pairs are rotated side by side."""
    a, count = factor.copy(), factor.shape[1]
    ring = np.arange(count + count % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(ring) - 1):
            p, q = ring[:len(ring) // 2], ring[len(ring) // 2:][::-1]
            real = (p < count) & (q < count)
            p, q = p[real], q[real]
            ring = np.r_[ring[:1], ring[-1:], ring[1:-1]]
            one, two = a[:, p], a[:, q]
            size_one, size_two, both = (one * one).sum(0), (two * two).sum(0), (one * two).sum(0)
            apart = np.abs(both) / np.sqrt(size_one * size_two)
            worst = max(worst, apart.max(initial=0.0))
            turn = apart > np.finfo(np.float64).eps
            zeta = (size_two - size_one) / np.where(turn, 2 * both, 1.0)
            t = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cos = 1 / np.hypot(1.0, t)
            a[:, p], a[:, q] = cos * one - cos * t * two, cos * t * one + cos * two
        if worst <= 4 * np.finfo(np.float64).eps:
            break
    return a


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` distinct grid vectors with sums ``total``."""
    n: int
    total: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors, one column for each component."""
        middle = self.total // self.n
        centred = (x - middle) - (self.total - self.n * middle) / self.n
        return centred @ self.components / np.sqrt(self.eigenvalues)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of n * x from the sums; null where a long cannot hold it."""
        middle = self.total // self.n
        near, rest = x - middle, self.total - self.n * middle
        if (int(np.abs(near).max(initial=0)) + 1) ** 2 * self.n ** 2 * x.shape[1] < 1 << 62:
            return ((self.n * near - rest) ** 2).sum(axis=1).tolist()
        exact = ((self.n * near.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
        return [int(v) if v < 1 << 63 else None for v in exact]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("x"))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def fit_whitening(grid: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float]:
    """Fit on the distinct grid vectors ``x``; also returns the largest error of their whitened covariance.

    The error is measured on the vectors themselves: how far the covariance of
    their whitened coordinates is from the identity.
    """
    distinct = staged(grid.select("x").distinct(), "distinct-vectors")
    sums = summed_blocks(distinct, lambda b: {0: np.r_[b.num_rows, _matrix(b).sum(axis=0)]}, "int64")
    if not sums:
        return None, 0.0
    n, total = int(sums[0][0]), sums[0][1:]
    middle = total // n

    def scatter(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        out = np.zeros((len(middle), len(middle)), np.int64)
        x = (_matrix(batch) - middle).astype(np.float64)
        rows = max(1, int(2 ** 53 // (np.abs(x).max(initial=0) + 1) ** 2))
        for start in range(0, len(x), rows):
            part = x[start:start + rows]
            out += (part.T @ part).astype(np.int64)
        return {0: out.reshape(-1)}

    products = summed_blocks(distinct, scatter, "int64")[0].reshape(len(middle), -1).astype(object)
    rest = (total - n * middle).astype(object)
    covariance = ((products * n - np.outer(rest, rest)) / (n * n)).astype(np.float64)
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.sqrt((rotated * rotated).sum(axis=0))
    order = np.argsort(-norms, kind="stable")[:components]
    if not len(order):
        return None, 0.0
    fitted = Whitening(n, total, rotated[:, order] / norms[order], norms[order] ** 2, float(np.trace(covariance)))

    def moments(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        white = fitted.apply(_matrix(batch))
        return {0: np.r_[white.sum(axis=0), (white.T @ white).reshape(-1)]}

    measured = summed_blocks(distinct, moments)[0] / n
    mean, square = measured[:len(order)], measured[len(order):].reshape(len(order), -1)
    return fitted, float(np.abs(square - np.outer(mean, mean) - np.eye(len(order))).max())


def whitened(grid: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: id, component, n, deviation, whitened, explained, identity_error."""
    schema = StructType([StructField("id", grid.schema["id"].dataType)]
                        + [StructField(c, LongType()) for c in ("component", "n", "deviation")])
    schema = schema.add("whitened", "double").add("explained", "double").add("identity_error", "double")
    fitted, error = fit_whitening(grid, components)
    if fitted is None:
        return grid.sparkSession.createDataFrame([], schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(fitted.eigenvalues)
        for batch in batches:
            x = _matrix(batch) if batch.num_rows else np.zeros((0, len(fitted.total)), np.int64)
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1), len(x))),
                pa.array(np.full(len(each), fitted.n)), pa.array(fitted.deviation(x), pa.int64()).take(pa.array(each)),
                pa.array(fitted.apply(x).reshape(-1)), pa.array(np.tile(fitted.eigenvalues / fitted.trace, len(x))),
                pa.array(np.full(len(each), error))], names=schema.names)

    return grid.select("id", "x").mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings projected on their leading whitened components."""
    out = whitened(grid_vectors(read_table(spark, folder, "embeddings")))
    return out.withColumnRenamed("id", "vec_id").withColumn("component", F.col("component").cast("int"))
