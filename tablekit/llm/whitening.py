"""Whitening embeddings: uncorrelated components of unit variance, from an exact covariance.

Vectors are rounded to whole steps, so their sums can be exact. For each
dimension, and for the sum of every two dimensions, the squares of the centred
values are added up. As var(a + b) = var(a) + var(b) + 2 cov(a, b), differences
of these variances give all covariances. One matrix with a row per dimension
reaches the driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.llm.settings import prepare

#: Steps per unit of an entry, and the step of entry 0.
STEPS, ZERO = 64, 1_000_000
#: Larger entries have no place in exact sums; they count as infinite.
LARGEST = 2.0**40
COMPONENTS = 16
#: Distinct vectors that a task adds up at least, if there are so many; each task's sums have a row per pair of dimensions.
PER_TASK = 10_000


@dataclass(frozen=True)
class Whitening:
    """``axes`` has a unit eigenvector per column, by falling eigenvalue; ``centre`` is whole, ``rest`` the sums over n of what it leaves."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Components of each row of ``x``; NaN for a component without variance."""
        some = self.variances > 1e-12 * max(self.trace, 1e-300)
        scale = np.where(some, np.sqrt(np.where(some, self.variances, 1.0)), np.nan)
        centred = (x - self.centre) - self.rest.astype(float) / self.n
        # Dimension by dimension: a matrix product can round equal rows differently in different batches.
        total = np.zeros((len(x), self.axes.shape[1]))
        for k, axis in enumerate(self.axes):
            total += centred[:, k : k + 1] * axis
        return total / scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """n squared times the squared distance of each row from the mean, exactly; None beyond 64 bits."""
        y = x - self.centre
        if self.n * int(abs(y).max(initial=0)) + int(abs(self.rest).max(initial=0)) >= 2**31 / max(1, x.shape[1]) ** 0.5:
            y = y.astype(object)
        squares = ((self.n * y - self.rest.astype(y.dtype)) ** 2).sum(axis=1)
        return [int(s) if s < 2**63 else None for s in squares]


def usable(vector: str) -> Column:
    """Neither null nor empty, and all entries are finite numbers."""
    entry_ok = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & entry_ok


def in_steps(vector: str) -> Column:
    """Every entry as a whole number of steps."""
    return F.transform(vector, lambda c: F.floor(STEPS * c.cast("double")) + ZERO)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray], exact: bool = True) -> np.ndarray:
    """The sum over all of ``fit`` of the matrix that ``of`` makes of some rows at a time."""
    kind = pa.decimal128(38, 0) if exact else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = of(_matrix(batch.column("x")))
                total = made if total is None else total + made
        if total is not None:
            row, column = np.indices(total.shape).reshape(2, -1)
            values = [Decimal(int(v)) for v in total.ravel()] if exact else total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(values, kind)], names=["row", "column", "total"])

    parts = fit.mapInArrow(add, f"row long, column long, total {'decimal(38, 0)' if exact else 'double'}")
    cells = parts.groupBy("row", "column").agg(F.sum("total").alias("total")).collect()
    out = np.zeros((max(c["row"] for c in cells) + 1, max(c["column"] for c in cells) + 1), object if exact else float)
    for c in cells:
        out[c["row"], c["column"]] = int(c["total"]) if exact else c["total"]
    return out


def squares_of_sums(y: np.ndarray) -> np.ndarray:
    """Over all rows of ``y``, the squares of each entry (on the diagonal) and of each sum of two entries (above it)."""
    if int(abs(y).max(initial=0)) >= 2**24:
        y = y.astype(object)
    out = np.zeros((y.shape[1], y.shape[1]), object)
    for k in range(y.shape[1]):
        both = y[:, k : k + 1] + y[:, k + 1 :]
        out[k, k] = int((y[:, k] ** 2).sum())
        out[k, k + 1 :] = (both * both).sum(axis=0)
    return out


def covariance(n: int, rest: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Covariances from exact sums: ``rest`` of the centred entries, ``squares`` as ``squares_of_sums`` gives them."""
    size = len(rest)
    single = [n * squares[k, k] - rest[k] ** 2 for k in range(size)]
    out = np.zeros((size, size))
    for a in range(size):
        out[a, a] = single[a] / n**2
        for b in range(a + 1, size):
            pair = n * squares[a, b] - (rest[a] + rest[b]) ** 2
            out[a, b] = out[b, a] = (pair - single[a] - single[b]) / (2 * n**2)
    return out


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of the rows of ``fit``, whose column ``x`` has whole numbers; there is at least one."""

    def counted(x: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(x)], x.sum(axis=0)]).astype(object)[None, :]

    n, *sums = _summed(fit, counted)[0]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)
    matrix = covariance(n, rest, _summed(fit, lambda x: squares_of_sums(x - centre)))
    variances, axes = np.linalg.eigh(matrix)
    falling = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, centre, rest, axes[:, falling], variances[falling], float(np.trace(matrix)))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows of ``fit`` is from the identity, at most, over components with variance."""

    def moments(x: np.ndarray) -> np.ndarray:
        z = np.concatenate([np.ones((len(x), 1)), model.whitened(x)], axis=1)
        return z.T @ z

    total = _summed(fit, moments, exact=False) / model.n
    error = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(total) - 1)
    return float(np.nanmax(np.abs(error))) if np.isfinite(error).any() else 0.0


def whiten(vectors: DataFrame, *columns: str, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``row`` (the given columns) and the whitened vector of every usable row of ``vectors``.

    Columns: ``n``, the number of distinct vectors, each of which counts once
    in the fit; ``deviation``, n squared times the squared distance from their
    mean (null beyond 64 bits); ``whitened`` with up to ``components`` values,
    null where a component has no variance; ``explained``, their shares of the
    whole variance; and ``identity_error``. Rows whose vector is null or empty,
    or has entries that are null, not finite or 2**40 and more, are left out,
    and so are those of another length than most distinct vectors have.
    """
    prepare(vectors.sparkSession)
    ready = vectors.where(usable(vector)).select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), in_steps(vector).alias("x"))
    distinct = ready.select("x").distinct().checkpoint()
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"row {ready.schema['row'].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    fit = distinct.where(F.size("x") == lengths["length"]).coalesce(max(1, lengths["count"] // PER_TASK))
    model = fit_whitening(fit, components)
    error = identity_error(fit, model)
    explained = (model.variances / model.trace).tolist() if model.trace else [None] * len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                values = model.whitened(x)
                size = len(x)
                flat = pa.array(values.ravel(), pa.float64(), from_pandas=True)
                lists = pa.ListArray.from_arrays(np.arange(size + 1, dtype=np.int32) * values.shape[1], flat)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(np.full(size, model.n)), pa.array(model.deviations(x), pa.int64()), lists,
                     pa.array([explained] * size, pa.list_(pa.float64())), pa.array(np.full(size, error))],
                    names=["row", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return ready.where(F.size("x") == lengths["length"]).mapInArrow(project, schema)


def whitened_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per usable vector and component of the embeddings of a folder of tables."""
    made = whiten(tables.load(spark, base_dir, "embeddings"), "vec_id")
    both = F.arrays_zip("whitened", "explained")
    return made.select("row.vec_id", "n", "deviation", "identity_error", F.posexplode(both).alias("at", "one")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "one.whitened", "one.explained", "identity_error"
    )
