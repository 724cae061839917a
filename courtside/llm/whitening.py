"""Embeddings whitened along their principal components.

The covariance is summed by Spark; its eigenvectors start in single precision
and are corrected by matrix products in higher precision (Ogita and Aishima's
iteration), which doubles the number of right digits in every step. Eigenvalues
too close to tell apart are settled by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.vectors import grid_vectors, matrix, summed
from courtside.session import scratch_path

COMPONENTS = 4
MAX_STEPS = 12
"""Corrections at most; three or four are usual."""


def _clusters(values: np.ndarray, width: float) -> Iterator[np.ndarray]:
    """Places of neighbouring values less than ``width`` apart, in groups of two or more."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > width) + 1
    yield from (group for group in np.split(order, cuts) if len(group) > 1)


def _missing(vectors: np.ndarray) -> np.ndarray:
    """How far the columns are from being orthogonal unit vectors."""
    return np.eye(vectors.shape[1], dtype=vectors.dtype) - vectors.T @ vectors


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    wide = (a / scale).astype(np.longdouble)
    vectors = np.linalg.eigh((a / scale).astype(np.float32))[1].astype(np.longdouble)
    for _ in range(MAX_STEPS):
        off, turned = _missing(vectors), vectors.T @ wide @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(off))
        wrong = float(np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(off))
        if wrong < 1e-17 * len(a):
            break
        # Closer values than this can't be told apart with vectors as exact as these, nor in double precision.
        width = max(2 * wrong, len(a) * np.finfo(float).eps)
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > width
        vectors = vectors + vectors @ np.where(apart, (turned + values * off) / np.where(apart, gap, 1), off / 2)
        for group in _clusters(values, width):
            own, centre = vectors[:, group], values[group].mean()
            inner = own.T @ (wide @ own - centre * own)
            size = np.abs(inner).max()
            if size:
                turn = np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(float))[1].astype(np.longdouble)
                vectors[:, group] = own @ (turn + turn @ _missing(turn) / 2)
    values = (vectors * (wide @ vectors)).sum(0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)


@dataclass(frozen=True)
class Whitening:
    """What maps grid vectors to whitened components.

    ``n`` distinct vectors with entry sums ``sums`` were fitted. ``directions`` has
    a column for each component, ``variances`` what they explain of ``total``.
    Components along which the vectors don't vary can't be whitened.
    ``identity_error`` is the largest entry by which the covariance of the whitened
    vectors differs from the identity.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float | None = None

    @property
    def varied(self) -> np.ndarray:
        return self.variances > len(self.sums) * np.finfo(float).eps * self.total

    def __call__(self, x: np.ndarray) -> np.ndarray:
        spread = np.sqrt(np.where(self.varied, self.variances, np.nan))
        return (x - self.sums / self.n) @ self.directions / spread


def fit_whitening(vectors: DataFrame, length: int, components: int = COMPONENTS, column: str = "x") -> Whitening | None:
    """Fit on every distinct vector once, however often it is repeated; None without vectors.

    The distinct vectors are written to the shared scratch folder and read once
    for each of three sums: entries, covariance, and covariance after whitening.
    """
    spark = vectors.sparkSession
    place = scratch_path(spark, "vectors")
    vectors.select(column).distinct().write.parquet(place)
    points = spark.read.parquet(place)
    n = points.count()
    if not n:
        return None
    sums = summed(points, column, length, lambda x: x.sum(0), (length,))
    centre = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - centre
        return centred.T @ centred

    covariance = summed(points, column, length, products, (length, length), "double") / n
    values, directions = eigen((covariance + covariance.T) / 2)
    values = np.maximum(values, 0)
    fitted = Whitening(n, sums, directions[:, :components], values[:components], float(np.trace(covariance)))
    varied = np.flatnonzero(fitted.varied)
    if not len(varied):
        return fitted

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = fitted(x)[:, varied]
        return white.T @ white

    shape = (len(varied), len(varied))
    error = np.abs(summed(points, column, length, whitened_products, shape, "double") / n - np.eye(len(varied))).max()
    return Whitening(n, sums, fitted.directions, fitted.variances, fitted.total, float(error))


def whitened_components(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component: where the vector lies along it, in standard deviations.

    Components are numbered from 1 by falling variance, and there are no more of
    them than entries. Columns: the id, ``component``, ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean, times n squared; exact),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``.
    Rows without a sound vector have no rows here (see ``grid_vectors``); repeated
    and null ids are answered row by row. Where vectors don't vary, ``whitened`` is
    null, ``explained`` 0, and without any variance ``identity_error`` is null too.
    """
    spark = table.sparkSession
    vectors, length = grid_vectors(table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    kind = table.schema[id_col].dataType.simpleString()
    fitted = fit_whitening(vectors, length, components)
    if fitted is None:
        return spark.createDataFrame([], f"`{id_col}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"), length)
            white = fitted(x)
            cuts = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            entries = pa.array(white.ravel(), from_pandas=True)
            columns = [batch.column("id"), pa.array((x * x).sum(1)), pa.array(x @ fitted.sums), pa.ListArray.from_arrays(pa.array(cuts), entries)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "squares", "cross", "white"])

    rows = vectors.select("id", "x").mapInArrow(project, f"id {kind}, squares long, cross long, white array<double>")

    def whole(value: int | str) -> F.Column:
        return (F.lit(value) if isinstance(value, int) else F.col(value)).cast("decimal(19,0)")

    n = fitted.n
    middle = F.lit(str(sum(int(s) ** 2 for s in fitted.sums))).cast("decimal(38,0)")
    deviation = whole(n) * (whole(n) * whole("squares") - 2 * whole("cross")) + middle
    shares = F.array(*[F.lit(float(v / fitted.total) if fitted.total else 0.0) for v in fitted.variances])
    return rows.select("id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("white").alias("place", "whitened")).select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(fitted.identity_error).cast("double").alias("identity_error"))
