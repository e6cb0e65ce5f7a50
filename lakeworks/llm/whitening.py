"""Whiten embeddings: uncorrelated components of unit variance, ordered by the variance they explain.

Covariances come from variances alone: the variance of the sum of two dimensions exceeds the sum of
their variances by twice their covariance. So one aggregation of squares, for every dimension and every
sum of two, gives the whole matrix. Values are whole numbers and so are all sums, however the rows are
spread; only the finished matrix, whose size depends on the dimensions alone, is turned into floating
point and split into eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import staged
from lakeworks.session import load

STEPS, OFFSET = 64, 1_000_000  # whole numbers for each unit of an entry, and the number that stands for 0
COMPONENTS = 16
_LONG = np.iinfo(np.int64).max


def usable(vector: Column) -> Column:
    """Whether a vector has entries only that are finite and fit into an int once they are whole numbers."""
    limit = (2**31 - 1 - OFFSET) // STEPS
    return F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < limit, F.lit(False)))


def whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * STEPS) + OFFSET).cast("int"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, dimensions)


def _summed(points: DataFrame, dimensions: int, value: Callable[[np.ndarray], np.ndarray], kind: str,
            shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``value`` (from rows of points to an array of ``shape``) over all points.

    Each task sends one number for each place of the array, and Spark adds them up by place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = value(_matrix(batch.column("x"), dimensions)).ravel()
                total = part if total is None else total + part
        if total is not None:
            numbers = pa.array(total.tolist(), pa.decimal128(38, 0) if kind != "double" else pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), numbers], names=["place", "value"])

    sums = (points.select("x").mapInArrow(run, f"place long, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).collect())
    out = np.zeros(int(np.prod(shape)), float if kind == "double" else object)
    for row in sums:
        out[row.place] = row.value if kind == "double" else int(row.value)
    return out.reshape(shape)


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of squares of each dimension (diagonal) and of each sum of two dimensions."""
    def run(x: np.ndarray) -> np.ndarray:
        centred = x.astype(np.int64) - centre
        if 4 * len(x) * int(np.abs(centred).max()) ** 2 > _LONG:
            centred = centred.astype(object)  # Python's integers have no bound
        total = np.empty((len(centre), len(centre)), object)
        for i in range(len(centre)):
            total[i] = ((centred + centred[:, i:i + 1]) ** 2).sum(axis=0)
            total[i, i] = (centred[:, i] ** 2).sum()
        return np.vectorize(int, otypes=[object])(total)
    return run


@dataclass
class Whitening:
    """A fitted whitening: ``points`` distinct points of the given ``sums``, and for each component its
    direction, divided by its standard deviation, and its share of the total variance."""

    points: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (self.points * x.astype(np.int64) - self.sums) / self.points @ self.directions


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on distinct points ``x`` (arrays of whole numbers, all as long).

    Components without variance are left out; None if there is no other one. ``identity_error`` is the
    largest entry by which the covariance of the whitened points differs from the identity.
    """
    shape = points.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("dimensions")).first()
    n, dimensions = shape.n, shape.dimensions or 0
    if not (n and dimensions):
        return None
    sums = _summed(points, dimensions, lambda x: x.sum(axis=0, dtype=np.int64), "decimal(38,0)", (dimensions,))
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    # What the centre, a whole number, lacks to the mean is taken off all squares at once, exactly.
    rest = sums - n * centre.astype(object)
    squares = _summed(points, dimensions, _squares(centre), "decimal(38,0)", (dimensions, dimensions))
    covariance = np.empty((dimensions, dimensions))
    own = [n * squares[i, i] - rest[i] ** 2 for i in range(dimensions)]
    for i in range(dimensions):
        for j in range(dimensions):
            both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = Fraction(own[i] if i == j else Fraction(both - own[i] - own[j], 2), n * n)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > np.finfo(float).eps * dimensions * values[0]
    if not real.any():
        return None
    fitted = Whitening(n, sums.astype(np.int64), vectors[:, real] / np.sqrt(values[real]),
                       values[real] / np.trace(covariance))
    k = int(real.sum())
    spread = _summed(points, dimensions, lambda x: (w := fitted.whiten(x)).T @ w, "double", (k, k)) / n
    fitted.identity_error = float(np.abs(spread - np.eye(k)).max())
    return fitted


def _whitened(fitted: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def deviation(centred: np.ndarray) -> list[int | None]:
        if centred.shape[1] * int(np.abs(centred).max(initial=0)) ** 2 <= _LONG:
            return (centred ** 2).sum(axis=1).tolist()
        exact = (centred.astype(object) ** 2).sum(axis=1)
        return [d if d <= _LONG else None for d in exact]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fitted.explained)
        for batch in batches:
            x = _matrix(batch.column("x"), len(fitted.sums))
            every = np.repeat(np.arange(len(x)), k)
            far = pa.array(deviation(fitted.points * x.astype(np.int64) - fitted.sums), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(every)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(every), fitted.points)), far.take(pa.array(every)),
                 pa.array(fitted.whiten(x).ravel()), pa.array(np.tile(fitted.explained, len(x))),
                 pa.array(np.full(len(every), fitted.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first components of each vector after whitening, one row for each vector and component.

    ``vectors`` needs vec_id (integer) and vector; other columns are ignored. Entries are rounded down
    to 1/64 first. The whitening is fitted on each distinct rounded vector once, so copies have no
    weight. Returns vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (squared
    distance from the mean times n squared, null where a long can't hold it), whitened, explained (share of
    the total variance) and identity_error (how far the covariance of all components is from the identity).

    Left out are vectors that are null or empty, those with null, non-finite or very large entries (from
    33 million), and those that are not as long as most. Null and repeated ids are kept. Components without
    variance have no rows, so a table with a single distinct vector gives none.
    """
    points = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
              .where((F.size("vector") > 0) & usable(F.col("vector")))
              .select("vec_id", whole_numbers(F.col("vector")).alias("x")))
    distinct = staged(points.select("x").distinct(), "distinct_points")
    usual = (distinct.groupBy(F.size("x").alias("size")).count()
             .orderBy(F.desc("count"), F.desc("size")).first())
    as_long = F.size("x") == (usual.size if usual else 0)
    fitted = fit_whitening(distinct.where(as_long), components)
    if not fitted:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    return points.where(as_long).mapInArrow(_whitened(fitted), WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole embedding table, whitened to 16 components."""
    return whitened_vectors(load(spark, tables_dir, "embeddings").withColumnRenamed("embedding", "vector"))
