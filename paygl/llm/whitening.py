"""Whitening of embeddings: uncorrelated components of equal variance, the strongest first.

The centred vectors are never multiplied into a covariance matrix, whose rounding
would blur weak components.  Instead shifted CholeskyQR orthogonalises them: every
distributed pass adds up the Gram matrix of the rows as they are after triangular
solves with the factors so far, and the driver adds its Cholesky factor to them.
The singular values and vectors of the product of all factors are the components'.

Entries lie on a grid of 1 / GRID, so that sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRID, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Grid values from this size on don't fit into a long integer; their vectors are left out.
TOO_LARGE = 2.0 ** 61
#: A dimension with less than this share of its variance beside the earlier ones adds no component.
DEPENDENT = 1e-13
_LONG = 1 << 62


def on_grid(embedding: str = "embedding") -> Column:
    """Whether a vector is not NULL and holds only finite numbers that the grid can carry."""
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * GRID < TOO_LARGE)), F.lit(False))


def grid_values(column: pa.Array, dims: int) -> np.ndarray:
    """Lists of dims numbers as a matrix of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(GRID * flat).astype(np.int64).reshape(len(column), dims) + OFFSET


def _exact(x: np.ndarray, factor: int) -> np.ndarray:
    """x as integers that can be multiplied by the factor: machine integers where they suffice."""
    return x if int(np.abs(x).max(initial=0)) * factor < _LONG else x.astype(object)


@dataclass(frozen=True)
class Whitening:
    """The fit of all vectors of one length: their number and sums, and the components as columns of axes, scaled to variance 1."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exactly."""
        sums = np.array(self.sums, object)
        if max(map(abs, self.sums), default=0) < _LONG:
            sums = sums.astype(np.int64)
        return _exact(x, 2 * self.n) * self.n - sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.scaled(x) / self.n).astype(np.float64)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum of the squares of n times the distance from the mean, exactly."""
        away = self.scaled(x)
        largest = int(np.abs(away).max(initial=0))
        away = away if largest * largest * max(1, x.shape[1]) < _LONG else away.astype(object)
        return (away * away).sum(axis=1).tolist()


def _sums(vectors: DataFrame, dims: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(dims, object)
        for batch in batches:
            x = grid_values(batch.column(0), dims)
            n, total = n + len(x), total + _exact(x, len(x)).sum(axis=0)
        places = [*range(-1, dims)]
        yield pa.record_batch({"place": pa.array(places, pa.int32()), "total": pa.array([n, *map(int, total)], pa.decimal128(38, 0))})

    rows = vectors.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total")).collect()
    totals = {r.place: int(r.total) for r in rows}
    return totals.get(-1, 0), [totals.get(i, 0) for i in range(dims)]


def _gram(vectors: DataFrame, dims: int, turned: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all vectors of the products of each two entries, after they are turned."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = turned(grid_values(batch.column(0), dims))
            total += rows.T @ rows
        upper = np.triu_indices(width)
        yield pa.record_batch({"i": upper[0].astype(np.int32), "j": upper[1].astype(np.int32), "total": total[upper]})

    rows = vectors.mapInArrow(add, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    gram = np.zeros((width, width))
    i, j, total = (rows.column(c).to_numpy() for c in ("i", "j", "total"))
    gram[i, j], gram[j, i] = total, total
    return gram


def independent_columns(gram: np.ndarray) -> np.ndarray:
    """Dimensions that the others don't determine, by Cholesky steps that take the largest remaining share first."""
    size = np.sqrt(np.diag(gram))
    varied = np.flatnonzero(size > 0)
    left = gram[np.ix_(varied, varied)] / np.outer(size[varied], size[varied])
    chosen: list[int] = []
    for _ in varied:
        rest = np.diag(left).copy()
        rest[chosen] = 0
        k = int(np.argmax(rest))
        if rest[k] < DEPENDENT * len(gram):
            break
        chosen.append(k)
        left = left - np.outer(left[:, k], left[k]) / left[k, k]
    return np.sort(varied[chosen])


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Rows times the inverse of each upper triangular factor."""
    for r in factors:
        rows = np.linalg.solve(r.T, rows.T).T
    return rows


def fit(vectors: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening:
    """Whitening of a table whose only column has vectors of dims numbers each, all on the grid.

    There are as many components as asked for, or as independent dimensions that vary.
    """
    n, sums = _sums(vectors, dims)
    mean = Whitening(n, tuple(sums), np.zeros((dims, 0)), np.zeros(0))
    gram = _gram(vectors, dims, mean.centred, dims)
    own = independent_columns(gram)
    others = np.setdiff1d(np.arange(dims), own)
    k = len(own)
    if not k:
        return mean
    # The first factor is that of a slightly shifted matrix, which always has one; later ones mend what the shift left.
    first = gram[np.ix_(own, own)]
    factors = [np.linalg.cholesky(first + np.eye(k) * 11 * k * np.finfo(float).eps * np.trace(first)).T]
    error = 1.0
    while error > 0.5:
        done = list(factors)

        def turned(x: np.ndarray) -> np.ndarray:
            rows = mean.centred(x)
            return np.hstack([_solved(rows[:, own], done), rows[:, others]])

        gram = _gram(vectors, dims, turned, dims)
        square = gram[:k, :k]
        error = float(np.abs(square - np.eye(k)).max())
        shift = 11 * k * np.finfo(float).eps * np.trace(square) if error > 0.5 else 0.0
        factors.append(np.linalg.cholesky(square + np.eye(k) * shift).T)
    whole = np.zeros((k, dims))
    product = np.eye(k)
    for r in factors:
        product = r @ product
    whole[:, own] = product
    whole[:, others] = np.linalg.solve(factors[-1].T, gram[:k, k:])
    _, strengths, axes = np.linalg.svd(whole, full_matrices=False)
    kept = min(components, k)
    fitted = Whitening(n, tuple(sums), axes[:kept].T * (np.sqrt(n) / strengths[:kept]), strengths[:kept] ** 2 / (whole ** 2).sum())
    covariance = _gram(vectors, dims, lambda x: fitted.centred(x) @ fitted.axes, kept) / n
    return Whitening(n, fitted.sums, fitted.axes, fitted.explained, float(np.abs(covariance - np.eye(kept)).max()))


def whitened(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Rows whose vector is on the grid, with their strongest components in whitened.

    Rows with a NULL vector, or with one that holds NULL, non-finite or immense
    entries, are left out.  n is the number of vectors fitted, deviation the exact sum over
    dimensions of (n * x - sum of x) squared, explained each component's share of the
    variance, and identity_error the largest entry by which the components'
    covariance differs from the identity.  Repeated vectors count as often as they
    occur.  Vectors of different lengths are fitted apart.  Vectors that don't vary
    have no components, and an empty table gives an empty one.  Earlier columns
    named as an output are replaced.
    """
    added = T.StructType.fromDDL("n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")
    usable = vectors.where(on_grid(f"`{column}`"))
    lengths = [r[0] for r in usable.select(F.size(f"`{column}`").alias("dims")).distinct().collect()]
    models = {d: fit(usable.where(F.size(f"`{column}`") == d).select(f"`{column}`"), d, components) for d in lengths}
    kept = [f for f in vectors.schema.fields if f.name not in added.names]

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("_vector").value_lengths().to_numpy()
            for dims in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == dims)))
                model, x = models[dims], grid_values(rows.column("_vector"), dims)
                values = model.centred(x) @ model.axes

                def lists(table: np.ndarray) -> pa.Array:
                    return pa.ListArray.from_arrays(pa.array((np.arange(len(x) + 1) * values.shape[1]).astype(np.int32)), pa.array(table.ravel()))

                out = [pa.array(np.full(len(x), model.n)), pa.array(model.deviations(x), pa.decimal128(38, 0)), lists(values),
                       lists(np.tile(model.explained, (len(x), 1))), pa.array(np.full(len(x), model.identity_error))]
                yield pa.record_batch([*(rows.column(i) for i in range(len(kept))), *out], [*(f.name for f in kept), *added.names])

    return usable.select(*(F.col(f"`{f.name}`") for f in kept), F.col(f"`{column}`").alias("_vector")).mapInArrow(
        project, T.StructType([*kept, *added]))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest whitened components of every embedding, one row each.

    deviation is NULL where it exceeds a long integer; exact_deviation has it in full.
    """
    table = whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")).drop("embedding")
    each = table.select("vec_id", "n", "deviation", "identity_error", "explained", F.posexplode("whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened",
                       F.get("explained", "place").alias("explained"), "identity_error", F.col("deviation").alias("exact_deviation"))
