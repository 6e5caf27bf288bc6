"""Whitening of embedding vectors by the principal components of their grid points.

Vectors are rounded down to a grid of 1/256, and every distinct grid point counts once, so copies do not tilt the
components. Sums over grid points are exact integers: they do not depend on how rows are partitioned, and a lost executor
changes nothing. Only matrices of dimensions x dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.session import run_folder

STEPS_PER_UNIT = 256
LARGEST = 2 ** 47  # grid coordinates beyond this count as this, so that sums of products stay within 38 digits
_EXACT = 2.0 ** 53  # floating-point sums of whole numbers are exact below this
_LONGEST = 2 ** 63 - 1
MOST_SWEEPS = 60


@dataclass(frozen=True)
class Whitener:
    """Components (columns of unit length) with their eigenvalues, and the exact sums of the `n` fitted grid points."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def grid_points(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """(id, x): grid coordinates of all vectors without null, NaN or infinite entries; short vectors end in zeros."""
    usable = F.forall(vector, lambda entry: entry.isNotNull() & (F.abs(entry) < float("inf")))
    scaled = F.transform(vector, lambda entry: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(
        F.lit(float(LARGEST)), entry.cast("double") * STEPS_PER_UNIT))))
    points = vectors.where(F.col(vector).isNotNull() & usable).select(F.col(id).alias("id"), scaled.alias("x"))
    longest, shortest = points.agg(F.max(F.size("x")), F.min(F.size("x"))).first()
    if longest == shortest:
        return points
    return points.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))))


def _matrix(points: pa.Array) -> np.ndarray:
    """One row for each grid point."""
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)


def _exact_product(points: np.ndarray) -> np.ndarray:
    """points' x points in whole numbers."""
    if len(points) * float(np.abs(points).max(initial=0)) ** 2 < _EXACT:
        return (points.T.astype(float) @ points.astype(float)).astype(np.int64)
    points = points.astype(object)
    return points.T @ points


def _totals(points: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The exact sums of `measure` over all batches of grid points, added up by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = measure(_matrix(batch.column("x").slice(start, 1024))).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.decimal128(38))],
                                  ["cell", "total"])

    sums = points.select("x").mapInArrow(partial, "cell int, total decimal(38,0)").groupBy("cell").agg(F.sum("total"))
    return [int(total) for _, total in sorted(sums.collect())]


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor G with G G' = scatter. Up to the order of its rows it is triangular: each column starts at the largest
    remaining diagonal entry. It has as many columns as the matrix has rank."""
    rest, columns = scatter.copy(), []
    negligible = len(scatter) * np.finfo(float).eps * scatter.diagonal().max(initial=0)
    while len(columns) < len(scatter):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= negligible:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(scatter)).T


def _disjoint_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of columns once, in rounds in which no column stands twice."""
    players = list(range(count + count % 2))
    for _ in players[1:]:
        half = len(players) // 2
        pairs = [pair for pair in zip(players[:half], reversed(players[half:])) if max(pair) < count]
        yield tuple(np.array(pairs).T)
        players.insert(1, players.pop())


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor's columns rotated in pairs until all are orthogonal; the product with its transpose stays the same."""
    columns = factor.copy()
    limit = np.finfo(float).eps * max(1, len(factor)) ** 0.5
    for _ in range(MOST_SWEEPS if factor.shape[1] > 1 else 0):
        largest = 0.0
        for left, right in _disjoint_pairs(columns.shape[1]):
            one, other = columns[:, left], columns[:, right]
            product = (one * other).sum(axis=0)
            one_size, other_size = (one * one).sum(axis=0), (other * other).sum(axis=0)
            largest = max(largest, (np.abs(product) / np.sqrt(one_size * other_size)).max())
            slope = (other_size - one_size) / (2 * np.where(product == 0, 1, product))
            tangent = np.where(product == 0, 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)))
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            columns[:, left], columns[:, right] = cosine * one - sine * other, sine * one + cosine * other
        if largest <= limit:
            break
    return columns


def fit(points: DataFrame, most_components: int) -> Whitener:
    """Components of distinct grid points (x), at most `most_components` and no more than their covariance has rank."""
    counts = _totals(points, lambda x: np.concatenate(([len(x)], x.sum(axis=0))))
    if not counts:
        return Whitener(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    n, *sums = counts
    # Products are taken around whole-numbered centres; what these miss of the means is then removed exactly.
    centres = [(2 * total + n) // (2 * n) for total in sums]
    around = np.array(centres, np.int64)
    products = _totals(points, lambda x: _exact_product(x - around).ravel())
    missed = [total - n * centre for total, centre in zip(sums, centres)]
    size = len(sums)
    covariance = np.array([[(n * products[row * size + column] - missed[row] * missed[column]) / (n * n)
                            for column in range(size)] for row in range(size)]).reshape(size, size)
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns * columns).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")[:most_components]
    return Whitener(n, sums, columns[:, order] / np.sqrt(eigenvalues[order]), eigenvalues[order],
                    float(covariance.trace()))


def whitened(model: Whitener) -> Callable[[Column | str], Column]:
    """A column function from a grid point to its `deviation`, the squared distance of n times the point from the sum of
    all fitted ones (the largest long if it is larger), and its `whitened` coordinates, one for each component."""
    kind = pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])
    scale = model.components / (np.sqrt(model.eigenvalues) * max(1, model.n))

    @F.arrow_udf(returnType="struct<deviation: bigint, whitened: array<double>>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            points = _matrix(batch)
            reach = model.n * int(np.abs(points).max(initial=0)) + max(map(abs, model.sums), default=0)
            exact = np.int64 if max(1, points.shape[1]) * reach ** 2 <= _LONGEST else object
            centred = points.astype(exact) * model.n - np.array(model.sums, exact)
            deviations = [min(int(total), _LONGEST) for total in (centred * centred).sum(axis=1)]
            coordinates = centred.astype(float) @ scale
            yield pa.array([{"deviation": deviation, "whitened": row}
                            for deviation, row in zip(deviations, coordinates.tolist())], kind)

    return apply


def _identity_error(points: DataFrame, model: Whitener) -> float:
    """The largest absolute entry of the fitted points' covariance after whitening, minus the identity."""
    size = len(model.eigenvalues)
    if not size:
        return 0.0
    coordinates = points.select(whitened(model)("x")["whitened"].alias("w")).select(
        *[F.col("w")[at].alias(f"w{at}") for at in range(size)])
    entries = coordinates.agg(*[F.abs(F.covar_pop(f"w{row}", f"w{column}") - float(row == column))
                                for row in range(size) for column in range(row, size)]).first()
    return max(entries)


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", most_components: int = 4) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every usable vector and component.

    Vectors that are null or hold a null, NaN or infinite entry are left out; vectors shorter than the longest one end
    in zeros; rows that share an id all stay. There are fewer components than asked for where the vectors span fewer
    dimensions, and no rows at all if all vectors are equal. `explained` is a component's share of the total variance,
    and `identity_error` tells how far the whitened points' covariance is from the identity.
    """
    spark = vectors.sparkSession
    points = grid_points(vectors, id, vector)
    folder = run_folder(spark, "grid-points")
    points.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    model = fit(distinct, most_components)
    error = _identity_error(distinct, model)
    shares = F.array(*[F.lit(float(value / model.trace)) for value in model.eigenvalues]).cast("array<double>")
    projected = points.select("id", whitened(model)("x").alias("point")).select(
        "id", "point.deviation", F.posexplode("point.whitened").alias("at", "whitened"))
    return projected.select(F.col("id").alias(id), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                            "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                            F.lit(error).alias("identity_error"))
