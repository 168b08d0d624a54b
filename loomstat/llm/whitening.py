"""Whitening embeddings: their leading principal components, each scaled to unit variance.

The table is only summed: one pass for the means, one for the covariance, both added up in Spark, so that what
reaches the driver is one matrix of dimensions by dimensions.  There, spectrum slicing finds the leading eigenvalues.
How many pivots of the factored V - s I = L D Lᵀ are positive tells how many eigenvalues lie above s; such counts
shut each eigenvalue in an interval of its own, Rayleigh quotient iteration then finds it with its vector, and two
last counts certify that it has the number it is given.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.storage import stored

STEPS = 256  # levels that a unit of an embedding is rounded down to
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


class Spectrum:
    """Counts of the eigenvalues of a symmetric matrix above any number."""

    def __init__(self, matrix: np.ndarray):
        self.diagonal, beside = tridiagonal(matrix)
        self.squares = np.concatenate([[0.0], beside ** 2])
        self.norm = float(np.abs(matrix).sum(1).max())

    def above(self, shift: float) -> int:
        """The positive pivots of the shifted matrix, factored without pivoting, which is stable if tridiagonal."""
        count, pivot, least = 0, 1.0, EPS * EPS * self.norm
        for entry, square in zip(self.diagonal, self.squares):
            pivot = entry - shift - square / pivot
            if abs(pivot) < least:
                pivot = -least
            count += pivot > 0
        return count

    def isolate(self, number: int) -> tuple[float, float]:
        """An interval that holds this eigenvalue (1 is the largest) alone, or with such as equal it to rounding."""
        low, high = -self.norm, self.norm * (1 + 4 * EPS) + np.finfo(float).tiny
        while high - low > 4 * EPS * self.norm:
            if self.above(low) == number and self.above(high) == number - 1:
                break
            middle = (low + high) / 2
            if self.above(middle) >= number:
                low = middle
            else:
                high = middle
        return low, high


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of a covariance matrix and their unit eigenvectors, as rows.

    Fewer than ``count`` are returned if the rest are zero to rounding.  A vector's largest entry is positive.
    """
    spectrum, rng = Spectrum(matrix), np.random.default_rng(0)
    values: list[float] = []
    vectors = np.empty((0, len(matrix)))
    while spectrum.norm and len(values) < min(count, len(matrix)):
        low, high = spectrum.isolate(len(values) + 1)
        if high <= 1e-12 * spectrum.norm:
            break
        # A few steps with a fixed shift lead to the interval's own vector; then the quotient takes over.
        vector, value = rng.normal(size=len(matrix)), (low + high) / 2
        for step in range(60):
            vector = np.linalg.solve(matrix - (value + EPS * spectrum.norm) * np.eye(len(matrix)), vector)
            for _ in range(2):
                vector -= (vectors @ vector) @ vectors
                vector /= np.linalg.norm(vector)
            quotient = vector @ matrix @ vector
            error = np.linalg.norm(matrix @ vector - quotient * vector)
            if error <= 8 * EPS * spectrum.norm * len(matrix) ** 0.5:
                break
            if low < quotient < high and quotient - error > low and quotient + error < high:
                value = quotient
            elif step % 8 == 7:  # the interval is too wide for its middle to lead there
                middle = (low + high) / 2
                low, high = (middle, high) if spectrum.above(middle) > len(values) else (low, middle)
                value = (low + high) / 2
        margin = 64 * EPS * spectrum.norm * len(matrix) ** 0.5
        if not spectrum.above(quotient + margin) <= len(values) < spectrum.above(quotient - margin):
            raise ArithmeticError(f"eigenvalue {len(values) + 1} could not be certified")
        values.append(float(quotient))
        vectors = np.vstack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return np.array(values), vectors


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(df: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``partial`` over all batches of vectors ``x``: each task adds up its own, Spark adds up the tasks'."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(matrix_of(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            cells = total.ravel().tolist()
            yield pa.RecordBatch.from_pydict({
                "cell": pa.array(range(len(cells)), pa.int64()),
                "value": pa.array(cells, pa.float64()) if kind == "double" else pa.array(map(Decimal, cells), pa.decimal128(38, 0))})

    cells = df.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(cells.collect())])


def whiten(df: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their leading principal components, scaled to unit variance over the distinct vectors.

    Entries are first rounded down to whole multiples of 1/256, counted as x.  Means and covariance (divisor n) are
    those of the n distinct x.  Returns for each vector and component, from 1 by falling variance: (id, component,
    n, deviation, whitened, explained, identity_error).  ``deviation`` is the exact n² |x - mean|², a decimal, null
    from 10^38 on; ``explained`` the component's share of the variance; ``identity_error`` by how much, at most, an
    entry of the covariance of the whitened values differs from the unit matrix, as measured over the distinct x.

    Vectors that are null or empty, hold null or non-finite entries, or differ in length from most others are left
    out.  Repeated rows and null ids stay.  Directions without variance have no component, so equal vectors alone
    give no rows, and neither does an empty table.  Other columns are not read.
    """
    entries = F.col("x")
    usable = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("x")).where(
        (F.size("x") > 0) & F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    usable = stored(usable.select("id", F.transform("x", lambda c: F.floor(c * STEPS)).alias("x")), "whitening-vectors")
    id_type = usable.schema["id"].dataType.simpleString()
    schema = (f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    usual = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    usable = usable.where(F.size("x") == usual["size"])
    fit = stored(usable.select("x").distinct(), "whitening-fit")

    n = fit.count()
    sums = [int(total) for total in summed(fit, lambda x: x.astype(object).sum(0) if np.abs(x).max() >= 2 ** 40 else x.sum(0),
                                           "decimal(38,0)")]
    means = np.array([total / n for total in sums])

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - means
        return centred.T @ centred

    covariance = summed(fit, products, "double").reshape(len(means), -1) / n
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    if not len(values):
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    scaled = vectors.T / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - means) @ scaled
        return white.T @ white

    error = float(np.abs(summed(fit, whitened_products, "double").reshape(len(values), -1) / n - np.eye(len(values))).max())
    explained = values / np.trace(covariance)
    largest, square = max(map(abs, sums)), sum(total * total for total in sums)

    def deviations(x: np.ndarray) -> list[Decimal | None]:
        small = int(np.abs(x).max()) < 2 ** 31 and largest * int(np.abs(x).max()) * len(sums) < 2 ** 62
        exact = x if small else x.astype(object)
        found = (n * n * int(own) - 2 * n * int(both) + square
                 for own, both in zip((exact * exact).sum(1), exact @ np.array(sums, exact.dtype)))
        return [Decimal(total) if total < 10 ** 38 else None for total in found]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, k = batch.num_rows, len(values)
            if rows:
                x = matrix_of(batch.column("x"))
                each = pa.array(np.repeat(np.arange(rows), k))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(each), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    "n": pa.array(np.full(rows * k, n)), "deviation": pa.array(deviations(x), pa.decimal128(38, 0)).take(each),
                    "whitened": pa.array(((x - means) @ scaled).ravel()), "explained": pa.array(np.tile(explained, rows)),
                    "identity_error": pa.array(np.full(rows * k, error))})

    return usable.mapInArrow(project, schema).withColumnRenamed("id", id_col)
