"""Whitens vectors: uncorrelated components of variance one, by falling share of the variance.

The components are the leading eigenvectors of the covariance, found by the
Jacobi-Davidson method without ever forming that matrix: all that is asked of the
data is the covariance times a few vectors, which one pass over the distributed
rows gives. The current estimates are improved together. Their correction
equations, projected against what is found already, are solved roughly by MINRES;
the corrections widen the search space, and the best vectors in it (Rayleigh-Ritz)
are the next estimates. Those with no residual left beyond rounding are locked.

Vectors are centred before anything is multiplied, so a large common offset costs
no digits. The number of passes depends on the vectors' length and spectrum, not
on how many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.session import fresh_path
from carelens.sources.sinks import write_and_reload

#: Residual of a finished component, as a share of the largest variance.
PRECISION = 2e-14
#: A component with less than this share of the largest variance is constant but for rounding.
LEAST_VARIANCE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


def _orthogonal(block: np.ndarray, to: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal columns of ``to``."""
    norms = np.linalg.norm(block, axis=0)
    block = block[:, norms > 0] / norms[norms > 0]
    for _ in range(2):  # the second time removes what rounding left
        left, size, _ = np.linalg.svd(block - to @ (to.T @ block), full_matrices=False)
        block = left[:, size > 1e-8]
    return block


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Columns x with product(x) close to ``right``, for a symmetric product; all columns share each call."""
    beta = np.linalg.norm(right, axis=0)
    solved, eta = np.zeros_like(right), beta.copy()
    basis, before = right / np.where(beta > 0, beta, 1), np.zeros_like(right)
    way, way_before = np.zeros_like(right), np.zeros_like(right)
    cos = cos_before = np.ones_like(beta)
    sin = sin_before = np.zeros_like(beta)
    for _ in range(steps):
        following = product(basis)
        alpha = (basis * following).sum(axis=0)
        following -= alpha * basis + beta * before
        next_beta = np.linalg.norm(following, axis=0)
        turned = cos * alpha - cos_before * sin * beta
        size = np.hypot(turned, next_beta)
        safe = np.where(size > 0, size, 1)
        next_way = (basis - sin_before * beta * way_before - (sin * alpha + cos_before * cos * beta) * way) / safe
        cos_before, cos, sin_before, sin = cos, turned / safe, sin, next_beta / safe
        solved += cos * eta * next_way
        eta = -sin * eta
        way_before, way = way, next_way
        before, basis, beta = basis, following / np.where(next_beta > 0, next_beta, 1), next_beta
    return solved


def leading_eigenvectors(
    product: Product, size: int, count: int, inner_steps: int = 4, most_rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric product on ``size`` entries."""
    count = min(count, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = _orthogonal(np.random.default_rng(1).standard_normal((size, count)), locked)
    mapped = product(space)
    for _ in range(most_rounds):
        wanted = count - len(values)
        ritz, turn = np.linalg.eigh((space.T @ mapped + mapped.T @ space) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, mapped = space @ turn, mapped @ turn
        residual = mapped[:, :wanted] - space[:, :wanted] * ritz[:wanted]
        residual -= locked @ (locked.T @ residual)
        largest = max(*values[:1], ritz[0], np.finfo(float).tiny)
        open_ones = np.linalg.norm(residual, axis=0) > PRECISION * largest
        whole = space.shape[1] + len(values) == size  # nothing is left outside: only rounding remains
        done = wanted if whole else int(open_ones.argmax()) if open_ones.any() else wanted
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if done == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        residual, ritz = residual[:, done:], ritz[done:]
        space, mapped = space[:, done:], mapped[:, done:]
        wanted -= done
        known = np.hstack([locked, space[:, :wanted]])
        shifts = ritz[:wanted]

        def projected(block: np.ndarray) -> np.ndarray:
            block = block - known @ (known.T @ block)
            block = product(block) - block * shifts
            return block - known @ (known.T @ block)

        corrections = minres(projected, -residual, inner_steps)
        if space.shape[1] > 6 * count:  # restart from the best half
            space, mapped = space[:, : 3 * count], mapped[:, : 3 * count]
        added = _orthogonal(corrections, np.hstack([locked, space]))
        if not added.shape[1]:
            added = _orthogonal(np.random.default_rng(2).standard_normal((size, 1)), np.hstack([locked, space]))
        space, mapped = np.hstack([space, added]), np.hstack([mapped, product(added)])
    raise ArithmeticError(f"{count - len(values)} components have residuals beyond rounding after {most_rounds} rounds")


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: the fitted vectors' number and sums, and the components found."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.n, self.sums) @ self.vectors / np.sqrt(self.values)


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; whole numbers are subtracted exactly before the division."""
    return (n * rows - sums) / n


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor empty, has no null, NaN or infinite entry, and has the usual length.

    The usual length is the most frequent one, the larger of two equally frequent.
    """
    entry_fails = lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf"))
    rows = rows.where((F.size(vector) > 0) & ~F.exists(vector, entry_fails))
    usual = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == (usual["length"] if usual else 0))


def fit_whitening(rows: DataFrame, vector: str, components: int = 16) -> Whitening | None:
    """The leading components of usable whole-number vectors, each distinct vector counted once.

    Components without variance are left out, so there are fewer than asked if
    the vectors span less. None for an empty table.
    """
    spark = rows.sparkSession
    distinct = write_and_reload(rows.select(F.col(vector).alias("x")).distinct(), fresh_path(spark, "distinct_vectors"))
    per_entry = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum"))
    entries = sorted(per_entry.collect())  # a row per dimension
    if not entries:
        return None
    n, sums = entries[0]["n"], np.array([row["sum"] for row in entries])

    def summed(of_rows: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """The sum of an array over all centred vectors; only its entries reach the driver."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums))
                total += of_rows(centred(x, n, sums))
            at = np.arange(total.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], names=["at", "value"])

        sums_by_entry = distinct.mapInArrow(partial, "at int, value double").groupBy("at").agg(F.sum("value"))
        return np.array([value for _, value in sorted(sums_by_entry.collect())]).reshape(shape)

    def covariance_times(block: np.ndarray) -> np.ndarray:
        return summed(lambda x: x.T @ (x @ block), block.shape) / n

    total = float(summed(lambda x: (x**2).sum(axis=0), sums.shape).sum()) / n
    if not total:
        return Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0, 0.0)
    values, vectors = leading_eigenvectors(covariance_times, len(sums), components)
    kept = values > LEAST_VARIANCE * values[0]
    values, vectors = values[kept], vectors[:, kept]
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(values))).max()
    return Whitening(n, sums, values, vectors, total, float(error))


def whitened(vector: Column, model: Whitening) -> Column:
    """The components of each vector, an array<double> with the one of largest variance first."""

    @F.pandas_udf("array<double>")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series(list(model.apply(np.stack(vectors))) if len(vectors) else [], dtype=object)

    return apply(vector)
