"""Whitening of embeddings: uncorrelated components of variance one.

The directions are the leading eigenvectors of the covariance, found by subspace
iteration.  The covariance is never built: a pass over the vectors applies it to a thin
matrix of directions.  Between two looks at the result, a Chebyshev polynomial of the
covariance is applied, by its recurrence of one pass a degree.  The polynomial is small
over the unwanted part of the spectrum and grows steeply above it.  The iteration ends once the
residuals certify every direction asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.llm.text import stored
from filingspark.llm.vectors import is_finite, matrix

# Directions iterated beside those asked for, and the degree of the polynomial.
SPARE = 16
DEGREE = 10
# Residual, as a share of the largest eigenvalue, that certifies an eigenvector.
CERTIFIED = 1e-12
MOST_ROUNDS = 200
# How far the polynomial may lift the largest direction above the unwanted ones at a time.
MOST_GROWTH = 1e10


@dataclass
class Whitening:
    """What whitening needs: ``n`` vectors with sums ``sums``, eigenvalues and vectors of their
    covariance, its trace, and how far the whitened vectors' covariance is from the identity."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Vectors times ``n`` less the sums: exact multiples of the distance from the mean."""
        return x * np.int64(self.n) - self.sums

    def of(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) / self.n @ (self.vectors / np.sqrt(self.values))


def _total(rows: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], width: int, kind: str = "double") -> np.ndarray:
    """The sum over all batches of the array that ``of_batch`` makes of each; it is added up by Spark, cell by cell."""

    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [of_batch(matrix(b["vector"], width)) for b in batches if b.num_rows]
        if parts:
            cells = np.sum(parts, axis=0).ravel()
            yield pa.record_batch([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], names=["cell", "value"])

    added = rows.select("vector").mapInArrow(of_task, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    cells = np.zeros(added.num_rows, dtype=np.int64 if kind == "bigint" else float)
    cells[added["cell"].to_numpy()] = added["value"].to_numpy()
    return cells


def _leading(apply: Callable[[np.ndarray], np.ndarray], width: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and eigenvectors of a covariance known by what it does to a matrix.

    Certified directions are set aside, so that the largest ones don't drown the others.
    """
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, components + SPARE))))[0]
    values, vectors = np.empty(0), np.empty((width, 0))
    others = lambda m: m - vectors @ (vectors.T @ m)  # without the directions set aside
    for _ in range(MOST_ROUNDS):
        image = others(apply(q))
        inner = q.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image - q * ritz, axis=0)
        good = int(np.cumprod(residual <= CERTIFIED * max([*values[:1], ritz[0]])).sum())
        values, vectors = np.append(values, ritz[:good]), np.hstack([vectors, q[:, :good]])
        if len(values) >= components:
            return values[:components], vectors[:, :components]
        q, image, ritz = q[:, good:], image[:, good:], ritz[good:]
        # The unwanted spectrum lies between zero and the smallest value of the block.
        middle = max(ritz[-1], 1e-9 * ritz[0]) / 2
        rate = first_rate = middle / (ritz[0] - middle)
        degree = min(DEGREE, 1 + int(np.log(MOST_GROWTH) / np.arccosh(1 / first_rate + 1e-9)))
        before, now = q, (image - middle * q) * (rate / middle)
        for _ in range(degree - 1):
            next_rate = 1 / (2 / first_rate - rate)
            before, now = now, (others(apply(now)) - middle * now) * (2 * next_rate / middle) - rate * next_rate * before
            rate = next_rate
        for _ in range(2):  # once more for what rounding has left
            now = q = np.linalg.qr(others(now))[0]
    raise ArithmeticError(f"{len(values)} of {components} eigenvectors certified after {MOST_ROUNDS} rounds")


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Whitening of ``rows`` (``vector``: array of whole numbers), which are read once a pass.

    Directions without variance are left out.  None when there are no rows.
    """
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or not width:
        return None
    sums = _total(rows, lambda x: x.sum(axis=0), width, "bigint")
    centred = Whitening(n, sums, np.empty(0), np.empty((width, 0)), 0.0)
    away = lambda x: centred.scaled(x) / n
    centred.trace = float(_total(rows, lambda x: np.array([np.square(away(x)).sum()]), width)[0] / n)
    if not centred.trace:
        return centred

    def covariance(q: np.ndarray) -> np.ndarray:
        return _total(rows, lambda x: (c := away(x)).T @ (c @ q), width).reshape(q.shape) / n

    values, vectors = _leading(covariance, width, min(components, width))
    there = values > 1e-12 * values[0]
    found = Whitening(n, sums, values[there], vectors[:, there], centred.trace)
    again = _total(rows, lambda x: (w := found.of(x)).T @ w, width).reshape(len(found.values), -1) / n
    found.identity_error = float(np.abs(again - np.eye(len(again))).max())
    return found


def whitened_components(rows: DataFrame, components: int = 32) -> DataFrame:
    """For each row of ``rows`` (vec_id, ``vector``: array of whole numbers) and component its whitened value.

    Rows whose vector is null or holds null or non-finite entries are left out; shorter
    vectors count as ending in zeros.  Repeated rows count each time.  Components are numbered
    from 1 by falling eigenvalue; those without variance are missing, so that fewer than two
    different vectors give no rows.

    Columns: vec_id, ``component``, ``n`` (vectors), ``deviation`` (squared distance from the mean,
    times n squared; null beyond 64 bits), ``whitened``, ``explained`` (share of the variance)
    and ``identity_error`` (largest entry of the whitened covariance less the identity).
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    vectors = stored(rows.where(is_finite(F.col("vector"))).select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")), "vectors")
    model = fit_whitening(vectors, components)
    if model is None or not len(model.values):
        return rows.sparkSession.createDataFrame([], schema)
    width, k = model.vectors.shape

    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], width)
            away = model.scaled(x)
            too_far = np.square(away.astype(float)).sum(axis=1) >= 2.0**63
            deviation = pa.array(np.square(away).sum(axis=1), mask=too_far)
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                batch["vec_id"].take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)),
                deviation.take(pa.array(each)),
                pa.array(model.of(x).ravel()),
                pa.array(np.tile(model.values / model.trace, len(x))),
                pa.array(np.full(len(each), model.identity_error)),
            ]
            yield pa.record_batch(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(of_task, schema)
