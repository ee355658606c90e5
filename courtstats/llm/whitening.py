"""Embedding whitening: projection on the leading components of the corpus, each scaled to unit variance.

Means and the centred covariance are summed over all distinct vectors in Spark. The driver gets one matrix,
whose size depends on the length of the vectors alone, and finds its leading components: Householder
reflections make it tridiagonal, bisection on Sturm counts finds the eigenvalues, and inverse iteration the
eigenvectors, kept orthogonal within clusters of close eigenvalues. Every vector is then projected in Spark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstats.llm.vectors import by_length, on_grid
from courtstats.session import written

CLUSTER_GAP = 1e-3  # eigenvalues closer than this share of the largest belong to one cluster
NO_VARIANCE = 1e-12  # share of the largest eigenvalue below which a component holds rounding errors only


@dataclass
class Whitening:
    """What the distinct vectors of one length say: ``scale`` has a row for each component, 0 without variance."""

    n: int
    sums: np.ndarray
    scale: np.ndarray
    explained: np.ndarray


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every row of ``vectors``.

    ``vectors`` holds ``vec_id`` and ``embedding``; other columns are ignored. Entries are taken on the integer
    grid of :mod:`courtstats.llm.vectors`; rows whose vector has no place there (null, with null or non-finite
    entries) are left out. The model is fitted on every distinct grid vector once, ``n`` in all, so that copies
    don't shift it. Components are numbered from 1 by falling variance; ``explained`` is a component's share of
    the whole variance. ``deviation`` is the exact sum of (n * entry - sum of all)^2. ``identity_error`` is the
    largest departure of the whitened covariance from the identity, measured over the distinct vectors.

    Repeated rows and null ids stay. Vectors of different lengths are whitened apart. A component without
    variance, as where all vectors are equal, has null in ``whitened``. An empty table gives none.
    """
    placed = vectors.select("vec_id", on_grid(F.col("embedding")).alias("x")).where(F.col("x").isNotNull())
    points = written(placed.select("x").distinct(), "distinct-vectors")
    models = fit(points, components)
    error = identity_error(points, models)
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, "
              "deviation decimal(38,0), whitened double, explained double, identity_error double")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in by_length(batch.column(1)):
                model = models[x.shape[1]]
                k, ids = len(model.scale), batch.column(0).take(pa.array(places))
                values = (x - model.sums / model.n) @ model.scale.T
                none = np.tile(~model.scale.any(1), len(x))
                each = lambda column: column.take(pa.array(np.repeat(np.arange(len(x)), k)))
                yield pa.RecordBatch.from_arrays([
                    each(ids), pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), len(x))),
                    pa.array(np.full(len(x) * k, model.n)), each(deviations(x, model)),
                    pa.array(values.ravel(), mask=none), pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(len(x) * k, error)),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return placed.mapInArrow(project, schema)


def deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """The exact sum of (n * entry - sum)^2 of every row: n^2 x.x - 2n x.S + S.S in whole numbers."""
    fits = float(np.abs(x).max(initial=0)) * float(np.abs(model.sums).astype(float).sum()) < 2 ** 62
    with_sums = (x @ model.sums).tolist() if fits else (x.astype(object) @ model.sums.astype(object)).tolist()
    n, rest = model.n, sum(s * s for s in model.sums.tolist())
    return pa.array([Decimal(n * n * own - 2 * n * other + rest)
                     for own, other in zip((x * x).sum(1).tolist(), with_sums)], pa.decimal128(38, 0))


def fit(points: DataFrame, components: int) -> dict[int, Whitening]:
    """Length of the vectors -> their model, from the distinct grid vectors ``x``."""
    sums = summed(points, lambda x: np.append(x.sum(0), len(x)), "long")
    means = {length: s[:-1] / s[-1] for length, s in sums.items()}
    spreads = summed(points, lambda x: products(x - means[x.shape[1]]), "double")
    models = {}
    for length, s in sums.items():
        n, covariance = int(s[-1]), spreads[length].reshape(length, length) / s[-1]
        values, vectors = leading_components(covariance, min(components, length))
        varies = values > NO_VARIANCE * max(values[0], 0)
        scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0)[:, None] * vectors
        total = np.trace(covariance)
        models[length] = Whitening(n, s[:-1], scale, np.where(varies, values, 0) / (total if total > 0 else 1))
    return models


def identity_error(points: DataFrame, models: dict[int, Whitening]) -> float:
    """The largest entry of the whitened points' covariance minus the identity, over components with variance."""
    spreads = summed(points, lambda x: products(
        (x - models[x.shape[1]].sums / models[x.shape[1]].n) @ models[x.shape[1]].scale.T), "double")
    return max((float(np.abs(spread.reshape(len(m.scale), -1) / m.n - np.diag(m.scale.any(1))).max())
                for m, spread in ((models[length], s) for length, s in spreads.items())), default=0.0)


def products(x: np.ndarray) -> np.ndarray:
    return (x.T @ x).ravel()


def summed(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Length of the vectors -> the sum of ``part(matrix)`` over all batches: within tasks first, then by Spark."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray | int] = defaultdict(int)
        for batch in batches:
            for _, x in by_length(batch.column(0)):
                totals[x.shape[1]] = totals[x.shape[1]] + part(x)
        for length, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(total), length)), pa.array(np.arange(len(total))), pa.array(total)],
                names=["length", "place", "value"])

    rows = points.select("x").mapInArrow(add_up, f"length long, place long, value {kind}").groupBy(
        "length", "place").agg(F.sum("value").alias("value")).toPandas().sort_values(["length", "place"])
    return {int(length): group.value.to_numpy() for length, group in rows.groupby("length")}


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the symmetric matrix ``a``, falling, and their unit eigenvectors as rows."""
    diagonal, beside, turned = tridiagonal(a)
    values = largest_eigenvalues(diagonal, beside, k)
    return values, eigenvectors(diagonal, beside, values) @ turned.T


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of T, and Q, with a = Q T Q': one Householder reflection for each column."""
    a, q = a.astype(float), np.eye(len(a))
    for column in range(len(a) - 2):
        v = a[column + 1:, column].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v *= np.sqrt(2) / length
        a[column + 1:] -= np.outer(v, v @ a[column + 1:])
        a[:, column + 1:] -= np.outer(a[:, column + 1:] @ v, v)
        q[:, column + 1:] -= np.outer(q[:, column + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each of ``x``: its Sturm count."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, count = np.ones_like(x), np.zeros(len(x), int)
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - x - b * (b / pivot)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """Bisection between Gershgorin's bounds until neighbouring doubles are reached."""
    around = np.concatenate([[0.0], np.abs(beside)]) + np.concatenate([np.abs(beside), [0.0]])
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    wanted = len(diagonal) - np.arange(1, k + 1)  # so many eigenvalues are smaller
    high += np.finfo(float).eps * np.maximum(np.abs(high), np.abs(low))
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below = eigenvalues_below(diagonal, beside, middle) <= wanted
        low, high = np.where(below, middle, low), np.where(below, high, middle)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray, steps: int = 4) -> np.ndarray:
    """Unit eigenvectors as rows, by inverse iteration from fixed random starts."""
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    eps, size = np.finfo(float).eps, np.abs(matrix).sum(1).max() or 1.0
    rng, found = np.random.default_rng(0), np.empty((len(values), len(diagonal)))
    for i, value in enumerate(values):
        close = found[:i][np.abs(values[:i] - value) <= CLUSTER_GAP * size]
        shifted = matrix - (value + 4 * (i + 1) * eps * size) * np.eye(len(matrix))  # not singular
        vector = rng.standard_normal(len(matrix))
        for _ in range(steps):
            solved = np.linalg.solve(shifted, vector)
            solved /= np.abs(solved).max()
            for _ in range(2):  # twice is enough to be orthogonal in double precision
                solved -= close.T @ (close @ solved)
            vector = solved / np.linalg.norm(solved)
        found[i] = vector
    return found
