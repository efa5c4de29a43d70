"""Whitening of vectors by a spectral divide-and-conquer of their covariance."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.checkpoints import checkpointed

_EPS = np.finfo(float).eps


def polar(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by the QR-based dynamically weighted Halley iteration.

    It has the matrix's eigenvectors, and its eigenvalues are the signs of the matrix's.
    """
    x, low = matrix / np.linalg.norm(matrix), _EPS
    for _ in range(12):
        square = low * low
        d = (4 * (1 - square) / square ** 2) ** (1 / 3)
        root = math.sqrt(1 + d)
        a = root + math.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(len(x))]))
        new = b / c * x + (a - b / c) / math.sqrt(c) * q[:len(x)] @ q[len(x):].T
        new, old = (new + new.T) / 2, x
        x, low = new, min(1.0, low * (a + b * square) / (1 + c * square))
        if 1 - low < 10 * _EPS and np.linalg.norm(x - old) < 1e-10:
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the subspaces with eigenvalues above and below some value between them.

    The mean eigenvalue lies between them unless all are equal. Where it is an
    eigenvalue itself, the polar factor isn't orthogonal and another value is tried.
    """
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / math.sqrt(size)
    draw = np.random.default_rng(3).standard_normal((size, size))
    for step in (0, 0.05, -0.05, 0.13, -0.13, 0.29, -0.29, 0.43, -0.43):
        sign = polar(matrix - (mean + step * spread) * np.eye(size))
        above = round((np.trace(sign) + size) / 2)
        if 0 < above < size and np.linalg.norm(sign @ sign - np.eye(size)) < 1e-9 * size:
            projector = (sign + np.eye(size)) / 2
            basis, _ = np.linalg.qr(projector @ draw[:, :above])
            basis, _ = np.linalg.qr(projector @ basis, mode="complete")
            return basis[:, :above], basis[:, above:]
    raise ArithmeticError("no value parts the spectrum")


def components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Spectral projectors split the space into two invariant subspaces, and
    these again, until the matrix is diagonal within each.
    """
    floor = _EPS * len(matrix) * np.linalg.norm(matrix)

    def solve(part: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        values = np.diag(part)
        if np.linalg.norm(part - np.diag(values)) <= floor:
            order = np.argsort(-values, kind="stable")[:most]
            return values[order], np.eye(len(part))[:, order]
        found = [np.zeros(0)], [np.zeros((len(part), 0))]
        for basis in _split(part):
            if most > 0:
                inner = basis.T @ part @ basis
                values, vectors = solve((inner + inner.T) / 2, most)
                found[0].append(values)
                found[1].append(basis @ vectors)
                most -= len(values)
        return np.concatenate(found[0]), np.concatenate(found[1], axis=1)

    return solve(matrix, most)


def _added_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of ``part``, which turns a block of vectors into an array of ``kind``.

    Each task adds up its own rows, 16 tasks add up what those found, and the
    driver adds the last 16 sums.
    """
    def add(column: str, part: Callable[[np.ndarray], np.ndarray]) -> Callable:
        def run(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for block in blocks:
                if len(block):
                    found = part(np.stack(block[column])).ravel()
                    total = found if total is None else total + found
            if total is not None:
                yield pd.DataFrame({"sums": [total]})
        return run

    schema = f"sums array<{kind}>"
    by_task = rows.select("x").mapInPandas(add("x", part), schema)
    found = by_task.repartition(16).mapInPandas(add("sums", lambda sums: sums.sum(axis=0)), schema).collect()
    return np.sum([np.array(r["sums"], object if kind == "long" else float) for r in found], axis=0)


def whitened(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", most: int = 16, scale: int = 64,
             offset: int = 1_000_000) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` per row and component.

    Vectors are taken as whole numbers ``x = floor(scale * entry) + offset``.
    The covariance is that of the different ``x``, ``n`` of them, each counted
    once. ``whitened`` is a vector's centred position along a component, in
    standard deviations, and ``explained`` the component's share of all variance.
    ``deviation`` is the squared distance of ``n * x`` from the sum of all
    different ``x``, exactly (NULL where a long can't hold it).
    ``identity_error`` is how far the covariance of the whitened vectors is from
    the identity at most.

    Vectors that are NULL, empty or hold NULL or non-finite entries (or scaled
    ones of 2 ** 31 or more) are left out, and so are those of another length than most. Components without
    variance are left out too, so an empty table or one with equal vectors
    only gives no rows. The covariance must fit into memory: its size
    depends on the vectors' length alone.
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * scale)
    sound = (F.size(vector) > 0) & F.forall(scaled, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0 ** 31))
    given = rows.where(sound).select(F.col(id).alias("id"), F.transform(scaled, lambda c: F.floor(c) + offset).alias("x"))
    kind = rows.schema[id].dataType.simpleString()
    schema = (f"id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")

    fit = checkpointed(given.select("x").distinct())
    sizes = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if sizes is None:
        return rows.sparkSession.createDataFrame([], schema)
    length, n = sizes
    fit, given = (d.where(F.size("x") == length) for d in (fit, given))
    # The sum of all x is n * whole + rest, so that differences from it stay small and exact.
    sums = _added_up(fit, lambda x: x.sum(axis=0), "long")
    whole, rest = (np.array([f(int(s), n) for s in sums], np.int64) for f in (int.__floordiv__, int.__mod__))
    centred = lambda x: (x - whole) - rest / n

    def products(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = _added_up(fit, products, "double").reshape(length, length) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors = components(covariance, most)
    kept = values > _EPS * length * np.trace(covariance)
    if not kept.any():
        return rows.sparkSession.createDataFrame([], schema)
    values, weights = values[kept], vectors[:, kept] / np.sqrt(values[kept])
    explained = values / np.trace(covariance)
    check = _added_up(fit, lambda x: (centred(x) @ weights).T @ (centred(x) @ weights), "double") / n
    error = float(np.abs(check.reshape(len(values), -1) - np.eye(len(values))).max())

    def deviation(x: np.ndarray) -> pd.Series:
        apart = (x - whole).astype(object) * n - rest if float(np.abs(x - whole).max() + 1) ** 2 * n * n * length > 2 ** 62 \
            else (x - whole) * n - rest
        return pd.Series([int(s) if s < 2 ** 63 else None for s in (apart * apart).sum(axis=1)], dtype="Int64")

    def project(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in parts:
            if len(block):
                x, many = np.stack(block["x"]), len(values)
                yield pd.DataFrame({
                    "id": block["id"].repeat(many).array, "component": np.tile(np.arange(1, many + 1), len(x)), "n": n,
                    "deviation": deviation(x).repeat(many).array, "whitened": (centred(x) @ weights).ravel(),
                    "explained": np.tile(explained, len(x)), "identity_error": error})

    return given.mapInPandas(project, schema)
