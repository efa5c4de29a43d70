"""K-means over whole-number vectors, with Ptolemy's inequality sparing distance computations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.checkpoints import checkpointed

#: Components beyond this size could overflow a squared distance.
LARGEST = 1 << 27


def squares(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number ``points`` from ``centre``."""
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


class Pivots:
    """Fixed points whose distances bound other distances from below.

    For a point x, a centroid c and two pivots p and q, Ptolemy's inequality
    says that ``d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|``.
    """

    def __init__(self, points: np.ndarray, most: int = 8):
        chosen, far = [0], squares(points, points[0])
        while len(chosen) < most and far.max() > 0:
            chosen.append(int(far.argmax()))
            far = np.minimum(far, squares(points, points[chosen[-1]]))
        self.points = points[chosen]
        between = self.distances(self.points)
        self.pairs = [(p, q, between[p, q]) for p in range(len(chosen)) for q in range(p + 1, min(p + 3, len(chosen)))]

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([squares(points, p) for p in self.points], axis=1).astype(float))

    def bounds(self, far: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Lower bounds of the squared distances between points and ``centres``.

        ``far`` are the points' cached pivot distances. Every product may be off
        by its last digits; the bounds are lowered by more than that.
        """
        near = self.distances(centres)
        best = np.zeros((len(far), len(centres)))
        for p, q, apart in self.pairs:
            one, two = far[:, p, None] * near[:, q], far[:, q, None] * near[:, p]
            np.maximum(best, (np.abs(one - two) - 1e-14 * (one + two)) / apart, out=best)
        return best ** 2 * (1 - 1e-14)


def nearest(points: np.ndarray, far: np.ndarray, centres: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``centres`` for each point, the first of equally near ones, and its squared distance.

    The centre with the smallest bound is measured first. Of the others, only those
    whose bound doesn't exceed that distance are measured.
    """
    bounds = pivots.bounds(far, centres)
    first = bounds.argmin(axis=1)
    apart = points - centres[first]
    best = np.einsum("ij,ij->i", apart, apart)
    found = np.where(bounds <= best[:, None], 0, np.iinfo(np.int64).max)
    for c, centre in enumerate(centres):
        rows = np.flatnonzero(found[:, c] == 0)
        found[rows, c] = squares(points[rows], centre)
    cluster = found.argmin(axis=1)
    return cluster, found[np.arange(len(found)), cluster]


def whole_vectors(rows: DataFrame, id: str, vector: str, length: int, scale: int) -> DataFrame:
    """``(id, point)`` with ``floor(scale * component)`` for vectors of ``length`` finite components.

    Other vectors are left out, and so are those with a scaled component of
    more than ``LARGEST`` in size.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    sound = (F.size(vector) == length) & F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    return rows.where(sound).select(F.col(id).alias("id"), F.transform(scaled, lambda x: F.floor(x)).alias("point"))


def smallest_hashes(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` points whose id, as text after ``seed`` and a colon, has the smallest SHA-256."""
    key: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    found = points.orderBy(key, "point").limit(count).select("point").collect()
    return np.array([r["point"] for r in found], np.int64)


def clustered(points: DataFrame, centres: np.ndarray, rounds: int) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid)`` for every row of ``points``.

    ``points`` is as :func:`whole_vectors` gives it, and ``centres`` are the
    first centroids. A round assigns every point to its nearest centroid (the
    first of equally near ones), then moves each centroid to the rounded-down
    mean of its points; one without points stays. Points are assigned once more
    at the end. All sums and distances are whole numbers, so the result doesn't
    depend on how rows are spread. Without rows or centroids, the result is empty.

    The points and their pivot distances are written once. A round sends back
    one sum per centroid and component, whatever the number of points.
    """
    kind = points.schema["id"].dataType.simpleString()
    if not len(centres):
        return points.sparkSession.createDataFrame(
            [], f"id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    pivots = Pivots(centres)

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            if len(rows):
                yield rows.assign(far=list(pivots.distances(np.stack(rows["point"]))))

    def assign(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = np.stack(rows["point"])
        return table, *nearest(table, np.stack(rows["far"]), centres, pivots)

    def add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for rows in parts:
            if len(rows):
                table, cluster, _ = assign(rows)
                for c in np.unique(cluster):
                    sums[c] += table[cluster == c].sum(axis=0)
                counts += np.bincount(cluster, minlength=len(centres))
        yield pd.DataFrame({"cluster": np.arange(len(centres)), "n": counts, "sums": list(sums)})[counts > 0]

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            if len(rows):
                _, cluster, distance = assign(rows)
                yield pd.DataFrame({"id": rows["id"], "cluster": cluster, "distance": distance})

    cached = checkpointed(points.mapInPandas(measure, f"id {kind}, point array<long>, far array<double>"))
    for _ in range(rounds):
        parts = cached.select("point", "far").mapInPandas(add_up, "cluster int, n long, sums array<long>")
        sums = (parts.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
                .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("sum")))
        centres = centres.copy()
        for r in sums.collect():
            centres[r["cluster"], r["at"]] = int(r["sum"]) // r["n"]

    placed = checkpointed(cached.select("id", "point", "far").mapInPandas(place, f"id {kind}, cluster int, distance long"))
    sizes = placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    total = sum(r["inertia"] for r in sizes)
    facts = points.sparkSession.createDataFrame(
        [(r["cluster"], r["inertia"], total, centres[r["cluster"]].tolist()) for r in sizes],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(facts), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
