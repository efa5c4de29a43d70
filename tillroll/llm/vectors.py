"""Near-duplicate vectors through an inverted multi-index over their halves."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.checkpoints import checkpointed
from tillroll.llm.components import connected_components, star_links
from tillroll.llm.samples import bounded_sample

#: Vectors of each side that one task compares at a time.
SIDE = 2048


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as unit vectors in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codebook(points: np.ndarray, codes: int, turns: int = 10) -> np.ndarray:
    """Centres of ``points`` by k-means, rounded so that borders between them can be told exactly enough."""
    centres = points[np.random.default_rng(6).choice(len(points), codes, replace=False)].copy()
    for _ in range(turns):
        nearest = squares(points, centres).argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = points[nearest == c].mean(axis=0)
    return np.unique(centres.round(4), axis=0)


def squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)


class MultiIndex:
    """Two codebooks, one for each half of a vector; their product is a grid of cells.

    A vector's distance from a cell is at least that from the borders between
    the cell and the others. Every cell that may hold a vector of the least
    similarity is visited, so no link is lost.
    """

    def __init__(self, sample: np.ndarray, codes: int, similarity: float):
        self.half = sample.shape[1] // 2
        self.books = [codebook(half, min(codes, len(sample))) for half in self.halves(sample)]
        # The squared distance of two unit vectors at the least similarity, and room for rounding.
        self.reach = 2 * (1 - similarity) + 1e-6

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        first, second = (squares(h, b).argmin(axis=1) for h, b in zip(self.halves(vectors), self.books))
        return first * len(self.books[1]) + second

    def borders(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, the least squared distance that each vector can have from each code's region."""
        found = []
        for half, book in zip(self.halves(vectors), self.books):
            far = squares(half, book)
            apart = np.sqrt(np.maximum(squares(book, book), 0))
            np.fill_diagonal(apart, np.inf)
            beyond = np.zeros_like(far)
            for code in range(len(book)):
                np.maximum(beyond, (far - far[:, code, None]) / (2 * apart[code]), out=beyond)
            found.append(beyond ** 2)
        return found

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(vector, cell)`` for all cells within reach, each vector's own included."""
        first, second = self.borders(vectors)
        near = first[:, :, None] + second[:, None, :] <= self.reach
        row, a, b = np.nonzero(near)
        return row, a * len(self.books[1]) + b


def near_duplicates(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                    similarity: float = 0.98, sample: int = 20_000, cell_rows: int = 4000) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``rows``.

    Vectors with equal labels and a cosine of ``similarity`` or more are
    linked. ``n_links`` counts a row's links, ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the row that bears it. Equal
    vectors are compared once and counted as often as they occur. NULL labels,
    and vectors that are NULL, empty, zero or hold NULL or non-finite numbers,
    link with nothing. Vectors of different lengths are never linked.

    Codebooks are fitted to about ``sample`` vectors and have one cell for
    about ``cell_rows`` vectors of the most frequent label; every vector is
    indexed and every link is found. Crowded cells are compared in blocks, each
    a group of its own.
    """
    value = F.transform(vector, lambda x: x.cast("double"))
    sound = (F.col(label).isNotNull() & (F.size(vector) > 0)
             & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(value, lambda x: x != 0))
    sound = F.coalesce(sound, F.lit(False))
    keyed = rows.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), sound.alias("sound"))
    keys = [F.when(F.col("sound"), F.xxhash64(F.lit(seed), "label", "vector")).alias(f"k{seed}") for seed in (1, 2)]
    ids = checkpointed(keyed.select("id", *keys))
    nodes = checkpointed(keyed.where("sound").select("*", *keys).groupBy("k1", "k2").agg(
        F.min("id").alias("first"), F.count("*").alias("n"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("node", F.monotonically_increasing_id())
        .withColumn("length", F.size("vector")))

    links = None
    sizes = nodes.groupBy("length", "label").count().groupBy("length").agg(F.max("count"))
    for length, count in sizes.orderBy("length").collect():
        some = nodes.where(F.col("length") == length)
        chosen = bounded_sample(some, "k1", sample).select("vector").toPandas()["vector"]
        chosen = chosen if len(chosen) else some.limit(1).select("vector").toPandas()["vector"]
        index = MultiIndex(unit(chosen), math.ceil(math.sqrt(count / cell_rows)), similarity)
        found = _links(some, index, similarity)
        links = found if links is None else links.union(found)
    if links is None:
        return ids.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                          F.lit(True).alias("kept"))

    links = checkpointed(links)
    counts = links.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("other is not null"), "node", "other")
    linked = nodes.join(groups, "node").select("node", "root", "first")
    lowest = linked.join(linked.groupBy("root").agg(F.min("first").alias("lowest")), "root").select("node", "lowest")
    named = (nodes.join(counts, "node", "left").join(lowest, "node", "left")
             .select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("lowest", "first").alias("component_id")))
    out = ids.join(named, ["k1", "k2"], "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(id).eqNullSafe(F.col("component_id")))


def _links(nodes: DataFrame, index: MultiIndex, similarity: float) -> DataFrame:
    """``(node, links, other)``: link counts with no ``other``, and links enough to connect what is linked."""
    def visit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i in range(0, len(part), 1024):
                some = part.iloc[i:i + 1024]
                vectors = unit(some["vector"])
                row, cell = index.visits(vectors)
                home = index.home(vectors)
                yield some.iloc[row].assign(cell=cell, resident=home[row] == cell)

    kind = nodes.schema["label"].dataType.simpleString()
    element = nodes.schema["vector"].dataType.simpleString()
    visits = nodes.select("node", "label", "vector", "n").mapInPandas(
        visit, f"node long, label {kind}, vector {element}, n long, cell long, resident boolean")
    visits = checkpointed(visits)
    sizes = visits.groupBy("label", "cell").agg(
        F.ceil(F.count_if("resident") / SIDE).alias("across"), F.ceil(F.count("*") / SIDE).alias("down"))
    placed = visits.join(sizes.where("across > 0"), ["label", "cell"])
    turn = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    visitors = placed.withColumn("i", turn("down")).withColumn("j", every("across")).withColumn("resident", F.lit(False))
    residents = placed.where("resident").withColumn("j", turn("across")).withColumn("i", every("down"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        stay = rows["resident"].to_numpy()
        here, there = rows[~stay], rows[stay]
        if here.empty or there.empty:
            return pd.DataFrame({"node": [], "links": [], "other": []})
        x, y = unit(here["vector"]), unit(there["vector"])
        a, b = here["node"].to_numpy(), there["node"].to_numpy()
        one, two = np.nonzero(x @ y.T >= similarity)
        apart = a[one] != b[two]
        one, two = one[apart], two[apart]
        # The resident's count comes from its own visit to the visitor's cell.
        count = np.bincount(one, there["n"].to_numpy()[two], len(a))
        u, v = star_links(a[one], b[two]) if len(one) else (a[:0], a[:0])
        table = pd.DataFrame({"node": np.concatenate([a[count > 0], u]),
                              "links": np.concatenate([count[count > 0], np.zeros(len(u))]).astype(np.int64)})
        table["other"] = pd.array([None] * (len(table) - len(u)) + v.tolist(), dtype="Int64")
        return table

    columns = ["label", "cell", "i", "j", "node", "vector", "n", "resident"]
    return visitors.select(columns).union(residents.select(columns)).groupBy("label", "cell", "i", "j").applyInPandas(
        compare, "node long, links long, other long")
