"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.checkpoints import checkpointed


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every linked node: ``root`` is the smallest node reachable.

    Large-star and small-star steps alternate until nothing changes: each
    node hangs its larger neighbours, then its smaller ones, on the smallest
    neighbour it has. The number of edges never grows and the number of
    rounds grows with the logarithm of the longest path. Minima are
    pre-aggregated and joined back, so a node with millions of neighbours is
    no group in any task. Repeated links, self-links and links with a NULL end
    change nothing.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return checkpointed(pairs.where("u > v").distinct())

    def state(edges: DataFrame):
        return edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()

    edges = tidy(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull()))
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = tidy(small.union(low.select("u", F.col("m").alias("v"))))
        before, now = now, state(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the pairs ``a[i]``-``b[i]`` connect.

    A task that finds many links inside one dense group returns one link per
    member instead, each to the smallest member.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]
