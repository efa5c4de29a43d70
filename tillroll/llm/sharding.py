"""Shards of nearly equal bytes by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.checkpoints import checkpointed
from tillroll.operators.ranking import ordered_positions


def differencing(sizes: list[int], shards: int) -> np.ndarray:
    """A shard for each size, such that the shards' sums are nearly equal.

    Each size starts as a partial partition with one filled shard. The two
    partial partitions with the largest spread are combined, the fullest
    shard of one with the emptiest of the other, until one is left.
    """
    spread = lambda bins: bins[0][0] - (bins[-1][0] if len(bins) == shards else 0)
    heap = [(-int(s), i, [(int(s), i)]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, at, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        alone = shards - len(b)
        merged = a[:alone] + [(x + y, (m, n)) for (x, m), (y, n) in zip(a[alone:], reversed(b))]
        merged += b[:len(b) - max(0, len(a) - alone)]
        merged.sort(key=itemgetter(0), reverse=True)
        heapq.heappush(heap, (-spread(merged), at, merged))
    shard = np.zeros(len(sizes), np.int32)
    for k, (_, tree) in enumerate(heap[0][2] if heap else []):
        left = [tree]
        while left:
            node = left.pop()
            if isinstance(node, tuple):
                left.extend(node)
            else:
                shard[node] = k
    return shard


def assign_shards(docs: DataFrame, shards: int, text: str = "text", items_per_shard: int = 1000) -> DataFrame:
    """``docs`` with a ``shard`` from 0 to ``shards - 1`` (replacing any such column), equal texts together.

    A document weighs the UTF-8 bytes of its text plus 8. Groups of equal
    texts are never split. Groups that weigh more than one part in
    ``shards x items_per_shard`` of the whole are items of their own; fewer
    than that many exist. The others are bundled by hash into as many items.
    So differencing sees a bounded number of items at any corpus size, in one
    small task, and its result is small enough to broadcast. NULL and empty
    texts are one group. An empty table gives an empty result.
    """
    bundles = shards * items_per_shard
    weighed = docs.select(F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_group"),
                          (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("_size"))
    groups = checkpointed(weighed.groupBy("_group").agg(F.sum("_size").alias("_size")))
    total = groups.agg(F.sum("_size").alias("_total"))
    large = (groups.crossJoin(total).where(F.col("_size") * bundles > F.col("_total"))
             .select("_group", F.lit(True).alias("_large")))
    item = F.struct(F.coalesce("_large", F.lit(False)).alias("large"),
                    F.when(F.col("_large"), F.col("_group")).otherwise(F.pmod("_group", F.lit(bundles))).alias("key"))
    items = (groups.join(F.broadcast(large), "_group", "left").groupBy(item.alias("_item"))
             .agg(F.sum("_size").alias("size")).select("_item.large", "_item.key", "size"))

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if found := list(parts):
            table = pd.concat(found).sort_values(["size", "large", "key"], ascending=[False, True, True])
            yield table[["large", "key"]].assign(shard=differencing(table["size"].tolist(), shards))

    placed = checkpointed(items.repartition(1).mapInPandas(place, "large boolean, key long, shard int"))
    placed = placed.select(F.struct("large", "key").alias("_item"), "shard")
    return (docs.drop("shard").select(F.struct("*").alias("_row"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_group"))
            .join(F.broadcast(large), "_group", "left").withColumn("_item", item)
            .join(F.broadcast(placed), "_item").select("_row.*", "shard"))


def numbered_shards(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every row: its place within its shard.

    Slots count from 0 without gaps in the order of ids, NULL last. The
    checksum is that of the text's UTF-8 bytes, 0 where there are none.
    """
    placed = assign_shards(docs.select(id, text), shards, text).select(
        id, (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"), "shard")
    ranked = ordered_positions(checkpointed(placed), order=[(id, False), ("text_crc32", False)], by=["shard"])
    return ranked.select(id, "size", "text_crc32", "shard", (F.col("_pos") - 1).alias("slot"))
