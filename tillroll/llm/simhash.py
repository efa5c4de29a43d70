"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.functions.checkpoints import checkpointed
from tillroll.llm.components import connected_components

#: Bytes of a fingerprint.
BYTES = 8


def text_fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a whole text's word shingles, as a signed integer.

    ASCII letters are lower-cased and words are split at ASCII white space. A
    text with fewer than ``words`` words is one shingle; one without words
    (NULL, empty, blank) has fingerprint 0. A bit is set if more than half of
    the shingles' XXH64 hashes, repeats included, have it.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) > words else [tokens]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0) > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    """:func:`text_fingerprint` of a column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return of.asNondeterministic()(text)


def byte_families(distance: int) -> list[int]:
    """Masks of byte positions such that close fingerprints agree on all bytes of one.

    At most ``distance`` differing bits leave ``BYTES - distance`` bytes
    equal. Sets one byte smaller are chosen greedily until each possible set of
    equal bytes holds one.
    """
    if not 0 <= distance < BYTES:
        raise ValueError(f"max_distance must be from 0 to {BYTES - 1}")
    equal = BYTES - distance
    left, families = set(combinations(range(BYTES), equal)), []
    while left:
        best = max(combinations(range(BYTES), max(1, equal - 1)), key=lambda c: sum(set(c) <= set(x) for x in left))
        families.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return [int(np.array([255 * (i in c) for i in range(BYTES)], np.uint8).view(np.int64)[0]) for c in families]


def close_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct fingerprints ``fp`` that differ in ``max_distance`` bits or fewer.

    An inverted index lists fingerprints under the values of their bytes at
    fixed positions. Of two fingerprints in one list, the bytes they share
    are counted; pairs with fewer than the bound guarantees are dropped and
    the rest verified bit by bit. Each pair is kept in the first list that
    holds both, so it appears once.
    """
    masks = byte_families(max_distance)
    keys = F.array(*[F.struct(F.lit(i).alias("list"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(masks)])
    index = prints.select("fp", F.explode(keys).alias("key")).select("key.list", "key.bytes", "fp")
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    byte_masks = [int(np.array([255 * (i == j) for i in range(BYTES)], np.uint8).view(np.int64)[0])
                  for j in range(BYTES)]
    shared = reduce(lambda x, y: x + y, [(differ.bitwiseAND(F.lit(m)) == 0).cast("int") for m in byte_masks])
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    return a.join(b, (F.col("a.list") == F.col("b.list")) & (F.col("a.bytes") == F.col("b.bytes"))
                  & (F.col("a.fp") < F.col("b.fp")) & (shared >= BYTES - max_distance)
                  & (F.bit_count(differ) <= max_distance) & (first == F.col("a.list"))
                  ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                    words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id among all documents reachable over
    links of ``max_distance`` differing bits or fewer, the row's own
    included; it is NULL only where no row of the group has an id. Equal
    fingerprints are one node of the graph, so thousands of copies cost one
    link. Texts without words share fingerprint 0 and so one group. Repeated rows give repeated
    results, an empty table an empty one; other columns are not read.
    """
    hashed = checkpointed(docs.select(F.col(id).alias("id"), fingerprint(F.col(text), words).alias("fp")))
    firsts = checkpointed(hashed.groupBy("fp").agg(F.min("id").alias("first")))
    groups = connected_components(close_fingerprints(firsts.select("fp"), max_distance), "a", "b")
    linked = firsts.join(groups.withColumnRenamed("node", "fp"), "fp")
    lowest = linked.groupBy("root").agg(F.min("first").alias("lowest"))
    named = linked.join(lowest, "root").select("fp", "lowest")
    labels = firsts.join(named, "fp", "left").select("fp", F.coalesce("lowest", "first").alias("component_id"))
    return hashed.join(labels, "fp").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_copies(docs: DataFrame, id: str = "doc_id", text: str = "text",
                   words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    All columns stay. Of rows that repeat an id one stays. Rows without an id
    can't stand for a group and all stay.
    """
    found = near_duplicates(docs, id, text, words, max_distance)
    kept = found.where(F.col(id) == F.col("component_id")).groupBy(id).agg(F.count("*").alias("n"))
    single = docs.join(kept.where("n = 1"), id, "left_semi")
    repeated = docs.join(kept.where("n > 1"), id, "left_semi").dropDuplicates([id])
    return single.unionByName(repeated).unionByName(docs.where(F.col(id).isNull()))
