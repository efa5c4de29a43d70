"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.checkpoints import checkpointed
from tillroll.operators.ranking import ordered_positions

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(docs: DataFrame, source: str = "source", weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``(source, weight)``: the distinct sources by code point, NULL last, weighted in turn."""
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return docs.select(source).distinct().withColumn(
        "weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (turn % len(weights) + 1).cast("int")))


def source_targets(totals: DataFrame, repeats: int = 3) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: each source's share of all words.

    Shares follow the weights but stop at ``repeats`` times the source's
    size; what is cut off goes to the other sources by weight, until none is
    above. Sources are taken in the order in which a rising common level
    reaches their limits. There is one row per source.
    """
    limit = F.col("source_size") * repeats
    reached = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = reached.rowsBetween(Window.unboundedPreceding, -1), reached.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    leveled = totals.withColumn("_level", level)
    top = F.max(F.when(limit / F.col("weight") >= F.col("_level"), F.col("_level"))).over(everything)
    return leveled.withColumn("target", F.least(limit.cast("double"), top * F.col("weight"))).drop("_level")


def mix(docs: DataFrame, weights: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
        repeats: int = 3, seed: int = 7) -> DataFrame:
    """How often each document enters a mix of sources with the given weights.

    Every source queues its documents in a shuffled order that depends only on
    ``seed``, the id and the text, up to ``repeats`` times over. A copy's
    virtual finish time is the source's words up to its end, divided by the
    source's weight. All copies are sorted by that time over the whole corpus,
    and the mix ends where its words reach those of the corpus.

    ``weights`` has one positive ``weight`` per ``source``; a source that it
    lacks takes no part. Gives one row per document: the id, ``source``,
    ``size`` (words; 0 for a NULL or blank text), ``source_size``, ``weight``,
    ``target``, ``copies`` (0 to ``repeats``) and ``taken`` (size x copies). A
    NULL source is a source like any other. Rows that repeat an id and text
    tie and are taken together.
    """
    sized = checkpointed(docs.select(
        F.col(id).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id), F.col(text)).alias("_turn")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights.select(F.col(source).alias("_source"), "weight")
    totals = totals.join(weighted, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    shares = source_targets(totals, repeats).withColumnRenamed("source", "_source")

    queued = ordered_positions(sized, order=[("_turn", False), ("id", False)], by=["source"], value="size")
    queued = (queued.join(shares, F.col("source").eqNullSafe(F.col("_source")))
              .drop("_source", "_pos", "_group_n", "_group_total"))
    finish = lambda again: (again * F.col("source_size") + F.col("_running")) / F.col("weight")

    copies = queued.select("id", "_turn", "size", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("again"),
                           "source_size", "_running", "weight")
    copies = copies.select("id", "_turn", "size", "again", finish(F.col("again")).alias("finish"))
    order = ["finish", "_turn", "id", "again"]
    timed = ordered_positions(copies, order=[(c, False) for c in order], value="size")
    last = (timed.where(F.col("_running") * repeats <= F.col("_group_total"))
            .agg(F.max(F.struct(*order)).alias("_last")))

    entered = [(F.struct(finish(F.lit(k)).alias("finish"), "_turn", "id", F.lit(k).alias("again"))
                <= F.col("_last")).cast("int") for k in range(repeats)]
    taken = queued.crossJoin(last).withColumn("copies", F.coalesce(sum(entered, F.lit(0)), F.lit(0)))
    return taken.select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "weight", "target",
                        "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame, id: str = "doc_id", text: str = "text",
                    source: str = "source", repeats: int = 3) -> DataFrame:
    """``docs`` as the mix holds them: each row as many times as :func:`mix` takes it.

    All columns stay. Rows without an id are treated by the highest count of such rows.
    """
    counts = (mix(docs, weights, id, text, source, repeats)
              .groupBy(F.col(id).alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0"))
    return (docs.select(F.struct("*").alias("_row"))
            .join(counts, F.col("_row")[id].eqNullSafe(F.col("_id")))
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select("_row.*"))
