"""Exact global positions and running sums without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no ``partitionBy`` moves every
row to one task, and with a ``partitionBy`` a key that holds a third of the
rows does nearly the same. :func:`ordered_positions` computes the same numbers
in parallel:

1. Range-partition the rows on the report key and the *whole* sort key, so
   that a hot key, or a value shared by many rows, is split by its tie-break.
   The partitions are written to the checkpoint folder once, with their
   number: nothing later depends on sampling the boundaries again.
2. Number and sum the rows inside each partition and report key.
3. Count and sum each partition, add up the partitions before it (a table with
   one row per partition and key) and join these offsets back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.checkpoints import checkpointed


def ordered_positions(
    df: DataFrame,
    order: Sequence[tuple[Column | str, bool]],
    by: Sequence[str] = (),
    value: Column | str | None = None,
    partitions: int | None = None,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add each row's position and running sum within its report key.

    ``order`` lists ``(column, descending)`` pairs; NULLs sort last. Rows
    that tie on every ordering column get distinct positions in an
    unspecified order, so callers add a unique tie-break column when the
    order matters. Adds ``_pos`` (1-based position within ``by``),
    ``_group_n`` (rows of the key) and, when ``value`` is given, ``_running``
    (sum of ``value`` over positions 1.._pos, NULLs skipped) and
    ``_group_total`` (sum over the key).

    ``partitions`` sets the number of range partitions; by default Spark
    decides, from ``spark.sql.shuffle.partitions`` and the measured size.
    ``keep_bucket`` keeps the partition number as ``_bucket``. The rows are
    computed when this function is called, and read twice by Spark's range
    partitioner: pass narrow rows that are cheap to compute.
    """
    if value is not None:
        df = df.withColumn("_value", F.col(value) if isinstance(value, str) else value)
    sort = []
    for c, descending in order:
        c = F.col(c) if isinstance(c, str) else c
        sort.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    keys = [F.col(b).asc_nulls_last() for b in by] + sort
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = checkpointed(ranged.withColumn("_bucket", F.spark_partition_id()))

    inside = Window.partitionBy("_bucket", *by).orderBy(*sort)
    numbered = ranged.withColumn("_local_n", F.row_number().over(inside))
    sizes = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        numbered = numbered.withColumn("_local_sum", F.sum("_value").over(so_far))
        sizes.append(F.sum("_value").alias("_sum"))

    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = [F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before_n"),
               F.sum("_n").over(whole).alias("_group_n")]
    if value is not None:
        offsets += [F.sum("_sum").over(earlier).alias("_before_sum"), F.sum("_sum").over(whole).alias("_group_total")]
    at = ranged.groupBy("_bucket", *by).agg(*sizes).select(
        F.col("_bucket").alias("_at"), *[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)], *offsets)

    same = F.col("_bucket") == F.col("_at")
    for i, b in enumerate(by):
        same = same & F.col(b).eqNullSafe(F.col(f"_by{i}"))
    out = numbered.join(at, same).withColumn("_pos", (F.col("_before_n") + F.col("_local_n")).cast("long"))
    if value is not None:
        out = out.withColumn("_running", F.coalesce(F.col("_before_sum") + F.col("_local_sum"),
                                                    F.col("_before_sum"), F.col("_local_sum")))
    return out.drop("_at", "_local_n", "_local_sum", "_before_n", "_before_sum", "_value",
                    *[f"_by{i}" for i in range(len(by))], *([] if keep_bucket else ["_bucket"]))


def first_rows(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = (), position: str = "position") -> DataFrame:
    """The first ``k`` rows of each report key in ``order``, with their place from 1.

    Either way each task keeps ``k`` rows of a key before anything is shuffled: for one
    key as Spark's top-k, for several as its limit on window groups.
    """
    kept = df if by else df.orderBy(*order).limit(k)
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return kept.withColumn(position, place).filter(F.col(position) <= k)
