"""Bounded samples of labelled rows for fitting models, and repeatable folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, size: int, seed: int = 11) -> DataFrame:
    """About ``size`` rows of ``rows`` (all, if there are fewer), chosen by a hash of ``key``.

    The same keys are chosen on every run. Only ``key`` decides, so the
    sample can be drawn from a narrow table before wide columns are read.
    """
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_STEPS)) < int(share * _STEPS))


def sample_of_each(rows: DataFrame, key: str, group: str, size: int, least: int = 20) -> DataFrame:
    """About ``size`` rows of ``rows``, chosen by a hash of ``key``, with room for every value of ``group``.

    Frequent values give equally many rows and rare ones all they have. No value
    gives fewer than about ``least`` rows of those it has, even if that makes more
    than ``size``. Rows whose ``group`` is NULL are left out.
    """
    counts = rows.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("_group")).count().collect()
    left, quota = size, float(size)
    for i, count in enumerate(sorted(r["count"] for r in counts)):
        quota = left / (len(counts) - i)
        if count > quota:
            break
        left -= count
    shares = rows.sparkSession.createDataFrame(
        [(r["_group"], int(min(1.0, max(quota, least) / r["count"]) * _STEPS)) for r in counts],
        f"_group {rows.schema[group].dataType.simpleString()}, _share long")
    chosen = F.pmod(F.xxhash64(F.lit(11), rows[key]), F.lit(_STEPS)) < shares["_share"]
    return rows.join(F.broadcast(shares), (rows[group] == shares["_group"]) & chosen, "left_semi")


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from 0: the CRC-32 of its key as text, modulo ``folds``; -1 for a NULL key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(-1))
