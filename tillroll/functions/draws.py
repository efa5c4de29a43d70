"""Repeatable random draws keyed by seed, draw name and row key.

``rand(seed)`` depends on how rows are split into partitions, so a rerun on
a different cluster would give different tables. Here every draw is a pure
function of ``(seed, draw name, key)`` computed with Spark's built-in
``xxhash64``: the same parameters give the same rows on 1 or 1,000 executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, draw: str, *key: Column) -> Column:
    """A draw from U(0, 1), open at both ends."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(draw), *key)
    top53 = F.shiftrightunsigned(h, 11).cast("double")
    return (top53 + F.lit(0.5)) / F.lit(_TWO_53)


def uniform_between(lo: float, hi: float, seed: int, draw: str, *key: Column) -> Column:
    return F.lit(float(lo)) + (F.lit(float(hi)) - F.lit(float(lo))) * uniform(seed, draw, *key)


def uniform_int(lo: int, hi: int, seed: int, draw: str, *key: Column) -> Column:
    """An integer drawn uniformly from ``lo..hi`` inclusive."""
    span = hi - lo + 1
    return (F.lit(lo) + F.floor(uniform(seed, draw, *key) * F.lit(span))).cast("long")


def normal(mean: float, sd: float, seed: int, draw: str, *key: Column) -> Column:
    """A normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, draw + ":u1", *key)
    u2 = uniform(seed, draw + ":u2", *key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(float(mean)) + F.lit(float(sd)) * z
