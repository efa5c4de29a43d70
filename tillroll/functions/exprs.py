"""Column expressions shared by the analytics operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so every expression stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def to_py_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def round_half_up(col: Column | str, digits: int) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    Spark's ``round`` applies HALF_UP to the decimal text of a double, so
    2.675 becomes 2.68 as a person reading the number expects.
    """
    return F.round(F.col(col) if isinstance(col, str) else col, digits)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """``num x 100 / den``, NULL when the denominator is zero or NULL."""
    return F.when(den != 0, num.cast("double") * 100.0 / den.cast("double"))


def total_over(col: Column | str, by: Sequence[str] = ()) -> Column:
    """Sum of ``col`` over all rows of the same report key.

    Used only on already-aggregated rows (one per band, tier or category),
    whose count does not grow with the data.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).over(Window.partitionBy(*[F.col(b) for b in by]))


def days_idle(as_of, last_visit: str = "last_visit_date") -> Column:
    """Days from ``last_visit`` to ``as_of``; negative for a future visit."""
    return F.datediff(as_date(as_of), F.col(last_visit))
