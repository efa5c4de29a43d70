"""Column-level helpers: rounding, ratios, repeatable draws and JSON fields."""

from tillroll.functions.checkpoints import checkpointed
from tillroll.functions.draws import normal, uniform, uniform_between, uniform_int
from tillroll.functions.exprs import (
    as_date,
    days_idle,
    pct,
    ratio,
    round_half_up,
    to_py_date,
    total_over,
)
from tillroll.functions.jsonfields import json_string_field

__all__ = [
    "as_date",
    "checkpointed",
    "days_idle",
    "json_string_field",
    "normal",
    "pct",
    "ratio",
    "round_half_up",
    "to_py_date",
    "total_over",
    "uniform",
    "uniform_between",
    "uniform_int",
]
