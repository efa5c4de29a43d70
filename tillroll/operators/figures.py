"""Dollar figures in generated narratives, checked against the data that the model was given."""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame

#: A dollar figure: digits, groups of three, decimals, and thousand, million or billion.
FIGURE = re.compile(r"\$([0-9]+(?:,[0-9]{3})*)(?:\.([0-9]+))?([KMB]?)")
_ZEROS = {"": 0, "K": 3, "M": 6, "B": 9}


def json_numbers(text: str | None) -> list[Decimal]:
    """All numbers of a JSON text at any depth, exactly and in rising order; none if it isn't valid JSON."""
    found: list[Decimal] = []

    def refuse(name: str):
        raise ValueError(name)

    keep = lambda digits: found.append(Decimal(digits))
    try:
        json.loads(text or "", parse_int=keep, parse_float=keep, parse_constant=refuse)
    except (ValueError, RecursionError):
        return []
    return sorted(found)


def figures(narrative: str, numbers: list[Decimal]) -> list[tuple[int, str, float, bool]]:
    """``(position, figure, amount, supported)`` for each dollar figure in ``narrative``.

    A figure is supported if one of ``numbers`` (rising) rounds to it: it differs
    by half a unit of the last written digit at most.
    """
    out = []
    for position, match in enumerate(FIGURE.finditer(narrative), 1):
        whole, decimals, unit = match[1].replace(",", ""), match[2] or "", match[3]
        digits, zeros = int(whole + decimals), _ZEROS[unit] - len(decimals)
        least, most = (Decimal(f"{10 * digits + half}e{zeros - 1}") for half in (-5, 5))
        at = bisect_left(numbers, least)
        out.append((position, match[0], float(f"{digits}e{zeros}"), at < len(numbers) and numbers[at] <= most))
    return out


def checked_figures(runs: DataFrame) -> DataFrame:
    """``(run_id, position, report_key, figure, amount, supported)`` for each figure in ``insights``.

    Spark has no exact decimals of any size and no way to list the numbers of a
    JSON text at every depth, so a task reads each run's two texts in Python.
    """
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = [(run, key, *figure) for run, key, text, data in zip(*(rows[c] for c in columns))
                   for figure in figures(text, json_numbers(data))]
            yield pd.DataFrame(out, columns=["run_id", "report_key", "position", "figure", "amount", "supported"])

    columns = ["run_id", "report_key", "insights", "analysis_data_json"]
    return runs.where("insights LIKE '%$%'").select(*columns).mapInPandas(
        check, "run_id bigint, position int, report_key string, figure string, amount double, supported boolean")
