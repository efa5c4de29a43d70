"""The report charts as PNG images: their values, and a small drawing routine for bars and text.

A chart is a list of bars from top to bottom, each with its label and its
value in figures, so an image shows every value however many there are.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.files import write_file
from tillroll.operators import customers as C
from tillroll.operators import sales as S

#: A dot-matrix font of 5 by 7 dots: five columns for each character, their lowest bit on top.
GLYPHS = {
    "0": "3e5149453e", "1": "00427f4000", "2": "4261514946", "3": "2141454b31", "4": "1814127f10", "5": "2745454539",
    "6": "3c4a494930", "7": "0171090503", "8": "3649494936", "9": "064949291e", "A": "7e1111117e", "B": "7f49494936",
    "C": "3e41414122", "D": "7f4141221c", "E": "7f49494941", "F": "7f09090901", "G": "3e4149497a", "H": "7f0808087f",
    "I": "00417f4100", "J": "2040413f01", "K": "7f08142241", "L": "7f40404040", "M": "7f020c027f", "N": "7f0408107f",
    "O": "3e4141413e", "P": "7f09090906", "Q": "3e4151215e", "R": "7f09192946", "S": "4649494931", "T": "01017f0101",
    "U": "3f4040403f", "V": "1f2040201f", "W": "3f4038403f", "X": "6314081463", "Y": "0708700807", "Z": "6151494543",
    "-": "0808080808", "+": "08083e0808", ".": "0060600000", ",": "0050300000", "%": "2313086462", "&": "3649552250",
    "(": "001c224100", ")": "0041221c00", "/": "2010080402", " ": "0000000000", ":": "0036360000",
}
INK, BAR, PAPER = (51, 51, 51), (76, 120, 168), (255, 255, 255)
LINE, LABELS, BARS, VALUES = 12, 200, 400, 100


def _write(image: np.ndarray, top: int, left: int, text: str, most: int) -> None:
    """Draw the first ``most`` pixels of ``text``; characters that the font lacks are a box."""
    columns = b"".join(bytes.fromhex(GLYPHS.get(c, "7f4141417f")) + b"\0" for c in text.upper())[:most]
    dots = np.unpackbits(np.frombuffer(columns, np.uint8)[None], axis=0, bitorder="little")[:7].astype(bool)
    image[top:top + 7, left:left + len(columns)][dots] = INK


def png(pixels: np.ndarray) -> bytes:
    """``(height, width, 3)`` bytes as a PNG file."""
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    height, width, _ = pixels.shape
    lines = np.hstack([np.zeros((height, 1), np.uint8), pixels.reshape(height, -1)])  # each line starts with its filter, none
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(lines.tobytes())) + chunk(b"IEND", b""))


def bar_chart(title: str, bars: Sequence[tuple[str, str | None, float | None]]) -> bytes:
    """A PNG of ``(series, label, value)`` bars; each series has a scale of its own, and a value below zero no bar."""
    image = np.full((LINE * (len(bars) + 3), LABELS + BARS + VALUES, 3), PAPER, np.uint8)
    _write(image, 6, 8, title, LABELS + BARS)
    largest: dict[str, float] = {}
    for series, _, value in bars:
        largest[series] = max(largest.get(series, 0.0), value or 0.0)
    for i, (series, label, value) in enumerate(bars):
        top = LINE * (i + 2)
        name = "none" if label is None else label
        _write(image, top + 2, 8, name if len(largest) == 1 else f"{name}: {series}", LABELS - 16)
        length = round((BARS - 10) * max(value or 0.0, 0.0) / (largest[series] or 1.0))
        image[top + 1:top + LINE - 1, LABELS:LABELS + length] = BAR
        _write(image, top + 2, LABELS + length + 6, "no value" if value is None else f"{value:,.2f}", VALUES)
    return png(image)


def chart_values(sales: DataFrame, members: DataFrame, as_of, by: Sequence[str] = ("report_key",)) -> DataFrame:
    """``(*by, file_name, series, label, value, place)`` for every value of the seven report charts.

    Money is in millions. ``place`` orders the bars of a chart.
    """
    def rows(df: DataFrame, chart: str, label: str, value: Column, place: Column, series: str = "value") -> DataFrame:
        return df.select(*by, F.lit(chart).alias("file_name"), F.lit(series).alias("series"), F.col(label).cast("string").alias("label"),
                         value.cast("double").alias("value"), place.cast("double").alias("place"))

    months = (sales.groupBy(*by, F.date_format("month", "yyyy-MM").alias("period")).agg(F.sum("revenue").alias("revenue")))
    tiers, largest_first = C.tier_summary(members, by=by), lambda c: -F.coalesce(F.col(c), F.lit(0.0))
    parts = [
        rows(months, "01_monthly_revenue.png", "period", F.col("revenue") / 1e6, F.translate("period", "-", "")),
        rows(S.category_performance(sales, by=by), "02_category_revenue.png", "category", F.col("total_revenue") / 1e6,
             largest_first("total_revenue")),
        rows(tiers, "03_membership_tiers.png", "membership_tier", F.col("customer_count"), largest_first("total_spend"), "customers"),
        rows(tiers, "03_membership_tiers.png", "membership_tier", F.col("total_spend") / 1e6, largest_first("total_spend"), "spend"),
        rows(C.activity_status(members, as_of, by=by), "04_customer_activity.png", "activity_status", F.col("customers"),
             F.substring("activity_status", 1, 1)),
        rows(S.store_performance(sales, by=by), "05_store_performance.png", "store_id", F.col("total_revenue") / 1e6,
             largest_first("total_revenue")),
        rows(C.pareto_percents(members, by=by), "06_revenue_concentration.png", "pct", F.col("cum_spend_pct"), F.col("pct")),
        rows(S.seasonality_index(sales, by=by), "07_seasonality.png", "month_num", F.col("seasonality_index"), F.col("month_num")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def draw_charts(values: DataFrame, titles: dict[str, str], folder: str) -> DataFrame:
    """Draw each chart of each report key to ``reports/<report_key>/<file_name>`` in ``folder``.

    The tasks write the images themselves. One chart's values are together in
    one task: months, categories, tiers, bands, percents or the stores of its
    key. Returns ``(asset_path, report_key, file_name, size_bytes)``; the
    images are drawn when it is computed.
    """
    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        key, name = rows["report_key"].iloc[0], rows["file_name"].iloc[0]
        rows = rows.sort_values(["series", "place", "label"])
        values = rows["value"].astype(object).where(rows["value"].notna(), None)
        image = bar_chart(f"{titles[name]} - {key}", list(zip(rows["series"], rows["label"], values)))
        path = f"reports/{key}/{name}"
        write_file(folder, path, image)
        return pd.DataFrame([(path, key, name, len(image))], columns=["asset_path", "report_key", "file_name", "size_bytes"])

    return values.groupBy("report_key", "file_name").applyInPandas(
        draw, "asset_path string, report_key string, file_name string, size_bytes long")
