"""The report charts: their values against the analyses, and the drawn images read back."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import charts
from tillroll.operators import customers as C
from tillroll.operators import sales as S
from tillroll.plans import reporting_jobs
from tillroll.sources.tables import TableStore


def pixels(image: bytes) -> np.ndarray:
    """The pixels of a PNG file without line filters; every chunk's checksum must fit."""
    assert image[:8] == b"\x89PNG\r\n\x1a\n"
    at, found = 8, {}
    while at < len(image):
        size, kind = struct.unpack(">I4s", image[at:at + 8])
        data = image[at + 8:at + 8 + size]
        assert struct.unpack(">I", image[at + 8 + size:at + 12 + size])[0] == zlib.crc32(kind + data)
        found[kind], at = data, at + 12 + size
    width, height, *kind = struct.unpack(">IIBBBBB", found[b"IHDR"])
    assert kind == [8, 2, 0, 0, 0] and b"IEND" in found
    lines = np.frombuffer(zlib.decompress(found[b"IDAT"]), np.uint8).reshape(height, 1 + 3 * width)
    assert not lines[:, 0].any()
    return lines[:, 1:].reshape(height, width, 3)


def test_bars_have_the_length_of_their_values():
    bars = [("value", "a", 10.0), ("value", "b", 5.0), ("value", None, None), ("value", "ü", -3.0), ("value", "d" * 99, 0.0)]
    image = pixels(charts.bar_chart("Title", bars))
    lengths = [(image[charts.LINE * (i + 2) + 5] == charts.BAR).all(axis=1).sum() for i in range(len(bars))]
    assert lengths == [charts.BARS - 10, (charts.BARS - 10) // 2, 0, 0, 0]
    assert all((image[charts.LINE * (i + 2):charts.LINE * (i + 3)] == charts.INK).all(axis=2).any() for i in range(len(bars)))
    two = pixels(charts.bar_chart("", [("customers", "x", 4.0), ("spend", "x", 0.1)]))
    assert [(two[charts.LINE * i + 5] == charts.BAR).all(axis=1).sum() for i in (2, 3)] == [charts.BARS - 10] * 2


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_charts_of_the_company_and_each_region(spark, folder, request, scratch):
    data = request.getfixturevalue(folder)
    tables = TableStore(spark, data)
    rows = reporting_jobs.draw_report_charts(spark, data, scratch).collect()
    assert len({tuple(r)[:4] for r in rows}) == len(rows)
    regions = {r.region for r in tables.read("store_directory").select("region").collect()}
    charted = {(r.report_key, r.file_name) for r in rows}
    assert {k for k, _ in charted} == regions | {"all"}
    drawn = {(f.parent.name, f.name): f for f in Path(scratch, "reports").glob("*/*.png")}
    assert drawn.keys() == charted
    for key, file in drawn.items():
        count = sum((r.report_key, r.file_name) == key for r in rows)
        assert pixels(file.read_bytes()).shape[0] == charts.LINE * (count + 3)

    sales, members = tables.read("store_month_sales"), tables.read("member_profiles")
    region = sorted(regions)[0]
    inside = tables.read("store_directory").where(F.col("region") == region)
    for key, s, m in (("all", sales, members), (region, sales.join(inside, "store_id", "left_semi"),
                                                members.join(inside, F.col("home_club_id") == F.col("store_id"), "left_semi"))):
        chart = lambda name, series="value": {r.label: r.value for r in rows if (r.report_key, r.file_name, r.series) == (key, name, series)}
        near = lambda found, want: found.keys() == want.keys() and all(
            found[k] == want[k] or found[k] == pytest.approx(want[k], rel=1e-9) for k in want)
        assert near(chart("02_category_revenue.png"), {r.category: r.total_revenue / 1e6 for r in S.category_performance(s).collect()})
        assert near(chart("07_seasonality.png"), {str(r.month_num): r.seasonality_index for r in S.seasonality_index(s).collect()})
        assert near(chart("03_membership_tiers.png", "customers"), {r.membership_tier: r.customer_count for r in C.tier_summary(m).collect()})
        curve = sorted(C.pareto_curve(m).collect(), key=lambda r: r["rank"])
        assert near(chart("06_revenue_concentration.png"),
                    {str(p): curve[-(-len(curve) * p // 100) - 1].cum_spend_pct for p in range(1, 101)})
