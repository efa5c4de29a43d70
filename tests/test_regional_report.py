"""The regional report holds what each analysis gives for the region's rows alone."""

import json

import pytest
from pyspark.sql import functions as F
from tables import norm

from tillroll.operators import customers as C
from tillroll.operators import sales as S
from tillroll.plans import regional_reports as RR



@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_each_region_as_if_alone(spark, folder, request):
    data = request.getfixturevalue(folder)
    report = {}
    for r in sorted(RR.regional_analysis_report(spark, data).collect(), key=lambda r: r.position):
        report.setdefault((r.region, r.analysis), []).append((r.position, json.loads(r.content)))
    sales, members = RR.sales_with_region(spark, data).cache(), RR.members_with_region(spark, data).cache()
    regions = [r.region for r in sales.select("region").distinct().limit(2).collect()]
    for region in regions:
        s, m = sales.where(F.col("region") == region), members.where(F.col("region") == region)
        bands = (RR.REGIONAL_BANDS, RR.REGIONAL_REST)
        alone = {"store_extremes": S.store_extremes(s), "peak_periods": S.peak_periods(s), "top_customers": C.top_customers(m),
                 "category_spend_by_tier": C.category_spend_by_tier(m), "home_store_value": C.home_store_value(m),
                 "activity_status": C.activity_status(m, "2025-11-30", (), *bands)}
        for name, rows in alone.items():
            found = report[region, name]
            assert [p for p, _ in found] == list(range(1, len(found) + 1))
            got = [tuple(norm(v, 4) for v in row.values()) for _, row in found]
            want = [tuple(norm(v, 4) for v in r) for r in rows.collect()]
            if name in ("store_extremes", "activity_status"):  # no stated order of their own
                got, want = sorted(got, key=str), sorted(want, key=str)
            assert got == want, (region, name)
    labels = [row["activity_status"] for _, row in report[regions[0], "activity_status"]]
    assert labels == [b for _, b in RR.REGIONAL_BANDS if b in labels] + [RR.REGIONAL_REST] * (RR.REGIONAL_REST in labels)
    sides = [row["side"] for _, row in report[regions[0], "store_extremes"]]
    assert sides == sorted(sides, reverse=True)
