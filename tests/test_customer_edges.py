"""Band edges, NULL dates, ties and concentration edge cases on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import customers as C

AS_OF = dt.date(2025, 11, 30)
SCHEMA = ("customer_id string, first_name string, last_name string, membership_tier string, "
          "home_club_id bigint, member_since date, lifetime_spend double, total_visits bigint, "
          "avg_basket_size double, last_visit_date date")


def _cust(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _member(i, idle=None, tenure_days=400, spend=100.0, tier="Club", store=1):
    last = None if idle is None else AS_OF - dt.timedelta(days=idle)
    return (f"C{i:04d}", "Ann", "Lee", tier, store, AS_OF - dt.timedelta(days=tenure_days), spend, 10, 10.0, last)


def test_activity_band_edges(spark):
    idles = [-1, 30, 31, 60, 61, 90, 91, None]
    df = _cust(spark, [_member(i, idle=d) for i, d in enumerate(idles)])
    got = {r.activity_status: r.customers for r in C.activity_status(df, AS_OF).collect()}
    assert got == {"1-Active (0-30 days)": 2, "2-Recent (31-60 days)": 2,
                   "3-At Risk (61-90 days)": 2, "4-Churning (90+ days)": 2}


def test_tenure_band_edges(spark):
    days = [364, 365, 1094, 1095, 3650]
    df = _cust(spark, [_member(i, idle=1, tenure_days=d) for i, d in enumerate(days)])
    out = C.tenure_cohorts(df, AS_OF).collect()
    assert [(r.tenure_bucket, r.customers) for r in out] == [
        ("< 1 year", 1), ("1-3 years", 2), ("3-5 years", 1), ("10+ years", 1)]


def test_high_value_at_risk_bounds_are_strict(spark):
    rows = [_member(1, idle=60, spend=50000.0), _member(2, idle=100, spend=30000.0),
            _member(3, idle=61, spend=30000.01), _member(4, idle=None, spend=90000.0)]
    out = C.high_value_at_risk(_cust(spark, rows), AS_OF).collect()
    assert [(r.customer_id, r.days_since_visit) for r in out] == [("C0003", 61)]


def test_concentration_with_equal_spend(spark):
    df = _cust(spark, [_member(i, idle=1, spend=50.0) for i in range(100)])
    out = C.revenue_concentration(df, partitions=7).collect()
    assert [(r.segment, r.customers) for r in out] == [
        ("Top 1%", 1), ("Top 5%", 4), ("Top 10%", 5), ("Top 20%", 10), ("Bottom 80%", 80)]
    assert sum(r.pct_of_total for r in out) == 100.0


def test_concentration_small_population_has_no_top_1(spark):
    df = _cust(spark, [_member(i, idle=1, spend=float(i)) for i in range(50)] + [_member(99, spend=None)])
    segs = [r.segment for r in C.revenue_concentration(df).collect()]
    assert "Top 1%" not in segs


def test_pareto_points_one_past_the_cut(spark):
    df = _cust(spark, [_member(i, idle=1, spend=50.0) for i in range(100)])
    out = C.pareto_points(df, pcts=(20,)).collect()
    assert [(r.pct, r.customers, round(r.cum_spend_pct, 9)) for r in out] == [(20, 21, 21.0)]


def test_pareto_curve_ends_at_100(spark):
    rows = [_member(i, idle=1, spend=float(i % 17) * 3.5) for i in range(200)] + [_member(500, spend=None)]
    curve = C.pareto_curve(_cust(spark, rows), partitions=7)
    last = curve.orderBy(F.col("rank").desc()).first()
    assert last.rank == 200 and abs(last.cum_spend_pct - 100.0) < 1e-9
    values = [r.cum_spend_pct for r in curve.orderBy("rank").collect()]
    assert all(a <= b + 1e-12 for a, b in zip(values, values[1:]))


def test_top_customers_ties_and_nulls(spark):
    rows = [_member(3, spend=10.0), _member(1, spend=10.0), _member(2, spend=None), _member(4, spend=20.0)]
    out = [r.customer_id for r in C.top_customers(_cust(spark, rows), k=4).collect()]
    assert out == ["C0004", "C0001", "C0003", "C0002"]


def test_empty_customer_table(spark):
    empty = _cust(spark, [])
    assert C.pareto_curve(empty).count() == 0
    assert C.pareto_points(empty).count() == 0
    assert C.revenue_concentration(empty).count() == 0
    assert C.tier_summary(empty).count() == 0
    assert C.activity_status(empty, AS_OF).count() == 0
    assert C.high_value_at_risk(empty, AS_OF).count() == 0
    row = C.customer_overview(empty).first()
    assert row.total_customers == 0 and row.avg_lifetime_spend is None
