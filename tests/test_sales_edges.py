"""Sales analytics edge cases on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import sales as S

SCHEMA = "store_id bigint, month date, category string, revenue double, transaction_count bigint, units_sold bigint"


def _sales(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def d(y, m):
    return dt.date(y, m, 1)


def test_yoy_drops_one_sided_months_and_zero_base(spark):
    rows = [(1, d(2024, 1), "A", 0.0, 1, 1), (1, d(2025, 1), "A", 50.0, 1, 1),
            (1, d(2024, 2), "A", 10.0, 1, 1), (1, d(2025, 3), "A", 10.0, 1, 1)]
    out = S.yoy_by_month(_sales(spark, rows), 2024, 2025).collect()
    assert [(r.month_num, r.revenue_2024, r.revenue_2025, r.yoy_growth_pct) for r in out] == [(1, 0.0, 50.0, None)]


def test_seasonality_weighs_each_month_once(spark):
    rows = [(1, d(2024, 1), "A", 60.0, 1, 1), (2, d(2024, 1), "A", 40.0, 1, 1),
            (1, d(2025, 1), "A", 100.0, 1, 1), (1, d(2025, 2), "A", 400.0, 1, 1)]
    out = {r.month_num: r.seasonality_index for r in S.seasonality_index(_sales(spark, rows)).collect()}
    assert out == {1: 50.0, 2: 200.0}


def test_store_rank_ties_leave_gaps(spark):
    rows = [(1, d(2025, 1), "A", 10.0, 1, 1), (2, d(2025, 1), "A", 10.0, 1, 1), (3, d(2025, 1), "A", 5.0, 1, 1),
            (4, d(2025, 1), "A", None, 1, 1)]
    out = {r.store_id: r.revenue_rank for r in S.store_performance(_sales(spark, rows)).collect()}
    assert out == {1: 1, 2: 1, 3: 3, 4: 4}


def test_single_store_dispersion(spark):
    out = S.store_dispersion(_sales(spark, [(1, d(2025, 1), "A", 10.0, 1, 1)])).first()
    assert out.stddev_revenue is None and out.revenue_spread_pct == 0.0


def test_split_month_is_in_second_period(spark):
    rows = [(1, d(2025, 4), "A", 10.0, 1, 1), (1, d(2025, 5), "A", 30.0, 1, 1), (1, d(2025, 5), "B", 1.0, 1, 1),
            (1, d(2025, 4), None, 1.0, 1, 1), (1, d(2025, 6), None, 1.0, 1, 1)]
    out = S.category_growth(_sales(spark, rows), "2025-05-01").collect()
    assert [(r.category, r.first_period_revenue, r.second_period_revenue, r.growth_rate_pct,
             r.first_period_months, r.second_period_months) for r in out] == [("A", 10.0, 30.0, 200.0, 1, 1)]


def test_ratios_guard_zero_transactions(spark):
    out = S.store_performance(_sales(spark, [(1, d(2025, 1), "A", 10.0, 0, 0)])).first()
    assert out.avg_basket is None and out.units_per_transaction is None


def test_peak_flags_come_from_dates(spark):
    rows = [(1, d(2024, 12), "A", 1.0, 1, 1), (1, d(2025, 1), "A", 2e8, 1, 1), (1, d(2025, 2), "A", None, 1, 1)]
    out = {(r.grain, r.period): r.is_peak for r in S.peak_periods(_sales(spark, rows), 1.15e8).collect()}
    assert out == {("month", "2024-12"): True, ("month", "2025-01"): True, ("month", "2025-02"): False,
                   ("quarter", "2024-Q4"): True, ("quarter", "2025-Q1"): False}


def test_rounding_is_half_away_from_zero(spark):
    rows = [(1, d(2025, 1), "A", 2.675, 1, 1), (2, d(2025, 1), "A", -2.675, 1, 1)]
    out = {r.store_id: r.avg_basket for r in S.store_performance(_sales(spark, rows)).collect()}
    assert out == {1: pytest.approx(2.68), 2: pytest.approx(-2.68)}


def test_store_month_gaps(spark):
    stores = spark.createDataFrame([(1, d(2024, 1)), (2, dt.date(2024, 3, 15)), (3, None), (4, d(2026, 1))],
                                   "store_id bigint, opened_date date")
    rows = [(1, d(2024, 1), "A", 1.0, 1, 1), (1, d(2024, 4), "A", 1.0, 1, 1), (2, d(2024, 3), "A", 1.0, 1, 1),
            (2, d(2024, 4), "B", 1.0, 1, 1), (3, d(2024, 2), "A", 1.0, 1, 1)]
    out = [(r.store_id, r.month) for r in S.store_month_gaps(_sales(spark, rows), stores).collect()]
    assert out == [(1, d(2024, 2)), (1, d(2024, 3)), (3, d(2024, 1)), (3, d(2024, 3)), (3, d(2024, 4))]


def test_figures_loaded_twice_stand_out(spark):
    months = [d(2025, m) for m in range(1, 8)]
    rows = [(store, m, "Toys", 100.0 * store * (1 + i % 3), 1, 1) for store in (1, 2, 3) for i, m in enumerate(months)]
    rows += [rows[4], (9, months[0], "Toys", 0.0, 1, 1), (1, months[0], None, 1e9, 1, 1), (1, months[0], "Toys", None, 1, 1)]
    sales = _sales(spark, rows)
    flagged = lambda df: {(r.store_id, r.month) for r in S.unusual_sales(df).collect()}
    assert flagged(sales) == {(1, months[4])}
    larger = sales.withColumn("revenue", F.when(F.col("store_id") == 2, F.col("revenue") * 1000).otherwise(F.col("revenue")))
    assert flagged(larger) == flagged(sales)
