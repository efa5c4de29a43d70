"""The sales forecast against last year's figures and on made-up sales."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.forecast import forecast_sales
from tillroll.sources.csv import SALES_SCHEMA
from tillroll.sources.tables import TableStore

FIRST = dt.date(2025, 9, 1)


def month(i):
    return dt.date(2024 + (5 + i) // 12, (5 + i) % 12 + 1, 1)


def made_up(spark, seed=0, noise=0.15, own=0.0, growth=1.0):
    """18 months of 12 stores and two categories with a yearly season; stores open late and rows have gaps."""
    draw = np.random.default_rng(seed)
    rows = []
    for store in range(12):
        for category, shift in (("Toys", 0), ("Food", 5)):
            pattern = 1 + own * draw.uniform(-1, 1, 12)
            for i in range(7 if store == 3 else 0, 18):
                m = month(i)
                size = (store + 1) * 1000 * (1.5 + np.sin((m.month + shift) / 2)) * pattern[m.month - 1] * growth ** (i / 12)
                if draw.random() > 0.03:
                    rows.append((store, m, category, float(size * np.exp(noise * draw.normal())), 1, 1))
    rows += [(0, month(2), None, 9e9, 1, 1), (0, month(2), "Toys", None, 1, 1)]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def errors(sales, forecast):
    """Summed differences of the forecast and of last year's figures from what was sold in autumn."""
    sold = sales.where("category IS NOT NULL AND revenue IS NOT NULL").groupBy("store_id", "category", "month").agg(F.sum("revenue").alias("sold"))
    last = sold.select("store_id", "category", F.add_months("month", 12).alias("month"), F.col("sold").alias("last"))
    both = sold.where(F.col("month").between(FIRST, dt.date(2025, 11, 1))).join(last, ["store_id", "category", "month"])
    row = both.join(forecast, ["store_id", "category", "month"]).agg(
        F.sum(F.abs(F.col("forecast_revenue") - F.col("sold"))), F.sum(F.abs(F.col("last") - F.col("sold"))), F.count("*")).first()
    assert row[2] == both.count()
    return row[0], row[1]


@pytest.mark.parametrize("folder,part", [("sf001", 0.9), ("odd_dir", 1)])  # repeated rows double some of the odd figures
def test_beats_last_years_figures(spark, folder, part, request):
    sales = TableStore(spark, request.getfixturevalue(folder)).read("store_month_sales")
    ours, last = errors(sales, forecast_sales(sales, FIRST))
    assert ours < part * last


@pytest.mark.parametrize("case", [{}, {"own": 0.6, "noise": 0.05}, {"growth": 1.3}])
def test_beats_last_years_figures_on_made_up_sales(spark, case):
    sales = made_up(spark, **case)
    ours, last = errors(sales, forecast_sales(sales, FIRST))
    assert ours < last


def test_later_rows_and_row_order_change_nothing(spark):
    sales = made_up(spark)
    later = F.when(F.col("month") >= FIRST, 7.0).otherwise(F.col("revenue"))
    key = lambda df: {tuple(r)[:3]: r.forecast_revenue for r in df.collect()}
    one, two = key(forecast_sales(sales, FIRST)), key(forecast_sales(sales.withColumn("revenue", later).repartition(7, "month"), FIRST))
    assert one.keys() == two.keys() and len(one) == 24 * 12
    assert all(two[k] == pytest.approx(v, rel=1e-9) for k, v in one.items())


def test_short_negative_and_missing_histories(spark):
    rows = [(1, month(3), "Toys", 100.0, 1, 1), (2, month(4), "Toys", -50.0, 1, 1), (3, month(16), "Toys", 5.0, 1, 1), (4, month(1), "Food", 0.0, 1, 1)]
    found = forecast_sales(spark.createDataFrame(rows, SALES_SCHEMA), FIRST).collect()
    assert {(r.store_id, r.category) for r in found} == {(1, "Toys"), (2, "Toys"), (4, "Food")} and len(found) == 36
    assert all(r.forecast_revenue is not None and r.forecast_revenue >= 0 for r in found)
    assert {r.forecast_revenue for r in found if r.store_id == 1 and r.month.month == 9} == {100.0}
    assert forecast_sales(spark.createDataFrame([], SALES_SCHEMA), FIRST).collect() == []
