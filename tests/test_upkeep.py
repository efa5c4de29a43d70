"""Catalog tables, merged uploads, compared runs and row checks, on small made-up tables."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from tables import duck, rows_of, sorted_rows

from tillroll.plans import reporting_jobs, upkeep_jobs
from tillroll.sources import csv as CSV
from tillroll.sources.tables import CatalogStore, TableStore, open_store

MAY, JUNE = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
LINES = ("file_name string, line_number bigint, store_id string, month string, category string, revenue string, "
         "transaction_count string, units_sold string")


@pytest.fixture()
def store(spark):
    return CatalogStore(spark, f"spark_catalog.test_{uuid.uuid4().hex}")


def test_catalog_table_is_replaced_by_rows_read_from_it(spark, store):
    store.save(spark.range(5), "t")
    with pytest.raises(ValueError):
        store.save(spark.range(1), "t")
    store.save(store.read("t").where("id > 2"), "t", "overwrite")
    store.save(spark.range(1), "t", "append")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 3, 4]
    store.save(store.read("t").selectExpr("id", "id * 2 AS twice"), "t", "overwrite")
    assert sorted(store.read("t").collect()) == [(0, 0), (3, 6), (4, 8)]
    assert open_store(spark, store.schema).exists("t") and not store.exists("u")


def test_failed_write_keeps_the_old_rows(spark, store):
    store.save(spark.range(5), "t")
    with pytest.raises(Exception, match="midway"):
        store.save(store.read("t").select(F.when(F.col("id") == 4, F.raise_error(F.lit("midway"))).otherwise(F.col("id")).alias("id")),
                   "t", "overwrite")
    assert store.read("t").count() == 5


def test_merge_replaces_corrected_figures_and_adds_new_ones(spark, store):
    stored = [(1, MAY, "Bakery", 10.0, 1, 1), (1, MAY, "Bakery", 10.0, 1, 1), (1, MAY, None, 5.0, 1, 1),
              (1, MAY, "bakery", 7.0, 1, 1), (2, MAY, "Bakery", None, None, 1), (2, JUNE, "Toys", 3.0, 1, 1)]
    lines = [("b", 2, "1", "2025-05", "BAKERY", "11", "2", "4"), ("b", 10, "1", "2025-05-09", " bakery ", "12", "3", ""),
             ("a", 99, "1", "2025-05", "Bakery", "99", "9", "9"), ("b", 10, "1", "2025-05-09", " bakery ", "12", "3", ""),
             ("a", 3, "3", "2025-06", "toys", "1.5", "1", None), ("a", 4, "x", "2025-06", "Toys", "1", "1", "1")]
    store.save(spark.createDataFrame(stored, CSV.SALES_SCHEMA), "store_month_sales")
    upload = spark.createDataFrame(lines, LINES)
    want = [(1, MAY, "Bakery", 12.0, 3, None, "upload"), (1, MAY, None, 5.0, 1, 1, "stored"), (1, MAY, "bakery", 7.0, 1, 1, "stored"),
            (2, MAY, "Bakery", None, None, 1, "stored"), (2, JUNE, "Toys", 3.0, 1, 1, "stored"), (3, JUNE, "toys", 1.5, 1, None, "upload")]
    for part in (upload, upload.repartition(5)):
        assert sorted_rows(rows_of(upkeep_jobs.merge_sales_upload(part, store))) == sorted_rows(want)
        assert sorted_rows(rows_of(store.read("store_month_sales"))) == sorted_rows(w[:-1] for w in want)
    assert rows_of(store.read("sales_upload_quarantine")) == [("a", 4, "invalid store_id")]


def test_a_run_compared_with_itself_has_no_changes(spark, sf0001, store):
    tables = TableStore(spark, sf0001)
    sales, members = tables.read("store_month_sales"), tables.read("member_profiles")
    reporting_jobs.publish_summaries(sales, members, store.schema)
    same = upkeep_jobs.compare_report_runs(spark, store.schema, store.schema)
    assert same.where("before IS DISTINCT FROM after OR change <> 0").count() == 0 and same.where("change = 0").count() > 20


def test_compared_runs_show_what_either_lacks(spark, scratch):
    runs = {"old": [("Bakery", 10.004, 50.0), (None, 10.0, 50.0)], "new": [(None, 12.5, None), ("Toys", 1.0, 3.0)]}
    for run, categories in runs.items():
        store = TableStore(spark, f"{scratch}/{run}")
        store.save(spark.createDataFrame([(len(run), 2.0, "text")], "customers long, revenue double, note string"), "exec_summary")
        store.save(spark.createDataFrame(categories, "category string, total_revenue double, revenue_share_pct double"),
                   "category_performance_summary")
        store.save(spark.createDataFrame([], "store_id long, total_revenue double, revenue_rank int"), "store_performance_summary")
        store.save(spark.createDataFrame([], "activity_status string, customers long, total_value_at_risk double"),
                   "customer_activity_summary")
        store.save(spark.createDataFrame([("M1", 61)], "customer_id string, days_since_visit int"), "high_value_at_risk_customers")
    found = {(r[1], r[2]): tuple(r[3:]) for r in upkeep_jobs.compare_report_runs(spark, f"{scratch}/old", f"{scratch}/new").collect()}
    assert found == {
        ("all", "customers"): (3, 3, 0), ("all", "revenue"): (2, 2, 0), ("M1", "days_since_visit"): (61, 61, 0),
        ("Bakery", "total_revenue"): (10.004, None, None), ("Bakery", "revenue_share_pct"): (50, None, None),
        (None, "total_revenue"): (10, 12.5, 2.5), (None, "revenue_share_pct"): (50, None, None),
        ("Toys", "total_revenue"): (None, 1, None), ("Toys", "revenue_share_pct"): (None, 3, None)}


def test_checks_count_and_set_aside_broken_rows(spark, scratch):
    given = TableStore(spark, f"{scratch}/given")
    given.save(spark.createDataFrame([(1, dt.date(2025, 5, 31)), (2, dt.date(2025, 7, 1)), (3, None)], "store_id long, opened_date date"),
               "store_directory")
    given.save(spark.createDataFrame([
        (1, MAY, None, 1.0, 1, 1), (1, MAY, None, 2.0, 1, 1), (2, JUNE, "Toys", -1.0, 1, 1), (9, JUNE, "Toys", 0.0, 0, 0),
        (3, JUNE, "Toys", None, -2, 1)], CSV.SALES_SCHEMA), "store_month_sales")
    day = dt.date(2025, 11, 30)
    given.save(spark.createDataFrame([
        ("A", "Club", 1, 1.0, 1, day, day), ("B", "Club", None, -1.0, 1, day, MAY), ("C", "Club", 8, 1.0, -1, None, dt.date(2025, 12, 1))],
        "customer_id string, membership_tier string, home_club_id long, lifetime_spend double, total_visits long, member_since date, "
        "last_visit_date date"), "member_profiles")
    found = {tuple(r[:2]): tuple(r[2:]) for r in upkeep_jobs.check_retail_tables(spark, given.root, f"{scratch}/aside").collect()}
    assert found == {
        ("store_month_sales", "missing value"): (5, 3), ("store_month_sales", "unknown store"): (5, 1),
        ("store_month_sales", "repeated key"): (5, 2), ("store_month_sales", "negative value"): (5, 2),
        ("store_month_sales", "before opening"): (5, 1), ("member_profiles", "missing value"): (3, 1),
        ("member_profiles", "unknown store"): (3, 1), ("member_profiles", "negative value"): (3, 2),
        ("member_profiles", "visit before joining"): (3, 1), ("member_profiles", "future visit"): (3, 1)}
    aside = TableStore(spark, f"{scratch}/aside")
    assert aside.read("broken_store_month_sales").count() == 9
    assert {(r.rule, r.customer_id) for r in aside.read("broken_member_profiles").collect()} == {
        ("missing value", "B"), ("negative value", "B"), ("visit before joining", "B"), ("unknown store", "C"), ("negative value", "C"),
        ("future visit", "C")}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_checks_match_sql(spark, scratch, folder, request):
    data = request.getfixturevalue(folder)
    want = sorted_rows(duck(data).execute(upkeep_jobs.CHECK_RETAIL_TABLES_SQL).fetchall())
    assert sorted_rows(rows_of(upkeep_jobs.check_retail_tables(spark, data, f"{scratch}/aside"))) == want
