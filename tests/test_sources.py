"""CSV round trips, typed upload loading, table counts and the asset reader."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tillroll.sources import csv as CSV
from tillroll.sources.assets import read_assets
from tillroll.sources.tables import TableStore, table_counts


def test_sales_csv_round_trip(spark, sf001, odd_dir, scratch):
    for i, d in enumerate([sf001, odd_dir]):
        sales = TableStore(spark, d).read("store_month_sales")
        back = CSV.export_sales_csv(sales, os.path.join(scratch, f"csv{i}"))
        assert back.schema == spark.createDataFrame([], CSV.SALES_SCHEMA).schema
        assert back.exceptAll(sales).count() == 0 and sales.exceptAll(back).count() == 0
    header = open([os.path.join(scratch, "csv0", f) for f in os.listdir(os.path.join(scratch, "csv0"))
                   if f.endswith(".csv")][0]).readline().strip()
    assert header == "store_id,month,category,revenue,transaction_count,units_sold"


LINES = [  # made-up upload lines covering each rule
    ("f1", 2, "1001", "2025-04", " Grocery ", "100.50", "10", "30"),
    ("f1", 2, "1001", "2025-04", " Grocery ", "100.50", "10", "30"),
    ("f1", 3, "1002", "2025-04-17", "Bakery", "-5", "+3", ""),
    ("f1", 4, " 1003 ", "2025-02-30", "Bakery", "1", "1", "1"),
    ("f1", 5, "1004", "2025-05", "Bakery", "1,200.00", "1", "1"),
    ("f1", 6, "S-1005", "2025-05", "Bakery", "1", "1", "1"),
    ("f1", 7, "1006", "2025-05", "  ", "1", "1", "1"),
    ("f1", 8, "1007", "2025-05", "Bakery", "1", "1.0", "1"),
    ("f1", 9, "1008", "2025-05", "Bakery", "1", "1", "n/a"),
    ("f1", 10, "1009", "2025-05", "Bakery", ".5", "1", None),
    ("f2", 2, "-1", "junk", "Bakery", "1", "1", "1"),
]


def test_validate_upload_lines(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_number bigint, store_id string, month string, "
                                         "category string, revenue string, transaction_count string, "
                                         "units_sold string")
    out = {(r.file_name, r.line_number): r for r in CSV.validate_sales_lines(lines).collect()}
    assert len(out) == 10
    ok = out[("f1", 2)]
    assert (ok.store_id, ok.month, ok.category, ok.revenue, ok.transaction_count, ok.units_sold, ok.reason) == (
        1001, dt.date(2025, 4, 1), "Grocery", 100.5, 10, 30, None)
    r3 = out[("f1", 3)]
    assert (r3.month, r3.revenue, r3.transaction_count, r3.units_sold, r3.reason) == (
        dt.date(2025, 4, 1), -5.0, 3, None, None)
    assert out[("f1", 4)].reason == "invalid month"
    assert out[("f1", 5)].reason == "invalid revenue"
    assert out[("f1", 6)].reason == "invalid store_id"
    assert out[("f1", 7)].reason == "empty category"
    assert out[("f1", 8)].reason == "invalid transaction_count"
    assert out[("f1", 9)].reason == "invalid units_sold"
    assert (out[("f1", 10)].revenue, out[("f1", 10)].reason) == (0.5, None)
    assert out[("f2", 2)].reason == "invalid month"


def test_load_upload_covers_every_line(spark, sf001, scratch):
    lines = TableStore(spark, sf001).read("sales_upload")
    loaded = CSV.load_sales_upload(lines, scratch)
    quarantined = TableStore(spark, scratch).read("sales_upload_quarantine")
    distinct = lines.select("file_name", "line_number").distinct().count()
    assert loaded.count() + quarantined.count() == distinct
    assert loaded.select("file_name", "line_number").distinct().count() == loaded.count()
    assert quarantined.filter(F.col("reason").isNull()).count() == 0


def test_table_counts_skip_missing(spark, sf001):
    out = {r.table_name: r.row_count for r in
           table_counts(spark, sf001, ["store_month_sales", "nope_table"]).collect()}
    assert out == {"store_month_sales": TableStore(spark, sf001).read("store_month_sales").count()}


def test_read_assets(spark, scratch):
    files = {"reports/all/01.png": b"\x89PNG made up", "reports/east/02.png": b"", "top.bin": b"x" * 70,
             "_drafts/.hidden": b"1", "reports/_03.png": b"2"}
    for name, data in files.items():
        path = os.path.join(scratch, "assets", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        open(path, "wb").write(data)
    out = {r.name: (r.size, bytes(r.content)) for r in read_assets(spark, os.path.join(scratch, "assets")).collect()}
    assert out == {k: (len(v), v) for k, v in files.items()}


def test_upload_file_summary(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_number bigint, store_id string, month string, "
                                         "category string, revenue string, transaction_count string, "
                                         "units_sold string")
    out = {r.file_name: tuple(r)[1:] for r in CSV.upload_file_summary(lines).collect()}
    assert out == {"f1": (10, 9, 1, 3, 6), "f2": (1, 1, 0, 0, 1)}


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    rows = [  # made-up rows with text and numbers that CSV handles badly by default
        (1, dt.date(2025, 1, 1), "", 1.0, 1, 1), (2, dt.date(2025, 1, 1), None, -0.0, None, 2),
        (3, dt.date(2025, 1, 1), "a,b", 1e-320, 3, 3), (4, dt.date(2025, 1, 1), 'say "hi"', 1.7976931348623157e308, 4, 4),
        (5, dt.date(2025, 1, 1), "line\nbreak", 0.1 + 0.2, 5, 5), (6, dt.date(2025, 1, 1), "back\\slash", None, 6, 6),
        (7, None, " padded ", float("nan"), 7, None)]
    df = spark.createDataFrame(rows, CSV.SALES_SCHEMA)
    back = CSV.export_sales_csv(df, os.path.join(scratch, "awkward"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_table_details(spark, sf001, scratch):
    from tillroll.sources.tables import table_details
    store = TableStore(spark, scratch)
    store.save(spark.range(1000).repartition(3), "numbers")
    out = {r.table_name: r for r in table_details(spark, scratch, ["numbers", "absent"]).collect()}
    assert set(out) == {"numbers"}
    r = out["numbers"]
    files = [f for f in os.listdir(os.path.join(scratch, "numbers.parquet")) if f.endswith(".parquet")]
    assert (r.files, r.row_count, r.columns) == (len(files), 1000, 1)
    assert r.bytes == sum(os.path.getsize(os.path.join(scratch, "numbers.parquet", f)) for f in files)
    sales = {r.table_name: r for r in table_details(spark, sf001, ["store_month_sales"]).collect()}
    assert sales["store_month_sales"].files == 1
    assert sales["store_month_sales"].bytes == os.path.getsize(os.path.join(sf001, "store_month_sales.parquet"))
