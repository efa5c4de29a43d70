"""Loading, export and table inspection jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers as C
from tillroll.operators import sales as S
from tillroll.sources import csv as CSV
from tillroll.sources.tables import TableStore, describe_columns, table_details as _table_details, work_folder
from tillroll.sources.tables import table_counts as _table_counts


def export_sales_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly sales table as headed CSV files and read them back typed."""
    sales = TableStore(spark, data_dir).read("store_month_sales")
    path = (out_dir or work_folder(spark, "sales-csv")) + "/store_month_sales_csv"
    return CSV.export_sales_csv(sales, path)


def load_sales_upload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type uploaded sales CSV lines, quarantine bad lines, write the sales table."""
    lines = TableStore(spark, data_dir).read("sales_upload")
    return CSV.load_sales_upload(lines, out_dir or work_folder(spark, "sales-upload"))


def table_counts(spark: SparkSession, data_dir: str,
                 names: Sequence[str] = ("store_month_sales", "member_profiles", "sales_upload",
                                         "missing_table")) -> DataFrame:
    """Row counts of the named tables that exist; a missing table is skipped."""
    return _table_counts(spark, data_dir, names)


def table_metadata_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the sales and customer tables; prints their profiles."""
    store = TableStore(spark, data_dir)
    sales = store.read("store_month_sales")
    members = store.read("member_profiles")
    S.sales_profile(sales).show(truncate=False)
    C.customer_profile(members).show(truncate=False)
    return describe_columns(sales, "store_month_sales").unionByName(describe_columns(members, "member_profiles"))


def upload_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: lines received, repeats, loaded and quarantined lines."""
    return CSV.upload_file_summary(TableStore(spark, data_dir).read("sales_upload"))


def table_details(spark: SparkSession, data_dir: str,
                  names: Sequence[str] = ("store_month_sales", "member_profiles", "store_directory",
                                          "sales_upload", "insight_history", "chart_assets", "report_markdown",
                                          "chat_messages", "tool_events", "tool_policy")) -> DataFrame:
    """Location, file count, bytes, rows and column count of each named table."""
    return _table_details(spark, data_dir, names)
