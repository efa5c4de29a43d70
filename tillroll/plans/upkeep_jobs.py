"""Jobs that keep the retail tables right and show what changed between report runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.checkpoints import checkpointed
from tillroll.functions.exprs import round_half_up
from tillroll.operators import upkeep
from tillroll.plans.customer_reports import AS_OF
from tillroll.sources.csv import SALES_COLUMNS, validate_sales_lines
from tillroll.sources.tables import CatalogStore, TableStore, open_store, work_folder


def merge_sales_upload(lines: DataFrame, store: CatalogStore, table: str = "store_month_sales",
                       quarantine: str = "sales_upload_quarantine") -> DataFrame:
    """Merge uploaded sales lines into the stored table; return its rows with their ``source``.

    Lines that can't be typed go to the ``quarantine`` table with a reason. The
    others replace the stored figures of their store, month and category, or
    add them. ``source`` is ``upload`` for those rows and ``stored`` for the rest;
    it isn't saved. Merging the same lines again changes nothing. The table
    keeps its old rows until all merged ones are written.
    """
    checked = validate_sales_lines(lines)
    store.save(checked.where("reason is not null").select("file_name", "line_number", "reason"), quarantine, "overwrite")
    newest = checkpointed(upkeep.newest_lines(checked.where("reason is null")))
    store.save(upkeep.merged_sales(store.read(table), newest), table, "overwrite")
    uploaded = newest.select(*upkeep.SALES_KEY, F.lit("upload").alias("source"))
    return (store.read(table).join(uploaded, upkeep.SALES_KEY, "left")
            .select(*SALES_COLUMNS, F.coalesce("source", F.lit("stored")).alias("source")))


#: What a comparison shows of each summary table: the column that names an item, and its figures.
COMPARED = {
    "exec_summary": (None, []),
    "store_performance_summary": ("store_id", ["total_revenue", "revenue_rank"]),
    "category_performance_summary": ("category", ["total_revenue", "revenue_share_pct"]),
    "customer_activity_summary": ("activity_status", ["customers", "total_value_at_risk"]),
    "high_value_at_risk_customers": ("customer_id", ["days_since_visit"]),
}


def _figures(spark: SparkSession, schema: str, side: str) -> DataFrame:
    """The compared figures of one run, one per row, in the column ``side``."""
    parts = []
    for table, (item, metrics) in COMPARED.items():
        rows = open_store(spark, schema).read(table)
        metrics = metrics or [f.name for f in rows.schema if f.dataType.typeName() in ("double", "long", "integer")]
        figures = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(side)) for m in metrics]))
        parts.append(rows.select(F.lit(table).alias("table_name"), (F.col(item).cast("string") if item else F.lit("all")).alias("item"),
                                 figures.alias("f")).select("table_name", "item", "f.*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compare_report_runs(spark: SparkSession, before: str, after: str) -> DataFrame:
    """The figures of two published report runs side by side, with their change.

    ``before`` and ``after`` name the schema (``catalog.schema``) or folder that
    each run saved its summaries in. An item that one run lacks has NULL there.
    Both runs go through one aggregation, in which NULL names are one item.
    """
    old, new = _figures(spark, before, "before"), _figures(spark, after, "after")
    both = old.unionByName(new, allowMissingColumns=True).groupBy("table_name", "item", "metric")
    return (both.agg(F.max("before").alias("before"), F.max("after").alias("after"))
            .withColumn("change", round_half_up(F.col("after") - F.col("before"), 2)))


def check_retail_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Count the rows of the sales and member tables that break each rule, and set them aside.

    ``broken_store_month_sales`` and ``broken_member_profiles`` in ``out_dir`` (a
    new folder unless given) get every failing row once for each rule it
    breaks. The checked tables aren't changed.
    """
    given = TableStore(spark, data_dir)
    aside = open_store(spark, out_dir or work_folder(spark, "table-checks"))
    stores = given.read("store_directory")
    checked = {"store_month_sales": upkeep.checked_sales(given.read("store_month_sales"), stores),
               "member_profiles": upkeep.checked_members(given.read("member_profiles"), stores, as_of)}
    counts = []
    for table, rows in checked.items():
        aside.save(rows.select(F.explode("rules").alias("rule"), "*").drop("rules"), f"broken_{table}")
        counts.append(upkeep.rule_counts(aside.read(f"broken_{table}"), given.read(table), table))
    return counts[0].unionByName(counts[1])


CHECK_RETAIL_TABLES_SQL = """
WITH s AS (
  SELECT s.*, d.store_id AS known, d.opened_date,
         count(*) OVER (PARTITION BY s.store_id, s.month, s.category) AS copies
  FROM store_month_sales s LEFT JOIN store_directory d ON s.store_id = d.store_id),
m AS (
  SELECT m.*, d.store_id AS known FROM member_profiles m LEFT JOIN store_directory d ON m.home_club_id = d.store_id)
SELECT 'store_month_sales' AS table_name, rule, (SELECT count(*) FROM s) AS checked_rows, failed_rows FROM (
  SELECT 'missing value' AS rule, count(*) AS failed_rows FROM s
    WHERE store_id IS NULL OR month IS NULL OR category IS NULL OR revenue IS NULL OR transaction_count IS NULL
       OR units_sold IS NULL
  UNION ALL SELECT 'unknown store', count(*) FROM s WHERE store_id IS NOT NULL AND known IS NULL
  UNION ALL SELECT 'repeated key', count(*) FROM s WHERE copies > 1
  UNION ALL SELECT 'negative value', count(*) FROM s WHERE revenue < 0 OR transaction_count < 0 OR units_sold < 0
  UNION ALL SELECT 'before opening', count(*) FROM s WHERE last_day(month) < opened_date)
UNION ALL
SELECT 'member_profiles', rule, (SELECT count(*) FROM m), failed_rows FROM (
  SELECT 'missing value' AS rule, count(*) AS failed_rows FROM m
    WHERE membership_tier IS NULL OR home_club_id IS NULL OR lifetime_spend IS NULL OR last_visit_date IS NULL
  UNION ALL SELECT 'unknown store', count(*) FROM m WHERE home_club_id IS NOT NULL AND known IS NULL
  UNION ALL SELECT 'negative value', count(*) FROM m WHERE lifetime_spend < 0 OR total_visits < 0
  UNION ALL SELECT 'visit before joining', count(*) FROM m WHERE last_visit_date < member_since
  UNION ALL SELECT 'future visit', count(*) FROM m WHERE last_visit_date > DATE '2025-11-30')
"""
