"""Jobs that build the retail tables from the orders of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import orders as O
from tillroll.sources.tables import TableStore, open_store, work_folder


def build_sales_from_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace ``store_month_sales`` in ``out_dir`` by the sales of all order lines, and return it.

    A line's store is its supplier's nation and its category the part's type.
    Lines without a store or ship date are set aside in ``unplaced_lines``.
    """
    given, store = TableStore(spark, data_dir), open_store(spark, out_dir or work_folder(spark, "order-sales"))
    placed = O.placed_lines(given.read("lineitem"), given.read("supplier"))
    store.save(placed.where("store_id IS NULL OR month IS NULL").drop("store_id", "month"), "unplaced_lines", "overwrite")
    store.save(O.monthly_sales(placed, given.read("part")), "store_month_sales", "overwrite")
    return store.read("store_month_sales")


BUILD_SALES_FROM_ORDERS_SQL = """
SELECT CAST(s_nationkey AS BIGINT) AS store_id, CAST(date_trunc('month', l_shipdate) AS DATE) AS month, p_type AS category,
       sum(CAST(l_extendedprice * (1 - l_discount) AS DOUBLE)) AS revenue, count(DISTINCT l_orderkey) AS transaction_count,
       CAST(trunc(coalesce(sum(l_quantity), 0)) AS BIGINT) AS units_sold
FROM lineitem JOIN supplier ON l_suppkey = s_suppkey LEFT JOIN part ON l_partkey = p_partkey
WHERE l_shipdate IS NOT NULL AND s_nationkey IS NOT NULL GROUP BY ALL
"""


def build_customers_from_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace ``member_profiles`` in ``out_dir`` by the customers and what they ordered, and return it."""
    given, store = TableStore(spark, data_dir), open_store(spark, out_dir or work_folder(spark, "order-customers"))
    store.save(O.customers_from_orders(*(given.read(t) for t in ("customer", "orders", "lineitem", "part"))), "member_profiles", "overwrite")
    return store.read("member_profiles")


BUILD_CUSTOMERS_FROM_ORDERS_SQL = """
WITH o AS (SELECT o_custkey, count(*) AS visits, min(o_orderdate) AS first, max(o_orderdate) AS last FROM orders GROUP BY 1),
l AS (
  SELECT o_custkey, p_type, CAST(l_extendedprice * (1 - l_discount) AS DOUBLE) AS spend
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey),
s AS (
  SELECT o_custkey, coalesce(sum(spend), 0) AS total, coalesce(sum(spend) FILTER (p_type = 'ECONOMY'), 0) AS economy,
         coalesce(sum(spend) FILTER (p_type = 'LARGE'), 0) AS large, coalesce(sum(spend) FILTER (p_type = 'MEDIUM'), 0) AS medium,
         coalesce(sum(spend) FILTER (p_type = 'PROMO'), 0) AS promo, coalesce(sum(spend) FILTER (p_type = 'SMALL'), 0) AS small,
         coalesce(sum(spend) FILTER (p_type = 'STANDARD'), 0) AS standard
  FROM l GROUP BY 1)
SELECT CAST(c_custkey AS VARCHAR) AS customer_id, split_part(c_name, '#', 1) AS first_name,
       CASE WHEN contains(c_name, '#') THEN substr(c_name, instr(c_name, '#') + 1) END AS last_name,
       CAST(c_nationkey AS BIGINT) AS home_club_id, c_mktsegment AS membership_tier, CAST(first AS DATE) AS member_since,
       coalesce(total, 0) AS lifetime_spend, coalesce(visits, 0) AS total_visits,
       coalesce(total, 0) / greatest(coalesce(visits, 0), 1) AS avg_basket_size, CAST(last AS DATE) AS last_visit_date,
       coalesce(economy, 0) AS spend_economy, coalesce(large, 0) AS spend_large, coalesce(medium, 0) AS spend_medium,
       coalesce(promo, 0) AS spend_promo, coalesce(small, 0) AS spend_small, coalesce(standard, 0) AS spend_standard
FROM customer LEFT JOIN o ON c_custkey = o.o_custkey LEFT JOIN s ON c_custkey = s.o_custkey
"""
