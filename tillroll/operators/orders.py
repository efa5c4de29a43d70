"""The retail tables built from real customers, orders and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Part types that a customer's spend is split by.
PART_TYPES = ["ECONOMY", "LARGE", "MEDIUM", "PROMO", "SMALL", "STANDARD"]


def line_revenue() -> Column:
    """What a line sold for; NULL without a price or discount."""
    return (F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("double")


def placed_lines(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every order line with the ``store_id`` and ``month`` that it counts for; NULL where it has none."""
    stores = suppliers.select("s_suppkey", F.col("s_nationkey").cast("long").alias("store_id"))
    return (lines.join(stores, F.col("l_suppkey") == F.col("s_suppkey"), "left").drop("s_suppkey")
            .withColumn("month", F.trunc("l_shipdate", "month")))


def monthly_sales(placed: DataFrame, parts: DataFrame) -> DataFrame:
    """Monthly sales per store and part type from the lines that have a store and month.

    Lines are first added up per order, so that orders are counted as rows and
    no task keeps their numbers.
    """
    types = parts.select("p_partkey", F.col("p_type").alias("category"))
    sold = (placed.where("store_id IS NOT NULL AND month IS NOT NULL")
            .select("store_id", "month", "l_partkey", "l_orderkey", "l_quantity", line_revenue().alias("revenue")))
    return (sold.join(types, F.col("l_partkey") == F.col("p_partkey"), "left")
            .groupBy("store_id", "month", "category", "l_orderkey")
            .agg(F.sum("revenue").alias("revenue"), F.sum("l_quantity").alias("units"))
            .groupBy("store_id", "month", "category")
            .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("transaction_count"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units_sold")))


def customers_from_orders(customers: DataFrame, orders: DataFrame, lines: DataFrame, parts: DataFrame) -> DataFrame:
    """One member row per customer, with visits from their orders and spend from the lines of these.

    Lines are added up per order before orders are added up per customer, so
    no shuffle carries single lines by customer.
    """
    types = parts.select("p_partkey", "p_type")
    spent = lines.select("l_orderkey", "l_partkey", line_revenue().alias("revenue"))
    spend = {f"spend_{t.lower()}": F.when(F.col("p_type") == t, F.col("revenue")) for t in PART_TYPES}
    by_order = (spent.join(types, F.col("l_partkey") == F.col("p_partkey"), "left").groupBy("l_orderkey")
                .agg(F.sum("revenue").alias("lifetime_spend"), *[F.sum(v).alias(n) for n, v in spend.items()]))
    sums = ["lifetime_spend", *spend]
    by_customer = (orders.select("o_orderkey", "o_custkey", "o_orderdate")
                   .join(by_order, F.col("o_orderkey") == F.col("l_orderkey"), "left").groupBy("o_custkey")
                   .agg(F.count("*").alias("total_visits"), F.min("o_orderdate").alias("member_since"),
                        F.max("o_orderdate").alias("last_visit_date"), *[F.sum(c).alias(c) for c in sums]))
    joined = customers.join(by_customer, F.col("c_custkey") == F.col("o_custkey"), "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    cut = F.instr("c_name", "#")
    row = joined.select(
        F.col("c_custkey").cast("string").alias("customer_id"),
        F.when(cut > 0, F.substring_index("c_name", "#", 1)).otherwise(F.col("c_name")).alias("first_name"),
        F.when(cut > 0, F.substr(F.col("c_name"), cut + 1)).alias("last_name"),
        F.col("c_nationkey").cast("long").alias("home_club_id"), F.col("c_mktsegment").alias("membership_tier"),
        F.col("member_since").cast("date").alias("member_since"), zero("total_visits"),
        F.col("last_visit_date").cast("date").alias("last_visit_date"), *[zero(c) for c in sums])
    basket = F.col("lifetime_spend") / F.greatest("total_visits", F.lit(1))
    return row.withColumn("avg_basket_size", basket).select(
        "customer_id", "first_name", "last_name", "home_club_id", "membership_tier", "member_since", "lifetime_spend",
        "total_visits", "avg_basket_size", "last_visit_date", *spend)
