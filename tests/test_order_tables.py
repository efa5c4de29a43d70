"""Retail tables from a few made-up orders."""

import datetime as dt

from tillroll.operators import orders as O

DAY = dt.datetime(2025, 5, 17, 9)
LINES = "l_orderkey long, l_partkey long, l_suppkey long, l_quantity double, l_extendedprice double, l_discount double, l_shipdate timestamp"


def test_every_line_is_in_one_row_or_set_aside(spark):
    lines = spark.createDataFrame([
        (1, 10, 5, 1.6, 100.0, 0.5, DAY), (1, 10, 5, 1.6, 100.0, 0.5, DAY), (2, 10, 5, None, None, 0.1, DAY), (3, 99, 5, 2.0, 8.0, 0.0, DAY),
        (3, 11, 5, 2.0, 8.0, 0.0, DAY), (4, 10, 6, 1.0, 1.0, 0.0, DAY), (4, 10, 7, 1.0, 1.0, 0.0, DAY), (5, 10, 5, 1.0, 1.0, 0.0, None),
        (6, 10, 8, None, None, None, DAY)], LINES)
    suppliers = spark.createDataFrame([(5, 1), (6, None), (8, 2)], "s_suppkey long, s_nationkey int")
    parts = spark.createDataFrame([(10, "PROMO"), (11, None)], "p_partkey long, p_type string")
    placed = O.placed_lines(lines, suppliers)
    may = dt.date(2025, 5, 1)
    assert sorted(map(tuple, O.monthly_sales(placed, parts).collect()), key=str) == [
        (1, may, "PROMO", 100.0, 2, 3), (1, may, None, 16.0, 1, 4), (2, may, "PROMO", None, 1, 0)]
    assert placed.where("store_id IS NULL OR month IS NULL").count() == 3 and placed.count() == 9


def test_customers_without_orders_or_a_number(spark):
    customers = spark.createDataFrame([(1, "Ann#7#b", 3, "AUTO"), (2, "Bob", None, None), (3, None, 1, "X")],
                                      "c_custkey long, c_name string, c_nationkey int, c_mktsegment string")
    orders = spark.createDataFrame([(1, 1, DAY), (2, 1, None), (3, 9, DAY)], "o_orderkey long, o_custkey long, o_orderdate timestamp")
    lines = spark.createDataFrame([(1, 10, 5, 1.0, 100.0, 0.5, DAY), (1, 99, 5, 1.0, 10.0, 0.0, DAY), (3, 10, 5, 1.0, 1.0, 0.0, DAY),
                                   (2, 10, 5, 1.0, None, 0.0, DAY)], LINES)
    parts = spark.createDataFrame([(10, "PROMO")], "p_partkey long, p_type string")
    found = {r.customer_id: r for r in O.customers_from_orders(customers, orders, lines, parts).collect()}
    one, two = found["1"], found["2"]
    assert (one.first_name, one.last_name, one.lifetime_spend, one.total_visits, one.avg_basket_size, one.spend_promo, one.spend_large) == (
        "Ann", "7#b", 60.0, 2, 30.0, 50.0, 0.0)
    assert one.member_since == one.last_visit_date == DAY.date()
    assert (two.first_name, two.last_name, two.lifetime_spend, two.total_visits, two.avg_basket_size, two.member_since) == ("Bob", None, 0, 0, 0, None)
    assert found["3"].first_name is None and len(found) == 3
