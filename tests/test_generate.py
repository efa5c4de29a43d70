"""Generated tables: exact counts, unique keys, ranges, repeatability and distributions."""

import datetime as dt
import statistics

from pyspark.sql import functions as F

from tillroll.operators import generate as G
from tillroll.plans import generation_jobs

AS_OF = dt.date(2025, 11, 30)


def test_month_spine(spark):
    got = [r.month for r in G.month_spine(spark, AS_OF).collect()]
    assert got[0] == dt.date(2024, 7, 1) and got[-1] == dt.date(2025, 11, 1) and len(got) == 17
    assert [r.month for r in G.month_spine(spark, dt.date(2025, 12, 1), 30).collect()] == [
        dt.date(2025, 11, 1), dt.date(2025, 12, 1)]


def test_stores(spark):
    rows = G.gen_stores(spark, AS_OF, 25, seed=7).collect()
    assert [r.store_id for r in rows] == list(range(1001, 1026))
    counts = {}
    for r in rows:
        counts[r.region] = counts.get(r.region, 0) + 1
        states = {name: st for name, _, _, st in G.REGIONS}[r.region]
        assert r.state in states and r.city
        assert AS_OF - dt.timedelta(days=15 * 365) <= r.opened_date <= AS_OF - dt.timedelta(days=2 * 365)
    assert counts == {"Northeast": 7, "Mid-Atlantic": 6, "Southeast": 6, "Midwest": 6}
    mean_area = statistics.mean(r.square_footage for r in rows)
    assert abs(mean_area - 110000) <= 3 * 15000 / 25 ** 0.5


def test_same_rows_whatever_the_partitioning(spark):
    stores = G.gen_stores(spark, AS_OF, 25, seed=3)
    a = G.gen_customers(spark, stores.repartition(1), AS_OF, 800, seed=3)
    b = G.gen_customers(spark, stores.repartition(7), AS_OF, 800, seed=3).repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    s1 = G.gen_monthly_sales(stores.repartition(1), G.month_spine(spark, AS_OF), seed=3)
    s2 = G.gen_monthly_sales(stores.repartition(9), G.month_spine(spark, AS_OF), seed=3)
    assert s1.exceptAll(s2).count() == 0


def test_customers_distribution(spark):
    stores = G.gen_stores(spark, AS_OF, 25, seed=1)
    m = 20000
    cust = G.gen_customers(spark, stores, AS_OF, m, seed=1).cache()
    assert cust.count() == m and cust.select("customer_id").distinct().count() == m
    assert cust.first().customer_id.startswith("C-")
    shares = {r.membership_tier: r["count"] / m for r in cust.groupBy("membership_tier").count().collect()}
    for tier, share, *_ in G.TIERS:
        assert abs(shares[tier] - share) < 0.02
    idle = F.datediff(F.lit(AS_OF), F.col("last_visit_date"))
    recent = cust.filter(idle <= 30).count() / m
    assert abs(recent - 0.85) < 0.02
    assert cust.filter((idle < 0) | (idle > 180)).count() == 0
    assert cust.filter(F.col("total_visits") < 1).count() == 0
    assert cust.filter(F.datediff(F.lit(AS_OF), F.col("member_since")) < 180).count() == 0
    region = stores.select(F.col("store_id").alias("home_club_id"), "region")
    per_region = {r.region: r["count"] / m for r in cust.join(region, "home_club_id").groupBy("region").count().collect()}
    weights = {name: n * w for name, n, w, _ in G.REGIONS}
    total = sum(weights.values())
    for name, w in weights.items():
        assert abs(per_region[name] - w / total) < 0.02
    for tier, _, _, mu, *_ in G.TIERS:
        annual = cust.filter(F.col("membership_tier") == tier).select(
            (F.col("lifetime_spend") / (F.datediff(F.lit(AS_OF), F.col("member_since")) / 365.0)).alias("a"))
        med = annual.approxQuantile("a", [0.5], 0.001)[0]
        assert abs(med / 2.718281828459045 ** mu - 1) < 0.10
    cust.unpersist()


def test_monthly_sales_bounds(spark):
    stores = G.gen_stores(spark, AS_OF, 25, seed=5)
    months = G.month_spine(spark, AS_OF)
    sales = G.gen_monthly_sales(stores, months, seed=5)
    assert sales.count() == 25 * 12 * 17
    cats = spark.createDataFrame(G._category_table(spark).collect())
    e = (sales.join(stores.select("store_id", "square_footage"), "store_id").join(cats, "category")
         .select("*", G.expected_revenue(F.col("square_footage").cast("double"), F.col("month")).alias("e")))
    stats = e.agg(F.avg(F.col("revenue") / F.col("e")).alias("r"),
                  F.avg(F.when(F.col("revenue") > 0, F.col("transaction_count") * F.col("ticket") / F.col("revenue")))
                  .alias("t"),
                  F.avg(F.when(F.col("transaction_count") > 0, F.col("units_sold") / F.col("transaction_count")))
                  .alias("u"),
                  F.min("revenue").alias("minr")).first()
    assert abs(stats.r - 1) < 0.02 and abs(stats.t - 1) < 0.02 and abs(stats.u - 3.5) < 0.05 and stats.minr >= 0


def test_weighted_assign_shares(spark):
    n = 30000
    ids = spark.range(n).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("k"))
    out = G.weighted_assign(ids, "k", [("a", 0.30), ("b", 0.55), ("c", 0.15)], seed=9)
    assert out.count() == n
    got = {r.choice: r["count"] / n for r in out.groupBy("choice").count().collect()}
    for c, p in [("a", 0.30), ("b", 0.55), ("c", 0.15)]:
        assert abs(got[c] - p) <= 3 * (p * (1 - p) / n) ** 0.5


def test_allocate_spend(spark, sf001):
    cust = spark.read.parquet(sf001 + "/member_profiles.parquet")
    out = G.allocate_spend(cust, seed=4).join(cust.select("customer_id", "lifetime_spend"), "customer_id")
    ratios = [F.col(G.spend_column(c)) / (F.col("lifetime_spend") * w) for c, w in G.CATEGORY_WEIGHTS]
    mean = out.filter(F.col("lifetime_spend") > 0).select(
        (sum(ratios, F.lit(0.0)) / len(ratios)).alias("r")).agg(F.avg("r")).first()[0]
    assert abs(mean - 1.05) < 0.02
    assert out.filter(F.col("lifetime_spend").isNull() & F.col("spend_grocery").isNotNull()).count() == 0
    rem = G.allocate_spend(cust, seed=4, mode="remainder")
    assert rem.filter(F.col("spend_gas_station") < 0).count() == 0


def test_build_retail_tables(spark, sf001, scratch):
    out = {r.table_name: r.row_count for r in generation_jobs.build_retail_tables(spark, sf001, scratch, m=600)
           .collect()}
    stores = spark.read.parquet(sf001 + "/store_directory.parquet").count()
    assert out == {"store_sales_monthly": stores * 12 * 17, "customer_golden_view": 600}
    again = {r.table_name: r.row_count for r in generation_jobs.build_retail_tables(spark, sf001, scratch, m=600)
             .collect()}
    assert again == out


def test_constant_labels_need_no_join_and_keep_their_shares(spark):
    ids = spark.range(20_000).selectExpr("cast(id as string) id")
    out = G.weighted_assign(ids, "id", [("a", 1), ("b", 2), ("c", 5)])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    counts = {r.choice: r["count"] for r in out.groupBy("choice").count().collect()}
    assert all(abs(counts[c] / 20_000 - w / 8) < 0.015 for c, w in (("a", 1), ("b", 2), ("c", 5)))
