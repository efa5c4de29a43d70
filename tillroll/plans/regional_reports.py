"""Per-region and per-store report jobs.

Facts join the store directory on ``store_id`` (customers on
``home_club_id``); rows without a matching store are dropped. The directory
is a dimension: Spark broadcasts it when its measured size is under the
broadcast threshold and shuffles otherwise, so no size is assumed here.
Every analysis then runs with the region (or home store) as its report key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import as_date, days_idle, pct, ratio
from tillroll.operators import customers as C
from tillroll.operators import reporting as R
from tillroll.operators import sales as S
from tillroll.plans.customer_reports import AS_OF, load_members
from tillroll.plans.sales_reports import BASE_YEAR, YEAR, load_sales
from tillroll.sources.tables import TableStore


def load_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark, data_dir).read("store_directory")


def sales_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    stores = load_stores(spark, data_dir).select("store_id", "region")
    return load_sales(spark, data_dir).join(stores, on="store_id", how="inner")


def members_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    stores = load_stores(spark, data_dir).select(F.col("store_id").alias("home_club_id"), "region")
    return load_members(spark, data_dir).join(stores, on="home_club_id", how="inner")


def store_ranking_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store performance ranked within each region."""
    return S.store_performance(sales_with_region(spark, data_dir), by=["region"], rank_name="region_rank")


STORE_RANKING_BY_REGION_SQL = """
WITH s AS (
  SELECT d.region, f.store_id, sum(f.revenue) AS total_revenue,
         CAST(sum(f.transaction_count) AS BIGINT) AS total_transactions, sum(f.units_sold) AS units
  FROM store_month_sales f JOIN store_directory d ON f.store_id = d.store_id GROUP BY d.region, f.store_id)
SELECT region, store_id, total_revenue, total_transactions,
       CAST(round(CAST(total_revenue / NULLIF(total_transactions, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE)
         AS avg_basket,
       CAST(round(CAST(units / NULLIF(total_transactions, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE)
         AS units_per_transaction,
       CAST(rank() OVER (PARTITION BY region ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS region_rank
FROM s
"""


def category_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category performance within each region."""
    return S.category_performance(sales_with_region(spark, data_dir), by=["region"])


CATEGORY_MIX_BY_REGION_SQL = """
SELECT d.region, f.category, sum(f.revenue) AS total_revenue,
       CAST(round(CAST(sum(f.revenue) * 100.0 / NULLIF(sum(sum(f.revenue)) OVER (PARTITION BY d.region), 0)
                       AS DECIMAL(38, 10)), 2) AS DOUBLE) AS revenue_share_pct,
       CAST(sum(f.transaction_count) AS BIGINT) AS transactions,
       CAST(round(CAST(sum(f.revenue) / NULLIF(sum(f.transaction_count), 0) AS DECIMAL(38, 10)), 2) AS DOUBLE)
         AS avg_transaction,
       CAST(sum(f.units_sold) AS BIGINT) AS units
FROM store_month_sales f JOIN store_directory d ON f.store_id = d.store_id
GROUP BY d.region, f.category
"""


def tier_summary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership tier summary within each region of the home stores."""
    return C.tier_summary(members_with_region(spark, data_dir), by=["region"])


TIER_SUMMARY_BY_REGION_SQL = """
SELECT d.region, m.membership_tier, count(*) AS customer_count,
       CAST(round(CAST(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY d.region) AS DECIMAL(38, 10)), 2)
            AS DOUBLE) AS pct_of_customers,
       CAST(round(CAST(sum(m.lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_spend,
       CAST(round(CAST(sum(m.lifetime_spend) * 100.0
                       / NULLIF(sum(sum(m.lifetime_spend)) OVER (PARTITION BY d.region), 0)
                       AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pct_of_revenue,
       CAST(round(CAST(avg(m.lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_lifetime_spend,
       CAST(round(CAST(avg(m.total_visits) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_visits,
       CAST(round(CAST(avg(m.avg_basket_size) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_basket
FROM member_profiles m JOIN store_directory d ON m.home_club_id = d.store_id
GROUP BY d.region, m.membership_tier
"""


def activity_status_by_store(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customer activity bands for each home store."""
    members = load_members(spark, data_dir).filter(F.col("home_club_id").isNotNull())
    return C.activity_status(members, as_of, by=["home_club_id"])


ACTIVITY_STATUS_BY_STORE_SQL = """
WITH t AS (
  SELECT *, CASE WHEN date_diff('day', last_visit_date, DATE '2025-11-30') <= 30 THEN '1-Active (0-30 days)'
                 WHEN date_diff('day', last_visit_date, DATE '2025-11-30') <= 60 THEN '2-Recent (31-60 days)'
                 WHEN date_diff('day', last_visit_date, DATE '2025-11-30') <= 90 THEN '3-At Risk (61-90 days)'
                 ELSE '4-Churning (90+ days)' END AS activity_status
  FROM member_profiles WHERE home_club_id IS NOT NULL)
SELECT home_club_id, activity_status, count(*) AS customers,
       CAST(round(CAST(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY home_club_id) AS DECIMAL(38, 10)), 2)
            AS DOUBLE) AS pct,
       CAST(round(CAST(avg(lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_ltv,
       CAST(round(CAST(sum(lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_value_at_risk
FROM t GROUP BY home_club_id, activity_status
"""


def concentration_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue concentration segments within each region."""
    return C.revenue_concentration(members_with_region(spark, data_dir), by=["region"])


CONCENTRATION_BY_REGION_SQL = """
WITH m AS (SELECT d.region, c.customer_id, c.lifetime_spend
           FROM member_profiles c JOIN store_directory d ON c.home_club_id = d.store_id),
r AS (
  SELECT region, lifetime_spend,
         row_number() OVER (PARTITION BY region ORDER BY lifetime_spend DESC NULLS LAST, customer_id) AS rk,
         count(*) OVER (PARTITION BY region) AS n,
         sum(lifetime_spend) OVER (PARTITION BY region) AS total
  FROM m),
s AS (
  SELECT *, CASE WHEN rk * 100 <= n * 1 THEN 1 WHEN rk * 100 <= n * 5 THEN 2 WHEN rk * 100 <= n * 10 THEN 3
                 WHEN rk * 100 <= n * 20 THEN 4 ELSE 5 END AS o
  FROM r)
SELECT region,
       CASE o WHEN 1 THEN 'Top 1%' WHEN 2 THEN 'Top 5%' WHEN 3 THEN 'Top 10%' WHEN 4 THEN 'Top 20%'
              ELSE 'Bottom 80%' END AS segment,
       count(*) AS customers,
       CAST(round(CAST(sum(lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS segment_spend,
       CAST(round(CAST(sum(lifetime_spend) * 100.0 / NULLIF(any_value(total), 0) AS DECIMAL(38, 10)), 2)
            AS DOUBLE) AS pct_of_total
FROM s GROUP BY region, o
"""


def regional_exec_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                          base_year: int = BASE_YEAR, year: int = YEAR,
                          premium_tier: str = "Elite") -> DataFrame:
    """The executive summary computed separately for each region."""
    out = R.exec_summary(sales_with_region(spark, data_dir), members_with_region(spark, data_dir),
                         as_of, base_year, year, premium_tier, by=["region"], with_timestamp=False)
    return out.select("region", "total_revenue", f"revenue_{year}", f"revenue_{base_year}", "total_customers",
                      "avg_ltv", "premium_revenue_pct", "active_customers", "at_risk_customers")


REGIONAL_EXEC_SUMMARY_SQL = """
WITH s AS (
  SELECT d.region, sum(f.revenue) AS total_revenue,
         sum(CASE WHEN year(f.month) = 2025 THEN f.revenue END) AS revenue_2025,
         sum(CASE WHEN year(f.month) = 2024 THEN f.revenue END) AS revenue_2024
  FROM store_month_sales f JOIN store_directory d ON f.store_id = d.store_id GROUP BY d.region),
c AS (
  SELECT d.region, count(*) AS total_customers, avg(m.lifetime_spend) AS avg_ltv,
         sum(CASE WHEN m.membership_tier = 'Elite' THEN m.lifetime_spend END) * 100.0
           / NULLIF(sum(m.lifetime_spend), 0) AS premium_revenue_pct,
         count(*) FILTER (WHERE date_diff('day', m.last_visit_date, DATE '2025-11-30') <= 30) AS active_customers,
         count(*) FILTER (WHERE date_diff('day', m.last_visit_date, DATE '2025-11-30') > 90) AS at_risk_customers
  FROM member_profiles m JOIN store_directory d ON m.home_club_id = d.store_id GROUP BY d.region)
SELECT coalesce(s.region, c.region) AS region, s.total_revenue, s.revenue_2025, s.revenue_2024,
       coalesce(c.total_customers, 0) AS total_customers, c.avg_ltv, c.premium_revenue_pct,
       coalesce(c.active_customers, 0) AS active_customers, coalesce(c.at_risk_customers, 0) AS at_risk_customers
FROM s FULL OUTER JOIN c ON s.region = c.region
"""


def store_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-months inside each store's open period that have no sales rows."""
    return S.store_month_gaps(load_sales(spark, data_dir), load_stores(spark, data_dir))


STORE_MONTH_GAPS_SQL = """
WITH w AS (SELECT min(month) AS lo, max(month) AS hi FROM store_month_sales),
e AS (
  SELECT d.store_id, CAST(g.m AS DATE) AS month
  FROM store_directory d, w,
       generate_series(greatest(w.lo, coalesce(CAST(date_trunc('month', d.opened_date) AS DATE), w.lo)),
                       w.hi, INTERVAL 1 MONTH) g(m)
  WHERE d.store_id IS NOT NULL)
SELECT store_id, month FROM e
WHERE NOT EXISTS (SELECT 1 FROM store_month_sales s WHERE s.store_id = e.store_id AND s.month = e.month)
ORDER BY store_id, month
"""


def regional_payloads(spark: SparkSession, data_dir: str, as_of: str = AS_OF, base_year: int = BASE_YEAR,
                      year: int = YEAR, premium_tier: str = "Elite") -> DataFrame:
    """One narrative payload JSON per region, for per-region executive narratives."""
    return R.analysis_payload(sales_with_region(spark, data_dir), members_with_region(spark, data_dir),
                              as_of, base_year, year, premium_tier, by=["region"])


#: Activity bands of the regional report, by days since the last visit.
REGIONAL_BANDS = [(30, "Active (0-30 days)"), (60, "Recent (31-60 days)"), (90, "At Risk (61-90 days)"),
                  (180, "Churning (91-180 days)")]
REGIONAL_REST = "Churned (180+ days)"


def regional_analysis_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Six analyses of every region as rows of one report.

    Each row holds one result row as a JSON object, with the analysis it comes
    from and its place there.
    """
    sales, members, by = sales_with_region(spark, data_dir), members_with_region(spark, data_dir), ["region"]
    bands = F.array(*[F.lit(name) for _, name in REGIONAL_BANDS], F.lit(REGIONAL_REST))
    results = {
        "store_extremes": (S.store_extremes(sales, by=by), [F.col("side").desc(), F.col("position")]),
        "peak_periods": (S.peak_periods(sales, by=by), [F.col("grain"), F.col("period")]),
        "top_customers": (C.top_customers(members, by=by), [F.col("lifetime_spend").desc_nulls_last(), F.col("customer_id")]),
        "category_spend_by_tier": (C.category_spend_by_tier(members, by=by, position="_place"), [F.col("_place")]),
        "home_store_value": (C.home_store_value(members, by=by),
                             [F.col("total_customer_value").desc_nulls_last(), F.col("store_id")]),
        "activity_status": (C.activity_status(members, as_of, by, REGIONAL_BANDS, REGIONAL_REST),
                            [F.array_position(bands, F.col("activity_status"))]),
    }
    parts = []
    for name, (rows, order) in results.items():
        shown = F.struct(*[c for c in rows.columns if c not in ("region", "_place")])
        parts.append(rows.select("region", F.lit(name).alias("analysis"),
                                 F.row_number().over(Window.partitionBy("region").orderBy(*order)).alias("position"),
                                 F.to_json(shown, {"ignoreNullFields": "false"}).alias("content")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def store_scorecard(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every store's sales per square foot over the last year, ranked in its region, and its members' value and activity."""
    day = as_date(as_of)
    year = (F.col("month") > F.add_months(day, -12)) & (F.col("month") <= day)
    revenue = load_sales(spark, data_dir).where(year).groupBy("store_id").agg(F.sum("revenue").alias("revenue"))
    members = load_members(spark, data_dir).groupBy(F.col("home_club_id").alias("store_id")).agg(
        F.count("*").alias("members"), F.sum("lifetime_spend").alias("member_spend"),
        F.count_if(days_idle(as_of) <= 30).alias("_active"))
    stores = load_stores(spark, data_dir).select("store_id", "region", "square_footage")
    scored = (stores.join(revenue, "store_id", "left").join(members, "store_id", "left")
              .withColumn("revenue_per_sqft", ratio(F.col("revenue"), F.col("square_footage"))))
    place = F.rank().over(Window.partitionBy("region").orderBy(F.col("revenue_per_sqft").desc_nulls_last()))
    return scored.select("store_id", "region", "revenue", "revenue_per_sqft", place.alias("region_rank"),
                         F.coalesce("members", F.lit(0)).alias("members"), "member_spend",
                         pct(F.col("_active"), F.col("members")).alias("active_pct"))


STORE_SCORECARD_SQL = """
WITH r AS (
  SELECT store_id, sum(revenue) AS revenue FROM store_month_sales
  WHERE month > DATE '2024-11-30' AND month <= DATE '2025-11-30' GROUP BY 1),
m AS (
  SELECT home_club_id, count(*) AS members, sum(lifetime_spend) AS spend,
         count(*) FILTER (last_visit_date >= DATE '2025-10-31') AS active
  FROM member_profiles GROUP BY 1),
s AS (
  SELECT d.store_id, region, revenue, revenue / nullif(square_footage, 0) AS per_sqft, coalesce(members, 0) AS members, spend,
         active * 100.0 / members AS active_pct
  FROM store_directory d LEFT JOIN r ON d.store_id = r.store_id LEFT JOIN m ON d.store_id = home_club_id)
SELECT store_id, region, revenue, per_sqft AS revenue_per_sqft,
       CAST(rank() OVER (PARTITION BY region ORDER BY per_sqft DESC NULLS LAST) AS INTEGER) AS region_rank, members,
       spend AS member_spend, active_pct
FROM s
"""
