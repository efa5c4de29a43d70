"""Customer report jobs over the member snapshot table ``member_profiles``.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame
(the ranking-based reports run one small counting job when called). The
``*_SQL`` constants state the same results in plain SQL; the Pareto and
concentration statements use a global window, an independent check of the
bucketed ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers as C
from tillroll.sources.tables import TableStore, preview

AS_OF = "2025-11-30"


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark, data_dir).read("member_profiles")


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the customer table."""
    return C.customer_profile(load_members(spark, data_dir))


CUSTOMER_PROFILE_SQL = """
SELECT count(*) AS total_customers, count(DISTINCT home_club_id) AS num_home_stores,
       count(DISTINCT membership_tier) AS num_tiers, avg(lifetime_spend) AS avg_lifetime_spend,
       min(member_since) AS earliest_member_since, max(last_visit_date) AS latest_visit
FROM member_profiles
"""


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer headline figures in one row."""
    return C.customer_overview(load_members(spark, data_dir))


CUSTOMER_OVERVIEW_SQL = """
SELECT count(*) AS total_customers,
       CAST(round(CAST(sum(lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_lifetime_spend,
       CAST(round(CAST(avg(lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_lifetime_spend,
       CAST(round(CAST(avg(total_visits) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_visits,
       CAST(round(CAST(avg(avg_basket_size) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_basket
FROM member_profiles
"""


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per membership tier: customers, spend, shares and means."""
    return C.tier_summary(load_members(spark, data_dir))


TIER_SUMMARY_SQL = """
SELECT membership_tier, count(*) AS customer_count,
       CAST(round(CAST(count(*) * 100.0 / sum(count(*)) OVER () AS DECIMAL(38, 10)), 2) AS DOUBLE)
         AS pct_of_customers,
       CAST(round(CAST(sum(lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_spend,
       CAST(round(CAST(sum(lifetime_spend) * 100.0 / NULLIF(sum(sum(lifetime_spend)) OVER (), 0)
                       AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pct_of_revenue,
       CAST(round(CAST(avg(lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_lifetime_spend,
       CAST(round(CAST(avg(total_visits) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_visits,
       CAST(round(CAST(avg(avg_basket_size) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_basket
FROM member_profiles GROUP BY membership_tier ORDER BY sum(lifetime_spend) DESC NULLS LAST
"""


def tenure_cohorts(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers, mean spend and visits per tenure band."""
    return C.tenure_cohorts(load_members(spark, data_dir), as_of)


TENURE_COHORTS_SQL = """
WITH t AS (SELECT *, date_diff('day', member_since, DATE '2025-11-30') / 365.0 AS tenure FROM member_profiles)
SELECT CAST(CASE WHEN tenure < 1 THEN 1 WHEN tenure < 3 THEN 2 WHEN tenure < 5 THEN 3
                 WHEN tenure < 10 THEN 4 ELSE 5 END AS INTEGER) AS band_order,
       CASE WHEN tenure < 1 THEN '< 1 year' WHEN tenure < 3 THEN '1-3 years' WHEN tenure < 5 THEN '3-5 years'
            WHEN tenure < 10 THEN '5-10 years' ELSE '10+ years' END AS tenure_bucket,
       count(*) AS customers, avg(lifetime_spend) AS avg_ltv, avg(total_visits) AS avg_visits
FROM t GROUP BY 1, 2 ORDER BY 1
"""


def activity_status(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers by recency band with share and lifetime value."""
    return C.activity_status(load_members(spark, data_dir), as_of)


ACTIVITY_STATUS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN date_diff('day', last_visit_date, DATE '2025-11-30') <= 30 THEN '1-Active (0-30 days)'
                 WHEN date_diff('day', last_visit_date, DATE '2025-11-30') <= 60 THEN '2-Recent (31-60 days)'
                 WHEN date_diff('day', last_visit_date, DATE '2025-11-30') <= 90 THEN '3-At Risk (61-90 days)'
                 ELSE '4-Churning (90+ days)' END AS activity_status
  FROM member_profiles)
SELECT activity_status, count(*) AS customers,
       CAST(round(CAST(count(*) * 100.0 / sum(count(*)) OVER () AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pct,
       CAST(round(CAST(avg(lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_ltv,
       CAST(round(CAST(sum(lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_value_at_risk
FROM t GROUP BY activity_status ORDER BY activity_status
"""


def high_value_at_risk(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 60,
                       min_spend: float = 30000.0, k: int = 20) -> DataFrame:
    """Top spenders among customers idle more than sixty days."""
    return C.high_value_at_risk(load_members(spark, data_dir), as_of, days, min_spend, k)


HIGH_VALUE_AT_RISK_SQL = """
SELECT customer_id, first_name, last_name, membership_tier,
       CAST(round(CAST(lifetime_spend AS DECIMAL(38, 10)), 2) AS DOUBLE) AS lifetime_spend,
       last_visit_date, CAST(date_diff('day', last_visit_date, DATE '2025-11-30') AS INTEGER) AS days_since_visit
FROM member_profiles
WHERE date_diff('day', last_visit_date, DATE '2025-11-30') > 60 AND lifetime_spend > 30000
ORDER BY member_profiles.lifetime_spend DESC, customer_id LIMIT 20
"""


def top_customers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The highest-spending customers."""
    return C.top_customers(load_members(spark, data_dir), k)


TOP_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, membership_tier, home_club_id, lifetime_spend,
       total_visits, avg_basket_size
FROM member_profiles ORDER BY lifetime_spend DESC NULLS LAST, customer_id LIMIT 20
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend held by the top 1, 5, 10 and 20 percent of customers, as disjoint segments."""
    return C.revenue_concentration(load_members(spark, data_dir))


REVENUE_CONCENTRATION_SQL = """
WITH r AS (
  SELECT lifetime_spend, row_number() OVER (ORDER BY lifetime_spend DESC NULLS LAST, customer_id) AS rk,
         count(*) OVER () AS n
  FROM member_profiles),
s AS (
  SELECT *, CASE WHEN rk * 100 <= n * 1 THEN 1 WHEN rk * 100 <= n * 5 THEN 2 WHEN rk * 100 <= n * 10 THEN 3
                 WHEN rk * 100 <= n * 20 THEN 4 ELSE 5 END AS o
  FROM r)
SELECT CASE o WHEN 1 THEN 'Top 1%' WHEN 2 THEN 'Top 5%' WHEN 3 THEN 'Top 10%' WHEN 4 THEN 'Top 20%'
              ELSE 'Bottom 80%' END AS segment,
       count(*) AS customers,
       CAST(round(CAST(sum(lifetime_spend) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS segment_spend,
       CAST(round(CAST(sum(lifetime_spend) * 100.0 / NULLIF((SELECT sum(lifetime_spend) FROM member_profiles), 0)
                       AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pct_of_total
FROM s GROUP BY o ORDER BY o
"""


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative spend curve over customers in spend order."""
    return C.pareto_curve(load_members(spark, data_dir))


PARETO_CURVE_SQL = """
WITH c AS (SELECT customer_id, lifetime_spend FROM member_profiles WHERE lifetime_spend IS NOT NULL),
r AS (
  SELECT customer_id,
         row_number() OVER (ORDER BY lifetime_spend DESC, customer_id) AS rk,
         count(*) OVER () AS n,
         sum(lifetime_spend) OVER (ORDER BY lifetime_spend DESC, customer_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(lifetime_spend) OVER () AS total
  FROM c)
SELECT customer_id, rk AS rank, rk * 100.0 / n AS pct_customers,
       CASE WHEN total <> 0 THEN run * 100.0 / total END AS cum_spend_pct
FROM r
"""


def pareto_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend share reached by the top 5, 10 and 20 percent of customers."""
    return C.pareto_points(load_members(spark, data_dir))


PARETO_POINTS_SQL = """
WITH c AS (SELECT customer_id, lifetime_spend FROM member_profiles WHERE lifetime_spend IS NOT NULL),
r AS (
  SELECT row_number() OVER (ORDER BY lifetime_spend DESC, customer_id) AS rk,
         sum(lifetime_spend) OVER (ORDER BY lifetime_spend DESC, customer_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(lifetime_spend) OVER () AS total, count(*) OVER () AS n
  FROM c),
p AS (SELECT * FROM (VALUES (5), (10), (20)) v(pct))
SELECT CAST(p.pct AS INTEGER) AS pct, CAST(r.rk AS BIGINT) AS customers,
       CASE WHEN r.total <> 0 THEN r.run * 100.0 / r.total END AS cum_spend_pct
FROM p JOIN r ON r.rk = least(CAST(floor(r.n * p.pct / 100) AS BIGINT) + 1, r.n)
ORDER BY 1
"""


def category_spend_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend of five categories per tier."""
    return C.category_spend_by_tier(load_members(spark, data_dir))


CATEGORY_SPEND_BY_TIER_SQL = """
SELECT membership_tier,
       CAST(round(CAST(avg(spend_grocery) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS grocery,
       CAST(round(CAST(avg(spend_meat_seafood) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS meat_seafood,
       CAST(round(CAST(avg(spend_electronics) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS electronics,
       CAST(round(CAST(avg(spend_household) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS household,
       CAST(round(CAST(avg(spend_beverages) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS beverages
FROM member_profiles GROUP BY membership_tier ORDER BY avg(lifetime_spend) DESC NULLS LAST
"""


def home_store_value(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Home stores whose customers hold the most lifetime spend."""
    return C.home_store_value(load_members(spark, data_dir), k)


HOME_STORE_VALUE_SQL = """
SELECT home_club_id AS store_id, count(*) AS customer_count, avg(lifetime_spend) AS avg_customer_ltv,
       sum(lifetime_spend) AS total_customer_value
FROM member_profiles GROUP BY home_club_id
ORDER BY total_customer_value DESC NULLS LAST, store_id ASC NULLS LAST LIMIT 10
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """First rows of chosen member columns in customer id order."""
    return preview(load_members(spark, data_dir), n,
                   ["customer_id", "first_name", "last_name", "membership_tier"], ["customer_id"])


PREVIEW_ROWS_SQL = """
SELECT customer_id, first_name, last_name, membership_tier FROM member_profiles ORDER BY customer_id LIMIT 3
"""
