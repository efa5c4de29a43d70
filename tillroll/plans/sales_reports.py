"""Sales report jobs: read the monthly sales table and run one analysis.

Each function takes ``(spark, data_dir)`` where ``data_dir`` is a namespace
folder holding ``store_month_sales.parquet`` (see
:class:`tillroll.sources.TableStore`), and returns a lazy DataFrame. The
``*_SQL`` constants state the same result in plain SQL over tables of the
same names; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import generate as G
from tillroll.operators import sales as S
from tillroll.operators.forecast import forecast_sales
from tillroll.sources.tables import TableStore

AS_OF = "2025-11-30"
BASE_YEAR, YEAR = 2024, 2025
SPLIT = "2025-05-01"
PEAK_THRESHOLD = 115_000_000.0


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark, data_dir).read("store_month_sales")


def sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the monthly sales table."""
    return S.sales_profile(load_sales(spark, data_dir))


SALES_PROFILE_SQL = """
SELECT count(*) AS row_count, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT store_id) AS num_stores, count(DISTINCT category) AS num_categories,
       sum(revenue) AS total_revenue, CAST(sum(transaction_count) AS BIGINT) AS total_transactions
FROM store_month_sales
"""


def revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline sales totals in one row."""
    return S.revenue_overview(load_sales(spark, data_dir))


REVENUE_OVERVIEW_SQL = """
SELECT sum(revenue) AS total_revenue,
       CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
       CAST(sum(units_sold) AS BIGINT) AS total_units,
       sum(revenue) / NULLIF(sum(transaction_count), 0) AS avg_transaction_value,
       count(DISTINCT store_id) AS num_stores, count(DISTINCT month) AS num_months,
       min(month) AS start_date, max(month) AS end_date
FROM store_month_sales
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions and basket per month present, in month order."""
    return S.monthly_trend(load_sales(spark, data_dir))


MONTHLY_TREND_SQL = """
SELECT month, sum(revenue) AS monthly_revenue,
       CAST(sum(transaction_count) AS BIGINT) AS monthly_transactions,
       sum(revenue) / NULLIF(sum(transaction_count), 0) AS avg_basket
FROM store_month_sales GROUP BY month ORDER BY month
"""


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and transactions per calendar quarter."""
    return S.quarterly_revenue(load_sales(spark, data_dir))


QUARTERLY_REVENUE_SQL = """
SELECT CAST(year(month) AS VARCHAR) || '-Q' || CAST(quarter(month) AS VARCHAR) AS quarter,
       sum(revenue) AS quarterly_revenue,
       CAST(sum(transaction_count) AS BIGINT) AS quarterly_transactions
FROM store_month_sales GROUP BY 1 ORDER BY 1
"""


def yoy_by_month(spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR, year: int = YEAR) -> DataFrame:
    """Month-number revenue of one year against the year before."""
    return S.yoy_by_month(load_sales(spark, data_dir), base_year, year)


YOY_BY_MONTH_SQL = """
WITH m AS (
  SELECT year(month) AS y, CAST(month(month) AS INTEGER) AS month_num, sum(revenue) AS rev
  FROM store_month_sales GROUP BY 1, 2)
SELECT a.month_num, a.rev AS revenue_2024, b.rev AS revenue_2025,
       CAST(round(CAST((b.rev - a.rev) * 100.0 / NULLIF(a.rev, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE)
         AS yoy_growth_pct
FROM m a JOIN m b ON a.month_num = b.month_num AND a.y = 2024 AND b.y = 2025
ORDER BY a.month_num
"""


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per month number over the mean of all monthly totals."""
    return S.seasonality_index(load_sales(spark, data_dir))


SEASONALITY_INDEX_SQL = """
WITH t AS (SELECT month, sum(revenue) AS total FROM store_month_sales GROUP BY month),
     b AS (SELECT avg(total) AS base FROM t)
SELECT CAST(month(month) AS INTEGER) AS month_num,
       CAST(round(CAST(avg(total) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_revenue,
       CAST(round(CAST(avg(total) * 100.0 / NULLIF(any_value(b.base), 0) AS DECIMAL(38, 10)), 1) AS DOUBLE)
         AS seasonality_index
FROM t CROSS JOIN b GROUP BY 1 ORDER BY 1
"""


def seasonality_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonality index per month number labelled low, normal or high."""
    return S.seasonality_bands(load_sales(spark, data_dir))


SEASONALITY_BANDS_SQL = """
WITH t AS (SELECT month, sum(revenue) AS total FROM store_month_sales GROUP BY month),
     b AS (SELECT avg(total) AS base FROM t),
     i AS (SELECT CAST(month(month) AS INTEGER) AS month_num,
                  avg(total) * 100.0 / NULLIF(any_value(b.base), 0) AS idx
           FROM t CROSS JOIN b GROUP BY 1)
SELECT month_num, strftime(make_date(2000, month_num, 1), '%B') AS month_name,
       CAST(round(CAST(idx AS DECIMAL(38, 10)), 1) AS DOUBLE) AS seasonality_index,
       CASE WHEN idx < 85 THEN 'low' WHEN idx > 115 THEN 'high' ELSE 'normal' END AS band
FROM i ORDER BY month_num
"""


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store revenue, ratios and revenue rank."""
    return S.store_performance(load_sales(spark, data_dir))


STORE_PERFORMANCE_SQL = """
WITH s AS (
  SELECT store_id, sum(revenue) AS total_revenue,
         CAST(sum(transaction_count) AS BIGINT) AS total_transactions, sum(units_sold) AS units
  FROM store_month_sales GROUP BY store_id)
SELECT store_id, total_revenue, total_transactions,
       CAST(round(CAST(total_revenue / NULLIF(total_transactions, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE)
         AS avg_basket,
       CAST(round(CAST(units / NULLIF(total_transactions, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE)
         AS units_per_transaction,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM s ORDER BY total_revenue DESC NULLS LAST
"""


def store_extremes(spark: SparkSession, data_dir: str, top: int = 10, bottom: int = 5) -> DataFrame:
    """Best and worst stores by revenue, tagged by side."""
    return S.store_extremes(load_sales(spark, data_dir), top, bottom)


STORE_EXTREMES_SQL = """
WITH s AS (
  SELECT store_id, sum(revenue) AS total_revenue,
         CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
         sum(revenue) / NULLIF(sum(transaction_count), 0) AS avg_basket,
         sum(units_sold) / NULLIF(sum(transaction_count), 0) AS units_per_transaction
  FROM store_month_sales GROUP BY store_id),
r AS (
  SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, store_id) AS t,
            row_number() OVER (ORDER BY total_revenue ASC NULLS LAST, store_id) AS b
  FROM s)
SELECT 'top' AS side, CAST(t AS INTEGER) AS position, store_id, total_revenue, total_transactions,
       avg_basket, units_per_transaction FROM r WHERE t <= 10
UNION ALL
SELECT 'bottom', CAST(b AS INTEGER), store_id, total_revenue, total_transactions,
       avg_basket, units_per_transaction FROM r WHERE b <= 5
"""


def store_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of revenue across stores."""
    return S.store_dispersion(load_sales(spark, data_dir))


STORE_DISPERSION_SQL = """
WITH s AS (SELECT store_id, sum(revenue) AS t FROM store_month_sales GROUP BY store_id)
SELECT avg(t) AS avg_store_revenue, stddev_samp(t) AS stddev_revenue, min(t) AS min_revenue,
       max(t) AS max_revenue, (max(t) - min(t)) * 100.0 / NULLIF(avg(t), 0) AS revenue_spread_pct
FROM s
"""


def store_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's revenue against the mean store total."""
    return S.store_vs_average(load_sales(spark, data_dir))


STORE_VS_AVERAGE_SQL = """
WITH s AS (SELECT store_id, sum(revenue) AS total_revenue FROM store_month_sales GROUP BY store_id)
SELECT store_id, total_revenue, avg(total_revenue) OVER () AS avg_store_revenue,
       total_revenue > avg(total_revenue) OVER () AS above_average
FROM s ORDER BY total_revenue DESC NULLS LAST
"""


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, share, transactions, ticket and units per category."""
    return S.category_performance(load_sales(spark, data_dir))


CATEGORY_PERFORMANCE_SQL = """
SELECT category, sum(revenue) AS total_revenue,
       CAST(round(CAST(sum(revenue) * 100.0 / NULLIF((SELECT sum(revenue) FROM store_month_sales), 0)
                       AS DECIMAL(38, 10)), 2) AS DOUBLE) AS revenue_share_pct,
       CAST(sum(transaction_count) AS BIGINT) AS transactions,
       CAST(round(CAST(sum(revenue) / NULLIF(sum(transaction_count), 0) AS DECIMAL(38, 10)), 2) AS DOUBLE)
         AS avg_transaction,
       CAST(sum(units_sold) AS BIGINT) AS units
FROM store_month_sales GROUP BY category ORDER BY total_revenue DESC NULLS LAST
"""


def category_growth(spark: SparkSession, data_dir: str, split: str = SPLIT) -> DataFrame:
    """Category revenue before and from the split month, with growth."""
    return S.category_growth(load_sales(spark, data_dir), split)


CATEGORY_GROWTH_SQL = """
WITH a AS (
  SELECT category, sum(revenue) AS rev, count(DISTINCT month) AS months
  FROM store_month_sales WHERE category IS NOT NULL AND month < DATE '2025-05-01' GROUP BY category),
b AS (
  SELECT category, sum(revenue) AS rev, count(DISTINCT month) AS months
  FROM store_month_sales WHERE category IS NOT NULL AND month >= DATE '2025-05-01' GROUP BY category)
SELECT a.category,
       CAST(round(CAST(a.rev AS DECIMAL(38, 10)), 2) AS DOUBLE) AS first_period_revenue,
       CAST(round(CAST(b.rev AS DECIMAL(38, 10)), 2) AS DOUBLE) AS second_period_revenue,
       CAST(round(CAST((b.rev - a.rev) * 100.0 / NULLIF(a.rev, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE)
         AS growth_rate_pct,
       a.months AS first_period_months, b.months AS second_period_months
FROM a JOIN b ON a.category = b.category
ORDER BY growth_rate_pct DESC NULLS LAST
"""


def peak_periods(spark: SparkSession, data_dir: str, threshold: float = PEAK_THRESHOLD) -> DataFrame:
    """Peak months and peak quarters."""
    return S.peak_periods(load_sales(spark, data_dir), threshold)


PEAK_PERIODS_SQL = """
SELECT 'month' AS grain, strftime(month, '%Y-%m') AS period, sum(revenue) AS revenue,
       (month(month) = 12 OR coalesce(sum(revenue) > 115000000, false)) AS is_peak
FROM store_month_sales GROUP BY month
UNION ALL
SELECT 'quarter', CAST(year(month) AS VARCHAR) || '-Q' || CAST(quarter(month) AS VARCHAR),
       sum(revenue), quarter(month) = 4
FROM store_month_sales GROUP BY year(month), quarter(month)
"""


def month_spine(spark: SparkSession, data_dir: str, as_of: str | None = None, days: int = 540) -> DataFrame:
    """First days of months in the window ending at the reporting date.

    Without ``as_of`` the reporting date is the last day of the latest
    month in the sales table, found by a one-row aggregate kept lazy.
    """
    if as_of is None:
        last = load_sales(spark, data_dir).agg(F.last_day(F.max("month")).alias("as_of"))
        return G.month_spine(spark, last, days)
    return G.month_spine(spark, as_of, days)


MONTH_SPINE_SQL = """
WITH a AS (SELECT last_day(max(month)) AS as_of FROM store_month_sales)
SELECT CAST(m AS DATE) AS month
FROM a, generate_series(CAST(date_trunc('month', as_of - INTERVAL 540 DAY) AS DATE), as_of, INTERVAL 1 MONTH) g(m)
WHERE CAST(m AS DATE) >= as_of - INTERVAL 540 DAY
ORDER BY 1
"""


def forecast_store_sales(spark: SparkSession, data_dir: str, first_month: str = "2025-09-01") -> DataFrame:
    """The expected revenue of each store and category in the twelve months from ``first_month``."""
    return forecast_sales(load_sales(spark, data_dir), first_month)


def flag_unusual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures far from what the store and season suggest: loading errors, or stores in trouble."""
    return S.unusual_sales(load_sales(spark, data_dir))


FLAG_UNUSUAL_SALES_SQL = """
WITH f AS (
  SELECT store_id, month, category, sum(revenue) AS revenue FROM store_month_sales
  WHERE category IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL),
l AS (SELECT store_id, category, median(revenue) AS level FROM f GROUP BY ALL HAVING level > 0),
m AS (SELECT category, month, median(revenue / level) AS factor FROM f JOIN l USING (store_id, category) GROUP BY ALL)
SELECT store_id, month, category, revenue, level * factor AS expected_revenue
FROM f JOIN l USING (store_id, category) JOIN m USING (category, month)
WHERE revenue < 0.5 * level * factor OR revenue > 1.5 * level * factor
"""
