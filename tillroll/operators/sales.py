"""Revenue, store and category analytics over the monthly sales fact.

Every operator takes the sales fact (``store_id``, ``month``, ``category``,
``revenue``, ``transaction_count``, ``units_sold``) and returns a lazy
DataFrame. Every row counts, repeated rows included; sums skip NULLs and are
NULL when nothing is summed; ratios with a zero or NULL denominator are NULL;
rounding is half away from zero.

``by`` names report-key columns (a region, a store, ...) already present on
the input. Totals, shares and ranks are then computed within each key, so one
call yields one report per key. Ranks and shares are taken over the
*aggregated* rows (one per store, month or category), whose count is bounded
by the dimension, never by the number of fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.checkpoints import checkpointed
from tillroll.functions.exprs import as_date, pct, ratio, round_half_up, to_py_date, total_over
from tillroll.operators.ranking import first_rows


def _keys(by: Sequence[str]) -> list:
    return [F.col(b) for b in by]


def sales_profile(sales: DataFrame) -> DataFrame:
    """One-row profile: size, month range, distinct stores and categories, totals."""
    return sales.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.countDistinct("store_id").alias("num_stores"),
        F.countDistinct("category").alias("num_categories"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("transaction_count").alias("total_transactions"),
    )


def totals_by(sales: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """Sales summed by each of ``columns`` on its own, from a single pass over ``sales``.

    The results have the columns of a sales table, so the operators here that only
    add up revenue, transactions and units by that column give the same on them.
    """
    sums = (sales.groupingSets([[c] for c in columns], *columns)
            .agg(*[F.sum(c).alias(c) for c in ("revenue", "transaction_count", "units_sold")], F.grouping_id().alias("_set")))
    sums = checkpointed(sums)
    # A set's number has a bit for every column that it leaves out, the first column's being the highest.
    every = 2 ** len(columns) - 1
    return {c: sums.where(F.col("_set") == every - 2 ** (len(columns) - 1 - i)).drop("_set") for i, c in enumerate(columns)}


def revenue_overview(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headline totals: revenue, transactions, units, ticket, stores, months, range."""
    agg = sales.groupBy(*by).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("transaction_count").alias("total_transactions"),
        F.sum("units_sold").alias("total_units"),
        F.countDistinct("store_id").alias("num_stores"),
        F.countDistinct("month").alias("num_months"),
        F.min("month").alias("start_date"),
        F.max("month").alias("end_date"),
    )
    return agg.select(
        *by, "total_revenue", "total_transactions", "total_units",
        ratio(F.col("total_revenue"), F.col("total_transactions")).alias("avg_transaction_value"),
        "num_stores", "num_months", "start_date", "end_date")


def monthly_trend(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, transactions and basket per month present, in month order."""
    return (sales.groupBy(*by, "month")
            .agg(F.sum("revenue").alias("monthly_revenue"),
                 F.sum("transaction_count").alias("monthly_transactions"))
            .withColumn("avg_basket", ratio(F.col("monthly_revenue"), F.col("monthly_transactions")))
            .orderBy(*by, "month"))


def quarterly_revenue(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue and transactions per calendar quarter (``2025-Q3``); partial quarters kept."""
    label = F.concat(F.year("month").cast("string"), F.lit("-Q"), F.quarter("month").cast("string"))
    return (sales.groupBy(*by, label.alias("quarter"))
            .agg(F.sum("revenue").alias("quarterly_revenue"),
                 F.sum("transaction_count").alias("quarterly_transactions"))
            .orderBy(*by, "quarter"))


def yoy_by_month(sales: DataFrame, base_year: int, year: int, by: Sequence[str] = ()) -> DataFrame:
    """Month-number revenue in ``base_year`` against ``year``, for numbers present in both.

    One conditional aggregate replaces the self-join of the two years; the
    date-range filter reaches the Parquet scan.
    """
    lo, hi = min(base_year, year), max(base_year, year)
    in_base = F.year("month") == base_year
    in_year = F.year("month") == year
    rows = sales.filter((F.col("month") >= as_date(f"{lo:04d}-01-01"))
                        & (F.col("month") < as_date(f"{hi + 1:04d}-01-01")))
    agg = rows.groupBy(*by, F.month("month").cast("int").alias("month_num")).agg(
        F.sum(F.when(in_base, F.col("revenue"))).alias("_old"),
        F.sum(F.when(in_year, F.col("revenue"))).alias("_new"),
        F.count_if(in_base).alias("_n_old"),
        F.count_if(in_year).alias("_n_new"))
    return (agg.filter((F.col("_n_old") > 0) & (F.col("_n_new") > 0))
            .select(*by, "month_num",
                    F.col("_old").alias(f"revenue_{base_year}"),
                    F.col("_new").alias(f"revenue_{year}"),
                    round_half_up(pct(F.col("_new") - F.col("_old"), F.col("_old")), 2)
                    .alias("yoy_growth_pct"))
            .orderBy(*by, "month_num"))


def _seasonality_raw(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    monthly = sales.groupBy(*by, "month").agg(F.sum("revenue").alias("_total"))
    per_num = (monthly.groupBy(*by, F.month("month").cast("int").alias("month_num"))
               .agg(F.avg("_total").alias("_avg"), F.sum("_total").alias("_sum"),
                    F.count("_total").alias("_cnt")))
    # the baseline is the mean of *all* monthly totals: sum of sums / count of counts
    w = Window.partitionBy(*_keys(by))
    baseline = F.sum("_sum").over(w) / F.sum("_cnt").over(w)
    return per_num.withColumn("_index", ratio(F.col("_avg") * 100.0, baseline))


def seasonality_index(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean monthly revenue per month number and its ratio to the mean of all months."""
    return (_seasonality_raw(sales, by)
            .select(*by, "month_num",
                    round_half_up(F.col("_avg"), 2).alias("avg_revenue"),
                    round_half_up(F.col("_index"), 1).alias("seasonality_index"))
            .orderBy(*by, "month_num"))


def seasonality_bands(sales: DataFrame, low: float = 85.0, high: float = 115.0,
                      by: Sequence[str] = ()) -> DataFrame:
    """Label each month number's index low, normal or high (on the unrounded index)."""
    raw = _seasonality_raw(sales, by)
    name = F.date_format(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1)), "MMMM")
    band = (F.when(F.col("_index") < low, "low")
            .when(F.col("_index") > high, "high")
            .otherwise("normal"))
    return (raw.select(*by, "month_num", name.alias("month_name"),
                       round_half_up(F.col("_index"), 1).alias("seasonality_index"),
                       band.alias("band"))
            .orderBy(*by, "month_num"))


def store_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-store sums and unrounded ratios; the base of the store reports."""
    return (sales.groupBy(*by, "store_id")
            .agg(F.sum("revenue").alias("total_revenue"),
                 F.sum("transaction_count").alias("total_transactions"),
                 F.sum("units_sold").alias("_units"))
            .withColumn("avg_basket", ratio(F.col("total_revenue"), F.col("total_transactions")))
            .withColumn("units_per_transaction", ratio(F.col("_units"), F.col("total_transactions")))
            .drop("_units"))


def store_performance(sales: DataFrame, by: Sequence[str] = (), rank_name: str = "revenue_rank") -> DataFrame:
    """Per-store revenue, transactions, basket and units per transaction, ranked.

    The rank is 1 plus the number of stores (of the same key) with strictly
    greater revenue; a NULL total ranks after all others.
    """
    w = Window.partitionBy(*_keys(by)).orderBy(F.col("total_revenue").desc_nulls_last())
    return (store_totals(sales, by)
            .withColumn(rank_name, F.rank().over(w).cast("int"))
            .select(*by, "store_id", "total_revenue", "total_transactions",
                    round_half_up(F.col("avg_basket"), 2).alias("avg_basket"),
                    round_half_up(F.col("units_per_transaction"), 2).alias("units_per_transaction"),
                    rank_name)
            .orderBy(*by, F.col("total_revenue").desc_nulls_last(), "store_id"))


def store_extremes(sales: DataFrame, top: int = 10, bottom: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The best ``top`` and worst ``bottom`` stores by revenue, tagged by side.

    NULL totals come last on both sides; ties go to the lower store id.
    """
    totals = store_totals(sales, by=by)
    revenue = F.col("total_revenue")
    sides = [first_rows(totals, [order, F.col("store_id")], k, by).withColumn("side", F.lit(side))
             for side, order, k in (("top", revenue.desc_nulls_last(), top), ("bottom", revenue.asc_nulls_last(), bottom))]
    return sides[0].unionByName(sides[1]).select(
        *by, "side", "position", "store_id", "total_revenue", "total_transactions", "avg_basket", "units_per_transaction")


def store_dispersion(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Spread of store totals: mean, sample deviation, min, max, range over mean."""
    totals = sales.groupBy(*by, "store_id").agg(F.sum("revenue").alias("t"))
    return (totals.groupBy(*by).agg(
        F.avg("t").alias("avg_store_revenue"),
        F.stddev_samp("t").alias("stddev_revenue"),
        F.min("t").alias("min_revenue"),
        F.max("t").alias("max_revenue"))
        .withColumn("revenue_spread_pct",
                    pct(F.col("max_revenue") - F.col("min_revenue"), F.col("avg_store_revenue"))))


def store_vs_average(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each store's revenue against the mean of all store totals."""
    totals = sales.groupBy(*by, "store_id").agg(F.sum("revenue").alias("total_revenue"))
    avg = F.avg("total_revenue").over(Window.partitionBy(*_keys(by)))
    return (totals.withColumn("avg_store_revenue", avg)
            .withColumn("above_average", F.col("total_revenue") > F.col("avg_store_revenue"))
            .orderBy(*by, F.col("total_revenue").desc_nulls_last(), "store_id"))


def category_performance(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, share of revenue, transactions, ticket and units per category."""
    agg = sales.groupBy(*by, "category").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("transaction_count").alias("transactions"),
        F.sum("units_sold").alias("units"))
    return (agg.select(
        *by, "category", "total_revenue",
        round_half_up(pct(F.col("total_revenue"), total_over("total_revenue", by)), 2).alias("revenue_share_pct"),
        "transactions",
        round_half_up(ratio(F.col("total_revenue"), F.col("transactions")), 2).alias("avg_transaction"),
        "units")
        .orderBy(*by, F.col("total_revenue").desc_nulls_last(), "category"))


def category_growth(sales: DataFrame, split, by: Sequence[str] = ()) -> DataFrame:
    """Category revenue before and from ``split``, growth and months per side.

    Rows are first reduced to one per category and month, so the month
    counts need no distinct-count expansion.
    """
    split_d = as_date(to_py_date(split))
    per_month = (sales.filter(F.col("category").isNotNull())
                 .groupBy(*by, "category", "month")
                 .agg(F.sum("revenue").alias("r")))
    first = F.col("month") < split_d
    agg = per_month.groupBy(*by, "category").agg(
        F.sum(F.when(first, F.col("r"))).alias("_a"),
        F.sum(F.when(~first, F.col("r"))).alias("_b"),
        F.count_if(first).alias("first_period_months"),
        F.count_if(~first).alias("second_period_months"))
    return (agg.filter((F.col("first_period_months") > 0) & (F.col("second_period_months") > 0))
            .select(*by, "category",
                    round_half_up(F.col("_a"), 2).alias("first_period_revenue"),
                    round_half_up(F.col("_b"), 2).alias("second_period_revenue"),
                    round_half_up(pct(F.col("_b") - F.col("_a"), F.col("_a")), 2).alias("growth_rate_pct"),
                    "first_period_months", "second_period_months")
            .orderBy(*by, F.col("growth_rate_pct").desc_nulls_last(), "category"))


def peak_periods(sales: DataFrame, threshold: float = 115_000_000.0, by: Sequence[str] = ()) -> DataFrame:
    """Flag peak months (December or revenue above ``threshold``) and fourth quarters."""
    months = (sales.groupBy(*by, "month").agg(F.sum("revenue").alias("revenue"))
              .select(*by, F.lit("month").alias("grain"),
                      F.date_format("month", "yyyy-MM").alias("period"),
                      "revenue",
                      ((F.month("month") == 12)
                       | F.coalesce(F.col("revenue") > threshold, F.lit(False))).alias("is_peak")))
    quarters = (sales.groupBy(*by, F.year("month").alias("y"), F.quarter("month").alias("q"))
                .agg(F.sum("revenue").alias("revenue"))
                .select(*by, F.lit("quarter").alias("grain"),
                        F.concat(F.col("y").cast("string"), F.lit("-Q"), F.col("q").cast("string")).alias("period"),
                        "revenue", (F.col("q") == 4).alias("is_peak")))
    return months.unionByName(quarters).orderBy(*by, "grain", "period")


def store_month_gaps(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Store-months with no sales rows inside the store's open period.

    The window is the sales table's first to last month; a store is open
    from the month of its ``opened_date`` (the whole window when unknown).
    Each store's expected months are generated with ``sequence`` on its own
    row, and the months present are removed with an anti-join, so no grid
    of every store against every month is ever shuffled as pairs.
    """
    bounds = sales.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return sales.sparkSession.createDataFrame([], "store_id bigint, month date")
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    start = F.greatest(lo, F.coalesce(F.trunc(F.col("opened_date"), "month"), lo))
    expected = (stores.filter(F.col("store_id").isNotNull())
                .select("store_id", F.explode(F.when(start <= hi, F.sequence(start, hi, F.expr("interval 1 month")))
                                              .otherwise(F.array().cast("array<date>"))).alias("month")))
    present = sales.select("store_id", "month").distinct()
    return (expected.join(present, on=["store_id", "month"], how="left_anti")
            .orderBy("store_id", "month"))


def unusual_sales(sales: DataFrame, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Figures below ``low`` or above ``high`` times what the store and the month suggest.

    A figure is a store's summed revenue in a month and category. Its expected
    value is the store's median figure in the category times the month's factor,
    which is the median of figure over store median among the category's stores.
    Figures loaded twice stand out that way. Stores whose median isn't above zero are left out.
    """
    figures = (sales.where(F.col("category").isNotNull() & F.col("revenue").isNotNull())
               .groupBy("store_id", "month", "category").agg(F.sum("revenue").alias("revenue")))
    levels = figures.groupBy("store_id", "category").agg(F.median("revenue").alias("_level")).where("_level > 0")
    levelled = figures.join(levels, ["store_id", "category"])
    factors = levelled.groupBy("category", "month").agg(F.median(F.col("revenue") / F.col("_level")).alias("_factor"))
    expected = levelled.join(factors, ["category", "month"]).withColumn("expected_revenue", F.col("_level") * F.col("_factor"))
    usual = F.col("revenue").between(F.col("expected_revenue") * low, F.col("expected_revenue") * high)
    return expected.where(~usual).select("store_id", "month", "category", "revenue", "expected_revenue")
