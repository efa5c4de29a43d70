"""Customer analytics over the member snapshot (one row per customer).

Averages and sums skip NULLs and are NULL when nothing is left; rounding is
half away from zero. ``by`` names report-key columns (a region or a home
store) already on the input; shares, ranks and top-k are then computed
within each key.

Customer-grain orderings (Pareto curve, concentration segments) use
:func:`tillroll.operators.ranking.ordered_positions`, which never moves all
customers into one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import as_date, days_idle, pct, round_half_up, to_py_date, total_over
from tillroll.operators.ranking import first_rows, ordered_positions

# Activity bands by days since the last visit, upper bound included, first match wins.
ACTIVITY_BANDS = [
    (30, "1-Active (0-30 days)"),
    (60, "2-Recent (31-60 days)"),
    (90, "3-At Risk (61-90 days)"),
]
ACTIVITY_REST = "4-Churning (90+ days)"

# Tenure bands in years, upper bound excluded, first match wins.
TENURE_BANDS = [(1, "< 1 year"), (3, "1-3 years"), (5, "3-5 years"), (10, "5-10 years")]
TENURE_REST = "10+ years"

# Concentration cuts in percent of customers, and the label of the remainder.
CONCENTRATION_CUTS = [(1, "Top 1%"), (5, "Top 5%"), (10, "Top 10%"), (20, "Top 20%")]
CONCENTRATION_REST = "Bottom 80%"


def customer_profile(cust: DataFrame) -> DataFrame:
    """One-row profile: customers, distinct home stores and tiers, mean spend, date range."""
    return cust.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.countDistinct("home_club_id").alias("num_home_stores"),
        F.countDistinct("membership_tier").alias("num_tiers"),
        F.avg("lifetime_spend").alias("avg_lifetime_spend"),
        F.min("member_since").alias("earliest_member_since"),
        F.max("last_visit_date").alias("latest_visit"),
    )


def customer_overview(cust: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headline customer figures; the basket is the plain mean over customers."""
    return cust.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_customers"),
        round_half_up(F.sum("lifetime_spend"), 2).alias("total_lifetime_spend"),
        round_half_up(F.avg("lifetime_spend"), 2).alias("avg_lifetime_spend"),
        round_half_up(F.avg("total_visits"), 1).alias("avg_visits"),
        round_half_up(F.avg("avg_basket_size"), 2).alias("avg_basket"),
    )


def tier_summary(cust: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per membership tier: customers, spend, their shares, and means."""
    agg = cust.groupBy(*by, "membership_tier").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("lifetime_spend").alias("_spend"),
        F.avg("lifetime_spend").alias("_avg_spend"),
        F.avg("total_visits").alias("_avg_visits"),
        F.avg("avg_basket_size").alias("_avg_basket"))
    return (agg.select(
        *by, "membership_tier", "customer_count",
        round_half_up(pct(F.col("customer_count"), total_over("customer_count", by)), 2).alias("pct_of_customers"),
        round_half_up(F.col("_spend"), 2).alias("total_spend"),
        round_half_up(pct(F.col("_spend"), total_over("_spend", by)), 2).alias("pct_of_revenue"),
        round_half_up(F.col("_avg_spend"), 2).alias("avg_lifetime_spend"),
        round_half_up(F.col("_avg_visits"), 1).alias("avg_visits"),
        round_half_up(F.col("_avg_basket"), 2).alias("avg_basket"),
        F.col("_spend"))
        .orderBy(*by, F.col("_spend").desc_nulls_last(), "membership_tier")
        .drop("_spend"))


def tenure_cohorts(cust: DataFrame, as_of, edges: Sequence[tuple[float, str]] = tuple(TENURE_BANDS),
                   rest: str = TENURE_REST, by: Sequence[str] = ()) -> DataFrame:
    """Customers, mean spend and visits per tenure band (years, upper bound excluded)."""
    tenure = F.datediff(as_date(as_of), F.col("member_since")) / F.lit(365.0)
    order = None
    label = None
    for i, (edge, name) in enumerate(edges, start=1):
        cond = tenure < edge
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    order = order.otherwise(F.lit(len(edges) + 1))
    label = label.otherwise(F.lit(rest))
    return (cust.groupBy(*by, order.cast("int").alias("band_order"), label.alias("tenure_bucket"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("lifetime_spend").alias("avg_ltv"),
                 F.avg("total_visits").alias("avg_visits"))
            .orderBy(*by, "band_order"))


def activity_band(as_of, bands=tuple(ACTIVITY_BANDS), rest: str = ACTIVITY_REST):
    idle = days_idle(as_of)
    label = None
    for edge, name in bands:
        label = F.when(idle <= edge, F.lit(name)) if label is None else label.when(idle <= edge, F.lit(name))
    return label.otherwise(F.lit(rest))


def activity_status(cust: DataFrame, as_of, by: Sequence[str] = (),
                    bands=tuple(ACTIVITY_BANDS), rest: str = ACTIVITY_REST) -> DataFrame:
    """Customers by recency band: count, share, mean and total lifetime value.

    A future visit counts as active; a NULL date falls in the last band.
    """
    agg = cust.groupBy(*by, activity_band(as_of, bands, rest).alias("activity_status")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("lifetime_spend").alias("_avg"),
        F.sum("lifetime_spend").alias("_sum"))
    return (agg.select(
        *by, "activity_status", "customers",
        round_half_up(pct(F.col("customers"), total_over("customers", by)), 2).alias("pct"),
        round_half_up(F.col("_avg"), 2).alias("avg_ltv"),
        round_half_up(F.col("_sum"), 2).alias("total_value_at_risk"))
        .orderBy(*by, "activity_status"))


def high_value_at_risk(cust: DataFrame, as_of, days: int = 60, min_spend: float = 30000.0,
                       k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` biggest spenders idle more than ``days`` who spent more than ``min_spend``.

    ``idle > days`` is written as a date bound on ``last_visit_date`` so the
    filter reaches the Parquet scan.
    """
    cutoff = to_py_date(as_of) - _dt.timedelta(days=days)
    cand = cust.filter((F.col("last_visit_date") < F.lit(cutoff)) & (F.col("lifetime_spend") > min_spend))
    cols = [*by, "customer_id", "first_name", "last_name", "membership_tier",
            round_half_up(F.col("lifetime_spend"), 2).alias("lifetime_spend"),
            "last_visit_date", days_idle(as_of).cast("int").alias("days_since_visit")]
    if not by:
        return cand.orderBy(F.col("lifetime_spend").desc(), "customer_id").limit(k).select(*cols)
    w = Window.partitionBy(*by).orderBy(F.col("lifetime_spend").desc(), "customer_id")
    return (cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
            .select(*cols, "_r").orderBy(*by, "_r").drop("_r"))


def top_customers(cust: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` customers with the highest lifetime spend (NULL last, ties by id)."""
    order = [F.col("lifetime_spend").desc_nulls_last(), F.col("customer_id")]
    return first_rows(cust, order, k, by).orderBy(*by, "position").select(
        *by, "customer_id", "first_name", "last_name", "membership_tier",
        "home_club_id", "lifetime_spend", "total_visits", "avg_basket_size")


def category_spend_by_tier(cust: DataFrame,
                           columns: Sequence[tuple[str, str]] = (
                               ("grocery", "spend_grocery"),
                               ("meat_seafood", "spend_meat_seafood"),
                               ("electronics", "spend_electronics"),
                               ("household", "spend_household"),
                               ("beverages", "spend_beverages")),
                           by: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """Mean spend of chosen categories per tier, tiers by mean lifetime spend.

    ``position`` names a column for a tier's place, if one is wanted.
    """
    agg = cust.groupBy(*by, "membership_tier").agg(
        *[round_half_up(F.avg(src), 2).alias(name) for name, src in columns],
        F.avg("lifetime_spend").alias("_ltv"))
    order = [F.col("_ltv").desc_nulls_last(), F.col("membership_tier").asc_nulls_last()]
    if position:
        agg = agg.withColumn(position, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return agg.orderBy(*by, *order).drop("_ltv")


def home_store_value(cust: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` home stores whose customers hold the most lifetime spend."""
    stores = (cust.groupBy(*by, F.col("home_club_id").alias("store_id"))
              .agg(F.count(F.lit(1)).alias("customer_count"),
                   F.avg("lifetime_spend").alias("avg_customer_ltv"),
                   F.sum("lifetime_spend").alias("total_customer_value")))
    order = [F.col("total_customer_value").desc_nulls_last(), F.col("store_id").asc_nulls_last()]
    return first_rows(stores, order, k, by).orderBy(*by, "position").drop("position")


def _spend_positions(cust: DataFrame, by: Sequence[str], include_null: bool, **kw) -> DataFrame:
    base = cust if include_null else cust.filter(F.col("lifetime_spend").isNotNull())
    return ordered_positions(
        base.select(*by, "customer_id", "lifetime_spend"),
        order=[("lifetime_spend", True), ("customer_id", False)],
        by=by, value="lifetime_spend", **kw)


def _pareto(cust: DataFrame, by: Sequence[str], **kw) -> DataFrame:
    pos = _spend_positions(cust, by, include_null=False, **kw)
    return pos.select(
        *by, "customer_id", F.col("_pos").alias("rank"), F.col("_group_n").alias("_n"),
        (F.col("_pos") * 100.0 / F.col("_group_n")).alias("pct_customers"),
        pct(F.col("_running"), F.col("_group_total")).alias("cum_spend_pct"))


def pareto_curve(cust: DataFrame, by: Sequence[str] = (), **kw) -> DataFrame:
    """Cumulative spend curve: rank, percent of customers and percent of spend so far.

    Customers with NULL spend are left out; ties go to the lower id.
    """
    return _pareto(cust, by, **kw).drop("_n")


def pareto_percents(cust: DataFrame, by: Sequence[str] = (), **kw) -> DataFrame:
    """Spend share reached at rank ``ceil(n x p / 100)`` for every whole percent ``p`` from 1 to 100."""
    curve = _pareto(cust, by, **kw)
    upto = lambda rank: F.floor(rank * 100 / F.col("_n")).cast("int")
    first, last = upto(F.col("rank") - 1) + 1, upto(F.col("rank"))
    return (curve.filter(first <= last)
            .select(*by, F.explode(F.sequence(first, last)).alias("pct"), "cum_spend_pct"))


def pareto_points(cust: DataFrame, pcts: Sequence[int] = (5, 10, 20), by: Sequence[str] = (), **kw) -> DataFrame:
    """Spend share reached at rank ``min(floor(n x p / 100) + 1, n)`` for each ``p``.

    Each curve row tests itself against the marker ranks of its key (``n``
    is on the row), so the markers are picked by a filter, with no join and
    no extra pass over the customers.
    """
    curve = _pareto(cust, by, **kw)
    marks = F.array(*[F.struct(F.lit(int(p)).alias("pct"),
                               F.least(F.floor(F.col("_n") * int(p) / 100).cast("long") + 1, F.col("_n"))
                               .alias("at")) for p in pcts])
    hits = F.filter(marks, lambda m: m["at"] == F.col("rank"))
    return (curve.filter(F.size(hits) > 0)
            .select(*by, F.explode(hits).alias("m"), "cum_spend_pct")
            .select(*by, F.col("m.pct").cast("int").alias("pct"), F.col("m.at").alias("customers"),
                    "cum_spend_pct")
            .orderBy(*by, "pct"))


def revenue_concentration(cust: DataFrame, by: Sequence[str] = (),
                          cuts: Sequence[tuple[int, str]] = tuple(CONCENTRATION_CUTS),
                          rest: str = CONCENTRATION_REST, **kw) -> DataFrame:
    """Spend held by disjoint segments of customers ranked by spend.

    A customer of rank ``r`` among ``n`` joins the first segment whose test
    ``r x 100 <= n x cut`` holds (integer arithmetic), else the remainder.
    NULL spend ranks last. Tie order cannot change any value.
    """
    pos = _spend_positions(cust, by, include_null=True, **kw)
    seg = None
    order = None
    for i, (cut, name) in enumerate(cuts, start=1):
        cond = F.col("_pos") * 100 <= F.col("_group_n") * cut
        seg = F.when(cond, F.lit(name)) if seg is None else seg.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    seg = seg.otherwise(F.lit(rest))
    order = order.otherwise(F.lit(len(cuts) + 1))
    agg = pos.groupBy(*by, order.alias("_o"), seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_spend").alias("_spend"))
    return (agg.select(*by, "_o", "segment", "customers",
                       round_half_up(F.col("_spend"), 2).alias("segment_spend"),
                       round_half_up(pct(F.col("_spend"), total_over("_spend", by)), 2).alias("pct_of_total"))
            .orderBy(*by, "_o").drop("_o"))
