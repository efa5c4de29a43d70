"""Distributed generation of the retail tables.

Rows come from ``spark.range`` and cross joins with small dimensions; every
random value is a keyed hash draw (:mod:`tillroll.functions.draws`), so the
same seed and parameters give the same rows whatever the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.draws import normal, uniform, uniform_between, uniform_int
from tillroll.functions.exprs import as_date, round_half_up, to_py_date

# Regions with their store share (7:6:6:6), per-store customer weight and states.
REGIONS = [
    ("Northeast", 7, 0.40, ["MA", "CT", "NY", "NJ", "PA", "NH", "ME", "RI"]),
    ("Mid-Atlantic", 6, 0.25, ["MD", "VA", "DE", "DC"]),
    ("Southeast", 6, 0.25, ["NC", "SC", "GA", "FL"]),
    ("Midwest", 6, 0.10, ["OH", "MI"]),
]
REGION_CUSTOMER_WEIGHT = {name: w for name, _, w, _ in REGIONS}

# Product categories with their revenue weight.
CATEGORY_WEIGHTS = [
    ("Grocery", 0.20), ("Fresh Produce", 0.08), ("Meat & Seafood", 0.12), ("Bakery", 0.05),
    ("Frozen Foods", 0.08), ("Beverages", 0.10), ("Household", 0.12), ("Electronics", 0.08),
    ("Health & Beauty", 0.05), ("Home & Garden", 0.04), ("Apparel", 0.03), ("Gas Station", 0.05),
]

# Monthly revenue factor, January to December.
MONTH_FACTORS = [0.85, 0.88, 0.95, 1.00, 1.05, 1.10, 1.15, 1.10, 1.00, 1.05, 1.25, 1.40]

# Seasonal category factors: (category, months in season, in-season factor, off-season factor).
CATEGORY_SEASONS = [
    ("Fresh Produce", [5, 6, 7, 8], 1.20, 0.90),
    ("Meat & Seafood", [5, 6, 7, 8], 1.20, 0.90),
    ("Electronics", [11, 12], 1.50, 0.85),
    ("Home & Garden", [4, 5, 6], 1.30, 0.80),
    ("Gas Station", [6, 7, 8], 1.15, 0.95),
]

REVENUE_PER_SQFT = 35.0
AVG_TICKET = 85.0
GAS_TICKET = 45.0

# Membership tiers: (tier, share, longest tenure in years, log annual spend mean and sd,
# yearly visits mean and sd).
TIERS = [
    ("Elite", 0.30, 12, 8.5, 0.4, 48, 12),
    ("Club", 0.55, 5, 7.8, 0.5, 24, 8),
    ("Business", 0.15, 8, 9.0, 0.5, 60, 15),
]

# Made-up names for generated contact fields.
FIRST_NAMES = ["James", "Mary", "Robert", "Patricia", "John", "Jennifer", "Michael", "Linda",
               "David", "Elizabeth", "William", "Barbara", "Richard", "Susan", "Joseph", "Jessica",
               "Thomas", "Sarah", "Carlos", "Maria", "Wei", "Aisha", "Daniel", "Nancy"]
LAST_NAMES = ["Smith", "Johnson", "Williams", "Brown", "Jones", "Garcia", "Miller", "Davis",
              "Rodriguez", "Martinez", "Hernandez", "Lopez", "Gonzalez", "Wilson", "Anderson",
              "Thomas", "Taylor", "Moore", "Jackson", "Martin", "Lee", "Perez", "Thompson", "White"]
CITY_NAMES = ["Springfield", "Riverside", "Franklin", "Greenville", "Fairview", "Madison",
              "Clinton", "Salem", "Georgetown", "Arlington", "Ashland", "Dover"]


def spend_column(category: str) -> str:
    """``spend_<category>``: lower case, ``' & '`` and spaces as ``_``."""
    return "spend_" + category.lower().replace(" & ", "_").replace(" ", "_")


def _pick(values: Sequence, u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def _region_counts(n: int) -> list[int]:
    total = sum(r[1] for r in REGIONS)
    raw = [n * r[1] / total for r in REGIONS]
    counts = [math.floor(x) for x in raw]
    rest = sorted(range(len(REGIONS)), key=lambda i: -(raw[i] - counts[i]))
    for i in rest[: n - sum(counts)]:
        counts[i] += 1
    return counts


def gen_stores(spark: SparkSession, as_of, n: int = 25, seed: int = 42) -> DataFrame:
    """The store dimension: ids from 1001, regions 7:6:6:6, state, opening date, area."""
    counts = _region_counts(n)
    idx = F.col("id")
    region = None
    start = 0
    for (name, *_), c in zip(REGIONS, counts):
        cond = idx < start + c
        region = F.when(cond, F.lit(name)) if region is None else region.when(cond, F.lit(name))
        start += c
    region = region.otherwise(F.lit(REGIONS[-1][0]))
    key = F.col("store_id")
    state = None
    for name, _, _, states in REGIONS:
        s = _pick(states, uniform(seed, "state", key))
        state = F.when(F.col("region") == name, s) if state is None else state.when(F.col("region") == name, s)
    as_of_d = to_py_date(as_of)
    days = uniform_int(2 * 365, 15 * 365, seed, "opened", key)
    return (spark.range(n)
            .withColumn("store_id", (F.col("id") + 1001).cast("long"))
            .withColumn("region", region)
            .select(
                "store_id",
                F.concat(F.lit("Club #"), F.col("store_id").cast("string")).alias("store_name"),
                _pick(CITY_NAMES, uniform(seed, "city", key)).alias("city"),
                state.alias("state"),
                "region",
                F.date_sub(F.lit(as_of_d), days.cast("int")).alias("opened_date"),
                normal(110000, 15000, seed, "area", key).cast("long").alias("square_footage")))


def month_spine(spark: SparkSession, as_of, days: int = 540) -> DataFrame:
    """Every first day of a month in ``[as_of - days, as_of]``, ascending.

    ``as_of`` may be a date or a one-row DataFrame column expression source:
    pass a DataFrame with an ``as_of`` column to keep the spine lazy.
    """
    if isinstance(as_of, DataFrame):
        base = as_of.select(F.col("as_of").cast("date").alias("as_of"))
    else:
        base = spark.range(1).select(as_date(to_py_date(as_of)).alias("as_of"))
    lo = F.date_sub(F.col("as_of"), days)
    first = F.when(F.dayofmonth(lo) == 1, lo).otherwise(F.add_months(F.trunc(lo, "month"), 1))
    last = F.trunc(F.col("as_of"), "month")
    return (base.filter(first <= last)
            .select(F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
            .orderBy("month"))


def _category_table(spark: SparkSession) -> DataFrame:
    seasons = {c: (ms, a, b) for c, ms, a, b in CATEGORY_SEASONS}
    rows = [(c, w, seasons.get(c, ([], 1.0, 1.0))[0], seasons.get(c, ([], 1.0, 1.0))[1],
             seasons.get(c, ([], 1.0, 1.0))[2], GAS_TICKET if c == "Gas Station" else AVG_TICKET)
            for c, w in CATEGORY_WEIGHTS]
    return spark.createDataFrame(
        rows, "category string, weight double, season_months array<int>, in_season double, "
              "off_season double, ticket double")


def expected_revenue(area: Column, month: Column) -> Column:
    """Expected revenue of a store-month-category row before noise."""
    factors = F.array(*[F.lit(f) for f in MONTH_FACTORS])
    m = F.month(month)
    season = F.when(F.array_contains(F.col("season_months"), m), F.col("in_season")).otherwise(F.col("off_season"))
    return area * F.lit(REVENUE_PER_SQFT) * F.element_at(factors, m) * F.col("weight") * season


def gen_monthly_sales(stores: DataFrame, months: DataFrame, seed: int = 42,
                      area_col: str = "square_footage") -> DataFrame:
    """Monthly sales per store, month and category from floor area and seasonal factors.

    Store-month noise N(1, 0.08) is shared by a store's categories in a
    month; row noise N(1, 0.05) is per row. Revenue is floored at zero;
    transactions are revenue / ticket x N(1, 0.1); units are 2.5-4.5 per
    transaction. Every store row carries the list of months and is exploded.
    """
    spark = stores.sparkSession
    cats = _category_table(spark)
    all_months = months.agg(F.collect_list("month").alias("_months"))
    # The output is the store x month x category grid itself.
    grid = (stores.filter(F.col(area_col).isNotNull()).select("store_id", F.col(area_col).alias("_area"))
            .crossJoin(all_months).select("store_id", "_area", F.explode("_months").alias("month"))
            .crossJoin(F.broadcast(cats)))
    sk, mk, ck = F.col("store_id"), F.col("month").cast("string"), F.col("category")
    e = expected_revenue(F.col("_area").cast("double"), F.col("month"))
    revenue = F.greatest(F.lit(0.0), e * normal(1, 0.08, seed, "store_month", sk, mk)
                         * normal(1, 0.05, seed, "row", sk, mk, ck))
    out = grid.withColumn("revenue", round_half_up(revenue, 2))
    tx = F.greatest(F.lit(0.0), F.col("revenue") / F.col("ticket") * normal(1, 0.1, seed, "tx", sk, mk, ck))
    out = out.withColumn("transaction_count", tx.cast("long"))
    units = F.col("transaction_count") * uniform_between(2.5, 4.5, seed, "units", sk, mk, ck)
    return out.select("store_id", "month", "category", "revenue", "transaction_count",
                      units.cast("long").alias("units_sold"))


def weighted_choice(df: DataFrame, key: str | Sequence[str], choices: DataFrame, choice_col: str,
                    weight_col: str, seed: int, draw: str, out_col: str = "choice",
                    buckets: int = 1024) -> DataFrame:
    """Give each row of ``df`` one row of ``choices`` with probability weight / total.

    Each row draws ``u`` from its key; the choices become cumulative
    intervals ``[lo, hi)``. The range join is an equi-join on ``floor(u x
    buckets)`` (each interval is listed under every bucket it overlaps)
    followed by an exact interval test, so no nested-loop join is needed.
    The choices side holds one row per choice and bucket overlap. More
    ``buckets`` spread a larger ``df`` over more tasks; they don't change the result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cum = (choices.filter(F.col(weight_col) > 0)
           .select(F.col(choice_col).alias("_c"), F.col(weight_col).alias("_w"))
           .withColumn("_hi", F.sum("_w").over(Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_tot", F.sum("_w").over(Window.partitionBy()))
           .select("_c", ((F.col("_hi") - F.col("_w")) / F.col("_tot")).alias("_lo"),
                   (F.col("_hi") / F.col("_tot")).alias("_hi")))
    spread = cum.select("*", F.explode(F.sequence(
        F.floor(F.col("_lo") * buckets).cast("int"),
        F.least(F.floor(F.col("_hi") * buckets).cast("int"), F.lit(buckets - 1)))).alias("_b"))
    drawn = df.withColumn("_u", uniform(seed, draw, *[F.col(k) for k in keys])) \
              .withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    # the last interval ends at 1.0 up to rounding, so it also takes u at or above its end
    last_hi = F.col("_hi") >= F.lit(1.0 - 1e-12)
    j = drawn.join(spread, on="_b", how="inner").filter(
        (F.col("_u") >= F.col("_lo")) & ((F.col("_u") < F.col("_hi")) | last_hi))
    return j.withColumnRenamed("_c", out_col).drop("_b", "_u", "_lo", "_hi")


def weighted_assign(df: DataFrame, key: str, pairs: Sequence[tuple[str, float]], seed: int = 42,
                    out_col: str = "choice") -> DataFrame:
    """One of several labels per row, probability proportional to weight, repeatable per key."""
    draw = uniform(seed, "assign", F.col(key)) * sum(w for _, w in pairs)
    *ends, _ = accumulate(w for _, w in pairs)
    label = F.coalesce(*[F.when(draw < end, F.lit(c)) for (c, _), end in zip(pairs, ends)], F.lit(pairs[-1][0]))
    return df.withColumn(out_col, label)


def gen_customers(spark: SparkSession, stores: DataFrame, as_of, m: int = 5000, seed: int = 42,
                  min_tenure_days: int = 180, first_number: int = 100000, id_prefix: str = "C-") -> DataFrame:
    """Members with tier-dependent tenure, spend and visits and a weighted home store.

    Home stores are drawn with the per-store weight of their region; tiers
    0.30/0.55/0.15; tenure up to the tier's maximum and at least
    ``min_tenure_days``; annual spend log-normal by tier; 85% visited within
    30 days, the rest 31-180 days ago.
    """
    as_of_d = to_py_date(as_of)
    key = F.col("customer_id")
    base = spark.range(m).select(
        F.concat(F.lit(id_prefix), F.lpad((F.col("id") + first_number).cast("string"), 7, "0")).alias("customer_id"))
    tiered = weighted_assign(base, "customer_id", [(t[0], t[1]) for t in TIERS], seed, "membership_tier")
    region_w = F.create_map(*[x for r, w in REGION_CUSTOMER_WEIGHT.items() for x in (F.lit(r), F.lit(w))])
    store_w = stores.select(F.col("store_id").alias("_store"),
                            F.coalesce(F.element_at(region_w, F.col("region")), F.lit(0.0)).alias("_sw"))
    homed = weighted_choice(tiered, "customer_id", store_w, "_store", "_sw", seed, "home", "home_club_id",
                            buckets=max(1024, m // 100_000))

    def by_tier(idx: int) -> Column:
        out = None
        for t in TIERS:
            cond = F.col("membership_tier") == t[0]
            out = F.when(cond, F.lit(t[idx])) if out is None else out.when(cond, F.lit(t[idx]))
        return out

    max_days = by_tier(2) * 365
    tenure_days = (F.lit(min_tenure_days) + F.floor(uniform(seed, "tenure", key)
                                                    * (max_days - min_tenure_days + 1))).cast("int")
    tenure = tenure_days / 365.0
    z_spend = normal(0, 1, seed, "spend", key)
    annual = F.exp(by_tier(3) + by_tier(4) * z_spend)
    lifetime = round_half_up(annual * tenure * uniform_between(0.8, 1.2, seed, "spend_f", key), 2)
    yearly = by_tier(5) + by_tier(6) * normal(0, 1, seed, "visits", key)
    visits = F.greatest(F.lit(1), (yearly * tenure * uniform_between(0.8, 1.1, seed, "visit_f", key)).cast("long"))
    recent = uniform(seed, "recent", key) < 0.85
    idle = F.when(recent, uniform_int(0, 30, seed, "idle_a", key)).otherwise(uniform_int(31, 180, seed, "idle_b", key))
    first = _pick(FIRST_NAMES, uniform(seed, "first", key))
    last = _pick(LAST_NAMES, uniform(seed, "last", key))
    digits = F.substring(key, -7, 7)
    return homed.select(
        "customer_id",
        first.alias("first_name"), last.alias("last_name"),
        F.lower(F.concat(first, F.lit("."), last, digits, F.lit("@example.com"))).alias("email"),
        F.concat(F.lit("555-"), F.lpad(uniform_int(0, 9999999, seed, "phone", key).cast("string"), 7, "0"))
        .alias("phone"),
        F.col("home_club_id").cast("long").alias("home_club_id"),
        "membership_tier",
        F.date_sub(F.lit(as_of_d), tenure_days).alias("member_since"),
        lifetime.alias("lifetime_spend"),
        visits.cast("long").alias("total_visits"),
        round_half_up(lifetime / visits, 2).alias("avg_basket_size"),
        F.date_sub(F.lit(as_of_d), idle.cast("int")).alias("last_visit_date"))


def allocate_spend(cust: DataFrame, weights: Sequence[tuple[str, float]] = tuple(CATEGORY_WEIGHTS),
                   mode: str = "independent", seed: int = 42, keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Split lifetime spend into ``spend_<category>`` columns by weight x U(0.7, 1.4).

    ``independent`` draws every column; ``remainder`` gives the last category
    what is left, floored at zero. Columns are not renormalised.
    """
    key = F.col("customer_id")
    ls = F.col("lifetime_spend")
    values = [round_half_up(ls * F.lit(w) * uniform_between(0.7, 1.4, seed, "alloc:" + c, key), 2)
              for c, w in weights]
    if mode == "remainder":
        rest = ls
        for v in values[:-1]:
            rest = rest - v
        values[-1] = round_half_up(F.greatest(F.lit(0.0), rest), 2)
    elif mode != "independent":
        raise ValueError(f"unknown mode {mode!r}")
    return cust.select(*keep, *[v.alias(spend_column(c)) for v, (c, _) in zip(values, weights)])
