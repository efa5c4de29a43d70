"""A seasonal sales forecast for each store and category.

Revenue of a store in a month is taken as the store's level in the category
times the category's season, which all stores share. Both are fitted in turn:
a level is a store's revenue over the seasons of its months, a season the
revenue of a month over the levels of its stores. Stores that opened late or
have gaps need no special care that way. Where stores keep patterns of their
own from year to year, the forecast follows them as far as the history shows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.checkpoints import checkpointed
from tillroll.functions.exprs import as_date, ratio


def _levels(figures: DataFrame, seasons: DataFrame) -> DataFrame:
    """``figures`` with the season of their month and the level of their store.

    The window holds one store's months in one category.
    """
    whole = Window.partitionBy("store_id", "category")
    level = ratio(F.sum("revenue").over(whole), F.sum("season").over(whole))
    return figures.join(seasons, ["category", "month"]).withColumn("level", F.greatest(F.coalesce(level, F.lit(0.0)), F.lit(0.0)))


def fitted(figures: DataFrame, turns: int = 5) -> DataFrame:
    """``figures`` (``store_id``, ``category``, ``month``, ``revenue``) with ``season`` and ``level``."""
    seasons = figures.groupBy("category", "month").agg(F.greatest(F.sum("revenue"), F.lit(0.0)).alias("season"))
    for _ in range(turns):
        share = ratio(F.sum("revenue"), F.sum("level"))
        seasons = checkpointed(_levels(figures, seasons).groupBy("category", "month").agg(
            F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.0)).alias("season")))
    return _levels(figures, seasons)


def forecast_sales(sales: DataFrame, first_month, months: int = 12) -> DataFrame:
    """``(store_id, category, month, forecast_revenue)`` for ``months`` months (12 at most) from ``first_month``.

    Only rows of earlier months with a category and a revenue count. Each store
    and category that has any gets its forecast: the fitted figure of the same
    month a year before, times the growth that all stores together show over
    the months known for two years. A share of the store's own difference from
    the fit a year before is added. The share is how much of such differences came
    back a year later, over all stores. A month that the category has no season
    for takes the mean of its seasons. No forecast is below zero.
    """
    first = as_date(first_month)
    figures = checkpointed(sales.where((F.col("month") < first) & F.col("category").isNotNull() & F.col("revenue").isNotNull())
                           .groupBy("store_id", "category", F.trunc("month", "month").alias("month"))
                           .agg(F.sum("revenue").alias("revenue")))
    fit = checkpointed(fitted(figures).withColumn("rest", F.col("revenue") - F.col("level") * F.col("season")))

    a_year_on = fit.select("store_id", "category", F.add_months("month", 12).alias("month"),
                           *[F.col(c).alias(f"old_{c}") for c in ("season", "level", "rest")])
    both = fit.join(a_year_on, ["store_id", "category", "month"])
    bound = lambda value, low, high: F.least(F.greatest(value, F.lit(low)), F.lit(high))
    changes = both.agg(
        bound(F.coalesce(ratio(F.sum(F.col("level") * F.col("season")), F.sum(F.col("old_level") * F.col("old_season"))), F.lit(1.0)),
              0.5, 2.0).alias("growth"),
        bound(F.coalesce(ratio(F.sum(F.col("rest") * F.col("old_rest")), F.sum(F.col("old_rest") ** 2)), F.lit(0.0)),
              0.0, 1.0).alias("kept"))

    seasons = fit.groupBy("category", "month").agg(F.first("season").alias("season"))
    usual = seasons.groupBy("category").agg(F.avg("season").alias("usual"))
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(first, i)))
    stores = fit.groupBy("store_id", "category").agg(F.first("level").alias("level"))
    wanted = stores.select("*", ahead.alias("target")).withColumn("month", F.add_months("target", -12))
    known = (wanted.join(usual, "category").join(seasons, ["category", "month"], "left")
             .join(fit.select("store_id", "category", "month", "rest"), ["store_id", "category", "month"], "left")
             .crossJoin(changes))  # one row
    value = (F.col("level") * F.coalesce("season", "usual") + F.col("kept") * F.coalesce("rest", F.lit(0.0))) * F.col("growth")
    return known.select("store_id", "category", F.col("target").alias("month"),
                        F.greatest(value, F.lit(0.0)).alias("forecast_revenue"))
