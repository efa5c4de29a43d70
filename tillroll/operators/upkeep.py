"""Keeping the retail tables right: merging corrected sales and checking rows against rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import as_date
from tillroll.operators.generate import CATEGORY_WEIGHTS
from tillroll.sources.csv import SALES_COLUMNS

SALES_KEY = ["store_id", "month", "category"]


def known_spelling(category: Column) -> Column:
    """``category`` as the product categories spell it; one that isn't among them stays as it is."""
    plain = lambda c: F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    names = [F.lit(name) for name, _ in CATEGORY_WEIGHTS]
    known = F.map_from_arrays(F.array(*[plain(n) for n in names]), F.array(*names))
    return F.coalesce(known[plain(category)], category)


def newest_lines(lines: DataFrame) -> DataFrame:
    """One sales row per store, month and category of typed upload ``lines``.

    Of several lines for the same figures the one from the last file by name
    wins, and within a file the last line. It wins whole, with its NULLs.
    """
    spelled = lines.withColumn("category", known_spelling(F.col("category")))
    values = [c for c in SALES_COLUMNS if c not in SALES_KEY]
    newest = F.max_by(F.struct(*values), F.struct("file_name", "line_number"))
    return spelled.groupBy(*SALES_KEY).agg(newest.alias("_newest")).select(*SALES_KEY, "_newest.*")


def merged_sales(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """``stored`` sales with every row that ``newest`` has figures for replaced by its row there.

    Rows without a category are never replaced, and repeated ones stay.
    """
    kept = stored.select(*SALES_COLUMNS).join(newest.select(*SALES_KEY), SALES_KEY, "left_anti")
    return kept.select(*SALES_COLUMNS).unionByName(newest.select(*SALES_COLUMNS))


def _missing(*columns: str) -> Column:
    return reduce(Column.__or__, [F.col(c).isNull() for c in columns])


def _negative(*columns: str) -> Column:
    return reduce(Column.__or__, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in columns])


def _broken(rows: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """``rows`` with ``table_name`` and ``rules``, the names of the rules that each breaks."""
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return rows.select(F.lit(table).alias("table_name"), names.alias("rules"), "*")


def checked_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Every sales row with the rules it breaks.

    Repeats are counted in one shuffle of the keys, before the rows join their
    counts, so no window gathers the rows of a frequent key.
    """
    repeats = sales.groupBy(*SALES_KEY).count().where("count > 1").select(*[F.col(c).alias(f"_{c}") for c in SALES_KEY])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SALES_KEY])
    known = stores.groupBy("store_id").agg(F.min("opened_date").alias("_opened"), F.lit(True).alias("_known"))
    rows = sales.select(*SALES_COLUMNS).join(known, "store_id", "left").join(repeats.withColumn("_repeated", F.lit(True)), same, "left")
    rules = {
        "missing value": _missing(*SALES_COLUMNS),
        "unknown store": F.col("store_id").isNotNull() & F.col("_known").isNull(),
        "repeated key": F.col("_repeated").isNotNull(),
        "negative value": _negative("revenue", "transaction_count", "units_sold"),
        "before opening": F.last_day("month") < F.col("_opened"),
    }
    return _broken(rows, "store_month_sales", rules).select("table_name", "rules", *SALES_COLUMNS)


def checked_members(members: DataFrame, stores: DataFrame, as_of) -> DataFrame:
    """Every member row with the rules it breaks."""
    known = stores.select(F.col("store_id").alias("_store")).distinct()
    rules = {
        "missing value": _missing("membership_tier", "home_club_id", "lifetime_spend", "last_visit_date"),
        "unknown store": F.col("home_club_id").isNotNull() & F.col("_store").isNull(),
        "negative value": _negative("lifetime_spend", "total_visits"),
        "visit before joining": F.col("last_visit_date") < F.col("member_since"),
        "future visit": F.col("last_visit_date") > as_date(as_of),
    }
    rows = members.join(known, F.col("home_club_id") == F.col("_store"), "left")
    return _broken(rows, "member_profiles", rules).drop("_store")


RULES = {
    "store_month_sales": ["missing value", "unknown store", "repeated key", "negative value", "before opening"],
    "member_profiles": ["missing value", "unknown store", "negative value", "visit before joining", "future visit"],
}


def rule_counts(broken: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """``(table_name, rule, checked_rows, failed_rows)`` for every rule of ``table``, also unbroken ones.

    ``broken`` has a row for each row of ``rows`` and ``rule`` that it breaks. Only one row is joined with the counts.
    """
    failed = [F.count_if(F.col("rule") == rule).alias(rule) for rule in RULES[table]]
    counts = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"`{r}`").alias("failed_rows")) for r in RULES[table]]))
    return (broken.agg(*failed).select(counts.alias("c")).crossJoin(rows.agg(F.count("*").alias("checked_rows")))
            .select(F.lit(table).alias("table_name"), "c.rule", "checked_rows", "c.failed_rows"))
