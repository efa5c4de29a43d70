"""Table generation jobs seeded from the store directory.

The generated tables follow the store directory they are given, so their
size grows with it; every draw is keyed, so reruns with the same seed give
the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import generate as G
from tillroll.plans.customer_reports import AS_OF, load_members
from tillroll.sources.tables import TableStore, table_counts, work_folder

SEED = 42


def load_store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark, data_dir).read("store_directory")


def gen_stores(spark: SparkSession, data_dir: str, n: int = 25, as_of: str = AS_OF, seed: int = SEED) -> DataFrame:
    """A clean store dimension with the store directory's columns and types."""
    schema = load_store_directory(spark, data_dir).schema
    stores = G.gen_stores(spark, as_of, n, seed)
    return stores.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def gen_monthly_sales(spark: SparkSession, data_dir: str, as_of: str = AS_OF, seed: int = SEED,
                      days: int = 540) -> DataFrame:
    """Monthly sales per store, month and category for the stores of the directory."""
    stores = load_store_directory(spark, data_dir)
    return G.gen_monthly_sales(stores, G.month_spine(spark, as_of, days), seed)


def weighted_assign(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """A membership tier for every member id, drawn by the tier shares."""
    ids = load_members(spark, data_dir).select("customer_id")
    return G.weighted_assign(ids, "customer_id", [(t[0], t[1]) for t in G.TIERS], seed)


def gen_customers(spark: SparkSession, data_dir: str, m: int = 5000, as_of: str = AS_OF,
                  seed: int = SEED) -> DataFrame:
    """Generated members whose home stores come from the store directory."""
    return G.gen_customers(spark, load_store_directory(spark, data_dir), as_of, m, seed)


def allocate_spend(spark: SparkSession, data_dir: str, seed: int = SEED, mode: str = "independent") -> DataFrame:
    """Twelve category spend columns for every member."""
    return G.allocate_spend(load_members(spark, data_dir), mode=mode, seed=seed)


def with_filled_area(stores: DataFrame) -> DataFrame:
    """Stores with a missing floor area take the mean area of the others."""
    mean_area = F.avg("square_footage").over(Window.partitionBy())
    return stores.withColumn("square_footage",
                             F.coalesce(F.col("square_footage"), mean_area.cast("long"), F.lit(110000).cast("long")))


def build_tables(stores: DataFrame, out_root: str, as_of=AS_OF, seed: int = SEED, m: int = 5000,
                 days: int = 540) -> DataFrame:
    """Generate and overwrite ``store_sales_monthly`` and ``customer_golden_view``.

    Every store of ``stores`` gets one row per category and month (a missing
    floor area takes the mean of the others). Prints the validation the
    load reports (counts, month range, tier split) and returns the exact
    row count of each saved table, read back from storage.
    """
    spark = stores.sparkSession
    store = TableStore(spark, out_root)
    filled = with_filled_area(stores)
    sales = G.gen_monthly_sales(filled, G.month_spine(spark, as_of, days), seed)
    cust = G.gen_customers(spark, stores, as_of, m, seed)
    cust = G.allocate_spend(cust, seed=seed, keep=cust.columns)
    store.save(sales, "store_sales_monthly", mode="overwrite")
    store.save(cust, "customer_golden_view", mode="overwrite")
    saved_sales = store.read("store_sales_monthly")
    saved_cust = store.read("customer_golden_view")
    saved_sales.agg(F.count(F.lit(1)).alias("rows"), F.min("month").alias("first_month"),
                    F.max("month").alias("last_month"), F.countDistinct("store_id").alias("stores")).show()
    saved_cust.groupBy("membership_tier").count().orderBy("membership_tier").show()
    return table_counts(spark, out_root, ["store_sales_monthly", "customer_golden_view"])


def build_retail_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = AS_OF,
                        seed: int = SEED, m: int = 5000) -> DataFrame:
    """Generate the sales and customer tables for the stores of the directory."""
    return build_tables(load_store_directory(spark, data_dir), out_dir or work_folder(spark, "retail-tables"),
                        as_of, seed, m)
