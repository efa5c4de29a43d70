"""Named Parquet tables in a folder or in a schema of Spark's catalog.

A place is either a folder (local, HDFS, S3, ...), where table ``t`` is the
Parquet data at ``<root>/t.parquet`` -- one file or a folder of part files --
or a ``catalog.schema``, where it is ``catalog.schema.t``. Either way every
scan prunes columns and pushes filters into Parquet.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableStore:
    """Reads and writes the named tables of one namespace folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def save(self, df: DataFrame, name: str, mode: str = "errorifexists",
             partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as table ``name``.

        By default an existing table is an error, never silently replaced.
        ``overwrite`` replaces data and schema (jobs whose purpose is to
        republish a table ask for it explicitly); ``append`` adds rows. The
        namespace folder is created on first write. Spark's commit protocol
        makes a retried task leave no second copy of its rows.
        """
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.path(name)


class CatalogStore:
    """Reads and writes the tables of one schema, such as ``spark_catalog.sales``.

    It has the methods of :class:`TableStore`. Every version of a table is
    written to a folder of its own beside the schema's tables, and the table
    is pointed to it only once all rows are there. So readers see the old rows
    or the new ones, a run that fails midway leaves the old ones, and a table
    may be overwritten with rows that are read from it. The folders of earlier
    versions are kept.
    """

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.schema = schema

    def path(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.path(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.path(name))

    def save(self, df: DataFrame, name: str, mode: str = "errorifexists") -> str:
        """Write ``df`` as table ``name``; the schema is created if missing.

        ``mode`` is ``errorifexists``, ``overwrite`` (replaces rows and columns) or
        ``append`` (adds rows to a table with the same columns).
        """
        table = self.path(name)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema}")
        found = self.exists(name)
        if found and mode == "append":
            df.select(self.read(name).columns).write.insertInto(table)
            return table
        if found and mode != "overwrite":
            raise ValueError(f"table {table} exists")
        folder = f"{self.spark.catalog.getDatabase(self.schema).locationUri}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        written = self.spark.read.parquet(folder)
        if found and self.read(name).schema == written.schema:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(table)
            return table
        if found:
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.catalog.createTable(table, path=folder, source="parquet")
        return table


def open_store(spark: SparkSession, place: str) -> TableStore | CatalogStore:
    """The tables at ``place``: a ``catalog.schema`` name or else a folder."""
    named = re.fullmatch(r"\w+\.\w+", place)
    return CatalogStore(spark, place) if named else TableStore(spark, place)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` of the folder or ``catalog.schema`` ``root``."""
    return open_store(spark, root).read(name)


def save_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    return open_store(df.sparkSession, root).save(df, name, mode)


def table_counts(spark: SparkSession, root: str, names: Iterable[str]) -> DataFrame:
    """One row per named table that exists: ``table_name`` and ``row_count``.

    A missing table gives no row and no error. Each count is a distributed
    aggregate; the per-table one-row results are unioned lazily.
    """
    store = open_store(spark, root)
    parts = [
        store.read(n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names if store.exists(n)
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Column listing of a table: table_name, ordinal, column_name, data_type."""
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString().lower())
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string")


def table_details(spark: SparkSession, root: str, names: Iterable[str]) -> DataFrame:
    """Storage details of the named tables that exist.

    One row per table: ``table_name``, ``location``, ``files`` and
    ``bytes`` of its Parquet data, ``row_count`` and ``columns``. File sizes
    come from the binary file source with only the ``length`` column
    selected, so no file content is read; rows come from Parquet metadata
    through a plain count.
    """
    store = TableStore(spark, root)
    parts = []
    for n in names:
        if not store.exists(n):
            continue
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(store.path(n))
                 .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))
        rows = store.read(n).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(files.crossJoin(rows).select(  # two one-row aggregates
            F.lit(n).alias("table_name"), F.lit(store.path(n)).alias("location"), "files", "bytes",
            "row_count", F.lit(len(store.read(n).columns)).alias("columns")))
    if not parts:
        return spark.createDataFrame(
            [], "table_name string, location string, files bigint, bytes bigint, row_count bigint, columns int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 3, columns: Sequence[str] | None = None,
            order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of chosen columns, in a repeatable order when given."""
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if columns:
        out = out.select(*columns)
    return out.limit(n)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run's outputs under the cluster's shared folder.

    The shared folder is the one the cluster names in ``spark.checkpoint.dir``
    (readable by every executor); the sub-folder name is unique per call so
    runs never overwrite one another.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output folder")
    return f"{base.rstrip('/')}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"
