"""CSV export and typed loading of uploaded sales files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import TableStore

SALES_SCHEMA = ("store_id bigint, month date, category string, revenue double, "
                "transaction_count bigint, units_sold bigint")
SALES_COLUMNS = ["store_id", "month", "category", "revenue", "transaction_count", "units_sold"]


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as headed CSV part files in the folder ``path``.

    Dates are ``yyyy-MM-dd``; NULL is an empty field and an empty string a
    quoted ``""``; doubles are written in Java's shortest round-trip form so
    they read back to the same value; text keeps its surrounding spaces and
    may hold quotes, commas and line breaks. An existing folder is an error
    unless ``mode`` says otherwise.
    """
    (df.write.mode(mode)
       .option("header", True)
       .option("dateFormat", "yyyy-MM-dd")
       .option("nullValue", "")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


# Stands in for a quoted empty field while reading, so it is not taken for NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_typed_csv(spark: SparkSession, path: str, schema: str = SALES_SCHEMA) -> DataFrame:
    """Read headed CSV files with declared column types.

    An empty field is NULL and a quoted ``""`` is the empty string. Quoted
    fields may span lines, so each file is parsed as a whole; the writer
    produces one file per partition, which keeps reads parallel.
    """
    raw = (spark.read.option("header", True)
           .option("dateFormat", "yyyy-MM-dd")
           .option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("emptyValue", _EMPTY_MARK)
           .option("mode", "FAILFAST")
           .schema(schema)
           .csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in raw.schema.fields])


def export_sales_csv(sales: DataFrame, path: str) -> DataFrame:
    """Export the monthly sales table as CSV and return the rows read back."""
    export_csv(sales.select(*SALES_COLUMNS), path)
    return read_typed_csv(sales.sparkSession, path)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


_INT = r"^[+-]?[0-9]+$"
_STORE = r"^-?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_MONTH = r"^[0-9]{4}-[0-9]{2}$"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def validate_sales_lines(lines: DataFrame) -> DataFrame:
    """Type the text fields of uploaded sales lines and explain each failure.

    ``lines`` holds ``file_name``, ``line_number`` and the six sales fields as
    text. Returns every distinct line with the typed fields and ``reason``:
    NULL for a loadable line, else the first failed check.
    """
    t = lines.select(
        "file_name", "line_number",
        *[_strip(F.col(c).cast("string")).alias(c) for c in SALES_COLUMNS])
    store = F.when(t.store_id.rlike(_STORE), F.expr("try_cast(store_id as bigint)"))
    month = (F.when(t.month.rlike(_MONTH), F.try_to_date(F.concat(t.month, F.lit("-01")), "yyyy-MM-dd"))
             .when(t.month.rlike(_DAY), F.trunc(F.try_to_date(t.month, "yyyy-MM-dd"), "month")))
    revenue = F.when(t.revenue.rlike(_DECIMAL), F.expr("try_cast(revenue as double)"))
    tx = F.when(t.transaction_count.rlike(_INT), F.expr("try_cast(transaction_count as bigint)"))
    units_blank = t.units_sold.isNull() | (t.units_sold == "")
    units = F.when(t.units_sold.rlike(_INT), F.expr("try_cast(units_sold as bigint)"))
    typed = t.select(
        "file_name", "line_number",
        store.alias("store_id"), month.alias("month"),
        F.when(t.category != "", t.category).alias("category"),
        revenue.alias("revenue"), tx.alias("transaction_count"),
        units.alias("units_sold"), units_blank.alias("_units_blank"))
    reason = (F.when(F.col("store_id").isNull(), "invalid store_id")
              .when(F.col("month").isNull(), "invalid month")
              .when(F.col("category").isNull(), "empty category")
              .when(F.col("revenue").isNull(), "invalid revenue")
              .when(F.col("transaction_count").isNull(), "invalid transaction_count")
              .when(F.col("units_sold").isNull() & ~F.col("_units_blank"), "invalid units_sold"))
    return (typed.withColumn("reason", reason).drop("_units_blank")
            # copies share file_name and line_number, so one survivor is enough
            .dropDuplicates(["file_name", "line_number"]))


def load_sales_upload(lines: DataFrame, out_root: str, preview_rows: int = 3) -> DataFrame:
    """Load uploaded sales lines into the typed ``store_sales_monthly`` table.

    Valid lines go to ``store_sales_monthly``; the rest to
    ``sales_upload_quarantine`` with a reason. Prints the row counts of both
    and a short preview, then returns the loaded table as written.
    """
    spark = lines.sparkSession
    store = TableStore(spark, out_root)
    checked = validate_sales_lines(lines)
    store.save(checked.filter(F.col("reason").isNull()).drop("reason"), "store_sales_monthly")
    store.save(checked.filter(F.col("reason").isNotNull())
               .select("file_name", "line_number", "reason"), "sales_upload_quarantine")
    loaded = store.read("store_sales_monthly")
    quarantined = store.read("sales_upload_quarantine")
    print(f"loaded lines: {loaded.count()}; quarantined lines: {quarantined.count()}")
    loaded.orderBy("file_name", "line_number").show(preview_rows, truncate=False)
    return loaded


def upload_file_summary(lines: DataFrame) -> DataFrame:
    """Per uploaded file: lines received, distinct lines, repeats, loaded and quarantined."""
    raw = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_received"))
    checked = validate_sales_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("reason").isNull()).alias("loaded_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines"))
    return (raw.join(checked, on="file_name", how="inner")
            .select("file_name", "lines_received", "distinct_lines",
                    (F.col("lines_received") - F.col("distinct_lines")).alias("repeated_lines"),
                    "loaded_lines", "quarantined_lines")
            .orderBy("file_name"))
