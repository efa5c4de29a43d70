"""Executive reporting jobs.

The reporting run is: generate or load the base tables, publish the eight
summary tables, record a narrative per report key with a caller-supplied
model, prepare chart data, and render one HTML report per key. Every step
reads and writes tables, so steps can run as separate jobs and a summary is
computed once, then read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import to_py_date
from tillroll.operators import charts
from tillroll.operators import customers as C
from tillroll.operators import inference as I
from tillroll.operators import reporting as R
from tillroll.operators import sales as S
from tillroll.operators.figures import checked_figures
from tillroll.plans.customer_reports import AS_OF, load_members
from tillroll.plans.sales_reports import BASE_YEAR, PEAK_THRESHOLD, SPLIT, YEAR, load_sales
from tillroll.sources.assets import read_assets
from tillroll.sources.tables import TableStore, open_store, table_counts, work_folder

PREMIUM_TIER = "Elite"
SUMMARY_TABLES = ["exec_summary", "store_performance_summary", "category_performance_summary",
                  "customer_tier_summary", "customer_activity_summary", "high_value_at_risk_customers",
                  "monthly_revenue_trend", "seasonality_index"]


def _tables(spark: SparkSession, data_dir: str):
    return load_sales(spark, data_dir), load_members(spark, data_dir)


def exec_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF, base_year: int = BASE_YEAR,
                 year: int = YEAR, premium_tier: str = PREMIUM_TIER) -> DataFrame:
    """One-row executive summary."""
    sales, cust = _tables(spark, data_dir)
    return R.exec_summary(sales, cust, as_of, base_year, year, premium_tier)


EXEC_SUMMARY_SQL = """
WITH s AS (
  SELECT sum(revenue) AS total_revenue,
         sum(CASE WHEN year(month) = 2025 THEN revenue END) AS revenue_2025,
         sum(CASE WHEN year(month) = 2024 THEN revenue END) AS revenue_2024
  FROM store_month_sales),
c AS (
  SELECT count(*) AS total_customers, avg(lifetime_spend) AS avg_ltv,
         sum(CASE WHEN membership_tier = 'Elite' THEN lifetime_spend END) * 100.0
           / NULLIF(sum(lifetime_spend), 0) AS premium_revenue_pct,
         count(*) FILTER (WHERE date_diff('day', last_visit_date, DATE '2025-11-30') <= 30) AS active_customers,
         count(*) FILTER (WHERE date_diff('day', last_visit_date, DATE '2025-11-30') > 90) AS at_risk_customers
  FROM member_profiles)
SELECT s.*, c.* FROM s CROSS JOIN c
"""


def kpi_cards(spark: SparkSession, data_dir: str, as_of: str = AS_OF, base_year: int = BASE_YEAR,
              year: int = YEAR, premium_tier: str = PREMIUM_TIER) -> DataFrame:
    """The seven headline KPI cards."""
    summary = exec_summary(spark, data_dir, as_of, base_year, year, premium_tier)
    return R.kpi_cards(summary, base_year, year, premium_tier)


def analysis_payload(spark: SparkSession, data_dir: str, as_of: str = AS_OF, base_year: int = BASE_YEAR,
                     year: int = YEAR, premium_tier: str = PREMIUM_TIER) -> DataFrame:
    """The narrative payload JSON of the company-wide report."""
    sales, cust = _tables(spark, data_dir)
    return R.analysis_payload(sales, cust, as_of, base_year, year, premium_tier)


def build_prompts(spark: SparkSession, data_dir: str, as_of: str = AS_OF, base_year: int = BASE_YEAR,
                  year: int = YEAR, premium_tier: str = PREMIUM_TIER) -> DataFrame:
    """The narrative prompt of each report key."""
    return R.build_prompts(analysis_payload(spark, data_dir, as_of, base_year, year, premium_tier))


def chart_series(spark: SparkSession, data_dir: str, as_of: str = AS_OF, base_year: int = BASE_YEAR,
                 year: int = YEAR, split: str = SPLIT, threshold: float = PEAK_THRESHOLD) -> DataFrame:
    """Data behind the eleven report charts as one long table.

    Columns: ``chart``, ``series``, ``ordinal``, ``label``, ``value``,
    ``share_pct`` and ``flag``. Revenue is in millions and tenure spend in
    thousands. The revenue concentration gives the spend share of the best
    1, 2, ... 100 percent of customers.
    """
    sales, cust = _tables(spark, data_dir)
    return chart_data(sales, cust, as_of, base_year, year, split, threshold)


def chart_data(sales: DataFrame, cust: DataFrame, as_of=AS_OF, base_year: int = BASE_YEAR, year: int = YEAR,
               split: str = SPLIT, threshold: float = PEAK_THRESHOLD) -> DataFrame:
    """The long chart table of :func:`chart_series` from given sales and customer tables."""

    def rows(df: DataFrame, chart: str, series, ordinal, label, value, share=None, flag=None) -> DataFrame:
        return df.select(
            F.lit(chart).alias("chart"),
            (series if not isinstance(series, str) else F.lit(series)).alias("series"),
            ordinal.cast("int").alias("ordinal"), label.cast("string").alias("label"),
            value.cast("double").alias("value"),
            (share if share is not None else F.lit(None)).cast("double").alias("share_pct"),
            (flag if flag is not None else F.lit(None)).cast("boolean").alias("flag"))

    peaks = S.peak_periods(sales, threshold)
    month = peaks.filter(F.col("grain") == "month")
    quarter = peaks.filter(F.col("grain") == "quarter")
    cats = S.category_performance(sales)
    tiers = C.tier_summary(cust)
    act = C.activity_status(cust, as_of)
    bands = S.seasonality_bands(sales)
    stores = S.store_vs_average(sales)
    yoy = S.yoy_by_month(sales, base_year, year)
    tenure = C.tenure_cohorts(cust, as_of)
    growth = S.category_growth(sales, split)
    n = cust.filter(F.col("lifetime_spend").isNotNull()).count()
    marks = sorted({-(-n * percent // 100) for percent in range(1, 101)}) if n else []
    curve = C.pareto_curve(cust).filter(F.col("rank").isin(marks))
    parts = [
        rows(month, "monthly_revenue", "revenue", F.dense_rank().over(_w("period")), F.col("period"),
             _millions("revenue"), flag=F.col("is_peak")),
        rows(quarter, "quarterly_revenue", "revenue", F.dense_rank().over(_w("period")), F.col("period"),
             _millions("revenue"), flag=F.col("is_peak")),
        rows(cats, "category_revenue", "revenue", F.row_number().over(_w_desc("total_revenue")),
             F.col("category"), _millions("total_revenue"), F.col("revenue_share_pct")),
        rows(tiers, "membership_tiers", "customers", F.row_number().over(_w_desc("total_spend")),
             F.col("membership_tier"), F.col("customer_count"), F.col("pct_of_customers")),
        rows(act, "customer_activity", "customers", F.row_number().over(_w("activity_status")),
             F.col("activity_status"), F.col("customers"), F.col("pct")),
        rows(bands, "seasonality", "index", F.col("month_num"), F.col("month_name"),
             F.col("seasonality_index"), flag=F.col("band") != "normal"),
        rows(stores, "store_performance", "revenue", F.row_number().over(_w_desc("total_revenue")),
             F.col("store_id"), _millions("total_revenue"), flag=F.col("above_average")),
        rows(curve, "revenue_concentration", "cum_spend_pct", F.col("rank"),
             F.format_number(F.col("pct_customers"), 1), F.col("cum_spend_pct"), F.col("pct_customers")),
        rows(yoy, "year_over_year", str(base_year), F.col("month_num"), F.col("month_num"),
             _millions(f"revenue_{base_year}")),
        rows(yoy, "year_over_year", str(year), F.col("month_num"), F.col("month_num"),
             _millions(f"revenue_{year}"), F.col("yoy_growth_pct")),
        rows(tenure, "tenure_cohorts", "avg_ltv_k", F.col("band_order"), F.col("tenure_bucket"),
             F.col("avg_ltv") / 1e3),
        rows(growth, "category_growth", "growth_pct", F.row_number().over(_w_desc("growth_rate_pct")),
             F.col("category"), F.col("growth_rate_pct"), flag=F.col("growth_rate_pct") > 0),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _millions(col: str):
    return F.col(col) / 1e6


def _w(col: str) -> Window:
    return Window.orderBy(col)


def _w_desc(col: str) -> Window:
    return Window.orderBy(F.col(col).desc_nulls_last())


def report_keys(rows: DataFrame, stores: DataFrame, store: str) -> DataFrame:
    """``rows`` once under the report key ``all``, and once under their store's region if it has one."""
    regions = stores.select(F.col("store_id").alias(store), "region")
    keys = F.array_compact(F.array(F.lit("all"), F.col("region")))
    return rows.join(regions, store, "left").withColumn("report_key", F.explode(keys)).drop("region")


def draw_charts(sales: DataFrame, cust: DataFrame, stores: DataFrame, out_root: str, as_of=AS_OF) -> DataFrame:
    """Draw the seven report charts for the whole company and each region; return the values they show.

    Images go to ``<out_root>/reports/<report_key>/<file_name>``, where reports look
    for them. The values and a list of the files are saved beside them as tables.
    """
    store = TableStore(sales.sparkSession, out_root)
    store.save(charts.chart_values(report_keys(sales, stores, "store_id"), report_keys(cust, stores, "home_club_id"), as_of),
               "chart_values")
    titles = {name: title for name, title, _ in R.CHARTS}
    store.save(charts.draw_charts(store.read("chart_values"), titles, out_root), "chart_files")
    return store.read("chart_values").drop("place")


def draw_report_charts(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Draw the report charts of the tables in ``data_dir``."""
    sales, cust = _tables(spark, data_dir)
    return draw_charts(sales, cust, TableStore(spark, data_dir).read("store_directory"), out_dir or work_folder(spark, "charts"), as_of)


def latest_insight(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Newest narrative per report key found in the history or the chart assets."""
    store = TableStore(spark, data_dir)
    return R.latest_insight(store.read("insight_history"), store.read("chart_assets"), run_ts)


LATEST_INSIGHT_SQL = """
WITH k AS (SELECT report_key FROM insight_history UNION SELECT report_key FROM chart_assets),
h AS (SELECT *, row_number() OVER (PARTITION BY report_key ORDER BY generated_at DESC, run_id DESC) AS rn
      FROM insight_history)
SELECT k.report_key, h.run_id, coalesce(h.insights, CASE WHEN h.run_id IS NULL THEN 'No AI insights available.' END)
         AS insights,
       coalesce(h.model_used, 'N/A') AS model_used
FROM k LEFT JOIN h ON k.report_key = h.report_key AND h.rn = 1
"""


def extract_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart commentary lines of every narrative run."""
    history = TableStore(spark, data_dir).read("insight_history")
    return R.extract_commentary(history)


def check_narrative_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dollar figure of every narrative, and whether the run's data holds it."""
    return checked_figures(TableStore(spark, data_dir).read("insight_history"))


def inline_report_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markdown reports with chart images inlined as data URIs."""
    store = TableStore(spark, data_dir)
    return R.inline_images(store.read("report_markdown"), store.read("chart_assets"))


def summary_results(sales: DataFrame, cust: DataFrame, as_of=AS_OF, base_year: int = BASE_YEAR,
                    year: int = YEAR, premium_tier: str = PREMIUM_TIER, run_ts=None) -> dict[str, DataFrame]:
    """The eight summary results, keyed by the table each is saved as.

    Sales are read and added up once for all of them.
    """
    sums = S.totals_by(sales, ["store_id", "category", "month"])
    return {
        "exec_summary": R.exec_summary(sums["month"], cust, as_of, base_year, year, premium_tier, run_ts=run_ts),
        "store_performance_summary": S.store_performance(sums["store_id"]),
        "category_performance_summary": S.category_performance(sums["category"]),
        "customer_tier_summary": C.tier_summary(cust),
        "customer_activity_summary": C.activity_status(cust, as_of),
        "high_value_at_risk_customers": C.high_value_at_risk(cust, as_of),
        "monthly_revenue_trend": S.monthly_trend(sums["month"]),
        "seasonality_index": S.seasonality_index(sums["month"]),
    }


def published_payload(spark: SparkSession, summaries: str) -> DataFrame:
    """The company-wide narrative payload from the summary tables published in ``summaries``."""
    store = open_store(spark, summaries)
    tables = {name: store.read(name).withColumn("report_key", F.lit("all")) for name in SUMMARY_TABLES}
    return R.summary_payload(tables, ["report_key"])


def publish_summaries(sales: DataFrame, cust: DataFrame, out_root: str, as_of=AS_OF,
                      base_year: int = BASE_YEAR, year: int = YEAR, premium_tier: str = PREMIUM_TIER,
                      run_ts=None) -> DataFrame:
    """Overwrite the eight summary tables in ``out_root``; return their row counts.

    ``out_root`` is a ``catalog.schema`` or a folder. Overwrite (not append) makes
    a rerun replace each table. In a folder that isn't atomic, so readers should
    not read a table there while it is being replaced.
    """
    spark = sales.sparkSession
    store = open_store(spark, out_root)
    for name, df in summary_results(sales, cust, as_of, base_year, year, premium_tier, run_ts).items():
        store.save(df, name, mode="overwrite")
    return table_counts(spark, out_root, SUMMARY_TABLES)


def publish_executive_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                as_of: str = AS_OF, base_year: int = BASE_YEAR, year: int = YEAR,
                                premium_tier: str = PREMIUM_TIER) -> DataFrame:
    """Publish the eight summary tables computed from the base tables in ``data_dir``."""
    sales, cust = _tables(spark, data_dir)
    return publish_summaries(sales, cust, out_dir or work_folder(spark, "summaries"),
                             as_of, base_year, year, premium_tier)


def record_insights(payloads: DataFrame, history_root: str, client_factory: Callable[[], object], model: str,
                    as_of=AS_OF, system_prompt: str | None = None, run_ts=None) -> DataFrame:
    """Ask the model for one narrative per row of ``payloads`` and append it to the history.

    ``payloads`` has ``report_key`` and ``payload``. The run has tables of its own
    for payloads, replies and finished rows: what the history keeps is what the
    model was shown, and no call is repeated. ``history_root`` is a folder or a
    ``catalog.schema``. The rows are appended to ``ai_executive_insights`` there and returned.
    """
    run_ts = run_ts or R.run_timestamp()
    store = open_store(payloads.sparkSession, history_root)
    run_name = "insight_run_" + run_ts.strftime("%Y%m%dT%H%M%S") + "_" + uuid.uuid4().hex
    store.save(payloads.select("report_key", "payload"), f"{run_name}_payloads")
    payloads = store.read(f"{run_name}_payloads")
    prompts = R.build_prompts(payloads)
    replies = I.generate_text(prompts.withColumnRenamed("report_key", "request_id"),
                              client_factory, model, system_prompt)
    store.save(replies, f"{run_name}_replies")
    done = store.read(f"{run_name}_replies").withColumnRenamed("request_id", "report_key")
    rows = (done.join(payloads, on="report_key", how="inner")
            .select("report_key",
                    F.lit(to_py_date(as_of).isoformat()).alias("report_date"),
                    F.lit(model).alias("model_used"),
                    F.coalesce(F.col("response"), F.col("error")).alias("insights"),
                    F.col("payload").alias("analysis_data_json"),
                    F.lit(run_ts).cast("timestamp").alias("generated_at")))
    store.save(rows, run_name)
    store.save(store.read(run_name), "ai_executive_insights", mode="append")
    return store.read(run_name)


def record_executive_insights(spark: SparkSession, data_dir: str, client_factory: Callable[[], object],
                              model: str, out_dir: str | None = None, by_region: bool = False,
                              as_of: str = AS_OF, run_ts=None, summaries: str | None = None) -> DataFrame:
    """Record the narrative of the company-wide report (or one per region).

    ``summaries`` names the folder or ``catalog.schema`` of published summary tables; the
    company-wide payload is then read from them instead of the base tables.
    """
    if summaries and not by_region:
        payloads = published_payload(spark, summaries)
    elif by_region:
        from tillroll.plans.regional_reports import regional_payloads
        payloads = regional_payloads(spark, data_dir, as_of).withColumnRenamed("region", "report_key")
    else:
        payloads = analysis_payload(spark, data_dir, as_of)
    return record_insights(payloads, out_dir or work_folder(spark, "insights"), client_factory, model, as_of, run_ts=run_ts)


def render_reports(spark: SparkSession, summary: DataFrame, history: DataFrame,
                   assets: DataFrame, out_root: str, base_year: int = BASE_YEAR,
                   year: int = YEAR, premium_tier: str = PREMIUM_TIER, run_ts=None) -> DataFrame:
    """Render and write one HTML report per report key; return the report rows.

    ``summary`` is the executive summary, computed or as published.
    Keys are those found in the chart assets or the narrative history. The
    HTML of each key is written to
    ``<out_root>/html/report_key=<key>/report.html``. ``out_root`` should be a new
    folder: existing reports there are an error, never replaced.
    """
    run_ts = run_ts or R.run_timestamp()
    cards = R.kpi_cards(summary, base_year, year, premium_tier)
    latest = R.latest_insight(history, assets, run_ts)
    newest_runs = latest.filter(F.col("run_id").isNotNull()).select("run_id", "report_key", "insights")
    commentary = R.extract_commentary(newest_runs)
    reports = R.assemble_reports(cards, latest.select("report_key", "run_id", "insights"), commentary,
                                 assets.select("asset_path", "content",
                                               *(["mime"] if "mime" in assets.columns else [])))
    store = TableStore(spark, out_root)
    store.save(reports, "executive_reports")
    written = store.read("executive_reports")
    (written.select("report_key", "html").repartition("report_key")
     .write.partitionBy("report_key").text(f"{out_root}/html"))
    _rename_parts(spark, f"{out_root}/html/report_key=*", "report.html")
    return written


def _rename_parts(spark: SparkSession, folders: str, name: str) -> None:
    """Give the one part file that Spark wrote to each of ``folders`` a name of its own."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    parts = path(f"{folders}/part-*")
    files = parts.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    for part in files.globStatus(parts):
        files.rename(part.getPath(), path(part.getPath().getParent(), name))


def render_executive_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            as_of: str = AS_OF, base_year: int = BASE_YEAR, year: int = YEAR,
                            premium_tier: str = PREMIUM_TIER, summaries: str | None = None) -> DataFrame:
    """Render the executive reports from the tables in ``data_dir``.

    The headline figures come from the ``exec_summary`` published in ``summaries``, if that is given.
    """
    store = TableStore(spark, data_dir)
    summary = (open_store(spark, summaries).read("exec_summary") if summaries
               else exec_summary(spark, data_dir, as_of, base_year, year, premium_tier))
    return render_reports(spark, summary, store.read("insight_history"), store.read("chart_assets"),
                          out_dir or work_folder(spark, "reports"), base_year, year, premium_tier)


def full_reporting_run(spark: SparkSession, data_dir: str, client_factory: Callable[[], object], model: str,
                       out_dir: str | None = None, as_of: str = AS_OF, seed: int = 42, m: int = 5000,
                       base_year: int = BASE_YEAR, year: int = YEAR, premium_tier: str = PREMIUM_TIER) -> DataFrame:
    """Run the reporting job end to end and return a log of what each step wrote.

    Steps, in order: generate the base tables for the stores of
    ``store_directory``; publish the eight summaries; record the narrative
    with the caller's model; write the chart data and draw the report
    charts for the company and each region; render the HTML reports from the
    narrative history (the given ``insight_history`` plus this run's rows).
    Reports of those keys embed the drawn charts; other keys show placeholders.
    """
    from tillroll.plans.generation_jobs import build_tables, load_store_directory
    out = out_dir or work_folder(spark, "reporting-run")
    run_ts = R.run_timestamp()
    steps = []
    build_tables(load_store_directory(spark, data_dir), f"{out}/base", as_of, seed, m)
    steps.append((1, "generate", f"{out}/base", ["store_sales_monthly", "customer_golden_view"]))
    base = TableStore(spark, f"{out}/base")
    sales, cust = base.read("store_sales_monthly"), base.read("customer_golden_view")
    publish_summaries(sales, cust, f"{out}/summaries", as_of, base_year, year, premium_tier, run_ts)
    steps.append((2, "publish", f"{out}/summaries", SUMMARY_TABLES))
    record_insights(published_payload(spark, f"{out}/summaries"), f"{out}/insights", client_factory, model, as_of, run_ts=run_ts)
    steps.append((3, "narrate", f"{out}/insights", ["ai_executive_insights"]))
    drawn = TableStore(spark, f"{out}/charts")
    draw_charts(sales, cust, TableStore(spark, data_dir).read("store_directory"), drawn.root, as_of)
    drawn.save(chart_data(sales, cust, as_of, base_year, year), "chart_series")
    steps.append((4, "charts", drawn.root, ["chart_series", "chart_values", "chart_files"]))
    new_rows = TableStore(spark, f"{out}/insights").read("ai_executive_insights")
    given = TableStore(spark, data_dir).read("insight_history")
    history = given.select("run_id", "report_key", "insights", "model_used", "generated_at").unionByName(
        new_rows.select(F.abs(F.xxhash64("report_key", "generated_at")).alias("run_id"), "report_key", "insights",
                        "model_used", "generated_at"))
    summary = TableStore(spark, f"{out}/summaries").read("exec_summary")
    images = read_assets(spark, f"{drawn.root}/reports").select(F.concat(F.lit("reports/"), "name").alias("asset_path"), "content")
    assets = drawn.read("chart_files").join(images, "asset_path")
    render_reports(spark, summary, history, assets, f"{out}/reports", base_year, year, premium_tier, run_ts)
    steps.append((5, "report", f"{out}/reports", ["executive_reports"]))
    parts = [table_counts(spark, root, names).select(F.lit(i).alias("step"), F.lit(name).alias("step_name"),
                                                     "table_name", "row_count")
             for i, name, root, names in steps]
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    return log.orderBy("step", "table_name")
