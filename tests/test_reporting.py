"""Commentary extraction, image inlining, narrative history, KPI cards and payloads."""

import base64
import datetime as dt
import json

from pyspark.sql import functions as F

from tillroll.operators import reporting as R


def _runs(spark, texts):
    return spark.createDataFrame([(i, "all", t) for i, t in enumerate(texts)],
                                 "run_id bigint, report_key string, insights string")


def _comments(spark, text):
    return {r.file_name: r.commentary for r in R.extract_commentary(_runs(spark, [text])).collect()}


def test_no_marker_gives_no_rows(spark):
    assert _comments(spark, "**Seasonality:** strong December") == {}
    assert _comments(spark, None) == {}


def test_labels_ignore_case_and_bold_words_end_a_comment(spark):
    text = ("Intro **Seasonality:** before the marker\n## Chart Commentary\n"
            "**monthly revenue trend (last 18 months):**  Revenue rose\n\nin **Q4** strongly.\n"
            "**Seasonality Index:** December peaks.\n")
    got = _comments(spark, text)
    assert got == {"01_monthly_revenue.png": "Revenue rose in",
                   "07_seasonality.png": "December peaks."}


def test_marker_is_case_sensitive(spark):
    assert _comments(spark, "chart commentary\n**Seasonality:** x") == {}
    assert _comments(spark, "Chart Commentary\n**Store Performance:** **Up** by **5%**\n**Seasonality:** \n\u00a0 ") == {
        "05_store_performance.png": "**Up** by **5%**"}


def test_comment_runs_to_section_end(spark):
    got = _comments(spark, "Chart Commentary **Store Performance:** last line\n\n")
    assert got == {"05_store_performance.png": "last line"}


def _assets(spark, rows):
    return spark.createDataFrame(rows, "asset_path string, content binary")


def test_inline_images(spark):
    big = bytes(range(200))
    docs = spark.createDataFrame([
        (1, "a ![one](reports/all/x.png) b ![two](missing.png) ![u](https://e.x/y.png)"),
        (2, "no images here"),
        (3, "![](reports/all/x.png)![](reports/all/x.png)")], "doc_id bigint, markdown string")
    out = {r.doc_id: r for r in R.inline_images(docs, _assets(spark, [("reports/all/x.png", big)])).collect()}
    uri = "data:image/png;base64," + base64.b64encode(big).decode()
    assert out[1].markdown == f"a ![one]({uri}) b ![two](missing.png) ![u](https://e.x/y.png)"
    assert (out[1].inlined, out[1].unresolved) == (1, 2)
    assert "\n" not in out[1].markdown
    assert (out[2].markdown, out[2].inlined, out[2].unresolved) == ("no images here", 0, 0)
    assert out[3].markdown == f"![]({uri})![]({uri})" and out[3].inlined == 2


def test_latest_insight_placeholder_and_ties(spark):
    t = dt.datetime(2025, 1, 1, 12, 0)
    hist = spark.createDataFrame([(1, "all", "old", "m1", t), (2, "all", "new", "m2", t),
                                  (3, "east", None, "m1", t - dt.timedelta(days=1))],
                                 "run_id bigint, report_key string, insights string, model_used string, "
                                 "generated_at timestamp")
    keys = spark.createDataFrame([("west",), ("all",)], "report_key string")
    run_ts = dt.datetime(2026, 1, 1)
    out = {r.report_key: r for r in R.latest_insight(hist, keys, run_ts).collect()}
    assert (out["all"].run_id, out["all"].insights) == (2, "new")
    assert out["east"].insights is None
    assert (out["west"].run_id, out["west"].insights, out["west"].model_used, out["west"].generated_at) == (
        None, "No AI insights available.", "N/A", run_ts)


def _summary(spark, **over):
    row = dict(total_revenue=812_400_000.0, revenue_2025=103.2, revenue_2024=100.0, total_customers=12345,
               avg_ltv=9100.0, premium_revenue_pct=31.0, active_customers=1000, at_risk_customers=None)
    row.update(over)
    schema = ("total_revenue double, revenue_2025 double, revenue_2024 double, total_customers bigint, "
              "avg_ltv double, premium_revenue_pct double, active_customers bigint, at_risk_customers bigint")
    return spark.createDataFrame([tuple(row.values())], schema)


def test_kpi_cards_format(spark):
    out = [(r.card, r.label, r.value) for r in R.kpi_cards(_summary(spark), 2024, 2025).orderBy("card").collect()]
    assert out == [(1, "Total Revenue", "$812.4M"), (2, "YoY Growth", "+3.2%"), (3, "Total Customers", "12,345"),
                   (4, "Avg Lifetime Value", "$9.1K"), (5, "Elite Revenue %", "31.0%"),
                   (6, "Active Customers (30d)", "1,000"), (7, "At-Risk Customers", "N/A")]
    neg = R.kpi_cards(_summary(spark, revenue_2025=99.5), 2024, 2025).filter("card = 2").first()
    assert neg.value == "-0.5%"
    none = R.kpi_cards(_summary(spark, revenue_2024=0.0), 2024, 2025).filter("card = 2").first()
    assert none.value == "N/A"


def test_payload_document(spark, sf001):
    from tillroll.plans import reporting_jobs
    row = reporting_jobs.analysis_payload(spark, sf001).first()
    doc = json.loads(row.payload)
    assert row.report_key == "all"
    assert set(doc) == {"executive_summary", "top_stores", "bottom_stores", "categories", "customer_tiers",
                        "customer_activity", "high_value_at_risk", "seasonality"}
    assert len(doc["top_stores"]) <= 5 and len(doc["bottom_stores"]) <= 5
    revs = [s["revenue"] for s in doc["bottom_stores"]]
    assert revs == sorted(revs, reverse=True)
    assert [s["month"] for s in doc["seasonality"]] == sorted(s["month"] for s in doc["seasonality"])
    assert len(doc["high_value_at_risk"]) <= 10
    assert "report_generated_at" not in doc["executive_summary"]


def test_prompt_holds_payload(spark):
    payloads = spark.createDataFrame([("all", '{"a": 1}')], "report_key string, payload string")
    row = R.build_prompts(payloads).first()
    assert '{"a": 1}' in row.prompt and row.payload_chars == 8
    assert "Chart Commentary" in row.prompt and "**Title:** text" in row.prompt
    for _, title, _ in R.CHARTS:
        assert title in row.prompt


def test_assemble_reports_counts(spark):
    png = b"\x89PNG fake bytes made up for the test"
    cards = spark.createDataFrame([(1, "Total Revenue", "$1.0M")], "card int, label string, value string")
    insights = spark.createDataFrame([("all", 7, "Line <1>\nLine 2"), ("east", None, "No AI insights available.")],
                                     "report_key string, run_id bigint, insights string")
    commentary = spark.createDataFrame([(7, "01_monthly_revenue.png", "Up & away")],
                                       "run_id bigint, file_name string, commentary string")
    assets = spark.createDataFrame([("reports/all/01_monthly_revenue.png", png),
                                    ("reports/all/02_category_revenue.png", png),
                                    ("reports/east/01_monthly_revenue.PNG", png)],
                                   "asset_path string, content binary")
    out = {r.report_key: r for r in R.assemble_reports(cards, insights, commentary, assets).collect()}
    a = out["all"]
    assert (a.charts_embedded, a.charts_missing, a.comments) == (2, 5, 1)
    assert "Line &lt;1&gt;<br>Line 2" in a.html and "Up &amp; away" in a.html
    assert "Seasonality Index (chart not available)" in a.html
    assert a.html.index("Monthly Revenue Trend") < a.html.index("Revenue by Category")
    assert (out["east"].charts_embedded, out["east"].charts_missing) == (0, 7)


def test_regional_payloads_match_region_slices(spark, sf001):
    from tillroll.plans import regional_reports
    rows = {r.region: json.loads(r.payload) for r in regional_reports.regional_payloads(spark, sf001).collect()}
    stores = spark.read.parquet(sf001 + "/store_directory.parquet")
    assert set(rows) == {r.region for r in stores.select("region").distinct().collect()}
    sales = spark.read.parquet(sf001 + "/store_month_sales.parquet").join(stores.select("store_id", "region"),
                                                                           "store_id")
    for region, doc in rows.items():
        total = sales.filter(F.col("region") == region).agg(F.sum("revenue")).first()[0]
        assert abs(doc["executive_summary"]["total_revenue"] - total) < 1e-6 * max(1.0, abs(total))
        region_stores = {r.store_id for r in sales.filter(F.col("region") == region)
                         .select("store_id").distinct().collect()}
        assert {s["store_id"] for s in doc["top_stores"]} <= region_stores
