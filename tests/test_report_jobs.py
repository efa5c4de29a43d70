"""Invariants of the report jobs over the sf0.01 tables."""

import json
import os
import sys
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tables import rows_of, sorted_rows

from tillroll.operators import reporting as R
from tillroll.plans import reporting_jobs
from tillroll.sources.tables import TableStore

# Python workers cannot import this test module, so its client travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_chart_series_covers_every_chart(spark, sf001):
    df = reporting_jobs.chart_series(spark, sf001).cache()
    charts = {r.chart for r in df.select("chart").distinct().collect()}
    assert charts == {"monthly_revenue", "quarterly_revenue", "category_revenue", "membership_tiers",
                      "customer_activity", "seasonality", "store_performance", "revenue_concentration",
                      "year_over_year", "tenure_cohorts", "category_growth"}
    pareto = df.filter(F.col("chart") == "revenue_concentration")
    assert 0 < pareto.count() <= 100
    assert abs(pareto.agg(F.max("value")).first()[0] - 100.0) < 1e-9
    shares = df.filter(F.col("chart") == "membership_tiers").agg(F.sum("share_pct")).first()[0]
    assert abs(shares - 100.0) < 0.05
    df.unpersist()


def test_publish_replaces_tables(spark, sf001, scratch):
    first = {r.table_name: r.row_count for r in reporting_jobs.publish_executive_summaries(spark, sf001, scratch)
             .collect()}
    second = {r.table_name: r.row_count for r in reporting_jobs.publish_executive_summaries(spark, sf001, scratch)
              .collect()}
    assert first == second and len(first) == 8 and first["exec_summary"] == 1
    store = TableStore(spark, scratch)
    assert store.read("store_performance_summary").count() == \
        spark.read.parquet(sf001 + "/store_month_sales.parquet").select("store_id").distinct().count()


def test_render_reports(spark, sf001, scratch):
    out = reporting_jobs.render_executive_report(spark, sf001, scratch).collect()
    keys = {r.report_key for r in spark.read.parquet(sf001 + "/insight_history.parquet").select("report_key")
            .union(spark.read.parquet(sf001 + "/chart_assets.parquet").select("report_key")).distinct().collect()}
    assert {r.report_key for r in out} == keys
    files = [f for f in Path(scratch, "html").glob("*/*") if not f.name.startswith((".", "_"))]
    assert len(files) == len(keys) and {f.name for f in files} == {"report.html"}
    for r in out:
        assert r.charts_embedded + r.charts_missing == 7 and 0 <= r.comments <= r.charts_embedded
        assert r.html.count("data:image/png;base64,") == r.charts_embedded
        assert r.html.startswith("<!DOCTYPE html>")
    written = [d for d in os.listdir(os.path.join(scratch, "html")) if d.startswith("report_key=")]
    assert len(written) == len(keys)


def test_prompts_carry_payload(spark, sf001):
    row = reporting_jobs.build_prompts(spark, sf001).first()
    payload = reporting_jobs.analysis_payload(spark, sf001).first().payload
    assert payload in row.prompt and row.payload_chars == len(payload)


@dataclass
class Reply:
    text_blocks: list
    duration_ms: int = 1
    cost_usd: float = 0.0


class Narrator:
    def ask(self, messages, model, system_prompt=None):
        return Reply(["## Chart Commentary\n", "**Seasonality Index:** made-up line."])


def narrator():
    return Narrator()


def test_record_insights_appends(spark, sf001, scratch):
    first = reporting_jobs.record_executive_insights(spark, sf001, narrator, "m", out_dir=scratch).collect()
    second = reporting_jobs.record_executive_insights(spark, sf001, narrator, "m", out_dir=scratch,
                                                      by_region=True).collect()
    history = TableStore(spark, scratch).read("ai_executive_insights")
    assert [r.report_key for r in first] == ["all"]
    assert history.count() == 1 + len(second)
    assert len({r.generated_at for r in second}) == 1
    assert all(r.insights.endswith("made-up line.") and r.model_used == "m" for r in first + second)


def test_payload_of_empty_tables_and_members_without_a_name(spark, sf0001):
    sales = spark.read.parquet(sf0001 + "/store_month_sales.parquet")
    members = spark.read.parquet(sf0001 + "/member_profiles.parquet")
    how = dict(as_of="2025-11-30", base_year=2024, year=2025, premium_tier="Elite")
    empty = json.loads(R.analysis_payload(sales.limit(0), members.limit(0), **how).first().payload)
    assert empty["executive_summary"]["total_customers"] == 0 and empty["top_stores"] == []
    nameless = members.withColumn("last_name", F.lit(None).cast("string"))
    found = json.loads(R.analysis_payload(sales, nameless, **how).first().payload)["high_value_at_risk"]
    assert found and {r["name"] for r in found} == {None}


def test_published_summaries_give_the_same_payload_and_cards(spark, sf001, odd_dir, scratch):
    for i, data in enumerate([sf001, odd_dir]):
        place = f"{scratch}/{i}" if i else "spark_catalog.published_summaries"
        reporting_jobs.publish_executive_summaries(spark, data, place)
        read = json.loads(reporting_jobs.published_payload(spark, place).first().payload)
        computed = json.loads(reporting_jobs.analysis_payload(spark, data).first().payload)
        assert read.keys() == computed.keys()
        for part, value in computed["executive_summary"].items():
            assert abs(read["executive_summary"][part] - value) <= 1e-12 * abs(value)
        assert {k: v for k, v in read.items() if k != "executive_summary"} == {k: v for k, v in computed.items() if k != "executive_summary"}
        shown = reporting_jobs.render_executive_report(spark, data, f"{scratch}/reports{i}", summaries=place)
        assert "kpi-value" in shown.first().html


def test_published_tables_equal_the_analyses(spark, odd_dir, scratch):
    from tillroll.plans import customer_reports, sales_reports
    reporting_jobs.publish_executive_summaries(spark, odd_dir, scratch)
    store = TableStore(spark, scratch)
    jobs = {"store_performance_summary": sales_reports.store_performance, "category_performance_summary": sales_reports.category_performance,
            "monthly_revenue_trend": sales_reports.monthly_trend, "seasonality_index": sales_reports.seasonality_index,
            "customer_tier_summary": customer_reports.tier_summary}
    for table, job in jobs.items():
        assert sorted_rows(rows_of(store.read(table), 4)) == sorted_rows(rows_of(job(spark, odd_dir), 4)), table
