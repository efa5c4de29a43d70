"""Physical plans: no Python outside model calls, pushed filters, pruned scans,
and results that do not depend on the partition count."""

import inspect
import re

import pytest

from tillroll.plans import agent_logs, customer_reports, regional_reports, reporting_jobs, sales_reports

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")
READ_ONLY_JOBS = [
    (mod, name) for mod in (sales_reports, customer_reports, regional_reports, agent_logs)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and not name.startswith("load") and "client_factory" not in inspect.signature(fn).parameters
] + [(reporting_jobs, n) for n in ("exec_summary", "kpi_cards", "analysis_payload", "latest_insight",
                                     "extract_commentary", "inline_report_images")]


def _plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("mod,name", READ_ONLY_JOBS, ids=[n for _, n in READ_ONLY_JOBS])
def test_no_python_in_plan(spark, sf0001, mod, name):
    assert not PYTHON_NODES.search(_plan(getattr(mod, name)(spark, sf0001)))


def test_date_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(customer_reports.high_value_at_risk(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(last_visit_date", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(lifetime_spend", plan)
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(sales_reports.monthly_trend(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"month", "revenue", "transaction_count"}
    plan = _plan(customer_reports.pareto_curve(spark, sf0001))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert set(re.findall(r"(\w+):", schema)) <= {"customer_id", "lifetime_spend"}


def test_year_range_filter_is_pushed(spark, sf0001):
    plan = _plan(sales_reports.yoy_by_month(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(month,2024-01-01\)", plan)


@pytest.mark.parametrize("query", [customer_reports.pareto_curve, customer_reports.revenue_concentration,
                                   regional_reports.concentration_by_region, agent_logs.turn_pairs,
                                   sales_reports.category_growth])
def test_results_do_not_depend_on_partitioning(spark, sf0001, query):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        try:
            return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r)
                          for r in query(spark, sf0001).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert run(3) == run(17)
