"""The command-line runner lists jobs and saves a job's result."""

import os

from tillroll import cli


def test_lists_data_only_jobs():
    names = cli.jobs()
    assert {"store_performance", "pareto_curve", "audit_log", "publish_executive_summaries"} <= set(names)
    assert "generate_text" not in names and "record_executive_insights" not in names


def test_runs_a_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "store_performance")
    assert cli.main(["store_performance", sf0001, out]) == 0
    saved = spark.read.parquet(out)
    assert saved.columns[0] == "store_id"
    assert saved.count() == spark.read.parquet(sf0001 + "/store_month_sales.parquet").select("store_id").distinct().count()
