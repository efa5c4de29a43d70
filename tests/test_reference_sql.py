"""Every report job with reference SQL returns what the SQL returns in DuckDB."""

import importlib

import pytest

from tables import duck, norm, same_rows, sorted_rows

MODULES = ["sales_reports", "customer_reports", "regional_reports", "agent_logs", "reporting_jobs", "order_jobs"]
SKIP = {"latest_insight", "exec_summary"}  # these carry the run time; compared in their own tests


def cases():
    for m in MODULES:
        mod = importlib.import_module("tillroll.plans." + m)
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name[:-4].lower() not in SKIP:
                yield pytest.param(mod, name[:-4].lower(), getattr(mod, name), id=name[:-4].lower())


@pytest.mark.parametrize("mod,query,sql", list(cases()))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, mod, query, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(mod, query)(spark, data_dir)
    got = sorted_rows([tuple(norm(x) for x in r) for r in df.collect()])
    res = duck(data_dir).execute(sql)
    want = sorted_rows([tuple(norm(x) for x in r) for r in res.fetchall()])
    assert df.columns == [c[0] for c in res.description]
    assert got == want or same_rows(got, want)


def test_exec_summary_matches_sql(spark, sf001):
    from tillroll.plans import reporting_jobs
    df = reporting_jobs.exec_summary(spark, sf001)
    got = [tuple(norm(x) for x in r[:-1]) for r in df.collect()]
    want = [tuple(norm(x) for x in r) for r in duck(sf001).execute(reporting_jobs.EXEC_SUMMARY_SQL).fetchall()]
    assert got == want
    assert df.columns[-1] == "report_generated_at"


def test_latest_insight_matches_sql(spark, odd_dir):
    from tillroll.plans import reporting_jobs
    df = reporting_jobs.latest_insight(spark, odd_dir)
    got = sorted_rows([tuple(norm(x) for x in r[:4]) for r in df.collect()])
    want = sorted_rows([tuple(norm(x) for x in r)
                        for r in duck(odd_dir).execute(reporting_jobs.LATEST_INSIGHT_SQL).fetchall()])
    assert got == want
