"""Physical plan shape: scans prune and push down, the matrix shuffles once."""

from devicetrends import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrix_is_one_scan_one_exchange_no_join(spark, sf001):
    df = jobs.weekly_matrix(spark, sf001)
    plan = _plan(df)
    assert plan.count("Exchange") == 1
    assert "Exchange hashpartitioning(week_end" in plan
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cleaning_filters_reach_the_scan(spark, sf001):
    df = jobs.weekly_matrix(spark, sf001)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert "PushedFilters: [IsNotNull(sys_age), Not(EqualTo(sys_age,-1)), IsNotNull(week_end)" in plan
    assert "GreaterThanOrEqual(week_end,2024-12-02)" in plan
    assert "ReadSchema: struct<week_end:date,hits:bigint,os_name:string,os_variant:string,sys_age:string,repo_tag:string>" in plan


def test_no_python_in_any_batch_job(spark, sf0001):
    names = ["clean_checkins", "weekly_matrix", "badges", "chart_points", "load_checkin_files", "current_totals",
             "version_breakdown", "cleaning_audit", "duplicate_rows_report", "key_revision_history"]
    for name in names:
        plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
