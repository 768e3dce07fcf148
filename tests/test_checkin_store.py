"""Stored check-in rows and quarantine across runs that bring deliveries in any order."""

import os

from pyspark.sql import functions as F

from devicetrends import jobs
from devicetrends.sources.checkin_store import read_quarantine, read_stored_rows, store_loaded_rows, store_quarantine
from devicetrends.sources.extracts import judge_checkin_files, load_checkin_files


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_newer_deliveries_first_then_older(spark, odd_dir, scratch):
    files = jobs.checkin_files(spark, odd_dir)
    lines = jobs.checkin_lines(spark, odd_dir)
    middle = files.selectExpr("percentile_approx(delivered_at, 0.5) AS m").collect()[0]["m"]
    rows_path, quarantine_path = os.path.join(scratch, "checkins"), os.path.join(scratch, "quarantine")
    for part in (files.where(F.col("delivered_at") >= F.lit(middle)), files.where(F.col("delivered_at") < F.lit(middle))):
        loaded, verdicts = judge_checkin_files(part, lines)
        store_loaded_rows(loaded, verdicts, rows_path)
        store_quarantine(verdicts, quarantine_path)
    loaded, rejected = load_checkin_files(files, lines)
    assert _bag(read_stored_rows(spark, rows_path)) == _bag(loaded)
    assert _bag(read_quarantine(spark, quarantine_path)) == _bag(rejected)


def test_jobs_store_and_rerun(spark, sf0001):
    first = _bag(jobs.load_checkin_files(spark, sf0001))
    assert _bag(jobs.load_checkin_files(spark, sf0001)) == first
    files = jobs.checkin_files(spark, sf0001)
    loaded, rejected = load_checkin_files(files, jobs.checkin_lines(spark, sf0001))
    assert first == _bag(loaded)
    assert _bag(jobs.rejected_checkin_files(spark, sf0001)) == _bag(rejected)
