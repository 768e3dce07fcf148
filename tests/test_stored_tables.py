"""Stored-table upkeep: week refresh and current-totals merge rewrite only what they must."""

import os

from devicetrends import jobs
from devicetrends.plans.deliveries import current_totals, merge_current_totals, write_refreshed_weeks
from devicetrends.sources.checkins import CHECKIN_COLUMNS
from devicetrends.sources.extracts import load_checkin_files, loaded_with_files


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _loaded(spark, data_dir):
    files = jobs.checkin_files(spark, data_dir)
    loaded, _ = load_checkin_files(files, jobs.checkin_lines(spark, data_dir))
    return files, loaded_with_files(loaded, files)


def test_refresh_rewrites_covered_weeks_only(spark, odd_dir, scratch):
    table = os.path.join(scratch, "checkins")
    jobs.checkins(spark, odd_dir).write.partitionBy("week_end").parquet(table)
    _, delivered = _loaded(spark, odd_dir)
    write_refreshed_weeks(table, delivered)
    stored = spark.read.parquet(table).select(*CHECKIN_COLUMNS)
    expected = jobs.refresh_weeks_from_files(spark, odd_dir)
    assert _bag(stored) == _bag(expected)
    write_refreshed_weeks(table, delivered)
    assert _bag(spark.read.parquet(table).select(*CHECKIN_COLUMNS)) == _bag(expected)


def test_merge_in_two_parts_equals_one_pass(spark, odd_dir, scratch):
    files, delivered = _loaded(spark, odd_dir)
    table = os.path.join(scratch, "current")
    early = delivered.where("extract_day < DATE '2025-07-15'")
    late = delivered.where("extract_day >= DATE '2025-07-15'")
    # Newer extracts first, then the older ones arriving late: the newer values must stay.
    merge_current_totals(table, files, late)
    merge_current_totals(table, files, early)
    merge_current_totals(table, files, early)
    columns = jobs.current_totals(spark, odd_dir).columns
    stored = spark.read.parquet(table).select(*columns)
    assert _bag(stored) == _bag(current_totals(delivered).select(*columns))
