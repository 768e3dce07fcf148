"""Copies of rows are counted exactly, a slice of the rows at a time."""

import datetime as dt
from collections import Counter

from devicetrends.plans.reports import COUNTING_SLICES, duplicate_rows_report
from devicetrends.sources.checkins import CHECKIN_SCHEMA


def test_copies_are_counted_in_slices(spark):
    week = dt.date(2025, 8, 31)
    # Invented rows: some differ only in a null or in letter case.
    rows = [(None, week, n // 3, name, None, "", "x86_64", "1", "fedora-42", None) for n in range(60) for name in ("Bazzite", "bazzite", None)]
    rows += [(None,) * 10] * 2 + [(week, week, 1, "Aurora", "42", "deck", "x86_64", "1", "fedora-42", "x86_64")]
    found = duplicate_rows_report(spark.createDataFrame(rows, CHECKIN_SCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_count(1)") == COUNTING_SLICES > 1
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(((*r, n) for r, n in Counter(rows).items() if n > 1), key=repr)
