"""The daily report from CSV totals, for any run time."""

import csv
import datetime as dt
import os

import pytest

from devicetrends.plans.daily import report_from_csv
from devicetrends.sources.checkins import CHECKIN_COLUMNS

WEEKS = [dt.date(2025, 2, 23), dt.date(2025, 3, 2)]
# Invented totals: the second week ends after the run.
ROWS = [["2025-02-17", str(w), "1200", "Bazzite", "42", "", "x86_64", "1", "fedora-42", "x86\n64"] for w in WEEKS] + [[""] * 10]


def write(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows([CHECKIN_COLUMNS, *rows])
    return str(path)


def test_a_faulty_file_leaves_the_last_report(spark, tmp_path):
    output = tmp_path / "output"
    found = report_from_csv(spark, write(tmp_path / "a.csv", ROWS), str(output)).collect()
    assert {(r.week_end, r.hits) for r in found if r.series == "Bazzite"} == {(WEEKS[0], 1200)} and len(found) == 12
    badge = (output / "badge-endpoints" / "bazzite.json").read_text()
    assert "1.2k" in badge
    files = {os.path.join(r, f): os.stat(os.path.join(r, f)).st_mtime_ns for r, _, names in os.walk(output) for f in names}
    for fault in ({0: "17.02.2025"}, {2: "1.5"}, {0: "2025"}):
        bad = [[fault.get(i, v) for i, v in enumerate(ROWS[0])]]
        with pytest.raises(Exception):
            report_from_csv(spark, write(tmp_path / "b.csv", ROWS + bad), str(output))
    assert files == {os.path.join(r, f): os.stat(os.path.join(r, f)).st_mtime_ns for r, _, names in os.walk(output) for f in names}
