"""Stored tables when later runs bring more of the same deliveries, and after a new session."""

import datetime as dt
import os

import pytest

from devicetrends import jobs
from devicetrends.plans.reports import release_decay, release_takeover
from devicetrends.session import WORK_DIR_CONF, work_dir
from devicetrends.sources.checkins import CHECKIN_COLUMNS, read_totals
from devicetrends.streaming.extract_stream import CHECKIN, LINES, MANIFEST

HEADER = ",".join(CHECKIN_COLUMNS)
DAY = dt.date(2025, 8, 31)


def _line(hits, os_name):
    return f"2025-08-25,2025-08-31,{hits},{os_name},42,generic,x86_64,1,fedora-42,x86_64"


def _save(spark, folder, files):
    """Files made up for the test: ``(file_id, name, hour of delivery, lines)``."""
    manifest = [(i, name, DAY, dt.datetime(2025, 9, 1, hour), None) for i, name, hour, _ in files]
    lines = [(i, n + 1, text) for i, _, _, texts in files for n, text in enumerate(texts)]
    spark.createDataFrame(manifest, MANIFEST).write.mode("overwrite").parquet(f"{folder}/checkin_files.parquet")
    spark.createDataFrame(lines, LINES).write.mode("overwrite").parquet(f"{folder}/checkin_lines.parquet")


def test_superseded_and_rejected_files_leave_nothing(spark, scratch):
    first = [(1, "a.csv", 1, [HEADER, _line(5, "Old"), _line(6, "Both")]), (2, "b.csv", 1, [HEADER, _line(7, "Gone")])]
    _save(spark, scratch, first)
    assert {r.os_name: r.hits for r in jobs.current_totals(spark, scratch).collect()} == {"Old": 5, "Both": 6, "Gone": 7}
    assert jobs.load_checkin_files(spark, scratch).count() == 3
    # The re-delivery of a.csv lacks a key, and a further line spoils b.csv.
    _save(spark, scratch, [first[0], (3, "a.csv", 2, [HEADER, _line(8, "Both")]), (2, "b.csv", 1, [HEADER, _line(7, "Gone"), _line("abc", "Bad")])])
    assert {r.os_name: r.hits for r in jobs.current_totals(spark, scratch).collect()} == {"Both": 8}
    assert [(r.file_id, r.os_name) for r in jobs.load_checkin_files(spark, scratch).collect()] == [(3, "Both")]


@pytest.mark.parametrize("job", [jobs.load_checkin_files, jobs.stream_load_checkin_files])
def test_blank_header_name_rejects_the_file_alone(spark, scratch, job):
    _save(spark, scratch, [(1, "a.csv", 1, [HEADER.replace("hits", ""), _line(5, "Bad")]), (2, "b.csv", 1, [HEADER, _line(7, "Good")])])
    assert [r.os_name for r in job(spark, scratch).collect()] == ["Good"]
    assert [(r.file_id, r.reason) for r in jobs.rejected_checkin_files(spark, scratch).collect()] == [(1, "header: missing column hits")]


def test_work_folder_outlives_the_session_folder(spark):
    own = spark.conf.get(WORK_DIR_CONF)
    spark.conf.unset(WORK_DIR_CONF)
    try:
        folder = work_dir(spark, "job")
    finally:
        spark.conf.set(WORK_DIR_CONF, own)
    session_folder = spark.sparkContext.getCheckpointDir()
    assert folder == os.path.join(os.path.dirname(session_folder), "devicetrends", "job")


def test_required_outputs_are_written(spark, sf0001):
    for name in ("chart_points", "chart_legend"):
        rows = getattr(jobs, name)(spark, sf0001)
        stored = spark.read.parquet(os.path.join(jobs._state_dir(spark, "charts", sf0001), name))
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, rows.collect()))
    badges = jobs.badges(spark, sf0001)
    folder = os.path.join(jobs._state_dir(spark, "badges", sf0001), "badge-endpoints")
    assert {r.value for r in spark.read.text(folder).collect()} == {r.payload for r in badges.collect()}


def test_csv_files_as_python_writes_them(spark, scratch):
    import csv

    rows = [["2025-08-25", "2025-08-31", "5", 'Fedora "Linux", spin', "42", "two\nlines", "x86_64", "1", "fedora-42", ""], ["2025-08-25", "2025-08-31", "", "Ünï", "42", "a", "b", "1", "c", "d"]]
    folder = os.path.join(scratch, "totals.csv")
    os.makedirs(folder)
    for i, order in enumerate((range(10), range(9, -1, -1))):
        with open(os.path.join(folder, f"{i}.csv"), "w", newline="", encoding="utf-8") as file:
            csv.writer(file, quoting=csv.QUOTE_ALL if i else csv.QUOTE_MINIMAL).writerows([[r[c] for c in order] for r in [list(CHECKIN_COLUMNS), *rows]])
    found = sorted(tuple("" if v is None else str(v) for v in r) for r in read_totals(spark, folder).collect())
    assert found == sorted(map(tuple, rows + rows))


def test_releases_over_missing_weeks_and_older_than_the_data(spark):
    # Made-up devices of two releases; the week four weeks after the peak of 41 is missing, that of 42 is there but empty.
    weeks = [dt.date(2025, 5, 4) + dt.timedelta(7 * n) for n in range(8)]
    hits = {"41": [9, 8, 7, 6, None, 2, 1, 1], "42": [None, 20, 3, 3, None, None, 3, 3]}
    rows = [
        (w - dt.timedelta(6), w, h, "Bazzite", v, "generic", "x86_64", "1", f"fedora-{v}", "x86_64", True)
        for v, counts in hits.items() for w, h in zip(weeks, counts) if h is not None
    ]
    clean = spark.createDataFrame(rows, f"{CHECKIN}, is_release boolean")
    decay = {r.os_version: r for r in release_decay(clean).collect()}
    assert decay["41"].hits_after_4w is None and decay["42"].hits_after_4w == 0
    takeover = {r.os_version: r for r in release_takeover(clean).collect()}
    assert takeover["41"].first_week is None and takeover["41"].weeks_to_majority is None
    assert takeover["42"].first_week == weeks[1] and takeover["42"].weeks_to_majority == 0
