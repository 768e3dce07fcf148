"""Written outputs: badge documents per project and the rerunnable daily report."""

import json
import os

from devicetrends import jobs
from devicetrends.plans.badges import badges
from devicetrends.plans.daily import daily_report
from devicetrends.sources.checkins import read_totals
from devicetrends.sources.sinks import read_badges, write_badges


def _tree(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            if f.startswith((".", "_")):
                continue
            with open(os.path.join(root, f)) as fh:
                out[os.path.relpath(root, folder)] = out.get(os.path.relpath(root, folder), "") + fh.read()
    return out


def test_badges_replace_own_document_and_keep_others(spark, sf001, scratch):
    folder = os.path.join(scratch, "badges")
    other = os.path.join(folder, "project=bluefin-lts")
    os.makedirs(other)
    with open(os.path.join(other, "part-0.txt"), "w") as f:
        f.write('{"message":"64"}\n')
    rows = badges(jobs.weekly_matrix(spark, sf001))
    written = {r.project: r.document for r in write_badges(rows, folder).collect()}
    assert set(written) == {"bazzite", "bluefin", "aurora"}
    payloads = {r.project: r.payload for r in rows.collect()}
    for project, doc in written.items():
        assert json.loads(doc) == json.loads(payloads[project])
        assert list(json.loads(doc)) == ["schemaVersion", "label", "message", "color", "namedLogo", "logoColor"]
    first = _tree(folder)
    write_badges(rows, folder)
    assert _tree(folder) == first
    docs = {r.project for r in read_badges(spark, folder).collect()}
    assert docs == {"bazzite", "bluefin", "aurora", "bluefin-lts"}


def test_daily_report_rerun_gives_identical_outputs(spark, sf001, scratch):
    out = os.path.join(scratch, "report")
    checkins = read_totals(spark, f"{sf001}/weekly_checkins.parquet")
    summary = sorted(tuple(r) for r in daily_report(checkins, out).collect())
    tables = {
        name: sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, name)).collect())
        for name in ("weekly_matrix", "badges", "chart_points", "chart_legend", "chart_axes")
    }
    assert [r[0] for r in summary] == [1, 2, 3]
    assert [r[1] for r in summary] == ["Bazzite", "Bluefin", "Aurora"]
    again = sorted(tuple(r) for r in daily_report(checkins, out).collect())
    assert again == summary
    for name, rows in tables.items():
        assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, name)).collect()) == rows
    assert len(tables["chart_axes"]) == 9


def test_daily_report_with_no_rows_in_the_window(spark, sf001, scratch):
    import datetime as dt

    from devicetrends.config import DEFAULT_CONFIG

    config = DEFAULT_CONFIG.with_(as_of=dt.datetime(2030, 1, 1))
    out = os.path.join(scratch, "empty-report")
    checkins = read_totals(spark, f"{sf001}/weekly_checkins.parquet")
    assert daily_report(checkins, out, config).count() == 0
    assert spark.read.parquet(os.path.join(out, "weekly_matrix")).count() == 0
    assert read_badges(spark, os.path.join(out, "badge-endpoints")).count() == 0
