"""Reports over delivered files equal a plain reading of their rules, row by row."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from devicetrends import jobs
from devicetrends.config import DEFAULT_CONFIG
from devicetrends.plans.badges import badges
from devicetrends.plans.daily import refresh_and_publish
from devicetrends.sources import extracts as ext
from devicetrends.sources.checkins import KEY_COLUMNS


def _key(row):
    return tuple(row[c] for c in KEY_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_as_known(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows, verdicts = ext.accepted_rows(jobs.checkin_files(spark, data_dir), jobs.checkin_lines(spark, data_dir))
    good = [v for v in verdicts.collect() if v.reason is None]
    sums = defaultdict(dict)
    for r in rows.collect():
        held = sums[r.file_id]
        held[_key(r)] = held.get(_key(r), 0) + (r.hits or 0)
    expected = {}
    days = sorted({v.delivered_at.date() for v in good})
    for day in days:
        latest = {}
        for v in sorted(good, key=lambda v: (v.delivered_at, v.file_id)):
            if v.delivered_at.date() <= day:
                latest[v.file_name] = v
        current = {}
        for v in sorted(latest.values(), key=lambda v: (v.extract_day, v.delivered_at, v.file_id)):
            current.update(sums[v.file_id])
        for key, hits in current.items():
            n, total = expected.get((day, key[1]), (0, 0))
            expected[day, key[1]] = n + 1, total + hits
    found = jobs.totals_as_known(spark, data_dir).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        assert (r.n_keys, r.hits) == expected[r.known_day, r.week_end]
        last = expected.get((days[-1], r.week_end), (0, 0))[1]
        assert r.share_of_latest == (pytest.approx(r.hits / last) if last else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_changes(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sides = []
    for table in (jobs.checkins(spark, data_dir), jobs.refresh_weeks_from_files(spark, data_dir)):
        count, hits = Counter(), {}
        for r in table.collect():
            count[_key(r)] += 1
            if r.hits is not None:
                hits[_key(r)] = hits.get(_key(r), 0) + r.hits
        sides.append((count, hits))
    (old, old_hits), (new, new_hits) = sides
    expected = {
        k: ("added" if not old[k] else "removed" if not new[k] else "changed", old[k], new[k], old_hits.get(k), new_hits.get(k))
        for k in old.keys() | new.keys()
        if old[k] != new[k] or old_hits.get(k) != new_hits.get(k)
    }
    found = jobs.refresh_changes(spark, data_dir).collect()
    assert len(found) == len(expected) > 0
    assert {_key(r): (r.status, r.old_rows, r.new_rows, r.old_hits, r.new_hits) for r in found} == expected


def test_publishing_a_refreshed_table(spark, sf0001, scratch):
    before, after = jobs.checkins(spark, sf0001), jobs.refresh_weeks_from_files(spark, sf0001)
    folder = os.path.join(scratch, "badge-endpoints")
    os.makedirs(folder)
    for name in ("bazzite.json", "other.json"):
        with open(os.path.join(folder, name), "w") as f:
            f.write("{}")
    runs = [sorted(tuple(r) for r in refresh_and_publish(before, after, scratch).collect()) for _ in range(2)]
    assert runs[0] == runs[1]
    cells = {}
    for place, table in enumerate((before, after)):
        for week in jobs.matrix_plan(jobs.clean_plan(table)).collect():
            for s in DEFAULT_CONFIG.series:
                cells.setdefault((s.label, week.week_end), [None, None])[place] = week[s.column]
    assert {r[:2]: list(r[2:]) for r in runs[0]} == cells
    assert {f for f in os.listdir(folder) if f[0] != "."} == {"bazzite.json", "bluefin.json", "aurora.json", "other.json"}
    for row in badges(jobs.matrix_plan(jobs.clean_plan(after))).collect():
        with open(os.path.join(folder, f"{row.project}.json")) as f:
            assert json.load(f) == json.loads(row.payload)


def test_suspect_and_ranked_weeks_by_hand(spark):
    from devicetrends.plans.trends import monthly_system_ranking, suspect_weeks

    # Invented check-ins of four weeks; the last one drops by half.
    rows = [(dt.date(2025, 3, d), h, n) for d, h, n in
            [(2, 100, "Haiku"), (9, 110, " haiku "), (16, 90, "HAIKU"), (23, 50, "Haiku"), (23, 0, "Plan  9"), (23, None, "plan 9")]]
    table = spark.createDataFrame(rows, "week_end date, hits bigint, os_name string").selectExpr(
        "*", "'1' AS sys_age", "'fedora-42' AS repo_tag"
    )
    weeks = {r.week_end.day: (r.hits, r.expected, r.suspect) for r in suspect_weeks(table).collect()}
    assert weeks == {2: (100, 90.0, False), 9: (110, 90.0, False), 16: (90, 100.0, False), 23: (50, 100.0, True)}
    ranks = {r.system: (r.devices, r.position, r.prev_position) for r in monthly_system_ranking(table).collect()}
    assert ranks == {"haiku": (87.5, 1, None), "plan 9": (0.0, 2, None)}
