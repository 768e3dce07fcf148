"""Winners per key and per week, checked against a plain-Python statement of the rules."""

from collections import defaultdict

import pyarrow.parquet as pq

import extract_rules
from devicetrends import jobs

KEY = ("week_start", "week_end", "os_name", "os_version", "os_variant", "os_arch", "sys_age", "repo_tag", "repo_arch")


def _inputs(data_dir):
    files = pq.read_table(f"{data_dir}/checkin_files.parquet").to_pylist()
    lines = pq.read_table(f"{data_dir}/checkin_lines.parquet").to_pylist()
    rows, _ = extract_rules.load(files, lines)
    by_id = {f["file_id"]: f for f in files}
    return rows, by_id


def _order(f):
    return (f["extract_day"], f["delivered_at"], f["file_id"])


def _per_key_file(rows, by_id):
    sums = defaultdict(lambda: None)
    seen = set()
    for r in rows:
        k = (tuple(r[c] for c in KEY), r["file_id"])
        seen.add(k)
        if r["hits"] is not None:
            sums[k] = (sums[k] or 0) + r["hits"]
    return {k: sums[k] for k in seen}


def test_current_totals_and_revisions(spark, odd_dir):
    rows, by_id = _inputs(odd_dir)
    per = _per_key_file(rows, by_id)
    history = defaultdict(list)
    for (key, fid), hits in per.items():
        history[key].append((_order(by_id[fid]), fid, hits))
    expected_current, expected_revisions = set(), set()
    for key, entries in history.items():
        entries.sort()
        prev = None
        for i, (order, fid, hits) in enumerate(entries, 1):
            change = None if hits is None or prev is None else hits - prev
            expected_revisions.add(key + (fid, order[0], hits, i, prev, change))
            prev = hits
        _, fid, hits = entries[-1]
        expected_current.add(key + (hits, fid, by_id[fid]["extract_day"]))
    got_current = {tuple(r) for r in jobs.current_totals(spark, odd_dir).collect()}
    assert got_current == expected_current
    got_revisions = {tuple(r) for r in jobs.key_revision_history(spark, odd_dir).collect()}
    assert got_revisions == expected_revisions


def test_refresh_replaces_covered_weeks_only(spark, odd_dir):
    rows, by_id = _inputs(odd_dir)
    winners = {}
    for r in rows:
        if r["week_end"] is None:
            continue
        f = by_id[r["file_id"]]
        if r["week_end"] not in winners or _order(f) > _order(by_id[winners[r["week_end"]]]):
            winners[r["week_end"]] = r["file_id"]
    cols = ("week_start", "week_end", "hits") + KEY[2:]
    checkins = pq.read_table(f"{odd_dir}/weekly_checkins.parquet").to_pylist()
    expected = [tuple(r[c] for c in cols) for r in checkins if r["week_end"] is None or r["week_end"] not in winners]
    expected += [tuple(r[c] for c in cols) for r in rows if r["week_end"] in winners and winners[r["week_end"]] == r["file_id"]]
    got = jobs.refresh_weeks_from_files(spark, odd_dir).collect()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, expected))
