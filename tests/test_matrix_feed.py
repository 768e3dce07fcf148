"""What delivered files change: the feed of matrix changes, settled totals and the refreshed weeks."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from devicetrends import jobs
from devicetrends.operators.reshape import unpivot_series
from devicetrends.plans import deliveries as dlv
from devicetrends.plans.cleaning import clean_checkins
from devicetrends.plans.matrix import weekly_matrix
from devicetrends.sources import extracts as ext


def day_of(time):
    return time.astimezone(dt.timezone.utc).date() if time.tzinfo else time.date()


def test_feed_equals_a_matrix_for_every_day(spark, sf0001):
    files, base = jobs.checkin_files(spark, sf0001), jobs.checkins(spark, sf0001).cache()
    rows, verdicts = ext.accepted_rows(files, jobs.checkin_lines(spark, sf0001))
    rows = ext.loaded_with_files(rows, files).cache()
    good = [v for v in verdicts.collect() if v.reason is None]
    feed = defaultdict(dict)
    for r in jobs.matrix_change_feed(spark, sf0001).collect():
        feed[r.day][r.series, r.week_end] = (r.old_hits, r.new_hits)
    days = sorted({day_of(v.delivered_at) for v in good})
    assert set(feed) <= set(days)

    def cells(day):
        latest = {}
        for v in sorted(good, key=lambda v: (v.delivered_at, v.file_id)):
            if day is not None and day_of(v.delivered_at) <= day:
                latest[v.file_name] = v.file_id
        known = dlv.refresh_weeks(base, rows.where(F.col("file_id").isin(list(latest.values()))))
        return {(r.series, r.week_end): r.hits for r in unpivot_series(weekly_matrix(clean_checkins(known))).collect() if r.hits is not None}

    before = cells(None)
    for day in days[:4]:
        now = cells(day)
        assert feed[day] == {k: (before.get(k), now.get(k)) for k in {*before, *now} if before.get(k) != now.get(k)}, day
        before = now
    last = cells(days[-1])
    newest = {k: new for day in days for k, (_, new) in feed[day].items()}
    assert {k: last.get(k) for k in newest} == newest


def test_feed_is_written_once_and_corrected(spark, scratch):
    columns = "day date, series string, week_end date, old_hits bigint, new_hits bigint"
    days = [dt.date(2025, 5, n) for n in (1, 2, 3)]
    rows = [(days[0], "KDE", days[0], None, 1), (days[1], "KDE", days[0], 1, 2)]
    path = os.path.join(scratch, "feed")
    files = lambda: sorted(os.path.join(r, f) for r, _, names in os.walk(path) for f in names if f.startswith("part"))
    assert dlv.store_feed(path, spark.createDataFrame([], columns)).collect() == []
    assert dlv.store_feed(path, spark.createDataFrame(rows, columns)).count() == 2
    stored = files()
    assert dlv.store_feed(path, spark.createDataFrame(rows, columns)).count() == 2 and files() == stored
    changed = [rows[0], (days[2], "KDE", days[0], 1, 5)]
    assert sorted(map(tuple, dlv.store_feed(path, spark.createDataFrame(changed, columns)).collect())) == changed
    assert set(stored) - set(files()) == {f for f in stored if "2025-05-02" in f}


def test_settled_estimate_equals_plain_sums(spark, sf001):
    totals = [r for r in jobs.totals_as_known(spark, sf001).collect() if r.week_end]
    first, last = min(r.known_day for r in totals), max(r.known_day for r in totals)
    by_week = defaultdict(list)
    for r in sorted(totals, key=lambda r: r.known_day):
        by_week[r.week_end].append(r)
    known = lambda week, age: ([0] + [r.hits for r in by_week[week] if (r.known_day - week).days <= age])[-1]
    settled = [w for w in by_week if w >= first and (last - w).days >= 42]
    want = {}
    for week in by_week:
        age = (last - week).days
        if 0 <= age < 42:
            seen, final = sum(known(w, age) for w in settled), sum(known(w, (last - w).days) for w in settled)
            factor = final / seen if seen else None
            want[week] = (age, known(week, age), factor, None if factor is None else known(week, age) * factor)
    assert settled and {r.week_end: tuple(r)[1:] for r in jobs.settled_totals_estimate(spark, sf001).collect()} == want


def test_only_covered_weeks_are_written_again(spark, sf0001):
    def stored():
        folder = jobs._state_dir(spark, "refresh_weeks_from_files", sf0001)
        return {os.path.join(r, f) for r, _, names in os.walk(folder) for f in names if f.startswith("part") and "week_end=" in r}

    first = sorted(map(str, jobs.refresh_weeks_from_files(spark, sf0001).collect()))
    before = stored()
    assert sorted(map(str, jobs.refresh_weeks_from_files(spark, sf0001).collect())) == first
    files, loaded, _ = jobs._loaded(spark, sf0001)
    covered = {f"week_end={r.week_end}" for r in dlv.week_winners(ext.loaded_with_files(loaded, files)).collect()}
    kept = before & stored()
    assert kept == {f for f in before if os.path.basename(os.path.dirname(f)) not in covered} and kept != before
