"""Alerts about silent builds while made-up check-ins arrive late and out of order."""

import datetime as dt
import os

from devicetrends.sources.checkins import CHECKIN_SCHEMA
from devicetrends.streaming.silence_stream import run_silence_stream

WEEKS = [dt.date(2025, 1, 5) + dt.timedelta(7 * n) for n in range(12)]


def test_late_rows_shorten_split_and_withdraw_alerts(spark, scratch):
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")

    def deliver(*reports):
        rows = [(None, WEEKS[w], None, name, "42", "deck", arch, "1", "fedora-42", "x86_64") for name, arch, w in reports]
        spark.createDataFrame(rows, CHECKIN_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def alerts():
        found = run_silence_stream(spark, source, state, max_files_per_trigger=1).collect()
        place = {w: n for n, w in enumerate(WEEKS)} | {None: None}
        return {(r.series, r.os_arch, place[r.last_report]): (place[r.alert_week], r.silent_weeks, place[r.resumed_week]) for r in found}

    deliver(*(("Other", "x", w) for w in range(10)), ("Bazzite", "x", 0), ("Bazzite", "x", 9), ("Bazzite", None, 3))
    assert alerts() == {("Bazzite", "x", 0): (4, 8, 9), ("Bazzite", None, 3): (7, 6, None)}
    deliver(("Bazzite", "x", 5))
    deliver(("Bazzite", None, 7))
    assert alerts() == {("Bazzite", "x", 0): (4, 4, 5)}
    assert alerts() == {("Bazzite", "x", 0): (4, 4, 5)}
    deliver(("Other", "x", 11), ("Other", "x", 10))
    assert alerts() == {("Bazzite", "x", 0): (4, 4, 5), ("Bazzite", None, 7): (11, 4, None)}
