"""Parsing of delivered extract files, checked against a plain-Python reading."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

import extract_rules
from devicetrends import jobs
from devicetrends.sources.extracts import load_checkin_files

HEADER = "week_start,week_end,hits,os_name,os_version,os_variant,os_arch,sys_age,repo_tag,repo_arch"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_plain_python_reading(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    files = pq.read_table(f"{data_dir}/checkin_files.parquet").to_pylist()
    lines = pq.read_table(f"{data_dir}/checkin_lines.parquet").to_pylist()
    rows, rejected = extract_rules.load(files, lines)
    got_rejected = {r.file_id for r in jobs.rejected_checkin_files(spark, data_dir).collect()}
    assert got_rejected == rejected
    expected = sorted(tuple(r[c] for c in ("file_id", "line_no") + extract_rules.REQUIRED) for r in rows)
    assert sorted(tuple(r) for r in jobs.load_checkin_files(spark, data_dir).collect()) == expected


def _files(spark, rows):
    return spark.createDataFrame(
        rows, "file_id bigint, file_name string, extract_day date, delivered_at timestamp, declared_lines int"
    )


def _lines(spark, by_file):
    rows = [(fid, i + 1, text) for fid, texts in by_file.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


def test_crafted_files(spark):
    # Invented extract files, one per rule.
    good = "2025-08-18,2025-08-24,5,Fedora Linux,42,silverblue,x86_64,1,fedora-42,x86_64"
    day, at = dt.date(2025, 8, 25), dt.datetime(2025, 8, 25, 3)
    by_file = {
        1: ["﻿" + HEADER + "\r", good + "\r", ""],  # BOM, CRs and a final empty line: accepted
        2: [HEADER + ",unique", good + ",x", '2025-08-18,2025-08-24,7,"Fedora ""Linux""",42,"a,b",x86_64,1,fedora-42,x86_64,'],
        3: [HEADER.replace("hits", "Hits"), good],  # required name in the wrong case
        4: [HEADER, good.replace(",5,", ",12.5,")],  # bad hits
        5: [HEADER, good.replace("2025-08-18", "2025/08/18")],  # bad date
        6: [HEADER, good.rsplit(",", 1)[0]],  # too few fields
        7: [HEADER, '2025-08-18,2025-08-24,5,"open quote,42,x,x86_64,1,fedora-42,x86_64'],  # unreadable
        8: [HEADER, good],  # declared line count differs
        10: [HEADER, good.replace(",5,", ",9,")],  # older delivery of the same name as 11
        11: [HEADER, good.replace(",5,", ",11,")],
        12: [HEADER, good.replace(",5,", ",99999999999999999999,")],  # hits beyond 64 bits
        13: [HEADER + ",hits", good + ",1"],  # repeated column name
        15: ['"' + HEADER, good],  # header with an unterminated quote
    }
    manifest = [(fid, f"f{fid}.csv", day, at, None) for fid in by_file if fid not in (8, 10, 11)]
    manifest += [(8, "f8.csv", day, at, 5), (10, "same.csv", day, at, 2), (11, "same.csv", day, at + dt.timedelta(hours=1), None)]
    manifest += [(14, "f14.csv", day, at, None)]  # a manifest without lines
    loaded, rejected = load_checkin_files(_files(spark, manifest), _lines(spark, by_file))
    got_rejected = {r.file_id: r.reason for r in rejected.collect()}
    assert set(got_rejected) == {3, 4, 5, 6, 7, 8, 12, 13, 14, 15}
    rows = {(r.file_id, r.line_no): r for r in loaded.collect()}
    assert set(rows) == {(1, 2), (2, 2), (2, 3), (11, 2)}
    assert rows[(2, 3)].os_name == 'Fedora "Linux"' and rows[(2, 3)].os_variant == "a,b"
    assert rows[(1, 2)].hits == 5 and rows[(11, 2)].hits == 11
    assert rows[(2, 3)].week_end == dt.date(2025, 8, 24)


def test_empty_inputs(spark):
    from devicetrends.plans.deliveries import current_totals, delivery_lateness, key_revision_history, refresh_weeks
    from devicetrends.sources.checkins import CHECKIN_SCHEMA
    from devicetrends.sources.extracts import loaded_with_files

    files = _files(spark, [])
    loaded, rejected = load_checkin_files(files, _lines(spark, {}))
    assert loaded.count() == 0 and rejected.count() == 0
    delivered = loaded_with_files(loaded, files)
    assert current_totals(delivered).count() == 0
    assert key_revision_history(delivered).count() == 0
    assert delivery_lateness(files).count() == 0
    checkins = spark.createDataFrame([], CHECKIN_SCHEMA)
    assert refresh_weeks(checkins, delivered).count() == 0
