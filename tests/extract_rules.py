"""A plain-Python statement of the extract validation rules, used to check the Spark job.

It reads every file with the ``csv`` module, one file at a time, and is meant
only for the small tables of the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

REQUIRED = ("week_start", "week_end", "hits", "os_name", "os_version", "os_variant", "os_arch", "sys_age", "repo_tag", "repo_arch")
DATES = ("week_start", "week_end")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_INT = re.compile(r"-?[0-9]+")
_QUOTED = re.compile(r'"(?:[^"]|"")*"')
_BARE = re.compile(r'[^,"]*')


def _fields(text: str):
    """Split a CSV line strictly; None when it is not valid CSV."""
    out, i, n = [], 0, len(text)
    while True:
        m = _QUOTED.match(text, i) if text.startswith('"', i) else _BARE.match(text, i)
        if m is None:
            return None
        raw = m.group(0)
        out.append(raw[1:-1].replace('""', '"') if raw.startswith('"') else raw)
        i = m.end()
        if i == n:
            return out
        if text[i] != ",":
            return None
        i += 1


def _cross_check(text: str, fields):
    # The strict splitter must agree with the csv module on valid lines.
    if fields is not None:
        assert next(csv.reader([text])) == fields or text == ""


def judge(file_row: dict, lines: list[tuple[int, str]]):
    """Return (reason, rows) for one delivered file."""
    norm = []
    for line_no, line in sorted(lines):
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 and text.startswith("﻿"):
            text = text[1:]
        norm.append((line_no, text))
    n_lines = len(norm)
    body = [(no, t) for no, t in norm if t != ""]
    if not body:
        return "header", []
    header = _fields(body[0][1])
    if header is None or any(c not in header for c in REQUIRED) or len(set(header)) != len(header):
        return "header", []
    declared = file_row["declared_lines"]
    if declared is not None and declared != n_lines:
        return "count", []
    rows = []
    for no, text in body[1:]:
        fields = _fields(text)
        _cross_check(text, fields)
        if fields is None or len(fields) != len(header):
            return f"line {no}", []
        rec = {}
        for c in REQUIRED:
            v = fields[header.index(c)]
            v = None if v == "" else v
            if v is not None and c in DATES:
                if not _DATE.fullmatch(v):
                    return f"line {no}", []
                try:
                    v = dt.date.fromisoformat(v)
                except ValueError:
                    return f"line {no}", []
            elif v is not None and c == "hits":
                if not _INT.fullmatch(v) or not (-(2**63) <= int(v) < 2**63):
                    return f"line {no}", []
                v = int(v)
            rec[c] = v
        rows.append({"file_id": file_row["file_id"], "line_no": no, **rec})
    return None, rows


def load(files: list[dict], lines: list[dict]):
    """Return (loaded rows, rejected file ids) for whole tables."""
    by_file: dict[int, list] = {}
    for r in lines:
        by_file.setdefault(r["file_id"], []).append((r["line_no"], r["line"]))
    verdicts = {}
    for f in files:
        verdicts[f["file_id"]] = judge(f, by_file.get(f["file_id"], []))
    accepted = [f for f in files if verdicts[f["file_id"]][0] is None]
    best: dict[str, dict] = {}
    for f in accepted:
        cur = best.get(f["file_name"])
        if cur is None or (f["delivered_at"], f["file_id"]) > (cur["delivered_at"], cur["file_id"]):
            best[f["file_name"]] = f
    rows = [r for f in best.values() for r in verdicts[f["file_id"]][1]]
    rejected = {fid for fid, (reason, _) in verdicts.items() if reason is not None}
    return rows, rejected
