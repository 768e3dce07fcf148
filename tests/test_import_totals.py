"""Importing CSV totals into the stored check-in table."""

import csv
import datetime as dt
import os

import pytest

from devicetrends.sources.checkins import CHECKIN_COLUMNS, CheckinSchemaError, import_totals, read_totals

WEEK = dt.date(2025, 8, 31)
# Invented rows with what CSV gets wrong most easily; the last one is repeated.
ROWS = [
    (dt.date(2025, 8, 25), WEEK, 5, 'say "hi", there', "42", "line\nbreak", "x86_64", " -1", "fedora-42\n", "x86_64"),
    (None, None, None, None, None, None, None, None, None, None),
    (None, WEEK, 0, "", "", "carriage\rreturn", "both\r\nof them", " ", "Größe", ""),
    (None, WEEK, 7, "Bazzite", "42", "deck", "x86_64", "1", "fedora-42", "x86_64"),
    (None, WEEK, 7, "Bazzite", "42", "deck", "x86_64", "1", "fedora-42", "x86_64"),
]


def field(value):
    if value is None:
        return ""
    text = str(value)
    return '"' + text.replace('"', '""') + '"' if text == "" or set(text) & set(',"\r\n') else text


def write(path, rows, columns=CHECKIN_COLUMNS, end="\n", extra=False):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(",".join([*columns, *["note"] * extra]) + end)
        for row in rows:
            values = dict(zip(CHECKIN_COLUMNS, row))
            file.write(",".join([*(field(values[c]) for c in columns), *["x"] * extra]) + end)
    return str(path)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_every_value_survives_and_a_second_import_replaces(spark, tmp_path, end):
    files = [
        write(tmp_path / "a.csv", ROWS[:2], end=end),
        write(tmp_path / "b.csv", ROWS[2:], columns=CHECKIN_COLUMNS[::-1], end=end, extra=True),
    ]
    table = str(tmp_path / "table")
    for _ in range(2):
        assert sorted_rows(import_totals(spark, files, table).collect()) == sorted_rows(ROWS)
    assert f"week_end={WEEK}" in os.listdir(table)


def test_faulty_files_leave_the_table_as_it_was(spark, tmp_path):
    table = str(tmp_path / "table")
    good = write(tmp_path / "good.csv", ROWS)
    import_totals(spark, good, table)
    no_hits = write(tmp_path / "no_hits.csv", ROWS, columns=[c for c in CHECKIN_COLUMNS if c != "hits"])
    bad_hits = write(tmp_path / "bad_hits.csv", [(None, WEEK, "12.5", *ROWS[3][3:])])
    bad_date = write(tmp_path / "bad_date.csv", [(None, "31.08.2025", 1, *ROWS[3][3:])])
    faulty = [no_hits, bad_hits, bad_date]
    for name, change in {"short": lambda r: r[:-1], "long": lambda r: [*r, "more"]}.items():
        path = tmp_path / f"{name}.csv"
        with open(path, "w", newline="") as file:
            csv.writer(file).writerows([CHECKIN_COLUMNS, change(["", WEEK, 1, *ROWS[3][3:]])])
        faulty.append(str(path))
    for path in faulty:
        with pytest.raises(Exception):
            import_totals(spark, [good, path], table)
        stored = spark.read.parquet(table).select(*CHECKIN_COLUMNS).collect()
        assert sorted_rows(stored) == sorted_rows(ROWS), path


def test_a_large_file_is_split_over_tasks_with_and_without_line_breaks(spark, tmp_path):
    rows = [(WEEK, WEEK, n, f"name {n}", "42", "deck", "x86_64", "1", "fedora-42", "x86_64") for n in range(3000)]
    broken = [(*r[:5], f'a "{n}",\n\n{n}\n' if n % 3 == 0 else "b\n" * (n % 40), *r[6:]) for n, r in enumerate(rows)]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for end in ("\n", "\r\n"):
            for name, given in {"plain": rows, "broken": broken}.items():
                path = tmp_path / f"{name}{len(end)}.csv"
                with open(path, "w", newline="", encoding="utf-8") as file:
                    csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=end).writerows([CHECKIN_COLUMNS, *given])
                found = read_totals(spark, str(path))
                assert sorted_rows(found.collect()) == sorted_rows(given)
                assert name == "broken" or found.rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_empty_fields_may_all_be_null(spark, tmp_path):
    path = tmp_path / "all.csv"
    filled = [tuple("2025-08-25" if i == 0 else v for i, v in enumerate(r)) for r in ROWS[3:]]
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows([CHECKIN_COLUMNS, [""] * 10, *filled])
    found = read_totals(spark, str(path), empty_is_null=True).collect()
    assert sorted_rows(found) == sorted_rows([ROWS[1], *((dt.date(2025, 8, 25), *r[1:]) for r in filled)])


def test_a_quote_that_never_closes_fails(spark, tmp_path):
    path = tmp_path / "open.csv"
    path.write_text(",".join(CHECKIN_COLUMNS) + '\n,2025-08-31,1,"open,42,a,b,1,c,d\n', encoding="utf-8")
    with pytest.raises(CheckinSchemaError):
        read_totals(spark, str(path))


def test_only_lines_near_a_line_break_are_shuffled(spark, tmp_path):
    # Invented rows; a value with line breaks crosses from one piece of the file to the next.
    rows = [(WEEK, WEEK, n, f"name {n}", "42", "deck", "x86_64", "1", "fedora-42", "x86_64") for n in range(4000)]
    for n, breaks in {250: 20, 2000: 600, 3999: 1}.items():
        rows[n] = (*rows[n][:5], "a" + "\n" * breaks + '"b"', *rows[n][6:])
    found = read_totals(spark, write(tmp_path / "few.csv", rows))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan
    assert sorted_rows(found.collect()) == sorted_rows(rows)


def test_like_rows_stand_together_in_a_week(spark, tmp_path):
    # Invented rows: names recur throughout the file.
    rows = [(WEEK, WEEK, n, f"name {n % 7}", "42", "deck", "x86_64", "1", "fedora-42", "x86_64") for n in range(700)]
    stored = [r.os_name for r in import_totals(spark, write(tmp_path / "mixed.csv", rows), str(tmp_path / "table")).collect()]
    assert len(stored) == 700 and sum(a != b for a, b in zip(stored, stored[1:])) == 6
