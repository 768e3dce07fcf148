"""Round trip: rows written as CSV by Python's csv module are parsed back exactly."""

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from devicetrends.sources.extracts import REQUIRED, load_checkin_files

# Invented field values: text with quotes, commas, blanks and non-ASCII letters.
text = st.text(alphabet=st.sampled_from(list('ab ,"\'é-_1')), min_size=0, max_size=12)
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2030, 12, 31)))
hits = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
record = st.fixed_dictionaries(
    {
        "week_start": dates,
        "week_end": dates,
        "hits": hits,
        **{c: st.one_of(st.none(), text) for c in REQUIRED if c not in ("week_start", "week_end", "hits")},
    }
)


def _csv_lines(header, rows):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(header)
    for r in rows:
        writer.writerow(["" if r[c] is None else str(r[c]) for c in header])
    return out.getvalue().split("\n")[:-1]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(record, min_size=1, max_size=15), order=st.permutations(list(REQUIRED)))
def test_parse_round_trip(spark, rows, order):
    lines = _csv_lines(list(order), rows)
    files = spark.createDataFrame(
        [(1, "f.csv", dt.date(2025, 8, 25), dt.datetime(2025, 8, 25, 3), len(lines))],
        "file_id bigint, file_name string, extract_day date, delivered_at timestamp, declared_lines int",
    )
    line_rows = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(lines)], "file_id bigint, line_no int, line string")
    loaded, rejected = load_checkin_files(files, line_rows)
    assert rejected.count() == 0

    def norm(v):
        # Empty text reads back as null, as an empty CSV field does.
        return None if v == "" else v

    expected = sorted((i + 2,) + tuple(norm(r[c]) for c in REQUIRED) for i, r in enumerate(rows))
    got = sorted(tuple(r)[1:] for r in loaded.collect())
    assert got == expected
