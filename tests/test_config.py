"""Calendar arithmetic of the trailing window."""

import datetime as dt

from devicetrends.config import DEFAULT_CONFIG, minus_months


def test_minus_months_clamps_to_month_end():
    assert minus_months(dt.datetime(2025, 3, 31, 8), 1) == dt.datetime(2025, 2, 28, 8)
    assert minus_months(dt.datetime(2024, 3, 31), 1) == dt.datetime(2024, 2, 29)
    assert minus_months(dt.datetime(2025, 1, 15), 13) == dt.datetime(2023, 12, 15)
    assert minus_months(dt.datetime(2025, 9, 1, 12), 9) == dt.datetime(2024, 12, 1, 12)


def test_first_kept_week_respects_time_of_day():
    assert DEFAULT_CONFIG.first_kept_week == dt.date(2024, 12, 2)
    assert DEFAULT_CONFIG.with_(as_of=dt.datetime(2025, 9, 1)).first_kept_week == dt.date(2024, 12, 1)
    assert DEFAULT_CONFIG.with_(months=0).first_kept_week == dt.date(2025, 9, 2)
