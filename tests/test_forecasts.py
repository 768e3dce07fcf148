"""Lines fitted to series, against brute force and on made-up series whose answer is known."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from devicetrends import jobs
from devicetrends.plans.forecasts import level_shifts, series_forecast

START = dt.date(2024, 1, 7)


def matrix(spark, **series):
    """A weekly matrix of made-up series."""
    weeks = max(map(len, series.values()))
    rows = [(START + dt.timedelta(7 * w), *(s[w] if w < len(s) else None for s in series.values())) for w in range(weeks)]
    return spark.createDataFrame(rows, "week_end date, " + ", ".join(f"{name} bigint" for name in series))


def plain_cut(hits):
    """The best cut by trying all of them."""
    n, best = len(hits), None
    for k in range(1, n // 8 + 1):
        least = None
        for inner in combinations(range(8, n - 7), k - 1):
            ends = [0, *inner, n]
            if min(b - a for a, b in zip(ends, ends[1:])) >= 8:
                error = sum(
                    np.sum((hits[a:b] - np.polyval(np.polyfit(np.arange(a, b), hits[a:b], 1), np.arange(a, b))) ** 2) for a, b in zip(ends, ends[1:])
                )
                least = min(least or (error, ends), (error, ends))
        score = n * np.log(1 + least[0] / n) + 3 * k * np.log(n)
        best = min(best or (score, least[1]), (score, least[1]))
    return best[1]


def test_cuts_equal_all_cuts_tried(spark):
    rng = np.random.default_rng(5)
    series = {
        "Bluefin": [*range(100, 112), *range(900, 914)],
        "Bazzite": (np.arange(30) * 40 + rng.integers(0, 300, 30)).tolist(),
        "Aurora": rng.integers(0, 9, 29).tolist(),
        "KDE": [500] * 15,
        "Server": [10**12 + (w % 2) + (10**11 if w > 9 else 0) for w in range(20)],
    }
    found = {}
    for r in sorted(level_shifts(matrix(spark, **series)).collect(), key=lambda r: r.stretch):
        found.setdefault(r.series, []).append(r)
    assert "KDE" not in found
    for name, stretches in found.items():
        assert [0, *np.cumsum([r.n_points for r in stretches])] == plain_cut(np.array(series[name], float)), name
        assert stretches[0].jump is None and stretches[0].first_week == START
    first, second = found["Bluefin"]
    assert second.first_week == START + dt.timedelta(84)
    assert first.weekly_change == pytest.approx(1) and second.jump == pytest.approx(788)


def test_steady_growth_goes_on_and_scatter_is_smoothed(spark):
    rng = np.random.default_rng(8)
    growth = [100 + 25 * w for w in range(40)]
    scattered = {f"{name}": (5000 + 10 * np.arange(60) + rng.normal(0, 600, 60)).astype(int).tolist() for name in ("Bazzite", "Aurora", "KDE", "IoT")}
    rows = series_forecast(matrix(spark, Bluefin=growth + [None] * 0, **{k: v[:40] for k, v in scattered.items()}, Server=[5] * 10)).collect()
    by_series = {}
    for r in sorted(rows, key=lambda r: r.week_end):
        by_series.setdefault(r.series, []).append(r)
    assert "Server" in by_series and [r.actual for r in by_series["Server"]] == [None] * 16 and by_series["Server"][0].test_error is None
    for n, r in enumerate(by_series.pop("Bluefin")):
        assert r.forecast == pytest.approx(100 + 25 * (32 + n), rel=0.05) and (r.actual is None) == (n >= 8) and r.last_value == growth[31]
    by_series.pop("Server")
    line = lambda n: 5000 + 10 * (32 + n)
    misses = [(abs(r.forecast - line(n)), abs(r.last_value - line(n))) for rows in by_series.values() for n, r in enumerate(rows)]
    assert sum(m for m, _ in misses) < sum(m for _, m in misses)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecasts_of_the_sample_tables(spark, data_root, folder):
    rows = jobs.series_forecast(spark, f"{data_root}/{folder}").collect()
    assert all(r.forecast >= 0 for r in rows)
    tested = [r for r in rows if r.actual is not None]
    assert sum(abs(r.forecast - r.actual) for r in tested) <= 1.5 * sum(abs(r.last_value - r.actual) for r in tested)


def test_no_weeks(spark):
    empty = matrix(spark, Bluefin=[1]).limit(0)
    assert level_shifts(empty).collect() == [] and series_forecast(empty).collect() == []
