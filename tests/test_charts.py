"""Chart tables checked against a plain-Python reading of the collected matrix."""

import datetime as dt

import pytest

from devicetrends import jobs
from devicetrends.config import DEFAULT_CONFIG, STACKED_CHART


@pytest.fixture(scope="module")
def matrix(spark, sf001):
    rows = jobs.weekly_matrix(spark, sf001).collect()
    by_label = {s.label: s.column for s in DEFAULT_CONFIG.series}
    return {r["week_end"]: {label: r[col] for label, col in by_label.items()} for r in rows}


def _ranking(matrix):
    latest = matrix[max(matrix)]
    present = [(label, v) for label, v in latest.items() if v is not None]
    return sorted(present, key=lambda x: (-x[1], x[0]))


def test_members_and_points(spark, sf001, matrix):
    order = [label for label, _ in _ranking(matrix)]
    expected_members = set()
    for chart in DEFAULT_CONFIG.charts:
        shown = [s for s in order if s in set(chart.members)]
        expected_members |= {(chart.name, s, i + 1) for i, s in enumerate(shown)}
    assert {tuple(r) for r in jobs.chart_members(spark, sf001).collect()} == expected_members

    expected_points = set()
    for chart, series, position in expected_members:
        override = next(c.color_override for c in DEFAULT_CONFIG.charts if c.name == chart)
        color = override or DEFAULT_CONFIG.colors[series]
        for week, cells in matrix.items():
            expected_points.add((chart, series, week, position, color, cells[series], None, None))
    assert {tuple(r) for r in jobs.chart_points(spark, sf001).collect()} == expected_points


def _top(values):
    lo, hi = min(values), max(values)
    if hi == lo:
        return 0.055 if hi == 0 else hi + 0.055 * abs(hi)
    return hi + (hi - lo) / 20


def test_axes_legend_and_time(spark, sf001, matrix):
    members = {}
    for chart, series, _ in jobs.chart_members(spark, sf001).collect():
        members.setdefault(chart, []).append(series)
    axes = {r["chart"]: r for r in jobs.chart_axes(spark, sf001).collect()}
    for chart, shown in members.items():
        values = [float(cells[s]) for cells in matrix.values() for s in shown if cells[s] is not None]
        top = _top(values)
        assert axes[chart]["y_top"] == pytest.approx(top)
        assert axes[chart]["one_decimal"] == (top < 5000)
        assert axes[chart]["x_start"] == dt.date(2024, 12, 1) and axes[chart]["x_end_label"] == "09/2025"
    last = {}
    for week in sorted(matrix):
        for label, v in matrix[week].items():
            if v is not None:
                last[label] = v
    for r in jobs.chart_legend(spark, sf001).collect():
        assert r["label"] == f"{r['series']} ({last[r['series']] / 1000:.1f}k)"
        assert r["color"] == DEFAULT_CONFIG.colors[r["series"]]
    times = {r["chart"]: r["n_points"] for r in jobs.time_axis(spark, sf001).collect()}
    assert times == {c: len(s) * len(matrix) for c, s in members.items()}


def test_style_includes_the_stacked_chart(spark, sf001, matrix):
    styles = {(r["chart"], r["series"]): (r["stacked"], r["color"]) for r in jobs.chart_style(spark, sf001).collect()}
    latest = matrix[max(matrix)]
    for series in STACKED_CHART.members:
        if latest[series] is not None:
            assert styles[(STACKED_CHART.name, series)] == (True, DEFAULT_CONFIG.colors[series])
    assert all(color == "#6c3fc4" for (chart, _), (_, color) in styles.items() if chart == "bazzite_purple")


def test_stacked_bands(spark, sf001, matrix):
    order = [label for label, _ in _ranking(matrix) if label in STACKED_CHART.members]
    expected = set()
    for week, cells in matrix.items():
        upper, lower = 0, 0
        for position, series in enumerate(order, 1):
            hits = cells[series]
            lower = 0 if position == 1 else upper
            upper = None if upper is None or hits is None else upper + hits
            expected.add((STACKED_CHART.name, series, week, position, hits, lower, upper))
    assert {tuple(r) for r in jobs.stack_series(spark, sf001).collect()} == expected
