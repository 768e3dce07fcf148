"""Lines fitted to the series: lasting shifts of their level or growth, and forecasts.

Both start from the weekly matrix, so a series is one short list of weeks. The
series are spread over tasks, and numpy fits the lines of each.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, ReportConfig
from devicetrends.operators.reshape import unpivot_series

SHIFT_COLUMNS = "series string, stretch int, first_week date, last_week date, n_points int, weekly_change double, jump double"
FORECAST_COLUMNS = "series string, week_end date, actual bigint, last_value bigint, forecast double, test_error double"
#: How much a week's weight shrinks from one week to the one before, from steady series to restless ones.
MEMORIES = (1.0, 0.97, 0.93, 0.88, 0.8, 0.7)


def _days(weeks: pd.Series) -> np.ndarray:
    return pd.to_datetime(weeks).to_numpy().astype("datetime64[D]").astype(np.int64)


def stretch_errors(days: np.ndarray, hits: np.ndarray, min_points: int) -> tuple[np.ndarray, np.ndarray]:
    """For all points i and j, the squared error and the slope of the best line through points i to j - 1.

    Stretches of fewer than ``min_points`` have an infinite error. The sums are
    exact integers, so large counts lose no digits.
    """
    x, y = (days - days[0]).astype(object), hits.astype(object)
    sums = [np.concatenate([[0], np.cumsum(v)]) for v in (x, y, x * x, x * y, y * y)]
    n = len(x)
    errors, slopes = np.full((n + 1, n + 1), np.inf), np.zeros((n + 1, n + 1))
    for i in range(n - min_points + 1):
        m = np.arange(min_points, n - i + 1).astype(object)
        sx, sy, sxx, sxy, syy = (s[i + min_points :] - s[i] for s in sums)
        xx, xy, yy = m * sxx - sx * sx, m * sxy - sx * sy, m * syy - sy * sy
        errors[i, i + min_points :] = ((yy * xx - xy * xy) / (m * xx)).astype(float)
        slopes[i, i + min_points :] = (xy / xx).astype(float)
    return errors, slopes


def best_cut(errors: np.ndarray, n: int, min_points: int) -> list[int]:
    """The ends of the stretches of the best cut, by total error and number of stretches."""
    total, last = errors[0], []
    scores, cuts = [], []
    for k in range(1, n // min_points + 1):
        if k > 1:
            through = total[:, None] + errors
            last.append(np.argmin(through, axis=0))
            total = np.min(through, axis=0)
        scores.append(n * np.log1p(total[n] / n) + 3 * k * np.log(n))
        ends = [n]
        for step in reversed(last):
            ends.append(int(step[ends[-1]]))
        cuts.append(ends[::-1])
    return cuts[int(np.argmin(scores))]


def level_shifts(matrix: DataFrame, config: ReportConfig = DEFAULT_CONFIG, min_points: int = 8) -> DataFrame:
    """Each series as stretches of steady growth, cut where its level or growth changed for good.

    The cut has the least squared error for its number of stretches, and that
    number is the one for which the error, with a price for each stretch, is
    least. ``jump`` is how far a stretch's line starts above the line before.
    Series with fewer than two stretches' points are left out.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week_end")
        days, hits, n = _days(rows["week_end"]), rows["hits"].to_numpy(), len(rows)
        found = []
        if n >= 2 * min_points:
            errors, slopes = stretch_errors(days, hits, min_points)
            start, before = 0, None
            for number, end in enumerate(best_cut(errors, n, min_points), 1):
                slope = slopes[start, end]
                level = hits[start:end].mean() - slope * (days[start:end].mean() - days[0])
                at = level + slope * (days[start] - days[0])
                jump = None if before is None else at - before[0] - before[1] * (days[start] - days[0])
                first, last = rows["week_end"].iloc[[start, end - 1]]
                found.append((rows["series"].iloc[0], number, first, last, end - start, 7 * slope, jump))
                start, before = end, (level, slope)
        return pd.DataFrame(found, columns=["series", "stretch", "first_week", "last_week", "n_points", "weekly_change", "jump"])

    points = unpivot_series(matrix, config).select("series", "week_end", "hits").where("hits IS NOT NULL")
    return points.groupBy("series").applyInPandas(cut, SHIFT_COLUMNS)


def _continued(days: np.ndarray, hits: np.ndarray, ahead: np.ndarray, memory: float) -> np.ndarray:
    """The value on the days ``ahead`` of the line through the points, in which older points weigh less."""
    back = (days - days[-1]) / 7
    weight = memory ** -back
    weight /= weight.sum()
    x, y = weight @ back, weight @ hits
    spread = weight @ (back - x) ** 2
    slope = (weight @ ((back - x) * (hits - y))) / spread if spread > 0 else 0.0
    return np.maximum(0.0, y + slope * ((ahead - days[-1]) / 7 - x))


def continue_series(days: np.ndarray, hits: np.ndarray, ahead: np.ndarray, weeks: int = 8) -> np.ndarray:
    """Expected values on the days ``ahead``, by the memory that would have forecast the series best so far."""
    tried = range(max(4, len(days) // 3), len(days))
    misses = [
        sum(np.abs(_continued(days[:t], hits[:t], days[t : t + weeks], m) - hits[t : t + weeks]).sum() for t in tried) for m in MEMORIES
    ]
    # Of equal ones, the longest memory.
    return _continued(days, hits, ahead, MEMORIES[int(np.argmin(np.round(misses, 6)))])


def series_forecast(matrix: DataFrame, config: ReportConfig = DEFAULT_CONFIG, weeks: int = 8) -> DataFrame:
    """Each series' expected devices in the next ``weeks``, and in the last ``weeks`` as a test.

    A forecast continues a line fitted to the series, in which older weeks
    weigh less; how much less is what would have forecast the earlier weeks
    best. Test weeks are forecast from the weeks before them alone, and
    ``test_error`` is their mean absolute miss. Series with fewer than ``weeks``
    values before the test weeks are left out.
    """
    last = [r[0] for r in matrix.select("week_end").distinct().orderBy(F.desc("week_end")).limit(weeks).collect()]
    if not last:
        return matrix.sparkSession.createDataFrame([], FORECAST_COLUMNS)
    tested = sorted(last)
    future = [tested[-1] + dt.timedelta(7 * n) for n in range(1, weeks + 1)]

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows.dropna(subset=["hits"]).sort_values("week_end")
        days, hits = _days(known["week_end"]), known["hits"].to_numpy(float)
        actual = dict(zip(known["week_end"], known["hits"]))
        before = days < _days(pd.Series(tested))[0]
        found = pd.DataFrame({"series": rows["series"].iloc[0], "week_end": tested + future})
        if before.sum() < weeks:
            return found.iloc[:0].reindex(columns=["series", "week_end", "actual", "last_value", "forecast", "test_error"])
        found["actual"] = pd.array([None if (v := actual.get(w)) is None else int(v) for w in tested] + [None] * weeks, "Int64")
        found["last_value"] = int(hits[before][-1])
        found["forecast"] = np.concatenate(
            [continue_series(days[before], hits[before], _days(pd.Series(tested)), weeks), continue_series(days, hits, _days(pd.Series(future)), weeks)]
        )
        misses = (found["forecast"] - found["actual"].astype("Float64")).abs().dropna()
        found["test_error"] = float(misses.mean()) if len(misses) else None
        return found

    cells = unpivot_series(matrix, config).select("series", "week_end", "hits")
    return cells.groupBy("series").applyInPandas(forecast, FORECAST_COLUMNS)
