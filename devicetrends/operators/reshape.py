"""Reshaping between the wide weekly matrix and the long (week, series, hits) form.

The wide matrix has one row per week in the reporting window, so everything
here works on a table whose size is bounded by the number of weeks times the
number of series, independent of the volume of check-ins behind it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, ReportConfig
from devicetrends.plans.cleaning import CLEANED_FACTS_CTE
from devicetrends.plans.matrix import MATRIX_LONG_CTE, WEEKLY_MATRIX_CTES


def _labels_and_columns(config: ReportConfig, labels: Iterable[str] | None) -> list[tuple[str, str]]:
    by_label = config.series_by_label()
    chosen = list(labels) if labels is not None else [s.label for s in config.series]
    return [(label, by_label[label].column if label in by_label else label.replace(" ", "_")) for label in chosen]


def unpivot_series(
    wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG, labels: Iterable[str] | None = None
) -> DataFrame:
    """Wide to long: one (week_end, series, hits) row per week and series, nulls kept."""
    pairs = [(label, col) for label, col in _labels_and_columns(config, labels) if col in wide.columns]
    cells = F.array(*[F.struct(F.lit(label).alias("series"), F.col(col).cast("bigint").alias("hits")) for label, col in pairs])
    return wide.select("week_end", F.inline(cells))


def pivot_series(
    long: DataFrame,
    on: str,
    values: Sequence[str],
    index: str = "week_end",
    value_col: str = "hits",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Long to wide over a fixed list of values.

    Passing the values avoids a job that discovers them; a listed value that
    never occurs gives a column of nulls, and values not listed are dropped.
    ``columns`` renames value columns (for example 'coreos' to 'CoreOS').
    """
    wide = long.groupBy(index).pivot(on, list(values)).agg(F.sum(value_col))
    if columns:
        wide = wide.withColumnsRenamed(dict(columns))
    return wide


def rename_series(wide: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Restore display names of series columns, e.g. 'coreos' to 'CoreOS'."""
    return wide.withColumnsRenamed(dict(mapping))


def select_series(
    wide: DataFrame,
    keep: Iterable[str] | None = None,
    drop: Iterable[str] = (),
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Keep (in the given order) or drop series columns of a wide table."""
    if keep is not None:
        cols = [col for _, col in _labels_and_columns(config, keep)]
        return wide.select("week_end", *cols)
    dropped = [col for _, col in _labels_and_columns(config, drop)]
    return wide.drop(*dropped)


def align_on_weeks(spine: DataFrame, *frames: DataFrame) -> DataFrame:
    """Left-join weekly tables onto the list of weeks; weeks without a value stay null."""
    out = spine
    for frame in frames:
        out = out.join(frame, "week_end", "left")
    return out


def drop_missing(long: DataFrame) -> DataFrame:
    """Remove observations with a null value; zeros stay."""
    return long.dropna(subset=["hits"])


def union_groups(long: DataFrame, groups: Mapping[str, Iterable[str]], names: Iterable[str]) -> DataFrame:
    """Rows whose series belongs to any of the named groups, each series once."""
    members = sorted({s for name in names for s in groups[name]})
    return long.where(F.col("series").isin(members))


def sort_by_week(wide: DataFrame) -> DataFrame:
    """Weeks in ascending order with their position (1 for the earliest).

    The window has no partition, which is safe only because the matrix holds
    one row per reporting week.
    """
    return wide.select("week_end", F.row_number().over(Window.orderBy("week_end")).alias("position"))


def latest_row(wide: DataFrame) -> DataFrame:
    """The row with the greatest week_end, null cells kept (a top-1, not a full sort)."""
    return wide.where(F.col("week_end").isNotNull()).orderBy(F.desc("week_end")).limit(1)


# Reshaping steps as SQL over the default matrix (DuckDB dialect), used to
# check the DataFrame versions.
UNPIVOT_SERIES_SQL = f"{WEEKLY_MATRIX_CTES},\n{MATRIX_LONG_CTE}\nSELECT week_end, series, hits FROM long_named"
DROP_MISSING_SQL = UNPIVOT_SERIES_SQL + " WHERE hits IS NOT NULL"
UNION_GROUPS_SQL = (
    UNPIVOT_SERIES_SQL
    + " WHERE series IN ('Workstation', 'Server', 'KDE', 'CoreOS', 'IoT', 'Silverblue', 'Kinoite')"
)
SELECT_SERIES_SQL = f'{WEEKLY_MATRIX_CTES}\nSELECT week_end, "Bluefin", "Bazzite", "Aurora" FROM matrix'
LATEST_ROW_SQL = f"{WEEKLY_MATRIX_CTES}\nSELECT * FROM matrix WHERE week_end = (SELECT max(week_end) FROM matrix)"
SORT_BY_WEEK_SQL = (
    f"{WEEKLY_MATRIX_CTES}\nSELECT week_end, CAST(row_number() OVER (ORDER BY week_end) AS INTEGER) AS position FROM matrix"
)
PIVOT_SERIES_SQL = f"""WITH {CLEANED_FACTS_CTE},
named AS (
  SELECT week_end, os_name, sum(coalesce(hits, 0)) AS hits
  FROM cleaned WHERE is_release AND os_name IN ('Bluefin', 'Bazzite', 'Aurora', 'uCore')
  GROUP BY week_end, os_name
)
SELECT week_end,
  CAST(sum(hits) FILTER (WHERE os_name = 'Bluefin') AS BIGINT) AS "Bluefin",
  CAST(sum(hits) FILTER (WHERE os_name = 'Bazzite') AS BIGINT) AS "Bazzite",
  CAST(sum(hits) FILTER (WHERE os_name = 'Aurora') AS BIGINT) AS "Aurora",
  CAST(sum(hits) FILTER (WHERE os_name = 'uCore') AS BIGINT) AS "uCore"
FROM named GROUP BY week_end"""
RENAME_SERIES_SQL = f"""WITH {CLEANED_FACTS_CTE},
variants AS (
  SELECT week_end, os_variant, sum(coalesce(hits, 0)) AS hits
  FROM cleaned WHERE is_release AND os_name = 'Fedora Linux'
    AND lower(os_variant) IN ('workstation', 'server', 'kde', 'coreos', 'iot', 'silverblue', 'kinoite', 'ucore')
  GROUP BY week_end, os_variant
)
SELECT week_end,
  CAST(sum(hits) FILTER (WHERE os_variant = 'workstation') AS BIGINT) AS "Workstation",
  CAST(sum(hits) FILTER (WHERE os_variant = 'server') AS BIGINT) AS "Server",
  CAST(sum(hits) FILTER (WHERE os_variant = 'kde') AS BIGINT) AS "KDE",
  CAST(sum(hits) FILTER (WHERE os_variant = 'coreos') AS BIGINT) AS "CoreOS",
  CAST(sum(hits) FILTER (WHERE os_variant = 'iot') AS BIGINT) AS "IoT",
  CAST(sum(hits) FILTER (WHERE os_variant = 'silverblue') AS BIGINT) AS "Silverblue",
  CAST(sum(hits) FILTER (WHERE os_variant = 'kinoite') AS BIGINT) AS "Kinoite",
  CAST(sum(hits) FILTER (WHERE os_variant = 'ucore') AS BIGINT) AS "uCore"
FROM variants GROUP BY week_end"""
ALIGN_ON_WEEKS_SQL = f"""WITH {CLEANED_FACTS_CTE},
spine AS (SELECT DISTINCT week_end FROM cleaned),
alias AS (
  SELECT week_end, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits
  FROM cleaned WHERE os_name IN ('Achillobator', 'Bluefin LTS') GROUP BY week_end
)
SELECT spine.week_end, alias.hits AS "Bluefin_LTS" FROM spine LEFT JOIN alias USING (week_end)"""
