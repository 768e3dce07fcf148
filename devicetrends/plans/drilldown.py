"""Totals at every level from all devices down to architecture, with small groups merged.

Small groups are merged before the levels are summed, so a group's devices
always equal the sum of its groups one level below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, ReportConfig
from devicetrends.plans.matrix import WEEKLY_MATRIX_CTES, tracked_facts

OTHER, UNKNOWN = "other", "unknown"
LEVELS = ("series", "os_version", "os_arch")


def drilldown_totals(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG, min_percent: float = 1) -> DataFrame:
    """Weekly devices of all series, each series, its releases and their architectures.

    Releases with less than ``min_percent`` percent of their series' devices in
    a week become one release 'other', then such architectures within a release
    become one architecture 'other'. Null values count as 'unknown'. Columns
    below a row's ``level`` (0 to 3) are null.
    """
    named = [F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in LEVELS[1:]]
    cells = tracked_facts(clean, config).groupBy("week_end", "series", *named).agg(
        F.sum(F.coalesce("hits", F.lit(0).cast("bigint"))).alias("hits")
    )
    # From here on there is one row per week, series, release and architecture.
    whole = F.sum("hits").over(Window.partitionBy("week_end", "series"))
    cells = _merged(cells.withColumn("whole", whole), "os_version", min_percent, "week_end", "series")
    cells = _merged(cells, "os_arch", min_percent, "week_end", "series", "os_version")
    sets = [["week_end", *LEVELS[:n]] for n in range(4)]
    level = sum((1 - F.grouping(c).cast("int") for c in LEVELS), F.lit(0))
    totals = cells.groupingSets(sets, "week_end", *LEVELS).agg(level.alias("level"), F.sum("hits").alias("hits"))
    return totals.select("week_end", F.col("level").cast("int").alias("level"), *LEVELS, "hits")


def _merged(cells: DataFrame, column: str, min_percent: float, *within: str) -> DataFrame:
    """``cells`` in which values of ``column`` with too few devices are 'other'."""
    devices = F.sum("hits").over(Window.partitionBy(*within, column))
    small: Column = devices * 100 < F.col("whole") * min_percent
    return cells.withColumn(column, F.when(small, F.lit(OTHER)).otherwise(F.col(column)))


# The same levels as DuckDB SQL over ``weekly_checkins``, for the default configuration.
DRILLDOWN_TOTALS_SQL = WEEKLY_MATRIX_CTES + """,
named AS (
  SELECT week_end, series, coalesce(os_version, 'unknown') AS release, coalesce(os_arch, 'unknown') AS arch, coalesce(hits, 0) AS hits
  FROM tracked WHERE series IS NOT NULL
),
wholes AS (SELECT week_end, series, sum(hits) AS whole FROM named GROUP BY ALL),
releases AS (
  SELECT week_end, series, release, CASE WHEN sum(hits) * 100 < any_value(whole) THEN 'other' ELSE release END AS os_version
  FROM named JOIN wholes USING (week_end, series) GROUP BY week_end, series, release
),
archs AS (
  SELECT week_end, series, os_version, arch, sum(hits) AS hits, CASE WHEN sum(hits) * 100 < any_value(whole) THEN 'other' ELSE arch END AS os_arch
  FROM named JOIN releases USING (week_end, series, release) JOIN wholes USING (week_end, series) GROUP BY week_end, series, os_version, arch
)
SELECT week_end, CAST(0 AS INTEGER) AS level, NULL AS series, NULL AS os_version, NULL AS os_arch, CAST(sum(hits) AS BIGINT) AS hits FROM archs GROUP BY week_end
UNION ALL SELECT week_end, 1, series, NULL, NULL, CAST(sum(hits) AS BIGINT) FROM archs GROUP BY week_end, series
UNION ALL SELECT week_end, 2, series, os_version, NULL, CAST(sum(hits) AS BIGINT) FROM archs GROUP BY week_end, series, os_version
UNION ALL SELECT week_end, 3, series, os_version, os_arch, CAST(sum(hits) AS BIGINT) FROM archs GROUP BY week_end, series, os_version, os_arch"""
