"""Window computations over the long (week_end, series, hits) form.

Windows are partitioned by series or by chart and week, so each partition
holds at most one row per reporting week. Unpartitioned windows appear only
where the input is one row per series (the latest week's ranking).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicetrends.operators.reshape import drop_missing
from devicetrends.plans.matrix import MATRIX_LONG_CTE, WEEKLY_MATRIX_CTES


def rank_series(latest_long: DataFrame) -> DataFrame:
    """Rank series by their latest-week value, largest first; null values are left out.

    ``latest_long`` holds one (series, hits) row per series of the latest
    week. Ties are broken by series name so that the ranking is stable.
    """
    present = drop_missing(latest_long)
    order = Window.orderBy(F.desc("hits"), F.asc("series"))
    return present.select("series", "hits", F.row_number().over(order).alias("rank"))


def last_known_value(long: DataFrame) -> DataFrame:
    """Each series' most recent non-null value and its week; all-null series are absent."""
    return (
        drop_missing(long)
        .groupBy("series")
        .agg(F.max("week_end").alias("week_end"), F.max_by("hits", "week_end").alias("hits"))
    )


def stack_bounds(points: DataFrame) -> DataFrame:
    """Add stacked-area bounds to chart points.

    Per chart and week, ``upper`` is the running total of hits in position
    order and is null as soon as any member up to this one is null that week;
    ``lower`` is the previous member's upper, 0 for the first.
    """
    running = Window.partitionBy("chart", "week_end").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    ordered = Window.partitionBy("chart", "week_end").orderBy("position")
    with_upper = points.withColumn(
        "upper",
        F.when(F.count("hits").over(running) == F.count(F.lit(1)).over(running), F.sum("hits").over(running)),
    )
    return with_upper.withColumn("lower", F.lag("upper", 1, 0).over(ordered).cast("bigint"))


def weekly_growth(long: DataFrame) -> DataFrame:
    """Week-over-week change of each series against the previous matrix week."""
    w = Window.partitionBy("series").orderBy("week_end")
    prev = long.select(
        "series",
        "week_end",
        F.lag("week_end").over(w).alias("prev_week_end"),
        "hits",
        F.lag("hits").over(w).alias("prev_hits"),
    )
    change = F.col("hits") - F.col("prev_hits")
    return prev.where(F.col("hits").isNotNull() & F.col("prev_hits").isNotNull()).select(
        "series",
        "week_end",
        "prev_week_end",
        "hits",
        "prev_hits",
        change.alias("change"),
        F.when(F.col("prev_hits") != 0, change.cast("double") / F.col("prev_hits").cast("double")).alias("growth"),
    )


def moving_average(long: DataFrame, weeks: int = 4) -> DataFrame:
    """Mean of each series over its current and ``weeks - 1`` previous matrix weeks."""
    w = Window.partitionBy("series").orderBy("week_end").rowsBetween(-(weeks - 1), 0)
    return long.select(
        "series",
        "week_end",
        F.count("hits").over(w).cast("int").alias("n_values"),
        F.avg(F.col("hits").cast("double")).over(w).alias("avg_hits"),
    )


def series_share(long: DataFrame) -> DataFrame:
    """Each non-null series value as a share of the week's total over all series."""
    w = Window.partitionBy("week_end")
    present = drop_missing(long).withColumn("week_total", F.sum("hits").over(w))
    return present.select(
        "week_end",
        "series",
        "hits",
        "week_total",
        F.when(F.col("week_total") != 0, F.col("hits").cast("double") / F.col("week_total").cast("double")).alias("share"),
    )


# Window computations as SQL over the default matrix (DuckDB dialect), used to
# check the DataFrame versions.
_LONG = f"{WEEKLY_MATRIX_CTES},\n{MATRIX_LONG_CTE}"
LAST_KNOWN_VALUE_SQL = f"""{_LONG}
SELECT series, max(week_end) AS week_end, arg_max(hits, week_end) AS hits
FROM long_named WHERE hits IS NOT NULL GROUP BY series"""
WEEKLY_GROWTH_SQL = f"""{_LONG},
lagged AS (
  SELECT series, week_end, lag(week_end) OVER w AS prev_week_end, hits, lag(hits) OVER w AS prev_hits
  FROM long_named WINDOW w AS (PARTITION BY series ORDER BY week_end)
)
SELECT series, week_end, prev_week_end, hits, prev_hits, hits - prev_hits AS change,
       CASE WHEN prev_hits <> 0 THEN CAST(hits - prev_hits AS DOUBLE) / prev_hits END AS growth
FROM lagged WHERE hits IS NOT NULL AND prev_hits IS NOT NULL"""
MOVING_AVERAGE_4W_SQL = f"""{_LONG}
SELECT series, week_end, CAST(count(hits) OVER w AS INTEGER) AS n_values, avg(hits) OVER w AS avg_hits
FROM long_named WINDOW w AS (PARTITION BY series ORDER BY week_end ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""
SERIES_SHARE_SQL = f"""{_LONG},
present AS (SELECT *, sum(hits) OVER (PARTITION BY week_end) AS total FROM long_named WHERE hits IS NOT NULL)
SELECT week_end, series, hits, CAST(total AS BIGINT) AS week_total,
       CASE WHEN total <> 0 THEN CAST(hits AS DOUBLE) / total END AS share
FROM present"""
