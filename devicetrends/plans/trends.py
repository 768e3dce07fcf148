"""Reports on how check-ins move: releases left behind, odd weeks, what drives growth, monthly ranks.

Each aggregates the check-in facts once, to a table of weeks by a few values.
Windows and joins run on that small table only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, ReportConfig
from devicetrends.operators.filters import good_week, release_repo, sentinel_age_ok
from devicetrends.plans.matrix import WEEKLY_MATRIX_CTES, MATRIX_LONG_CTE, series_label, tracked_facts
from devicetrends.session import settled

DIMENSIONS = ("os_version", "os_variant", "os_arch", "sys_age")
#: Runs of white space of any kind, no-break spaces included.
WHITE_SPACE = r"(?U)\s+"


def clean_of_any_age(checkins: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned facts without the trailing window: weeks of any age count."""
    kept = F.col("week_end").isNotNull() & sentinel_age_ok(config.age_sentinel) & good_week(config.bad_weeks)
    return checkins.where(kept).withColumn("is_release", release_repo(config.release_pattern))


def _devices() -> Column:
    return F.sum(F.coalesce("hits", F.lit(0).cast("bigint")))


def release_retention(checkins: DataFrame, config: ReportConfig = DEFAULT_CONFIG, days: int = 84) -> DataFrame:
    """Per series and OS release, the share of its peak devices left ``days`` after its successor passed it.

    The successor is the series' next greater release. The week in which it
    passed is null when that is the series' first week, as the passing was then
    not seen. Devices are null for a date of which there is no data at all.
    """
    clean = clean_of_any_age(checkins, config)
    release = F.when(F.col("os_version").rlike(r"\A[0-9]{1,9}\z"), F.col("os_version")).cast("int")
    by_week = settled(
        clean.select("week_end", "hits", series_label(config).alias("series"), release.alias("release"))
        .groupBy("week_end", "series", "release")
        .agg(_devices().alias("devices"))
    )
    weeks = by_week.select(F.col("week_end").alias("known_week")).distinct()
    by_week = by_week.where("series IS NOT NULL AND release IS NOT NULL")

    in_order = Window.partitionBy("series").orderBy("release")
    releases = by_week.groupBy("series", "release").agg(F.max("devices").alias("peak_devices"), F.min("week_end").alias("first_week"))
    releases = settled(
        releases.withColumn("successor", F.lead("release").over(in_order))
        .withColumn("predecessor", F.lag("release").over(in_order))
        .withColumn("first_week", F.min("first_week").over(Window.partitionBy("series")))
    )
    # Every week's devices count for the release itself and, as its successor's, for the one before.
    own = by_week.select("series", "release", "week_end", "devices", F.lit(0).cast("bigint").alias("next_devices"))
    following = by_week.join(releases.where("predecessor IS NOT NULL"), ["series", "release"]).select(
        "series", F.col("predecessor").alias("release"), "week_end", F.lit(0).cast("bigint"), "devices"
    )
    both = own.union(following).groupBy("series", "release", "week_end").agg(
        F.sum("devices").alias("devices"), F.sum("next_devices").alias("next_devices")
    )
    passed = both.where("next_devices > devices").groupBy("series", "release").agg(F.min("week_end").alias("passed_week"))
    timed = (
        releases.join(passed, ["series", "release"], "left")
        .withColumn("passed_week", F.nullif("passed_week", "first_week"))
        .withColumn("later", F.date_add("passed_week", days))
        .join(weeks, F.col("later") == F.col("known_week"), "left")
    )
    later = by_week.select("series", "release", F.col("week_end").alias("later"), F.col("devices").alias("found"))
    left = F.when(F.col("known_week").isNotNull(), F.coalesce("found", F.lit(0).cast("bigint")))
    return (
        timed.join(later, ["series", "release", "later"], "left")
        .withColumn("later_devices", left)
        .select(
            "series", "release", "successor", "peak_devices", "passed_week", "later_devices",
            F.try_divide(F.col("later_devices").cast("double"), F.col("peak_devices").cast("double")).alias("retention"),
        )
    )


def suspect_weeks(
    checkins: DataFrame, config: ReportConfig = DEFAULT_CONFIG, min_drop: float = 0.25, days: int = 28
) -> DataFrame:
    """Every week's devices against the median of the weeks within ``days`` of it.

    Weeks that cleaning excludes are included here and marked, so the list shows
    both known bad weeks and candidates: those at least ``min_drop`` below.
    """
    known = checkins.where(F.col("week_end").isNotNull() & sentinel_age_ok(config.age_sentinel))
    by_week = known.groupBy("week_end").agg(_devices().alias("hits"))
    # One row per week, so the window over all of them is small.
    by_date = Window.orderBy(F.unix_date("week_end"))
    around = F.array_sort(
        F.concat(F.collect_list("hits").over(by_date.rangeBetween(-days, -1)), F.collect_list("hits").over(by_date.rangeBetween(1, days)))
    )
    middle = F.expr("(get(around, cast((size(around) - 1) div 2 as int)) + get(around, cast(size(around) div 2 as int))) / 2D")
    drop = 1 - F.try_divide(F.col("hits").cast("double"), F.col("expected"))
    return (
        by_week.withColumn("around", around)
        .withColumn("expected", F.when(F.size("around") > 0, middle))
        .withColumn("drop_share", drop)
        .select(
            "week_end", "hits", "expected", "drop_share",
            F.coalesce(F.col("drop_share") >= min_drop, F.lit(False)).alias("suspect"),
            F.col("week_end").isin(list(config.bad_weeks)).alias("excluded"),
        )
    )


def growth_drivers(clean: DataFrame, growth: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each week's change of a series is made of, by release, edition, architecture and device age.

    ``growth`` names the pairs of weeks (``series``, ``week_end``,
    ``prev_week_end``). Within a series, week and dimension, the changes add up
    to the series' change; the largest in size ranks first and equal ones share
    a rank.
    """
    values = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS))
    parts = (
        tracked_facts(clean, config)
        .groupBy("series", "week_end", *DIMENSIONS)
        .agg(_devices().alias("hits"))
        .select("series", "week_end", "hits", F.inline(values))
        .groupBy("series", "week_end", "dimension", "value")
        .agg(F.sum("hits").alias("hits"))
    )
    parts = settled(parts)
    pairs = settled(growth.select("series", "week_end", "prev_week_end"))
    columns, none = ["series", "week_end", "dimension", "value"], F.lit(0).cast("bigint")
    now = parts.join(pairs, ["series", "week_end"]).select(*columns, none.alias("prev_hits"), "hits")
    before = (
        parts.withColumnRenamed("week_end", "prev_week_end").join(pairs, ["series", "prev_week_end"]).select(*columns, "hits", none)
    )
    size = Window.partitionBy("series", "week_end", "dimension").orderBy(F.desc(F.abs("change")))
    return (
        now.union(before)
        .groupBy(*columns)
        .agg(F.sum("prev_hits").alias("prev_hits"), F.sum("hits").alias("hits"))
        .withColumn("change", F.col("hits") - F.col("prev_hits"))
        .withColumn("driver_rank", F.rank().over(size))
    )


def monthly_system_ranking(checkins: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every month's operating systems by average weekly devices, with their place in the month before.

    Spellings that differ in letter case or white space are one system. The
    average is over all weeks with data in the month.
    """
    clean = clean_of_any_age(checkins, config).withColumn("month", F.trunc("week_end", "month"))
    name = F.lower(F.trim(F.regexp_replace("os_name", WHITE_SPACE, " ")))
    system = F.when(F.col("is_release"), name)
    by_week = settled(clean.groupBy("month", "week_end", system.alias("system")).agg(_devices().alias("hits")))
    weeks = by_week.groupBy("month").agg(F.count_distinct("week_end").alias("weeks"))
    devices = (F.sum("hits").cast("double") / F.first("weeks")).alias("devices")
    ranked = (
        by_week.where("system IS NOT NULL").join(weeks, "month").groupBy("month", "system").agg(devices)
        .withColumn("position", F.rank().over(Window.partitionBy("month").orderBy(F.desc("devices"))))
    )
    earlier = Window.partitionBy("system").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return ranked.withColumn("prev_position", F.when(follows, F.lag("position").over(earlier)))


# The same reports as SQL over a ``weekly_checkins`` view (DuckDB dialect), used
# to check the plans; they state the default configuration.
ANY_AGE_CTE = """any_age AS (
  SELECT *, coalesce(regexp_full_match(repo_tag, 'fedora-[0-9]+'), false) AS is_release FROM weekly_checkins
  WHERE sys_age <> '-1' AND week_end NOT IN (DATE '2024-12-29', DATE '2025-07-06')
)"""

RELEASE_RETENTION_SQL = f"""WITH {ANY_AGE_CTE},
named AS (
  SELECT week_end, hits, os_version, CASE
    WHEN is_release AND os_name IN ('Bluefin', 'Bazzite', 'Aurora') THEN os_name
    WHEN os_name IN ('Achillobator', 'Bluefin LTS') THEN 'Bluefin LTS'
    WHEN is_release AND os_name = 'Fedora Linux' THEN map {{'workstation': 'Workstation', 'server': 'Server', 'kde': 'KDE',
      'coreos': 'CoreOS', 'iot': 'IoT', 'silverblue': 'Silverblue', 'kinoite': 'Kinoite', 'ucore': 'uCore'}}[os_variant]
    END AS series FROM any_age
),
d AS (
  SELECT series, CAST(os_version AS INTEGER) AS release, week_end, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS devices
  FROM named WHERE series IS NOT NULL AND regexp_full_match(os_version, '[0-9]{{1,9}}') GROUP BY ALL
),
r AS (
  SELECT series, release, max(devices) AS peak_devices,
    (SELECT min(n.release) FROM d n WHERE n.series = d.series AND n.release > d.release) AS successor
  FROM d GROUP BY series, release
),
p AS (
  SELECT r.*, nullif(
    (SELECT min(s.week_end) FROM d s LEFT JOIN d o ON o.series = s.series AND o.week_end = s.week_end AND o.release = r.release
     WHERE s.series = r.series AND s.release = r.successor AND s.devices > coalesce(o.devices, 0)),
    (SELECT min(week_end) FROM d f WHERE f.series = r.series)) AS passed_week
  FROM r
),
l AS (
  SELECT p.*, CASE WHEN passed_week + 84 IN (SELECT week_end FROM any_age) THEN coalesce(d.devices, 0) END AS later_devices
  FROM p LEFT JOIN d ON d.series = p.series AND d.release = p.release AND d.week_end = p.passed_week + 84
)
SELECT series, release, successor, peak_devices, passed_week, later_devices,
  CAST(later_devices AS DOUBLE) / nullif(peak_devices, 0) AS retention
FROM l"""

SUSPECT_WEEKS_SQL = """WITH w AS (
  SELECT week_end, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits FROM weekly_checkins
  WHERE week_end IS NOT NULL AND sys_age <> '-1' GROUP BY week_end
),
e AS (
  SELECT w.week_end, w.hits, CAST(median(o.hits) AS DOUBLE) AS expected
  FROM w LEFT JOIN w o ON o.week_end <> w.week_end AND abs(o.week_end - w.week_end) <= 28 GROUP BY w.week_end, w.hits
)
SELECT week_end, hits, expected, 1 - hits / nullif(expected, 0) AS drop_share,
  coalesce(1 - hits / nullif(expected, 0) >= 0.25, false) AS suspect,
  week_end IN (DATE '2024-12-29', DATE '2025-07-06') AS excluded
FROM e"""

GROWTH_DRIVERS_SQL = f"""{WEEKLY_MATRIX_CTES}, {MATRIX_LONG_CTE},
lagged AS (
  SELECT series, week_end, hits, lag(week_end) OVER s AS prev_week_end, lag(hits) OVER s AS prev_hits
  FROM long_named WINDOW s AS (PARTITION BY series ORDER BY week_end)
),
pairs AS (SELECT series, week_end, prev_week_end FROM lagged WHERE hits IS NOT NULL AND prev_hits IS NOT NULL),
facts AS (
  SELECT series, week_end, coalesce(hits, 0) AS hits, unnest(['os_version', 'os_variant', 'os_arch', 'sys_age']) AS dimension,
    unnest([os_version, os_variant, os_arch, sys_age]) AS value
  FROM tracked WHERE series IS NOT NULL
),
sums AS (
  SELECT p.series, p.week_end, dimension, value,
    CAST(coalesce(sum(hits) FILTER (WHERE f.week_end = p.prev_week_end), 0) AS BIGINT) AS prev_hits,
    CAST(coalesce(sum(hits) FILTER (WHERE f.week_end = p.week_end), 0) AS BIGINT) AS hits
  FROM pairs p JOIN facts f ON f.series = p.series AND f.week_end IN (p.week_end, p.prev_week_end) GROUP BY ALL
)
SELECT *, hits - prev_hits AS change,
  rank() OVER (PARTITION BY series, week_end, dimension ORDER BY abs(hits - prev_hits) DESC) AS driver_rank
FROM sums"""

MONTHLY_SYSTEM_RANKING_SQL = f"""WITH {ANY_AGE_CTE},
weeks AS (SELECT date_trunc('month', week_end) AS month, count(DISTINCT week_end) AS weeks FROM any_age GROUP BY 1),
sums AS (
  SELECT date_trunc('month', week_end) AS month, sum(coalesce(hits, 0)) AS hits,
    lower(trim(regexp_replace(os_name, '[\\t-\\r\\x{{85}}\\p{{Z}}]+', ' ', 'g'))) AS system
  FROM any_age WHERE is_release AND os_name IS NOT NULL GROUP BY 1, 3
),
ranked AS (
  SELECT CAST(month AS DATE) AS month, system, CAST(hits AS DOUBLE) / weeks AS devices,
    rank() OVER (PARTITION BY month ORDER BY hits DESC) AS position
  FROM sums JOIN weeks USING (month)
)
SELECT r.*, b.position AS prev_position
FROM ranked r LEFT JOIN ranked b ON b.system = r.system AND b.month = r.month - INTERVAL 1 MONTH"""
