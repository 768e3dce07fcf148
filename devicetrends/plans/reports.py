"""Data-quality and breakdown reports over the check-in facts and the matrix.

Reports over facts are single ``groupBy`` plans with partial aggregation, so
hot weeks, names or repositories are combined inside each task before the
shuffle. Reports over the matrix work on weeks times series rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicetrends.config import BASE_OS, DEFAULT_CONFIG, ReportConfig
from devicetrends.operators.aggregate import hits_or_zero, sum_hits, week_spine
from devicetrends.operators.filters import good_week, in_window, sentinel_age_ok, variant_match
from devicetrends.operators.reshape import latest_row, unpivot_series
from devicetrends.plans.cleaning import CLEANED_FACTS_CTE, keep_condition
from devicetrends.plans.matrix import MATRIX_LONG_CTE, WEEKLY_MATRIX_CTES, series_label, tracked_facts
from devicetrends.sources.checkins import CHECKIN_COLUMNS

# Copies of rows are counted in so many slices, to bound what a task holds at once.
COUNTING_SLICES = 8


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _sum_if(cond) -> F.Column:
    return F.sum(F.when(cond, hits_or_zero()).otherwise(F.lit(0).cast("bigint"))).cast("bigint")


def breakdown(clean: DataFrame, dimension: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly series values split by one fact column (version, architecture, age...)."""
    return (
        tracked_facts(clean, config)
        .groupBy("week_end", "series", dimension)
        .agg(sum_hits(), F.count(F.lit(1)).alias("n_rows"))
    )


def repo_tag_summary(clean: DataFrame) -> DataFrame:
    """Weekly rows and hits per repository tag, with its release flag."""
    return clean.groupBy("week_end", "repo_tag", "is_release").agg(
        F.count(F.lit(1)).alias("n_rows"),
        sum_hits(),
        _count_if(F.col("hits").isNull()).alias("null_hits"),
    )


def cleaning_audit(checkins: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per week, how many rows each cleaning rule removes and how many remain."""
    bad_age = ~F.coalesce(sentinel_age_ok(config.age_sentinel), F.lit(False))
    bad_week = ~F.coalesce(good_week(config.bad_weeks), F.lit(False))
    too_old = ~F.coalesce(in_window(config.as_of, config.months), F.lit(False))
    kept = F.coalesce(keep_condition(config), F.lit(False))
    return checkins.groupBy("week_end").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(bad_age).alias("n_bad_age"),
        _count_if(bad_week).alias("n_bad_week"),
        _count_if(too_old).alias("n_too_old"),
        _count_if(kept).alias("n_kept"),
        _sum_if(kept).alias("kept_hits"),
    )


def unmatched_os_names(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """OS names whose cleaned rows count in no series, to spot new or misspelled products."""
    return (
        clean.where(series_label(config).isNull())
        .groupBy("os_name")
        .agg(
            sum_hits(),
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("week_end").alias("n_weeks"),
            _sum_if(F.col("is_release")).alias("release_hits"),
        )
    )


def variant_case_conflicts(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows that pass the case-insensitive variant filter but are not lower case."""
    variants = [s.variant for s in config.series if s.variant is not None]
    base = next((s.base_name for s in config.series if s.base_name is not None), BASE_OS)
    return (
        clean.where(
            F.col("is_release")
            & variant_match(base, variants)
            & (F.col("os_variant") != F.lower(F.col("os_variant")))
        )
        .groupBy("week_end", "os_variant")
        .agg(F.count(F.lit(1)).alias("n_rows"), sum_hits())
    )


def weekly_total_hits(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per week: all cleaned hits, release-repository hits and hits counted in a series."""
    return clean.groupBy("week_end").agg(
        F.count(F.lit(1)).alias("n_rows"),
        sum_hits(),
        _sum_if(F.col("is_release")).alias("release_hits"),
        _sum_if(series_label(config).isNotNull()).alias("tracked_hits"),
    )


def os_name_directory(checkins: DataFrame) -> DataFrame:
    """All OS names reported, with first and last week, rows, devices and variants."""
    return checkins.groupBy("os_name").agg(
        F.min("week_end").alias("first_week"),
        F.max("week_end").alias("last_week"),
        F.count(F.lit(1)).alias("n_rows"),
        sum_hits(),
        F.countDistinct("os_variant").alias("n_variants"),
    )


def duplicate_rows_report(checkins: DataFrame) -> DataFrame:
    """Rows delivered more than once with identical values, and their number of copies.

    Few rows have copies, so a task that counts them holds nearly every row it
    reads, and Parquet packs tens of millions of check-ins into one task's
    share. Slices of the rows are therefore counted one by one; equal rows are
    always in the same slice. Three columns choose it, so that reading past the
    rows of other slices stays cheap.
    """
    in_slice = F.pmod(F.xxhash64("week_end", "hits", "os_name"), F.lit(COUNTING_SLICES))
    counted = [
        checkins.where(in_slice == n).groupBy(*CHECKIN_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        for n in range(COUNTING_SLICES)
    ]
    return reduce(DataFrame.union, counted)


def missing_weeks(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar weeks absent between the first and last cleaned week, and why."""
    spine = week_spine(clean)
    bounds = spine.agg(F.min("week_end").alias("a"), F.max("week_end").alias("b")).where(F.col("a").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    absent = calendar.join(spine, "week_end", "left_anti")
    excluded = F.col("week_end").isin([F.lit(w) for w in config.bad_weeks]) if config.bad_weeks else F.lit(False)
    return absent.select("week_end", F.when(excluded, F.lit("excluded")).otherwise(F.lit("absent")).alias("reason"))


def series_table(spark: SparkSession, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return spark.createDataFrame([(s.label,) for s in config.series], "series string")


def series_peaks(wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each series' highest weekly value, the first week it was reached, and the gap to now."""
    long = unpivot_series(wide, config)
    peaks = (
        long.where(F.col("hits").isNotNull())
        .groupBy("series")
        .agg(
            F.max("hits").alias("peak_hits"),
            F.min_by("week_end", F.struct((-F.col("hits")).alias("neg"), F.col("week_end"))).alias("peak_week"),
        )
    )
    latest = unpivot_series(latest_row(wide), config).select("series", F.col("hits").alias("latest_hits"))
    return peaks.join(latest, "series", "left").select(
        "series",
        "peak_hits",
        "peak_week",
        "latest_hits",
        (F.col("peak_hits") - F.col("latest_hits")).alias("below_peak"),
    )


def series_first_seen(wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """For every series: first and last week with a value, and counts of valued and null weeks."""
    long = unpivot_series(wide, config)
    has = F.col("hits").isNotNull()
    stats = long.groupBy("series").agg(
        F.min(F.when(has, F.col("week_end"))).alias("first_week"),
        F.max(F.when(has, F.col("week_end"))).alias("last_week"),
        F.count("hits").alias("n_weeks"),
        _count_if(~has).alias("n_null_weeks"),
    )
    return F.broadcast(series_table(wide.sparkSession, config)).join(stats, "series", "left").select(
        "series",
        "first_week",
        "last_week",
        F.coalesce(F.col("n_weeks"), F.lit(0).cast("bigint")).alias("n_weeks"),
        F.coalesce(F.col("n_null_weeks"), F.lit(0).cast("bigint")).alias("n_null_weeks"),
    )


def group_weekly_totals(wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly devices per product group; groups overlap."""
    spark = wide.sparkSession
    groups = spark.createDataFrame(
        [(g, s) for g, members in config.groups.items() for s in members], "group_name string, series string"
    )
    long = unpivot_series(wide, config)
    return (
        long.join(F.broadcast(groups), "series")
        .groupBy("week_end", "group_name")
        .agg(F.sum("hits").alias("hits"), F.count("hits").cast("int").alias("n_series"))
    )



# The reports as SQL (DuckDB dialect, default configuration), used to check
# the DataFrame versions.
def _breakdown_sql(dimension: str) -> str:
    return f"""{WEEKLY_MATRIX_CTES}
SELECT week_end, series, {dimension}, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits, count(*) AS n_rows
FROM tracked WHERE series IS NOT NULL GROUP BY week_end, series, {dimension}"""


VERSION_BREAKDOWN_SQL = _breakdown_sql("os_version")
ARCH_BREAKDOWN_SQL = _breakdown_sql("os_arch")
DEVICE_AGE_BREAKDOWN_SQL = _breakdown_sql("sys_age")

REPO_TAG_SUMMARY_SQL = f"""WITH {CLEANED_FACTS_CTE}
SELECT week_end, repo_tag, is_release, count(*) AS n_rows, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits,
       count(*) FILTER (WHERE hits IS NULL) AS null_hits
FROM cleaned GROUP BY week_end, repo_tag, is_release"""

CLEANING_AUDIT_SQL = """WITH flagged AS (
  SELECT week_end, hits,
         (sys_age IS NULL OR sys_age = '-1') AS bad_age,
         (week_end IS NULL OR week_end IN (DATE '2024-12-29', DATE '2025-07-06')) AS bad_week,
         (week_end IS NULL OR CAST(week_end AS TIMESTAMP) < TIMESTAMP '2025-09-01 12:00:00' - INTERVAL 9 MONTH) AS too_old
  FROM weekly_checkins
)
SELECT week_end, count(*) AS n_rows,
       count(*) FILTER (WHERE bad_age) AS n_bad_age,
       count(*) FILTER (WHERE bad_week) AS n_bad_week,
       count(*) FILTER (WHERE too_old) AS n_too_old,
       count(*) FILTER (WHERE NOT (bad_age OR bad_week OR too_old)) AS n_kept,
       CAST(coalesce(sum(coalesce(hits, 0)) FILTER (WHERE NOT (bad_age OR bad_week OR too_old)), 0) AS BIGINT) AS kept_hits
FROM flagged GROUP BY week_end"""

UNMATCHED_OS_NAMES_SQL = f"""{WEEKLY_MATRIX_CTES}
SELECT os_name, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits, count(*) AS n_rows,
       count(DISTINCT week_end) AS n_weeks,
       CAST(coalesce(sum(coalesce(hits, 0)) FILTER (WHERE is_release), 0) AS BIGINT) AS release_hits
FROM tracked WHERE series IS NULL GROUP BY os_name"""

VARIANT_CASE_CONFLICTS_SQL = f"""WITH {CLEANED_FACTS_CTE}
SELECT week_end, os_variant, count(*) AS n_rows, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits
FROM cleaned WHERE is_release AND os_name = 'Fedora Linux'
  AND lower(os_variant) IN ('workstation', 'server', 'kde', 'coreos', 'iot', 'silverblue', 'kinoite', 'ucore')
  AND os_variant <> lower(os_variant)
GROUP BY week_end, os_variant"""

WEEKLY_TOTAL_HITS_SQL = f"""{WEEKLY_MATRIX_CTES}
SELECT week_end, count(*) AS n_rows, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits,
       CAST(coalesce(sum(coalesce(hits, 0)) FILTER (WHERE is_release), 0) AS BIGINT) AS release_hits,
       CAST(coalesce(sum(coalesce(hits, 0)) FILTER (WHERE series IS NOT NULL), 0) AS BIGINT) AS tracked_hits
FROM tracked GROUP BY week_end"""

OS_NAME_DIRECTORY_SQL = """SELECT os_name, min(week_end) AS first_week, max(week_end) AS last_week, count(*) AS n_rows,
       CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits, count(DISTINCT os_variant) AS n_variants
FROM weekly_checkins GROUP BY os_name"""

DUPLICATE_ROWS_REPORT_SQL = """SELECT week_start, week_end, hits, os_name, os_version, os_variant, os_arch, sys_age, repo_tag, repo_arch,
       count(*) AS copies
FROM weekly_checkins
GROUP BY week_start, week_end, hits, os_name, os_version, os_variant, os_arch, sys_age, repo_tag, repo_arch
HAVING count(*) >= 2"""

MISSING_WEEKS_SQL = f"""WITH {CLEANED_FACTS_CTE},
spine AS (SELECT DISTINCT week_end FROM cleaned),
calendar AS (
  SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM spine
)
SELECT week_end, CASE WHEN week_end IN (DATE '2024-12-29', DATE '2025-07-06') THEN 'excluded' ELSE 'absent' END AS reason
FROM calendar WHERE week_end NOT IN (SELECT week_end FROM spine)"""

GROUP_WEEKLY_TOTALS_SQL = f"""{WEEKLY_MATRIX_CTES},
{MATRIX_LONG_CTE},
groups(group_name, series) AS (VALUES
  ('fedora_atomic_desktops', 'Silverblue'), ('fedora_atomic_desktops', 'Kinoite'),
  ('image_family', 'Bluefin'), ('image_family', 'Bazzite'), ('image_family', 'Aurora'), ('image_family', 'uCore'),
  ('upstream_os', 'Workstation'), ('upstream_os', 'Server'), ('upstream_os', 'KDE'), ('upstream_os', 'CoreOS'),
  ('upstream_os', 'IoT'), ('upstream_os', 'Silverblue'), ('upstream_os', 'Kinoite'))
SELECT week_end, group_name, CAST(sum(hits) AS BIGINT) AS hits, CAST(count(hits) AS INTEGER) AS n_series
FROM long_named JOIN groups USING (series) GROUP BY week_end, group_name"""

SERIES_FIRST_SEEN_SQL = f"""{WEEKLY_MATRIX_CTES},
{MATRIX_LONG_CTE}
SELECT series, min(week_end) FILTER (WHERE hits IS NOT NULL) AS first_week,
       max(week_end) FILTER (WHERE hits IS NOT NULL) AS last_week,
       count(hits) AS n_weeks, count(*) FILTER (WHERE hits IS NULL) AS n_null_weeks
FROM long_named GROUP BY series"""

SERIES_PEAKS_SQL = f"""{WEEKLY_MATRIX_CTES},
{MATRIX_LONG_CTE},
peaks AS (
  SELECT series, max(hits) AS peak_hits, arg_min(week_end, (-hits, week_end)) AS peak_week
  FROM long_named WHERE hits IS NOT NULL GROUP BY series
),
latest AS (SELECT series, hits AS latest_hits FROM long_named WHERE week_end = (SELECT max(week_end) FROM matrix))
SELECT series, peak_hits, peak_week, latest_hits, peak_hits - latest_hits AS below_peak
FROM peaks LEFT JOIN latest USING (series)"""


def breakdown_share(clean: DataFrame, dimension: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each value's share of a series' weekly devices, e.g. how fast users adopt a release.

    Built on ``breakdown``: the window is partitioned by (week, series), so a
    partition holds the few values of one dimension for one series and week.
    """
    parts = breakdown(clean, dimension, config)
    total = F.sum("hits").over(Window.partitionBy("week_end", "series"))
    return parts.select(
        "week_end",
        "series",
        dimension,
        "hits",
        total.alias("series_hits"),
        F.when(total != 0, F.col("hits").cast("double") / total.cast("double")).alias("share"),
    )


def release_takeover(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per series and OS release, how long the release took to reach most of the series' devices.

    For each (series, os_version): the first week it had devices (null if that
    is the first week of the data, as the release may be older), the first week
    it held more than half of the series' weekly devices (null if it never
    did), the weeks between the two, and its greatest share with the earliest
    week it reached it. Built on ``breakdown_share``, whose rows are already
    weeks x series x releases, so the final grouping is small.
    """
    shares = breakdown_share(clean, "os_version", config)
    week = F.col("week_end")
    first = F.min(F.when(F.col("hits") > 0, week))
    majority = F.min(F.when(F.col("share") > 0.5, week))
    # Greatest share first, then earliest week; null shares sort below every share.
    peak = F.max_by(F.struct(F.col("share"), week), F.struct(F.col("share"), -F.unix_date(week)))
    return (
        shares.groupBy("series", "os_version")
        .agg(first.alias("seen"), majority.alias("majority_week"), peak.alias("p"))
        # One row per release, so the window over all of them is small.
        .withColumn("first_week", F.nullif("seen", F.min("seen").over(Window.partitionBy())))
        .select(
            "series",
            "os_version",
            "first_week",
            "majority_week",
            (F.datediff("majority_week", "first_week") / 7).cast("int").alias("weeks_to_majority"),
            F.col("p.share").alias("peak_share"),
            F.when(F.col("p.share").isNotNull(), F.col("p.week_end")).alias("peak_week"),
        )
    )


def release_decay(
    clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG, weeks: tuple[int, ...] = (4, 12)
) -> DataFrame:
    """Per series and OS release, how many of its peak-week devices remain some weeks later.

    The peak is the week with the most devices (the earliest on ties). For each
    count ``n`` in ``weeks``, ``hits_after_{n}w`` is the release's devices ``n``
    weeks after its peak (0 if it had none that week, null if the series' data
    ends before then or no series has data for that week) and ``retained_{n}w`` is that as a share of the peak.

    Built on ``breakdown``, whose rows are weeks x series x releases: the peak
    window and the grouping share one shuffle on (series, os_version), and the
    per-series last week is a window over the one-row-per-release result, so
    the check-ins are scanned once.
    """
    parts = breakdown(clean, "os_version", config)
    week = F.col("week_end")
    by_release = Window.partitionBy("series", "os_version")
    peak = F.max_by(F.struct(F.col("hits"), week), F.struct(F.col("hits"), -F.unix_date(week))).over(by_release)
    marked = parts.select("series", "os_version", "week_end", "hits", peak.alias("p"))
    later = [
        F.sum(F.when(week == F.date_add(F.col("p.week_end"), 7 * n), F.col("hits"))).alias(f"at_{n}w")
        for n in weeks
    ]
    per_release = marked.groupBy("series", "os_version").agg(
        F.max("p.week_end").alias("peak_week"),
        F.max("p.hits").alias("peak_hits"),
        F.max(week).alias("release_last_week"),
        F.array_sort(F.collect_set(week)).alias("release_weeks"),
        *later,
    )
    last_week = F.max("release_last_week").over(Window.partitionBy("series")).alias("last_week")
    # The weeks with data, from one row per release: bounded by the calendar.
    present = F.array_distinct(F.flatten(F.collect_set("release_weeks").over(Window.partitionBy()))).alias("present")
    columns = [F.col("series"), F.col("os_version"), F.col("peak_week"), F.col("peak_hits")]
    for n in weeks:
        after = F.when(
            (F.date_add("peak_week", 7 * n) <= F.col("last_week")) & F.array_contains("present", F.date_add("peak_week", 7 * n)),
            F.coalesce(F.col(f"at_{n}w"), F.lit(0).cast("bigint")),
        )
        retained = F.when(F.col("peak_hits") != 0, after.cast("double") / F.col("peak_hits").cast("double"))
        columns += [after.alias(f"hits_after_{n}w"), retained.alias(f"retained_{n}w")]
    return per_release.select("*", last_week, present).select(*columns)


def _breakdown_share_sql(dimension: str) -> str:
    return f"""{WEEKLY_MATRIX_CTES},
parts AS (
  SELECT week_end, series, {dimension}, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits
  FROM tracked WHERE series IS NOT NULL GROUP BY week_end, series, {dimension}
)
SELECT week_end, series, {dimension}, hits,
       CAST(sum(hits) OVER (PARTITION BY week_end, series) AS BIGINT) AS series_hits,
       CASE WHEN sum(hits) OVER (PARTITION BY week_end, series) <> 0
            THEN CAST(hits AS DOUBLE) / sum(hits) OVER (PARTITION BY week_end, series) END AS share
FROM parts"""


RELEASE_ADOPTION_SQL = _breakdown_share_sql("os_version")
ARCH_SHARE_SQL = _breakdown_share_sql("os_arch")

RELEASE_TAKEOVER_SQL = f"""WITH shares AS ({_breakdown_share_sql("os_version")}),
peaks AS (
  SELECT *, max(share) OVER (PARTITION BY series, os_version) AS peak FROM shares
)
SELECT series, os_version,
       nullif(min(week_end) FILTER (WHERE hits > 0), (SELECT min(week_end) FROM shares WHERE hits > 0)) AS first_week,
       min(week_end) FILTER (WHERE share > 0.5) AS majority_week,
       CAST((min(week_end) FILTER (WHERE share > 0.5)
         - nullif(min(week_end) FILTER (WHERE hits > 0), (SELECT min(week_end) FROM shares WHERE hits > 0))) // 7 AS INTEGER)
         AS weeks_to_majority,
       max(peak) AS peak_share,
       min(week_end) FILTER (WHERE share = peak) AS peak_week
FROM peaks GROUP BY series, os_version"""


def _release_decay_sql(weeks: tuple[int, ...] = (4, 12)) -> str:
    later = ",\n       ".join(
        f"""CASE WHEN p.peak_week + {7 * n} <= l.last_week AND p.peak_week + {7 * n} IN (SELECT week_end FROM parts) THEN coalesce((
         SELECT a.hits FROM parts a WHERE a.series = p.series AND a.os_version IS NOT DISTINCT FROM p.os_version
           AND a.week_end = p.peak_week + {7 * n}), 0) END AS hits_after_{n}w"""
        for n in weeks
    )
    shares = ",\n       ".join(
        f"hits_after_{n}w, CASE WHEN peak_hits <> 0 THEN CAST(hits_after_{n}w AS DOUBLE) / peak_hits END AS retained_{n}w"
        for n in weeks
    )
    return f"""{WEEKLY_MATRIX_CTES},
parts AS (
  SELECT week_end, series, os_version, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits
  FROM tracked WHERE series IS NOT NULL GROUP BY week_end, series, os_version
),
peaks AS (
  SELECT series, os_version, week_end AS peak_week, hits AS peak_hits FROM (
    SELECT *, row_number() OVER (PARTITION BY series, os_version ORDER BY hits DESC, week_end) AS rn FROM parts
  ) WHERE rn = 1
),
last_weeks AS (SELECT series, max(week_end) AS last_week FROM parts GROUP BY series),
later AS (
  SELECT p.series, p.os_version, p.peak_week, p.peak_hits,
       {later}
  FROM peaks p JOIN last_weeks l ON l.series = p.series
)
SELECT series, os_version, peak_week, peak_hits,
       {shares}
FROM later"""


RELEASE_DECAY_SQL = _release_decay_sql()
