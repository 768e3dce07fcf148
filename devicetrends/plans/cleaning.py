"""Cleaning of the check-in facts.

One ``where`` drops rows with an unknown device age, rows of unreliable weeks
and rows before the trailing window; a boolean column flags release
repositories. Because all predicates are plain comparisons on typed columns,
they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, ReportConfig
from devicetrends.operators.filters import good_week, in_window, release_repo, sentinel_age_ok
from devicetrends.sources.checkins import CHECKIN_COLUMNS


def keep_condition(config: ReportConfig = DEFAULT_CONFIG):
    """The combined cleaning predicate."""
    return (
        sentinel_age_ok(config.age_sentinel)
        & good_week(config.bad_weeks)
        & in_window(config.as_of, config.months)
    )


def clean_checkins(checkins: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned facts: the ten check-in columns plus ``is_release``.

    One output row per kept input row; nothing is trimmed, folded or
    deduplicated.
    """
    return checkins.where(keep_condition(config)).select(
        *[F.col(c) for c in CHECKIN_COLUMNS],
        release_repo(config.release_pattern).alias("is_release"),
    )


# The cleaning rules as SQL over a ``weekly_checkins`` view (DuckDB dialect),
# used to check the plans; it states the default configuration.
CLEANED_FACTS_CTE = """cleaned AS (
  SELECT week_start, week_end, hits, os_name, os_version, os_variant, os_arch, sys_age, repo_tag, repo_arch,
         coalesce(regexp_full_match(repo_tag, 'fedora-[0-9]+'), false) AS is_release
  FROM weekly_checkins
  WHERE sys_age IS NOT NULL AND sys_age <> '-1'
    AND week_end IS NOT NULL AND week_end NOT IN (DATE '2024-12-29', DATE '2025-07-06')
    AND CAST(week_end AS TIMESTAMP) >= TIMESTAMP '2025-09-01 12:00:00' - INTERVAL 9 MONTH
)"""

CLEAN_CHECKINS_SQL = f"WITH {CLEANED_FACTS_CTE} SELECT * FROM cleaned"

LATEST_WEEK_SQL = f"WITH {CLEANED_FACTS_CTE} SELECT * FROM cleaned WHERE week_end = (SELECT max(week_end) FROM cleaned)"
