"""Row filters over check-in facts.

Each filter is a single ``where`` on plain column predicates, so Catalyst
pushes the date, null and equality tests into the Parquet scan. None of them
trims, folds case or deduplicates: repeated rows stay repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicetrends.config import (
    BASE_OS,
    DEFAULT_AGE_SENTINEL,
    DEFAULT_AS_OF,
    DEFAULT_BAD_WEEKS,
    DEFAULT_MONTHS,
    RELEASE_TAG_PATTERN,
    ReportConfig,
)


def sentinel_age_ok(sentinel: str = DEFAULT_AGE_SENTINEL) -> Column:
    """True when sys_age is known: not null and not exactly the sentinel text."""
    return F.col("sys_age").isNotNull() & (F.col("sys_age") != F.lit(sentinel))


def good_week(weeks: Iterable[dt.date] = DEFAULT_BAD_WEEKS) -> Column:
    """True when week_end is present and not one of the unreliable weeks."""
    weeks = list(weeks)
    cond = F.col("week_end").isNotNull()
    if weeks:
        cond = cond & ~F.col("week_end").isin([F.lit(w) for w in weeks])
    return cond


def in_window(as_of: dt.datetime = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> Column:
    """True when week_end, taken as midnight, is at or after as_of minus ``months``.

    The cutoff keeps its time of day, so the comparison folds to a plain date
    bound that the Parquet scan can use.
    """
    first = ReportConfig(as_of=as_of, months=months).first_kept_week
    return F.col("week_end").isNotNull() & (F.col("week_end") >= F.lit(first))


def release_repo(pattern: str = RELEASE_TAG_PATTERN) -> Column:
    """True when the whole repo_tag is a release repository tag; false for null."""
    return F.coalesce(F.col("repo_tag").rlike(pattern), F.lit(False))


def drop_sentinel_age(df: DataFrame, sentinel: str = DEFAULT_AGE_SENTINEL) -> DataFrame:
    """Remove rows whose device age is unknown: null or exactly the sentinel."""
    return df.where(sentinel_age_ok(sentinel))


def drop_bad_weeks(df: DataFrame, weeks: Iterable[dt.date] = DEFAULT_BAD_WEEKS) -> DataFrame:
    """Remove rows of unreliable weeks, and rows without a week."""
    return df.where(good_week(weeks))


def trailing_months(
    df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Keep rows whose week ends within ``months`` calendar months before as_of."""
    return df.where(in_window(as_of, months))


def release_repos(df: DataFrame, pattern: str = RELEASE_TAG_PATTERN) -> DataFrame:
    """Keep rows from release repositories."""
    return df.where(release_repo(pattern))


def filter_names(df: DataFrame, names: Iterable[str] = ("Bluefin", "Bazzite", "Aurora", "uCore")) -> DataFrame:
    """Keep rows whose os_name is one of ``names``, compared exactly."""
    return df.where(F.col("os_name").isin(list(names)))


def variant_match(base_name: str, variants: Iterable[str]) -> Column:
    """Exact base OS name and case-insensitive variant membership."""
    lowered = sorted({v.lower() for v in variants})
    return (F.col("os_name") == F.lit(base_name)) & F.lower(F.col("os_variant")).isin(lowered)


def filter_variants(
    df: DataFrame,
    base_name: str = BASE_OS,
    variants: Iterable[str] = ("workstation", "server", "kde", "coreos", "iot", "silverblue", "kinoite", "ucore"),
) -> DataFrame:
    """Keep rows of ``base_name`` whose variant is listed, ignoring letter case."""
    return df.where(variant_match(base_name, variants))


def latest_week(df: DataFrame) -> DataFrame:
    """All rows of the greatest week_end present (repeated rows included).

    The maximum is a one-row aggregate, so the semi join broadcasts a single
    value and the facts are never shuffled.
    """
    latest = df.agg(F.max("week_end").alias("week_end")).where(F.col("week_end").isNotNull())
    return df.join(F.broadcast(latest), "week_end", "left_semi").select(*df.columns)


# The filters as SQL over a ``weekly_checkins`` view (DuckDB dialect), with
# default parameters; used to check the DataFrame versions.
_COLUMNS_SQL = "week_start, week_end, hits, os_name, os_version, os_variant, os_arch, sys_age, repo_tag, repo_arch"
DROP_SENTINEL_AGE_SQL = f"SELECT {_COLUMNS_SQL} FROM weekly_checkins WHERE sys_age IS NOT NULL AND sys_age <> '-1'"
DROP_BAD_WEEKS_SQL = (
    f"SELECT {_COLUMNS_SQL} FROM weekly_checkins "
    "WHERE week_end IS NOT NULL AND week_end NOT IN (DATE '2024-12-29', DATE '2025-07-06')"
)
TRAILING_MONTHS_SQL = (
    f"SELECT {_COLUMNS_SQL} FROM weekly_checkins "
    "WHERE CAST(week_end AS TIMESTAMP) >= TIMESTAMP '2025-09-01 12:00:00' - INTERVAL 9 MONTH"
)
RELEASE_REPOS_SQL = f"SELECT {_COLUMNS_SQL} FROM weekly_checkins WHERE regexp_full_match(repo_tag, 'fedora-[0-9]+')"
FILTER_NAMES_SQL = (
    f"SELECT {_COLUMNS_SQL} FROM weekly_checkins WHERE os_name IN ('Bluefin', 'Bazzite', 'Aurora', 'uCore')"
)
FILTER_VARIANTS_SQL = (
    f"SELECT {_COLUMNS_SQL} FROM weekly_checkins WHERE os_name = 'Fedora Linux' AND lower(os_variant) IN "
    "('workstation', 'server', 'kde', 'coreos', 'iot', 'silverblue', 'kinoite', 'ucore')"
)
READ_TOTALS_SQL = f"SELECT {_COLUMNS_SQL} FROM weekly_checkins"
