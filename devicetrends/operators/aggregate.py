"""Weekly aggregations over cleaned check-in facts.

Each is a ``groupBy`` whose partial aggregation runs before the shuffle, so a
hot week or OS name contributes one partial row per task rather than all of its
rows. Sums read null hits as 0, so a group whose hits are all null gives 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicetrends.config import BASE_OS, DEFAULT_CONFIG, Project, ReportConfig
from devicetrends.operators.filters import variant_match
from devicetrends.operators.reshape import latest_row
from devicetrends.plans.cleaning import CLEANED_FACTS_CTE


def hits_or_zero():
    return F.coalesce(F.col("hits"), F.lit(0).cast("bigint"))


def sum_hits(alias: str = "hits"):
    """Sum of hits with null read as 0."""
    return F.sum(hits_or_zero()).alias(alias)


def week_spine(clean: DataFrame) -> DataFrame:
    """Distinct weeks present in the cleaned facts, whatever OS or repository."""
    return clean.select("week_end").distinct()


def hits_by_name(clean: DataFrame, names: Iterable[str] = ("Bluefin", "Bazzite", "Aurora", "uCore")) -> DataFrame:
    """Weekly summed hits per os_name over release repositories."""
    return (
        clean.where(F.col("is_release") & F.col("os_name").isin(list(names)))
        .groupBy("week_end", "os_name")
        .agg(sum_hits())
    )


def hits_by_variant(
    clean: DataFrame,
    base_name: str = BASE_OS,
    variants: Iterable[str] = ("workstation", "server", "kde", "coreos", "iot", "silverblue", "kinoite", "ucore"),
) -> DataFrame:
    """Weekly summed hits per variant of the base OS over release repositories.

    The filter ignores letter case but the grouping keeps the variant as
    stored, so 'Workstation' and 'workstation' are separate groups.
    """
    return (
        clean.where(F.col("is_release") & variant_match(base_name, variants))
        .groupBy("week_end", "os_variant")
        .agg(sum_hits())
    )


def hits_by_alias(
    clean: DataFrame, aliases: Iterable[str] = ("Achillobator", "Bluefin LTS"), label: str = "Bluefin LTS"
) -> DataFrame:
    """One product reported under several names, merged into one weekly series."""
    return (
        clean.where(F.col("os_name").isin(list(aliases)))
        .groupBy("week_end")
        .agg(sum_hits())
        .select("week_end", F.lit(label).alias("series"), "hits")
    )


def project_totals(
    wide: DataFrame, projects: Sequence[Project] = DEFAULT_CONFIG.projects, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per project, the latest week's sum over its member series, nulls as 0.

    The latest row is a top-1 of the matrix; one row per project comes from
    exploding a literal array of structs, so no join is needed.
    """
    by_label = config.series_by_label()

    def member_total(p: Project):
        total = F.lit(0).cast("bigint")
        for m in p.members:
            total = total + F.coalesce(F.col(f"`{by_label[m].column}`"), F.lit(0).cast("bigint"))
        return total

    rows = F.array(
        *[F.struct(F.lit(p.key).alias("project"), F.col("week_end"), member_total(p).alias("total_users")) for p in projects]
    )
    return latest_row(wide).select(F.inline(rows))



# The aggregates as SQL over the cleaned facts (DuckDB dialect, defaults),
# used to check the DataFrame versions.
WEEK_SPINE_SQL = f"WITH {CLEANED_FACTS_CTE} SELECT DISTINCT week_end FROM cleaned"
HITS_BY_NAME_SQL = f"""WITH {CLEANED_FACTS_CTE}
SELECT week_end, os_name, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits
FROM cleaned WHERE is_release AND os_name IN ('Bluefin', 'Bazzite', 'Aurora', 'uCore')
GROUP BY week_end, os_name"""
HITS_BY_VARIANT_SQL = f"""WITH {CLEANED_FACTS_CTE}
SELECT week_end, os_variant, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits
FROM cleaned WHERE is_release AND os_name = 'Fedora Linux'
  AND lower(os_variant) IN ('workstation', 'server', 'kde', 'coreos', 'iot', 'silverblue', 'kinoite', 'ucore')
GROUP BY week_end, os_variant"""
HITS_BY_ALIAS_SQL = f"""WITH {CLEANED_FACTS_CTE}
SELECT week_end, 'Bluefin LTS' AS series, CAST(sum(coalesce(hits, 0)) AS BIGINT) AS hits
FROM cleaned WHERE os_name IN ('Achillobator', 'Bluefin LTS')
GROUP BY week_end"""


def alias_transition(
    clean: DataFrame, aliases: Sequence[str] = ("Achillobator", "Bluefin LTS"), label: str = "Bluefin LTS"
) -> DataFrame:
    """Per week, a renamed product's devices under each of its names, and the newest name's share.

    The last alias is taken as the current name. One partial aggregation keyed
    by week; the names are a fixed, short list, so each becomes a column sum.
    """
    current = aliases[-1]
    rows = clean.where(F.col("os_name").isin(list(aliases)))
    per_week = rows.groupBy("week_end").agg(
        F.sum(F.when(F.col("os_name") == F.lit(current), hits_or_zero()).otherwise(F.lit(0).cast("bigint"))).alias("current_hits"),
        F.sum(F.when(F.col("os_name") != F.lit(current), hits_or_zero()).otherwise(F.lit(0).cast("bigint"))).alias("former_hits"),
    )
    total = F.col("current_hits") + F.col("former_hits")
    return per_week.select(
        "week_end",
        F.lit(label).alias("series"),
        "current_hits",
        "former_hits",
        F.when(total != 0, F.col("current_hits").cast("double") / total.cast("double")).alias("current_share"),
    )


ALIAS_TRANSITION_SQL = f"""WITH {CLEANED_FACTS_CTE}
SELECT week_end, 'Bluefin LTS' AS series,
       CAST(coalesce(sum(coalesce(hits, 0)) FILTER (WHERE os_name = 'Bluefin LTS'), 0) AS BIGINT) AS current_hits,
       CAST(coalesce(sum(coalesce(hits, 0)) FILTER (WHERE os_name = 'Achillobator'), 0) AS BIGINT) AS former_hits,
       CASE WHEN coalesce(sum(coalesce(hits, 0)), 0) <> 0
            THEN CAST(coalesce(sum(coalesce(hits, 0)) FILTER (WHERE os_name = 'Bluefin LTS'), 0) AS DOUBLE)
                 / sum(coalesce(hits, 0)) END AS current_share
FROM cleaned WHERE os_name IN ('Achillobator', 'Bluefin LTS')
GROUP BY week_end"""
