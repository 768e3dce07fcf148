"""The weekly series matrix: one row per week, one column per product series.

Each series is a label plus a predicate over a cleaned fact. The predicates are
disjoint, so one ``CASE`` expression assigns every fact to at most one series,
and the matrix is a single ``groupBy('week_end')`` with one conditional sum per
series. That is one scan, one shuffle of partial aggregates (about one row per
week per task, so a hot week or product causes no skew) and no join.

A cell sums the hits of matching rows with null hits read as 0: it is null when
no row matches and 0 when matching rows carry no hits. Weeks come from every
cleaned row, so a week without tracked products is a row of nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, ReportConfig, Series
from devicetrends.plans.cleaning import CLEANED_FACTS_CTE


def series_predicate(series: Series, fold_variant_case: bool = False) -> Column:
    """Predicate selecting the cleaned facts that count for ``series``."""
    if series.variant is not None:
        variant = F.col("os_variant")
        if fold_variant_case:
            variant = F.lower(variant)
        cond = (F.col("os_name") == F.lit(series.base_name)) & (variant == F.lit(series.variant.lower()))
    else:
        cond = F.col("os_name").isin(list(series.os_names))
    if series.release_only:
        cond = F.col("is_release") & cond
    return cond


def series_label(config: ReportConfig = DEFAULT_CONFIG, fold_variant_case: bool | None = None) -> Column:
    """The label of the series a cleaned fact counts in, or null when none."""
    fold = config.fold_variant_case if fold_variant_case is None else fold_variant_case
    expr = None
    for s in config.series:
        pred = series_predicate(s, fold)
        expr = F.when(pred, F.lit(s.label)) if expr is None else expr.when(pred, F.lit(s.label))
    return expr if expr is not None else F.lit(None).cast("string")


def cell_sum(matches: Column) -> Column:
    """Sum of hits over matching rows, null hits as 0; null when nothing matches."""
    return F.sum(F.when(matches, F.coalesce(F.col("hits"), F.lit(0).cast("bigint"))))


def weekly_matrix(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly active devices of every configured series over the cleaned facts."""
    labelled = clean.select("week_end", "hits", series_label(config).alias("series"))
    return labelled.groupBy("week_end").agg(
        *[cell_sum(F.col("series") == F.lit(s.label)).alias(s.column) for s in config.series]
    )


def weekly_matrix_folded_case(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The matrix with variants matched case-insensitively ('KDE' counts as 'kde')."""
    return weekly_matrix(clean, config.with_(fold_variant_case=True))


def series_columns(config: ReportConfig = DEFAULT_CONFIG) -> list[str]:
    return [s.column for s in config.series]


def tracked_facts(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned facts that count in a matrix cell, with their ``series`` label."""
    return clean.withColumn("series", series_label(config)).where(F.col("series").isNotNull())


def series_case_sql(fold_variant_case: bool) -> str:
    variant = "lower(os_variant)" if fold_variant_case else "os_variant"
    lines = ["CASE"]
    for name in ("Bluefin", "Bazzite", "Aurora"):
        lines.append(f"    WHEN is_release AND os_name = '{name}' THEN '{name}'")
    for label in ("Workstation", "Server", "KDE", "CoreOS", "IoT", "Silverblue", "Kinoite", "uCore"):
        lines.append(f"    WHEN is_release AND os_name = 'Fedora Linux' AND {variant} = '{label.lower()}' THEN '{label}'")
    lines.append("    WHEN os_name IN ('Achillobator', 'Bluefin LTS') THEN 'Bluefin LTS'")
    lines.append("  END")
    return "\n".join(lines)


def _matrix_sql(fold_variant_case: bool) -> str:
    labels = ("Bluefin", "Bazzite", "Aurora", "Workstation", "Server", "KDE", "CoreOS", "IoT", "Silverblue", "Kinoite", "uCore", "Bluefin LTS")
    cells = ",\n".join(
        f"  CAST(sum(CASE WHEN series = '{label}' THEN coalesce(hits, 0) END) AS BIGINT) AS \"{label.replace(' ', '_')}\""
        for label in labels
    )
    return (
        f"WITH {CLEANED_FACTS_CTE},\n"
        f"tracked AS (SELECT *, {series_case_sql(fold_variant_case)} AS series FROM cleaned),\n"
        f"matrix AS (SELECT week_end,\n{cells}\nFROM tracked GROUP BY week_end)"
    )


# The matrix as SQL common table expressions (cleaned, tracked, matrix) for the
# default configuration; queries over the matrix append a SELECT.
WEEKLY_MATRIX_CTES = _matrix_sql(False)
WEEKLY_MATRIX_SQL = WEEKLY_MATRIX_CTES + "\nSELECT * FROM matrix"
WEEKLY_MATRIX_FOLDED_CASE_SQL = _matrix_sql(True) + "\nSELECT * FROM matrix"

# The matrix in long form, one row per week and series, nulls kept.
MATRIX_LONG_CTE = """long_named AS (
  SELECT week_end,
    unnest(['Bluefin', 'Bazzite', 'Aurora', 'Workstation', 'Server', 'KDE', 'CoreOS', 'IoT', 'Silverblue', 'Kinoite',
            'uCore', 'Bluefin LTS']) AS series,
    unnest(["Bluefin", "Bazzite", "Aurora", "Workstation", "Server", "KDE", "CoreOS", "IoT", "Silverblue", "Kinoite",
            "uCore", "Bluefin_LTS"]) AS hits
  FROM matrix
)"""
