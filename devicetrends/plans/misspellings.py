"""Devices that no series counts because an OS name or edition is misspelled.

The facts are summed by name and edition first, and only these few different
texts are compared with the right ones, which the series rules name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, ReportConfig
from devicetrends.plans.matrix import WEEKLY_MATRIX_CTES, series_label
from devicetrends.plans.trends import WHITE_SPACE

#: A text is read as a right one if it takes at most one edit for this many characters.
CHARACTERS_PER_EDIT = 5


def put_right(text: str, right_texts: list[str]) -> Column:
    """The right text that ``text`` is a spelling of, with the ``edits`` between them; null if there is none.

    Letter case and white space don't count as edits.
    """
    plain = F.lower(F.trim(F.regexp_replace(text, WHITE_SPACE, " ")))
    near = []
    for right in right_texts:
        most = len(right) // CHARACTERS_PER_EDIT
        edits = F.levenshtein(plain, F.lit(right.lower()), most)
        near.append(F.when(edits >= 0, F.struct(edits.alias("edits"), F.lit(right).alias("right"))))
    return F.array_min(F.array_compact(F.array(*near)))


def misspelling_losses(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each spelling that keeps rows out of a series, with the devices lost by it.

    A row is lost if it counts in no series but would with its name, and for
    editions of a base OS its variant, put right. Variants of other names play
    no part and are null here. A missing text is never put right.
    """
    names = sorted({n for s in config.series for n in (s.os_names or (s.base_name,))})
    bases = sorted({s.base_name for s in config.series if s.base_name})
    variants = sorted({s.variant.lower() for s in config.series if s.variant})
    uncounted = clean.where(series_label(config).isNull())
    spelled = uncounted.groupBy("os_name", "os_variant", "is_release").agg(F.sum("hits").alias("hits"))
    has_variant = F.col("name.right").isin(bases)
    read = (
        spelled.withColumn("name", put_right("os_name", names))
        .withColumn("variant", F.when(has_variant, put_right("os_variant", variants)))
        .select(
            F.col("os_name").alias("spelled_name"), F.when(has_variant, F.col("os_variant")).alias("spelled_variant"),
            F.col("name.right").alias("os_name"), F.col("variant.right").alias("os_variant"), "is_release", "hits",
            (F.col("name.edits") + F.coalesce("variant.edits", F.lit(0))).alias("edits"),
        )
        .withColumn("series", series_label(config))
        .where("series IS NOT NULL")
    )
    return read.groupBy(
        F.col("spelled_name").alias("os_name"), F.col("spelled_variant").alias("os_variant"), "series", "edits"
    ).agg(F.coalesce(F.sum("hits"), F.lit(0)).alias("lost_hits"))


# The same report as DuckDB SQL over ``weekly_checkins``, for the default configuration.
MISSPELLING_LOSSES_SQL = WEEKLY_MATRIX_CTES + r""",
names AS (SELECT unnest(['Bluefin', 'Bazzite', 'Aurora', 'Fedora Linux', 'Achillobator', 'Bluefin LTS']) AS name),
variants AS (SELECT unnest(['Workstation', 'Server', 'KDE', 'CoreOS', 'IoT', 'Silverblue', 'Kinoite', 'uCore']) AS label),
plain AS (
  SELECT os_name, os_variant, is_release, hits,
    lower(trim(regexp_replace(os_name, '[\s\x{b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))) AS n,
    lower(trim(regexp_replace(os_variant, '[\s\x{b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))) AS v
  FROM tracked WHERE series IS NULL
),
named AS (
  SELECT plain.*, name, levenshtein(n, lower(name)) AS name_edits FROM plain JOIN names ON levenshtein(n, lower(name)) * 5 <= length(name)
),
lost AS (
  SELECT os_name, os_variant, label AS series, name_edits + levenshtein(v, lower(label)) AS edits, hits
  FROM named JOIN variants ON levenshtein(v, lower(label)) * 5 <= length(label) WHERE name = 'Fedora Linux' AND is_release
  UNION ALL
  SELECT os_name, NULL, CASE WHEN name IN ('Achillobator', 'Bluefin LTS') THEN 'Bluefin LTS' ELSE name END, name_edits, hits
  FROM named WHERE name <> 'Fedora Linux' AND (is_release OR name IN ('Achillobator', 'Bluefin LTS'))
)
SELECT os_name, os_variant, series, CAST(edits AS INTEGER) AS edits, CAST(coalesce(sum(hits), 0) AS BIGINT) AS lost_hits
FROM lost GROUP BY os_name, os_variant, series, edits"""
