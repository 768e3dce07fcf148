"""Badge data: per project, the latest week's active devices and its JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, ReportConfig
from devicetrends.functions.formatting import badge_payload, compact_count
from devicetrends.operators.aggregate import project_totals
from devicetrends.operators.reshape import unpivot_series
from devicetrends.plans.matrix import MATRIX_LONG_CTE, WEEKLY_MATRIX_CTES


def projects_table(spark: SparkSession, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The configured projects as a small literal table (project, name, color, position)."""
    rows = [(p.key, p.name, p.color, i + 1) for i, p in enumerate(config.projects)]
    return spark.createDataFrame(rows, "project string, name string, color string, position int")


def project_members(spark: SparkSession, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = [(p.key, m) for p in config.projects for m in p.members]
    return spark.createDataFrame(rows, "project string, series string")


def badges(wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per project: latest total, its compact text, the badge file name and payload.

    Empty when the matrix is empty. The project attributes are literals, so the
    whole result is computed from the single latest matrix row.
    """
    name = F.create_map(*[x for p in config.projects for x in (F.lit(p.key), F.lit(p.name))])
    color = F.create_map(*[x for p in config.projects for x in (F.lit(p.key), F.lit(p.color))])
    totals = project_totals(wide, config.projects, config)
    text = compact_count("total_users")
    return totals.select(
        "project",
        name[F.col("project")].alias("name"),
        F.col("total_users").cast("bigint").alias("total_users"),
        text.alias("users_formatted"),
        F.concat(F.col("project"), F.lit(".json")).alias("file"),
        badge_payload(text, color[F.col("project")]).alias("payload"),
    )


def badge_payloads(badge_rows: DataFrame) -> DataFrame:
    """Project and payload columns of the badge table."""
    return badge_rows.select("project", "payload")


def badge_history(wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each project's badge would have shown in every matrix week."""
    spark = wide.sparkSession
    long = unpivot_series(wide, config)
    members = project_members(spark, config)
    totals = (
        long.join(F.broadcast(members), "series")
        .groupBy("week_end", "project")
        .agg(F.sum(F.coalesce(F.col("hits"), F.lit(0).cast("bigint"))).alias("total_users"))
    )
    return totals.select("week_end", "project", "total_users", compact_count("total_users").alias("message"))


# Badge steps as SQL over the default matrix (DuckDB dialect), used to check the
# DataFrame versions. printf('%.1f') rounds like the one-decimal badge text.
COMPACT_COUNT_SQL_EXPR = """CASE WHEN {x} IS NULL OR {x} = 0 THEN '0'
  WHEN {x} < 1000 THEN CAST({x} AS VARCHAR)
  WHEN {x} < 10000 THEN printf('%.1fk', {x} / 1000)
  ELSE CAST({x} // 1000 AS VARCHAR) || 'k' END"""

COMPACT_COUNT_SQL = (
    "SELECT hits, " + COMPACT_COUNT_SQL_EXPR.format(x="hits") + " AS text FROM (SELECT DISTINCT hits FROM weekly_checkins)"
)

_PROJECTS_SQL = """projects(project, name, series_col, color) AS (VALUES
  ('bazzite', 'Bazzite', 'Bazzite', '6c3fc4'),
  ('bluefin', 'Bluefin', 'Bluefin', '0066cc'),
  ('aurora', 'Aurora', 'Aurora', '9b59b6'))"""

BADGES_SQL = f"""{WEEKLY_MATRIX_CTES},
{MATRIX_LONG_CTE},
{_PROJECTS_SQL},
latest AS (SELECT * FROM long_named WHERE week_end = (SELECT max(week_end) FROM matrix)),
totals AS (
  SELECT p.project, p.name, p.color, CAST(coalesce(l.hits, 0) AS BIGINT) AS total_users
  FROM projects p JOIN latest l ON l.series = p.series_col
)
SELECT project, name, total_users, {COMPACT_COUNT_SQL_EXPR.format(x="total_users")} AS users_formatted,
       project || '.json' AS file,
       CAST(json_object('schemaVersion', 1, 'label', 'Active Users',
                        'message', {COMPACT_COUNT_SQL_EXPR.format(x="total_users")},
                        'color', color, 'namedLogo', 'linux', 'logoColor', 'white') AS VARCHAR) AS payload
FROM totals"""

BADGE_PAYLOAD_SQL = f"SELECT project, payload FROM ({BADGES_SQL})"

BADGE_HISTORY_SQL = f"""{WEEKLY_MATRIX_CTES},
{MATRIX_LONG_CTE},
{_PROJECTS_SQL}
SELECT l.week_end, p.project, CAST(coalesce(l.hits, 0) AS BIGINT) AS total_users,
       {COMPACT_COUNT_SQL_EXPR.format(x="coalesce(l.hits, 0)")} AS message
FROM projects p JOIN long_named l ON l.series = p.series_col"""

PROJECT_TOTALS_SQL = f"""{WEEKLY_MATRIX_CTES},
latest AS (SELECT * FROM matrix WHERE week_end = (SELECT max(week_end) FROM matrix))
SELECT 'bazzite' AS project, week_end, CAST(coalesce("Bazzite", 0) AS BIGINT) AS total_users FROM latest
UNION ALL SELECT 'bluefin', week_end, CAST(coalesce("Bluefin", 0) AS BIGINT) FROM latest
UNION ALL SELECT 'aurora', week_end, CAST(coalesce("Aurora", 0) AS BIGINT) FROM latest
UNION ALL SELECT 'bluefins_all', week_end, CAST(coalesce("Bluefin", 0) + coalesce("Bluefin_LTS", 0) AS BIGINT) FROM latest"""
