"""Alerts about builds that stop reporting, kept right while check-ins stream in.

A build is one release of a series on one architecture. The stream's state has
one row for each build and week with a report, however many check-ins stand
behind it. There is no watermark: a late row adds its report to the state, and
every batch derives the alerts from all reports anew, so that an alert which the
row disproves is shortened, split or withdrawn. A batch that runs again after a
stop writes the same alerts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, ReportConfig
from devicetrends.plans.matrix import series_case_sql, series_label
from devicetrends.plans.trends import ANY_AGE_CTE, clean_of_any_age
from devicetrends.session import settled
from devicetrends.streaming.matrix_stream import checkin_stream

BUILD = ("series", "os_version", "os_arch")
ALERTS = (
    "series string, os_version string, os_arch string, last_report date, alert_week date, silent_weeks int, resumed_week date"
)


def build_reports(checkins: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every build's weeks with a report. Rows of no series give a row without a build, as their week is known too."""
    facts = clean_of_any_age(checkins, config).withColumn("series", series_label(config))
    build = [F.when(F.col("series").isNotNull(), F.col(c)).alias(c) for c in BUILD[1:]]
    return facts.groupBy("week_end", "series", *build).agg(F.count("*").alias("rows"))


def silences(reports: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Each build's silences of ``min_weeks`` or more known weeks between two reports, or after the last."""
    # One row per week, so the window over all of them is small.
    weeks = settled(reports.select("week_end").distinct().withColumn("number", F.row_number().over(Window.orderBy("week_end"))))
    in_order = Window.partitionBy(*BUILD).orderBy("number")
    until = F.coalesce(F.lead("number").over(in_order), F.lit(weeks.count() + 1))
    found = (
        reports.where("series IS NOT NULL").join(weeks, "week_end")
        .withColumns({"silent_weeks": until - F.col("number") - 1, "resumed_week": F.lead("week_end").over(in_order)})
        .where(F.col("silent_weeks") >= min_weeks)
        .select(*BUILD, F.col("week_end").alias("last_report"), (F.col("number") + min_weeks).alias("number"), "silent_weeks", "resumed_week")
    )
    return found.join(weeks.withColumnRenamed("week_end", "alert_week"), "number").select(
        *BUILD, "last_report", "alert_week", F.col("silent_weeks").cast("int").alias("silent_weeks"), "resumed_week"
    )


def run_silence_stream(
    spark: SparkSession, source: str, state_dir: str, config: ReportConfig = DEFAULT_CONFIG, min_weeks: int = 4,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file available under ``source`` and return the alerts that stand after it.

    ``state_dir`` holds the checkpoint and the alerts; running again with the
    same folder resumes from there.
    """
    alerts_path = os.path.join(state_dir, "alerts")

    def store(batch: DataFrame, epoch_id: int) -> None:
        silences(settled(batch), min_weeks).write.mode("overwrite").parquet(alerts_path)

    query = (
        build_reports(checkin_stream(spark, source, max_files_per_trigger), config)
        .writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.schema(ALERTS).parquet(alerts_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], ALERTS)


# The alerts after the whole table has been read, as DuckDB SQL over
# ``weekly_checkins``, for the default configuration.
SILENCES_SQL = f"""WITH {ANY_AGE_CTE},
any_age_tracked AS (SELECT *, {series_case_sql(False)} AS series FROM any_age),
weeks AS (SELECT week_end, row_number() OVER (ORDER BY week_end) AS number FROM (SELECT DISTINCT week_end FROM any_age)),
reports AS (SELECT DISTINCT series, os_version, os_arch, week_end, number FROM any_age_tracked JOIN weeks USING (week_end) WHERE series IS NOT NULL),
spans AS (
  SELECT *, lead(week_end) OVER w AS resumed_week, coalesce(lead(number) OVER w, (SELECT max(number) + 1 FROM weeks)) - number - 1 AS silent
  FROM reports WINDOW w AS (PARTITION BY series, os_version, os_arch ORDER BY number)
)
SELECT series, os_version, os_arch, spans.week_end AS last_report, weeks.week_end AS alert_week, CAST(silent AS INTEGER) AS silent_weeks, resumed_week
FROM spans JOIN weeks ON weeks.number = spans.number + 4 WHERE silent >= 4"""
