"""The daily report: matrix, badges and chart tables from one run.

The run computes the weekly matrix once and writes it; everything else is
derived from the written matrix, a table of one row per week, so the check-in
facts are scanned once and later steps carry no lineage back to them. Every
output is written with overwrite semantics (badge documents per project), so a
run that stops part-way and is started again leaves exactly the outputs of one
uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, ReportConfig
from devicetrends.plans import badges as bdg
from devicetrends.plans import charts as cht
from devicetrends.plans.cleaning import clean_checkins
from devicetrends.operators.reshape import unpivot_series
from devicetrends.plans.matrix import weekly_matrix
from devicetrends.session import settled
from devicetrends.sources.checkins import read_totals
from devicetrends.sources.sinks import write_badge_files, write_badges, write_table


def daily_report(
    checkins: DataFrame, output_dir: str, config: ReportConfig = DEFAULT_CONFIG, write_documents: Callable = write_badges
) -> DataFrame:
    """Run the whole report into ``output_dir`` and return the badge summary.

    Writes ``weekly_matrix``, ``badges`` (table), ``badge-endpoints``
    (one JSON document per project), ``chart_points``, ``chart_legend`` and
    ``chart_axes``. Returns (position, name, users_formatted, file), one row
    per project in configured order; empty when no row is clean.
    """
    spark = checkins.sparkSession
    matrix_path = write_table(weekly_matrix(clean_checkins(checkins, config), config), output_dir, "weekly_matrix")
    wide = spark.read.parquet(matrix_path)

    badge_rows = bdg.badges(wide, config)
    badges_path = write_table(badge_rows, output_dir, "badges")
    written = spark.read.parquet(badges_path)
    write_documents(written, os.path.join(output_dir, "badge-endpoints"))

    points_path = write_table(cht.chart_points(wide, config), output_dir, "chart_points")
    write_table(cht.chart_legend(wide, config), output_dir, "chart_legend")
    write_table(cht.chart_axes(spark.read.parquet(points_path), config), output_dir, "chart_axes")

    positions = bdg.projects_table(spark, config).select("project", "position")
    return written.join(F.broadcast(positions), "project").select(
        F.col("position").cast("int").alias("position"), "name", "users_formatted", "file"
    )


def totals_until(spark: SparkSession, path: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The check-in totals under ``path`` as they were known at the time of the run: without later weeks.

    CSV files are read and checked as a whole first, so a faulty one fails here,
    before anything is written. All their empty fields are null.
    """
    totals = read_totals(spark, path, empty_is_null=True)
    if ".csv" in path.lower():
        totals = settled(totals)
    return totals.where(F.col("week_end") <= F.lit(config.as_of.date()))


def report_from_csv(
    spark: SparkSession, csv_path: str, output_dir: str, config: ReportConfig = DEFAULT_CONFIG.with_(as_of=dt.datetime(2025, 3, 1, 12), months=6)
) -> DataFrame:
    """The daily report from CSV totals for any run time; returns the matrix as (series, week_end, hits).

    Writes what ``daily_report`` writes, with each badge as one plain file.
    """
    daily_report(totals_until(spark, csv_path, config), output_dir, config, write_badge_files)
    return unpivot_series(spark.read.parquet(os.path.join(output_dir, "weekly_matrix")), config).select("series", "week_end", "hits")


def refresh_and_publish(
    checkins: DataFrame, refreshed: DataFrame, output_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the report of the refreshed check-in table and show what the refresh changed.

    Writes what ``daily_report`` writes, with each badge as one plain file
    ``badge-endpoints/<project>.json``. Returns (series, week_end, hits_before,
    hits_after), one row per cell of either matrix, changed or not; a value is
    null where its matrix has no such week or an empty cell.
    """
    before = settled(weekly_matrix(clean_checkins(checkins, config), config))
    daily_report(refreshed, output_dir, config, write_badge_files)
    after = checkins.sparkSession.read.schema(before.schema).parquet(os.path.join(output_dir, "weekly_matrix"))
    none = F.lit(None).cast("bigint")
    cells = unpivot_series(before, config).select("series", "week_end", F.col("hits").alias("hits_before"), none.alias("hits_after"))
    cells = cells.union(unpivot_series(after, config).select("series", "week_end", none, "hits"))
    return cells.groupBy("series", "week_end").agg(F.max("hits_before").alias("hits_before"), F.max("hits_after").alias("hits_after"))
