"""Runnable jobs: each reads the tables in a data folder and returns one result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet`` (``weekly_checkins``, ``checkin_files``, ``checkin_lines``),
and runs with the default report configuration, whose reporting window the
session may move (``settings``). Jobs that derive several
results from the weekly matrix checkpoint it once into the session's
checkpoint folder, so the check-in facts are scanned once and the downstream
plans start from a small table with no lineage back to the scan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, STACKED_CHART, Chart, Project, ReportConfig
from devicetrends.functions.formatting import compact_count as count_text
from devicetrends.operators import aggregate as agg
from devicetrends.operators import filters as flt
from devicetrends.operators import reshape as rs
from devicetrends.operators import windows as win
from devicetrends.plans import badges as bdg
from devicetrends.plans import charts as cht
from devicetrends.plans import daily
from devicetrends.plans import deliveries as dlv
from devicetrends.plans import drilldown, forecasts, misspellings
from devicetrends.plans import reports as rep
from devicetrends.plans import trends
from devicetrends.plans.cleaning import clean_checkins as clean_plan
from devicetrends.plans.matrix import weekly_matrix as matrix_plan
from devicetrends.plans.matrix import weekly_matrix_folded_case as folded_plan
from devicetrends.session import checkpoint_root, settled, work_dir
from devicetrends.sources import checkin_store as cstore
from devicetrends.sources import extracts as ext
from devicetrends.sources import sinks
from devicetrends.sources.checkins import read_totals as read_totals_source
from devicetrends.streaming import extract_stream as xstream
from devicetrends.streaming import matrix_stream as mstream
from devicetrends.streaming import silence_stream

#: Session settings that move the reporting window of every job: its end (UTC, ISO format) and its length.
AS_OF_CONF, MONTHS_CONF = "spark.devicetrends.asOf", "spark.devicetrends.months"


def settings(spark: SparkSession) -> ReportConfig:
    """The default report configuration with the session's reporting window."""
    as_of, months = spark.conf.get(AS_OF_CONF, None), spark.conf.get(MONTHS_CONF, None)
    return DEFAULT_CONFIG.with_(
        as_of=dt.datetime.fromisoformat(as_of) if as_of else DEFAULT_CONFIG.as_of,
        months=int(months) if months else DEFAULT_CONFIG.months,
    )


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_totals_source(spark, table_path(data_dir, "weekly_checkins"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_plan(checkins(spark, data_dir), settings(spark))


def matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly matrix, checkpointed so that downstream plans do not rescan the facts."""
    checkpoint_root(spark)
    return matrix_plan(cleaned(spark, data_dir), settings(spark)).checkpoint(eager=True)


# Sources and cleaning.


def read_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkins(spark, data_dir)


def clean_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir)


def drop_sentinel_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.drop_sentinel_age(checkins(spark, data_dir), settings(spark).age_sentinel)


def drop_bad_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.drop_bad_weeks(checkins(spark, data_dir), settings(spark).bad_weeks)


def trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.trailing_months(checkins(spark, data_dir), settings(spark).as_of, settings(spark).months)


def release_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.release_repos(checkins(spark, data_dir), settings(spark).release_pattern)


def filter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.filter_names(checkins(spark, data_dir))


def filter_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.filter_variants(checkins(spark, data_dir))


def latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return flt.latest_week(cleaned(spark, data_dir))


# Weekly aggregates and the matrix.


def week_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.week_spine(cleaned(spark, data_dir))


def hits_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.hits_by_name(cleaned(spark, data_dir))


def hits_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.hits_by_variant(cleaned(spark, data_dir))


def hits_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.hits_by_alias(cleaned(spark, data_dir))


def alias_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.alias_transition(cleaned(spark, data_dir))


def pivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["Bluefin", "Bazzite", "Aurora", "uCore"]
    return rs.pivot_series(agg.hits_by_name(cleaned(spark, data_dir), names), "os_name", names)


def rename_series(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = [s.label for s in settings(spark).series if s.variant is not None]
    lowered = [label.lower() for label in labels]
    wide = rs.pivot_series(agg.hits_by_variant(cleaned(spark, data_dir), variants=lowered), "os_variant", lowered)
    return rs.rename_series(wide, dict(zip(lowered, labels)))


def align_on_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned(spark, data_dir)
    alias = agg.hits_by_alias(clean).select("week_end", F.col("hits").alias("Bluefin_LTS"))
    return rs.align_on_weeks(agg.week_spine(clean), alias)


def weekly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_plan(cleaned(spark, data_dir), settings(spark))


def weekly_matrix_folded_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return folded_plan(cleaned(spark, data_dir), settings(spark))


# Reshaping and windows over the matrix.


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.select_series(weekly_matrix(spark, data_dir), keep=["Bluefin", "Bazzite", "Aurora"])


def unpivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.unpivot_series(weekly_matrix(spark, data_dir), settings(spark))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.drop_missing(unpivot_series(spark, data_dir))


def union_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.union_groups(unpivot_series(spark, data_dir), settings(spark).groups, ["upstream_os", "fedora_atomic_desktops"])


def sort_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.sort_by_week(weekly_matrix(spark, data_dir))


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.latest_row(weekly_matrix(spark, data_dir))


def rank_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return cht.latest_ranking(matrix(spark, data_dir), settings(spark))


def last_known_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.last_known_value(unpivot_series(spark, data_dir)).select("series", "week_end", "hits")


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.weekly_growth(unpivot_series(spark, data_dir))


def moving_average_4w(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.moving_average(unpivot_series(spark, data_dir), weeks=4)


def series_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.series_share(unpivot_series(spark, data_dir))


# Badges.


def project_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    projects = tuple(settings(spark).projects) + (Project("bluefins_all", "Bluefin (all)", ("Bluefin", "Bluefin LTS"), "0066cc"),)
    return agg.project_totals(weekly_matrix(spark, data_dir), projects, settings(spark))


def badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The badges, whose documents are also written to the badge folder."""
    found = settled(_badges(spark, data_dir))
    sinks.write_badges(found, os.path.join(_state_dir(spark, "badges", data_dir), "badge-endpoints"))
    return found


def _badges(spark: SparkSession, data_dir: str) -> DataFrame:
    return bdg.badges(weekly_matrix(spark, data_dir), settings(spark))


def badge_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return bdg.badge_payloads(_badges(spark, data_dir))


def badge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return bdg.badge_history(matrix(spark, data_dir), settings(spark))


def compact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkins(spark, data_dir).select("hits").distinct().select("hits", count_text("hits").alias("text"))


def legend_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return cht.legend_labels(matrix(spark, data_dir), settings(spark))


# Charts.


def chart_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return cht.chart_members(matrix(spark, data_dir), settings(spark))


def _chart_table(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """A chart table written to the charts folder and read back."""
    return spark.read.schema(rows.schema).parquet(sinks.write_table(rows, _state_dir(spark, "charts", data_dir), name))


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart_table(spark, data_dir, "chart_points", cht.chart_points(matrix(spark, data_dir), settings(spark)))


def chart_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart_table(spark, data_dir, "chart_legend", cht.chart_legend(matrix(spark, data_dir), settings(spark)))


def chart_style(spark: SparkSession, data_dir: str) -> DataFrame:
    charts: tuple[Chart, ...] = tuple(settings(spark).charts) + (STACKED_CHART,)
    return cht.chart_style(matrix(spark, data_dir), settings(spark), charts)


def stack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return cht.stack_series(matrix(spark, data_dir), STACKED_CHART, settings(spark))


def axis_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return cht.axis_scale(cht.chart_points(matrix(spark, data_dir), settings(spark)))


def time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return cht.time_axis(cht.chart_points(matrix(spark, data_dir), settings(spark)), settings(spark))


def chart_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cht.chart_axes(cht.chart_points(matrix(spark, data_dir), settings(spark)), settings(spark))


# Reports.


def version_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.breakdown(cleaned(spark, data_dir), "os_version", settings(spark))


def arch_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.breakdown(cleaned(spark, data_dir), "os_arch", settings(spark))


def device_age_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.breakdown(cleaned(spark, data_dir), "sys_age", settings(spark))


def release_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.breakdown_share(cleaned(spark, data_dir), "os_version", settings(spark))


def release_takeover_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.release_takeover(cleaned(spark, data_dir), settings(spark))


def release_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.release_decay(cleaned(spark, data_dir), settings(spark))


def arch_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.breakdown_share(cleaned(spark, data_dir), "os_arch", settings(spark))


def repo_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.repo_tag_summary(cleaned(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.cleaning_audit(checkins(spark, data_dir), settings(spark))


def unmatched_os_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.unmatched_os_names(cleaned(spark, data_dir), settings(spark))


def variant_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.variant_case_conflicts(cleaned(spark, data_dir), settings(spark))


def weekly_total_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.weekly_total_hits(cleaned(spark, data_dir), settings(spark))


def os_name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.os_name_directory(checkins(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.duplicate_rows_report(checkins(spark, data_dir))


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.missing_weeks(cleaned(spark, data_dir), settings(spark))


def series_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.series_peaks(matrix(spark, data_dir), settings(spark))


def series_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.series_first_seen(matrix(spark, data_dir), settings(spark))


def group_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.group_weekly_totals(matrix(spark, data_dir), settings(spark))


def release_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.release_retention(checkins(spark, data_dir), settings(spark))


def suspect_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.suspect_weeks(checkins(spark, data_dir), settings(spark))


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.growth_drivers(cleaned(spark, data_dir), weekly_growth(spark, data_dir), settings(spark))


def drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.drilldown_totals(cleaned(spark, data_dir), settings(spark))


def misspelling_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return misspellings.misspelling_losses(cleaned(spark, data_dir), settings(spark))


def matrix_of_any_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly matrix over all weeks, not only those of the reporting window."""
    config = settings(spark)
    return settled(matrix_plan(trends.clean_of_any_age(checkins(spark, data_dir), config), config))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.level_shifts(matrix_of_any_age(spark, data_dir), settings(spark))


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.series_forecast(matrix_of_any_age(spark, data_dir), settings(spark))


def monthly_system_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_system_ranking(checkins(spark, data_dir), settings(spark))


# Delivered extract files.


def checkin_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "checkin_files"))


def checkin_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "checkin_lines"))


def _judged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows of counted files and the per-file verdicts."""
    return ext.judge_checkin_files(checkin_files(spark, data_dir), checkin_lines(spark, data_dir))


def _loaded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    files = checkin_files(spark, data_dir)
    loaded, rejected = ext.load_checkin_files(files, checkin_lines(spark, data_dir))
    return files, loaded, rejected


def load_checkin_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a stored check-in table and return its rows."""
    loaded, verdicts = _judged(spark, data_dir)
    state = _state_dir(spark, "load_checkin_files", data_dir)
    cstore.store_loaded_rows(loaded, verdicts, os.path.join(state, "checkins"))
    cstore.store_quarantine(verdicts, os.path.join(state, "quarantine"))
    return cstore.read_stored_rows(spark, os.path.join(state, "checkins"))


def rejected_checkin_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the rejected files in a stored quarantine table and return it."""
    _, verdicts = _judged(spark, data_dir)
    path = os.path.join(_state_dir(spark, "rejected_checkin_files", data_dir), "quarantine")
    cstore.store_quarantine(verdicts, path)
    return cstore.read_quarantine(spark, path)


def current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into a stored current-totals table and return it."""
    files = checkin_files(spark, data_dir)
    loaded, verdicts = _judged(spark, data_dir)
    path = os.path.join(_state_dir(spark, "current_totals", data_dir), "current")
    dlv.merge_current_totals(path, files, ext.loaded_with_files(loaded, files), ext.counted_files(verdicts))
    return dlv.stored_current(spark, path).select(*xstream.CURRENT_COLUMNS)


def key_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    files, loaded, _ = _loaded(spark, data_dir)
    return dlv.key_revision_history(ext.loaded_with_files(loaded, files))


def refresh_weeks_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the delivered weeks in a stored check-in table, partitioned by week, and return it."""
    files, loaded, _ = _loaded(spark, data_dir)
    return _refreshed(spark, data_dir, "refresh_weeks_from_files", ext.loaded_with_files(loaded, files))


def _refreshed(spark: SparkSession, data_dir: str, job: str, delivered: DataFrame) -> DataFrame:
    """The job's stored copy of the check-in table, with the delivered weeks replaced. A changed table gets a new copy."""
    files = spark.read.parquet(table_path(data_dir, "weekly_checkins")).select("_metadata.file_path", "_metadata.file_modification_time")
    version = files.distinct().agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    state = os.path.join(_state_dir(spark, job, data_dir), f"checkins-{version}")
    return dlv.refresh_stored_weeks(os.path.join(state, "table"), os.path.join(state, "covered"), checkins(spark, data_dir), settled(delivered))


def refresh_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the check-in table from the delivered files, publish its report and return what changed."""
    files = checkin_files(spark, data_dir)
    loaded, verdicts = _judged(spark, data_dir)
    state = _state_dir(spark, "refresh_and_publish", data_dir)
    cstore.store_quarantine(verdicts, os.path.join(state, "quarantine"))
    refreshed = _refreshed(spark, data_dir, "refresh_and_publish", ext.loaded_with_files(loaded, files))
    return daily.refresh_and_publish(checkins(spark, data_dir), refreshed, os.path.join(state, "output"), settings(spark))


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What refreshing the delivered weeks would change in the check-in table."""
    files, loaded, _ = _loaded(spark, data_dir)
    return dlv.refresh_changes(checkins(spark, data_dir), settled(ext.loaded_with_files(loaded, files)))


def totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    files = checkin_files(spark, data_dir)
    rows, verdicts = ext.accepted_rows(files, checkin_lines(spark, data_dir))
    return dlv.totals_as_known(ext.loaded_with_files(rows, files), verdicts.where("reason IS NULL"))


def settled_totals_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.settled_totals_estimate(totals_as_known(spark, data_dir))


def matrix_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the matrix changes of every delivery day in a feed, and return the feed."""
    files = checkin_files(spark, data_dir)
    rows, verdicts = ext.accepted_rows(files, checkin_lines(spark, data_dir))
    rows, accepted = ext.loaded_with_files(rows, files), verdicts.where("reason IS NULL")
    changes = dlv.matrix_changes(checkins(spark, data_dir), rows, accepted, settings(spark))
    return dlv.store_feed(os.path.join(_state_dir(spark, "matrix_change_feed", data_dir), "feed"), changes)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.delivery_lateness(checkin_files(spark, data_dir))


# Streaming jobs. Each keeps its checkpoint and stored tables in a folder of its
# own under the session's work folder, keyed by the data folder, so that running
# a job again resumes its stream instead of starting over.


def _state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    return work_dir(spark, job, digest)


def _stream_source(data_dir: str, name: str) -> str:
    # A one-character class turns the table path into a glob, which a file
    # stream accepts whether the table is one file or a folder of files.
    return os.path.join(data_dir, f"{name}.parque[t]")


def weekly_matrix_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = mstream.run_weekly_matrix_stream(
        spark, _stream_source(data_dir, "weekly_checkins"), _state_dir(spark, "weekly_matrix_stream", data_dir), settings(spark)
    )
    return mstream.read_stream_matrix(spark, path, settings(spark))


def silence_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _state_dir(spark, "silence_alerts_stream", data_dir)
    return silence_stream.run_silence_stream(spark, _stream_source(data_dir, "weekly_checkins"), state, settings(spark))


def stream_load_checkin_files(spark: SparkSession, data_dir: str) -> DataFrame:
    store = xstream.run_extract_stream(
        spark,
        _stream_source(data_dir, "checkin_files"),
        _stream_source(data_dir, "checkin_lines"),
        _state_dir(spark, "stream_load_checkin_files", data_dir),
    )
    return xstream.read_loaded(spark, store)


def current_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = xstream.run_extract_stream(
        spark,
        _stream_source(data_dir, "checkin_files"),
        _stream_source(data_dir, "checkin_lines"),
        _state_dir(spark, "current_totals_stream", data_dir),
        with_current_totals=True,
    )
    return xstream.read_current(spark, store)


# Written outputs.


def write_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = os.path.join(_state_dir(spark, "write_badges", data_dir), "badge-endpoints")
    return sinks.write_badges(_badges(spark, data_dir), folder)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    output_dir = os.path.join(_state_dir(spark, "daily_report", data_dir), "output")
    return daily.daily_report(checkins(spark, data_dir), output_dir, settings(spark))
