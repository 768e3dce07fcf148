"""SQL statements of the default-configuration jobs, for checking them with DuckDB.

Each statement reads views named after the tables (``weekly_checkins``,
``checkin_files``) and returns what the job of the same name returns. Jobs
whose result has an open order (rankings with ties) or that keep state
(streams, writers) have no statement.
"""

from __future__ import annotations

from devicetrends.operators import aggregate, filters, reshape, windows
from devicetrends.plans import badges, cleaning, deliveries, drilldown, matrix, misspellings, reports, trends
from devicetrends.streaming import silence_stream


def duckdb_statements() -> dict[str, str]:
    """Job name to DuckDB SQL."""
    return {
        "read_totals": filters.READ_TOTALS_SQL,
        "drop_sentinel_age": filters.DROP_SENTINEL_AGE_SQL,
        "drop_bad_weeks": filters.DROP_BAD_WEEKS_SQL,
        "trailing_months": filters.TRAILING_MONTHS_SQL,
        "release_repos": filters.RELEASE_REPOS_SQL,
        "filter_names": filters.FILTER_NAMES_SQL,
        "filter_variants": filters.FILTER_VARIANTS_SQL,
        "clean_checkins": cleaning.CLEAN_CHECKINS_SQL,
        "latest_week": cleaning.LATEST_WEEK_SQL,
        "week_spine": aggregate.WEEK_SPINE_SQL,
        "hits_by_name": aggregate.HITS_BY_NAME_SQL,
        "hits_by_variant": aggregate.HITS_BY_VARIANT_SQL,
        "hits_by_alias": aggregate.HITS_BY_ALIAS_SQL,
        "alias_transition": aggregate.ALIAS_TRANSITION_SQL,
        "weekly_matrix": matrix.WEEKLY_MATRIX_SQL,
        "weekly_matrix_folded_case": matrix.WEEKLY_MATRIX_FOLDED_CASE_SQL,
        "pivot_series": reshape.PIVOT_SERIES_SQL,
        "rename_series": reshape.RENAME_SERIES_SQL,
        "align_on_weeks": reshape.ALIGN_ON_WEEKS_SQL,
        "unpivot_series": reshape.UNPIVOT_SERIES_SQL,
        "drop_missing": reshape.DROP_MISSING_SQL,
        "union_groups": reshape.UNION_GROUPS_SQL,
        "select_series": reshape.SELECT_SERIES_SQL,
        "latest_row": reshape.LATEST_ROW_SQL,
        "sort_by_week": reshape.SORT_BY_WEEK_SQL,
        "last_known_value": windows.LAST_KNOWN_VALUE_SQL,
        "weekly_growth": windows.WEEKLY_GROWTH_SQL,
        "moving_average_4w": windows.MOVING_AVERAGE_4W_SQL,
        "series_share": windows.SERIES_SHARE_SQL,
        "compact_count": badges.COMPACT_COUNT_SQL,
        "badges": badges.BADGES_SQL,
        "badge_payload": badges.BADGE_PAYLOAD_SQL,
        "badge_history": badges.BADGE_HISTORY_SQL,
        "project_totals": badges.PROJECT_TOTALS_SQL,
        "version_breakdown": reports.VERSION_BREAKDOWN_SQL,
        "arch_breakdown": reports.ARCH_BREAKDOWN_SQL,
        "device_age_breakdown": reports.DEVICE_AGE_BREAKDOWN_SQL,
        "release_adoption": reports.RELEASE_ADOPTION_SQL,
        "release_takeover_weeks": reports.RELEASE_TAKEOVER_SQL,
        "release_decay": reports.RELEASE_DECAY_SQL,
        "arch_share": reports.ARCH_SHARE_SQL,
        "repo_tag_summary": reports.REPO_TAG_SUMMARY_SQL,
        "cleaning_audit": reports.CLEANING_AUDIT_SQL,
        "unmatched_os_names": reports.UNMATCHED_OS_NAMES_SQL,
        "variant_case_conflicts": reports.VARIANT_CASE_CONFLICTS_SQL,
        "weekly_total_hits": reports.WEEKLY_TOTAL_HITS_SQL,
        "os_name_directory": reports.OS_NAME_DIRECTORY_SQL,
        "duplicate_rows_report": reports.DUPLICATE_ROWS_REPORT_SQL,
        "missing_weeks": reports.MISSING_WEEKS_SQL,
        "group_weekly_totals": reports.GROUP_WEEKLY_TOTALS_SQL,
        "series_first_seen": reports.SERIES_FIRST_SEEN_SQL,
        "series_peaks": reports.SERIES_PEAKS_SQL,
        "release_retention": trends.RELEASE_RETENTION_SQL,
        "suspect_weeks": trends.SUSPECT_WEEKS_SQL,
        "growth_drivers": trends.GROWTH_DRIVERS_SQL,
        "monthly_system_ranking": trends.MONTHLY_SYSTEM_RANKING_SQL,
        "drilldown_totals": drilldown.DRILLDOWN_TOTALS_SQL,
        "misspelling_losses": misspellings.MISSPELLING_LOSSES_SQL,
        "silence_alerts_stream": silence_stream.SILENCES_SQL,
        "delivery_lateness": deliveries.DELIVERY_LATENESS_SQL,
    }
