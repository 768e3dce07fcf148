"""Reports on releases and growth, with answers worked out by hand."""

import datetime as dt

from devicetrends.plans.trends import clean_of_any_age, growth_drivers, release_retention

SCHEMA = "week_end date, os_name string, os_version string, os_arch string, hits bigint, sys_age string"


def checkins(spark, rows):
    """Invented check-ins of release repositories."""
    return spark.createDataFrame([(*r, "1") if len(r) == 5 else r for r in rows], SCHEMA).selectExpr(
        "*", "cast(null as string) AS os_variant", "'fedora-42' AS repo_tag"
    )


def test_release_retention(spark):
    first, second, third, fourth = (dt.date(2025, 1, 5) + dt.timedelta(d) for d in (0, 7, 14, 98))
    rows = [
        # Release 42 passes 41 in the third week; 84 days later, 25 of its 100 devices are left.
        (first, "Bluefin", "41", "a", 60), (first, "Bluefin", "41", "b", 40), (first, "Bluefin", "rawhide", "a", 999),
        (second, "Bluefin", "41", "a", 90), (second, "Bluefin", "42", "a", 50), (second, "Bluefin", "42", "a", 900, "-1"),
        (third, "Bluefin", "41", "a", 60), (third, "Bluefin", "42", "a", 80), (third, "Bluefin", "42", "a", None),
        (fourth, "Bluefin", "41", "a", 25), (fourth, "Bluefin", "42", "a", 120),
        # Ahead from the first week on: nobody saw the passing.
        (first, "Bazzite", "9", "a", 10), (first, "Bazzite", "10", "a", 20),
        # Nothing is known of the day 84 days after the second week.
        (first, "Aurora", "41", "a", 8), (second, "Aurora", "44", "a", 1),
    ]
    found = {(r.series, r.release): tuple(r)[2:] for r in release_retention(checkins(spark, rows)).collect()}
    assert found == {
        ("Bluefin", 41): (42, 100, third, 25, 0.25),
        ("Bluefin", 42): (None, 120, None, None, None),
        ("Bazzite", 9): (10, 10, None, None, None),
        ("Bazzite", 10): (None, 20, None, None, None),
        ("Aurora", 41): (44, 8, second, None, None),
        ("Aurora", 44): (None, 1, None, None, None),
    }


def test_growth_drivers(spark):
    before, now = dt.date(2025, 3, 2), dt.date(2025, 3, 16)
    rows = [
        (before, "Bluefin", "41", "x86_64", 100), (before, "Bluefin", "42", "x86_64", 10), (before, "Bluefin", "40", "x86_64", 40),
        (now, "Bluefin", "41", "x86_64", 60), (now, "Bluefin", "42", "x86_64", 50), (now, "Bluefin", "42", "aarch64", 20),
        (now, "Bluefin", None, "x86_64", 5), (now, "Bluefin", None, "x86_64", None), (now, "Haiku", "42", "x86_64", 7),
    ]
    growth = spark.createDataFrame([("Bluefin", now, before)], "series string, week_end date, prev_week_end date")
    found = growth_drivers(clean_of_any_age(checkins(spark, rows)), growth).collect()
    assert {(r.series, r.week_end) for r in found} == {("Bluefin", now)}
    assert {(r.dimension, r.value): (r.prev_hits, r.hits, r.change, r.driver_rank) for r in found} == {
        ("os_version", "42"): (10, 70, 60, 1),
        ("os_version", "41"): (100, 60, -40, 2),
        ("os_version", "40"): (40, 0, -40, 2),
        ("os_version", None): (0, 5, 5, 4),
        ("os_arch", "x86_64"): (150, 115, -35, 1),
        ("os_arch", "aarch64"): (0, 20, 20, 2),
        ("os_variant", None): (150, 135, -15, 1),
        ("sys_age", "1"): (150, 135, -15, 1),
    }
