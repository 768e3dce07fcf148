"""Binding Parquet input by column name, with type checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from devicetrends.sources.checkins import CHECKIN_COLUMNS, CheckinSchemaError, read_totals

# Invented rows for the test.
ROWS = [
    ("fedora-42", "2025-08-31", "Bazzite", "120", "2025-08-25", "x86_64", "42", "generic", "1", "x86_64", "extra"),
    ("epel-10", "2025-08-31", "Other", None, "2025-08-25", "x86_64", "10", None, "-1", "x86_64", "extra"),
]
SHUFFLED = "repo_tag string, week_end string, os_name string, hits string, week_start string, os_arch string, " \
           "os_version string, os_variant string, sys_age string, repo_arch string, note string"


def test_columns_bound_by_name_and_text_parsed(spark, scratch):
    path = os.path.join(scratch, "shuffled.parquet")
    spark.createDataFrame(ROWS, SHUFFLED).write.parquet(path)
    df = read_totals(spark, path)
    assert df.columns == list(CHECKIN_COLUMNS)
    got = sorted(df.collect(), key=lambda r: r.os_name)
    assert got[0].hits == 120 and got[0].week_end == dt.date(2025, 8, 31)
    assert got[1].hits is None and got[1].os_variant is None


def test_unreadable_value_fails_the_job(spark, scratch):
    path = os.path.join(scratch, "bad.parquet")
    bad = [ROWS[0][:3] + ("12.5",) + ROWS[0][4:]]
    spark.createDataFrame(bad, SHUFFLED).write.parquet(path)
    with pytest.raises(Exception):
        read_totals(spark, path).collect()


def test_missing_or_mistyped_column_is_rejected(spark, scratch):
    path = os.path.join(scratch, "nohits.parquet")
    spark.createDataFrame(ROWS, SHUFFLED).drop("hits").write.parquet(path)
    with pytest.raises(CheckinSchemaError):
        read_totals(spark, path)
    typed = os.path.join(scratch, "boolhits.parquet")
    spark.createDataFrame(ROWS, SHUFFLED).withColumn("hits", F.lit(True)).write.parquet(typed)
    with pytest.raises(CheckinSchemaError):
        read_totals(spark, typed)


def test_narrow_integers_widen(spark, scratch):
    path = os.path.join(scratch, "int.parquet")
    spark.createDataFrame(ROWS, SHUFFLED).withColumn("hits", F.col("hits").cast("int")).write.parquet(path)
    assert read_totals(spark, path).schema["hits"].dataType.simpleString() == "bigint"
