"""Stored tables fed by the extract loader: loaded check-in rows and quarantine.

Both tables are partitioned by ``extract_day`` (deliveries of one file name
share it) and written with dynamic partition overwrite, so a run rewrites only
the days of the deliveries it brings, each holding that day's few files:

* **loaded rows**: for every file name, the rows of its latest good delivery.
  A name's new counted delivery replaces the stored one only when it was
  delivered later (ties: larger file_id), so a re-delivery replaces, never
  adds to, the earlier one, and an older delivery arriving in a later run
  changes nothing. A stored delivery that a later run rejects loses its rows.
* **quarantine**: rejected deliveries with their reason. A file judged again
  takes its new verdict; rejected files judged earlier stay listed.

The days a run touches are a calendar-bounded list, collected so that the
stored tables are read with partition pruning. Rewritten days carry a marker
row (null ``file_id``) so that a day left empty is still replaced; readers
drop marker rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devicetrends.session import settled
from devicetrends.sources.checkins import CHECKIN_SCHEMA
from devicetrends.sources.extracts import LOADED_COLUMNS, counted_files

QUARANTINE_COLUMNS = ("file_id", "file_name", "delivered_at", "reason")


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return None


def _on_days(days: list) -> Column:
    known = [d for d in days if d is not None]
    cond = F.coalesce(F.col("extract_day").isin(known), F.lit(False)) if known else F.lit(False)
    return cond | F.col("extract_day").isNull() if len(known) < len(days) else cond


def _write_days(rows: DataFrame, days: list, path: str) -> None:
    """Replace the given extract days of a stored table with ``rows`` plus day markers."""
    spark = rows.sparkSession
    markers = spark.createDataFrame([(d,) for d in days], "extract_day date")
    for f in rows.schema.fields:
        if f.name != "extract_day":
            markers = markers.withColumn(f.name, F.lit(None).cast(f.dataType))
    (
        rows.unionByName(markers.select(*rows.columns))
        .hint("rebalance", "extract_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract_day")
        .parquet(path)
    )


def store_loaded_rows(loaded: DataFrame, verdicts: DataFrame, path: str) -> None:
    """Upsert the counted deliveries' rows into the stored check-in table.

    ``loaded`` holds the rows of this run's counted files and ``verdicts`` the
    run's file verdicts (manifest columns plus reason).
    """
    columns = ["file_name", "file_id", "delivered_at", "extract_day"]
    spark = loaded.sparkSession
    counted = settled(counted_files(verdicts).select(*columns))
    rows = loaded.join(counted, "file_id").select(*LOADED_COLUMNS, "file_name", "delivered_at", "extract_day")
    stored = _stored(spark, path)
    if stored is None:
        _write_days(rows, [r[0] for r in counted.select("extract_day").distinct().collect()], path)
        return
    stored = stored.where(F.col("file_id").isNotNull())
    previous = settled(stored.join(verdicts.select("file_name"), "file_name", "left_semi").select(*columns).distinct())
    # A stored file that was judged again counts by its new verdict only.
    rivals = counted.unionByName(previous.join(verdicts.select("file_id"), "file_id", "left_anti"))
    newest = F.max_by("file_id", F.struct("delivered_at", "file_id")).alias("file_id")
    winners = rivals.groupBy("file_name").agg(newest).select("file_id")
    fresh = counted.join(winners, "file_id", "left_semi")
    gone = previous.join(winners, "file_id", "left_anti")
    changed = settled(fresh.unionByName(gone).unionByName(previous.join(fresh, "file_id", "left_semi")))
    days = [r[0] for r in changed.select("extract_day").distinct().collect()]
    if not days:
        return
    # Other names of the rewritten days keep their stored rows.
    kept = stored.where(_on_days(days)).join(changed.select("file_name"), "file_name", "left_anti")
    _write_days(rows.join(fresh, "file_id", "left_semi").unionByName(kept.select(*rows.columns)), days, path)


def read_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored check-in rows (file_id, line_no and the ten check-in columns)."""
    table = _stored(spark, path)
    if table is None:
        schema = "file_id bigint, line_no int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CHECKIN_SCHEMA.fields)
        return spark.createDataFrame([], schema)
    return table.where(F.col("file_id").isNotNull()).select(*LOADED_COLUMNS)


def store_quarantine(verdicts: DataFrame, path: str) -> None:
    """Record this run's rejected deliveries; files judged again take their new verdict."""
    spark = verdicts.sparkSession
    days = [r[0] for r in verdicts.select("extract_day").distinct().collect()]
    if not days:
        return
    rows = verdicts.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS, "extract_day")
    stored = _stored(spark, path)
    if stored is not None:
        earlier = (
            stored.where(_on_days(days) & F.col("file_id").isNotNull())
            .join(verdicts.select("file_id"), "file_id", "left_anti")
            .select(*QUARANTINE_COLUMNS, "extract_day")
        )
        rows = rows.unionByName(earlier)
    _write_days(rows, days, path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The stored quarantine (file_id, file_name, delivered_at, reason)."""
    table = _stored(spark, path)
    if table is None:
        return spark.createDataFrame([], "file_id bigint, file_name string, delivered_at timestamp, reason string")
    return table.where(F.col("file_id").isNotNull()).select(*QUARANTINE_COLUMNS)
