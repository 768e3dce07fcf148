"""Continuous ingestion of delivered extract files.

Manifest rows (``checkin_files``) and text lines (``checkin_lines``) arrive as
two file streams, in any order: a file's lines may come before or after its
manifest row, and deliveries of one file name may arrive out of order. Both
streams are unioned into one query whose ``foreachBatch`` does this:

1. **Stage** the batch's lines and manifest rows, with an index of the files
   whose lines the batch holds.
2. **Parse and judge** every file of the batch whose manifest row is present,
   over all of its staged lines, with the same rules as the batch loader. Its
   rows are written once, with their fault codes, and its verdict is taken from
   them. A file whose lines are still arriving is judged again when more come;
   its latest judgment holds, and the rows that belong to that one.
3. Optionally add the judged files' **sums per key** and rebuild the current
   totals of the weeks that those files, or other deliveries of their names,
   hold.

Everything but the current totals goes to folders that carry the batch's id. A
replayed batch overwrites its own folders and reads no later ones, and no batch
rewrites what another one wrote, so a stop at any point loses nothing. Which
deliveries count is decided when the tables are read. The current totals are
derived from the sums alone, week by week, and a replay derives them again.

A batch's work follows the files it brings and, for the totals, their weeks.
The logs read whole hold a few short rows per delivery.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicetrends.plans.deliveries import key_file_totals, newest_per_key
from devicetrends.session import settled
from devicetrends.sources.checkins import CHECKIN_SCHEMA, KEY_COLUMNS
from devicetrends.sources.extracts import LOADED_COLUMNS, counted_files, file_verdicts, parsed_lines
from devicetrends.streaming.matrix_stream import ANY_AGE

MANIFEST = "file_id bigint, file_name string, extract_day date, delivered_at timestamp, declared_lines int"
LINES = "file_id bigint, line_no int, line string"
CHECKIN = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CHECKIN_SCHEMA.fields)
KEYS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CHECKIN_SCHEMA.fields if f.name != "hits")
#: The tables under the stream's folder.
TABLES = {
    "staged_files": f"{MANIFEST}, batch int",
    "staged_lines": f"{LINES}, batch int",
    "line_index": "file_id bigint, batch int",
    "rows": f"file_id bigint, line_no int, {CHECKIN}, fault_code int, batch int",
    "verdicts": f"{MANIFEST}, reason string, batch int",
    "key_sums": f"{KEYS}, extract_day date, delivered_at timestamp, file_id bigint, hits bigint, batch int",
    "current": f"{KEYS}, hits bigint, file_id bigint, extract_day date",
}
CURRENT_COLUMNS = KEY_COLUMNS + ("hits", "file_id", "extract_day")


@dataclass(frozen=True)
class ExtractStore:
    """Folders of the stream's state and results under one root."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A stored table, or an empty one when nothing is stored yet."""
        try:
            return spark.read.schema(TABLES[name]).parquet(self.path(name))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return spark.createDataFrame([], TABLES[name])

    def write(self, df: DataFrame, name: str, batch: int, *partitions: str) -> None:
        """Replace what a batch wrote to a table."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions).parquet(
            self.path(f"{name}/batch={batch}")
        )


def _judgments(verdicts: DataFrame) -> DataFrame:
    """The latest verdict of every file, with the batch that gave it."""
    newest = F.max_by(F.struct(*verdicts.columns), F.col("batch"))
    return verdicts.groupBy("file_id").agg(newest.alias("v")).select("v.*")


def _counted(verdicts: DataFrame) -> DataFrame:
    """The files that count, with the batch whose rows are theirs."""
    latest = _judgments(verdicts)
    return counted_files(latest).join(latest.select("file_id", "batch"), "file_id")


def process_batch(
    spark: SparkSession, store: ExtractStore, batch: DataFrame, epoch_id: int, with_current_totals: bool
) -> None:
    """Stage one micro-batch, judge its files and bring the current totals up to date."""

    def until_now(name: str) -> DataFrame:
        return store.read(spark, name).where(F.col("batch") <= epoch_id)

    for kind, name, columns in (("line", "staged_lines", LINES), ("file", "staged_files", MANIFEST)):
        names = [c.split()[0] for c in columns.split(", ")]
        store.write(batch.where(F.col("kind") == kind).select(*names), name, epoch_id)
    here = F.col("batch") == epoch_id
    lines_here = until_now("staged_lines").where(here).select("file_id").distinct()
    store.write(lines_here, "line_index", epoch_id)

    touched = lines_here.union(until_now("staged_files").where(here).select("file_id")).distinct()
    judged = settled(until_now("staged_files").drop("batch").join(touched, "file_id", "left_semi"))
    # The batches that hold their lines: a short list, as a file's lines arrive together or nearly so.
    holding = until_now("line_index").join(judged.select("file_id"), "file_id", "left_semi").select("batch").distinct()
    lines = until_now("staged_lines").where(F.col("batch").isin([r.batch for r in holding.collect()]))
    rows, headers = parsed_lines(lines.drop("batch").join(judged.select("file_id"), "file_id", "left_semi"))
    store.write(rows, "rows", epoch_id)
    store.write(file_verdicts(judged, until_now("rows").where(here), headers), "verdicts", epoch_id)
    if with_current_totals:
        _refresh_current(spark, store, epoch_id, judged)


def _refresh_current(spark: SparkSession, store: ExtractStore, epoch_id: int, judged: DataFrame) -> None:
    """Add the judged files' sums per key and rebuild the current totals of the weeks they concern."""
    rows = store.read(spark, "rows").where(F.col("batch") == epoch_id)
    accepted = store.read(spark, "verdicts").where((F.col("batch") == epoch_id) & F.col("reason").isNull())
    attributes = accepted.select("file_id", "extract_day", "delivered_at")
    store.write(key_file_totals(rows.join(attributes, "file_id")), "key_sums", epoch_id, "week_end")

    # Deliveries of the same names may gain or lose their place, also in weeks that this batch doesn't hold.
    verdicts = store.read(spark, "verdicts").where(F.col("batch") <= epoch_id)
    rivals = verdicts.join(judged.select("file_name"), "file_name", "left_semi").select("file_id").distinct()
    sums = store.read(spark, "key_sums").where(F.col("batch") <= epoch_id)
    # The weeks are a short list: an extract spans three.
    weeks = [r.week_end for r in sums.join(rivals, "file_id", "left_semi").select("week_end").distinct().collect()]
    if not weeks:
        return
    concerned = F.col("week_end").isin([w for w in weeks if w]) | (F.col("week_end").isNull() & F.lit(None in weeks))
    counted = _counted(verdicts).select("file_id", "batch")
    totals = newest_per_key(sums.where(concerned).join(counted, ["file_id", "batch"], "left_semi"))
    # A marker row, with a null file_id, replaces a week even when nothing is left of it.
    markers = spark.createDataFrame([(w,) for w in weeks], "week_end date")
    (
        totals.select(*CURRENT_COLUMNS)
        .unionByName(markers, allowMissingColumns=True)
        .hint("rebalance", "week_end")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_end")
        .parquet(store.path("current"))
    )


def _sources(spark: SparkSession, files_source: str, lines_source: str, max_files_per_trigger: int | None) -> DataFrame:
    def stream(source: str, declared: str) -> DataFrame:
        schema = T.StructType.fromDDL(declared)
        try:
            found = spark.read.parquet(source).schema
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            # Nothing delivered yet: expect the declared columns.
            found = schema
        reader = spark.readStream.schema(found).option("maxFileAge", ANY_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    files = stream(files_source, MANIFEST).withColumn("kind", F.lit("file"))
    lines = stream(lines_source, LINES).withColumn("kind", F.lit("line"))
    return files.unionByName(lines, allowMissingColumns=True)


def run_extract_stream(
    spark: SparkSession,
    files_source: str,
    lines_source: str,
    state_dir: str,
    with_current_totals: bool = False,
    max_files_per_trigger: int | None = None,
) -> ExtractStore:
    """Ingest every file available in both sources; resumable from ``state_dir``."""
    store = ExtractStore(state_dir)
    query = (
        _sources(spark, files_source, lines_source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, epoch: process_batch(spark, store, batch, epoch, with_current_totals))
        .option("checkpointLocation", store.path("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def read_loaded(spark: SparkSession, store: ExtractStore) -> DataFrame:
    """Check-in rows of the files that count."""
    counted = _counted(store.read(spark, "verdicts")).select("file_id", "batch")
    return store.read(spark, "rows").join(counted, ["file_id", "batch"], "left_semi").select(*LOADED_COLUMNS)


def read_quarantine(spark: SparkSession, store: ExtractStore) -> DataFrame:
    """Rejected files with their reason: the latest verdict of each file that failed."""
    rejected = _judgments(store.read(spark, "verdicts")).where(F.col("reason").isNotNull())
    return rejected.select("file_id", "file_name", "delivered_at", "reason")


def read_current(spark: SparkSession, store: ExtractStore) -> DataFrame:
    """The stored current totals."""
    return store.read(spark, "current").where(F.col("file_id").isNotNull()).select(*CURRENT_COLUMNS)
