"""The weekly matrix maintained by Structured Streaming.

Check-in rows arrive as files in any order and any number of batches. The
cleaning rules are per-row filters, and the matrix is a streaming
``groupBy('week_end')`` with the same conditional sums as the batch plan.
There is no watermark: a row for an old week is never dropped, however late,
and its week's aggregate is simply updated. The state holds one row per week
of the reporting window, so it stays small whatever the input volume.

Each micro-batch emits the complete matrix (one row per week) and
``foreachBatch`` overwrites the stored matrix table with it. Replaying a batch
after a failure rewrites the same content, and the checkpoint makes a
restarted query continue where it stopped without counting a file twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from devicetrends.config import DEFAULT_CONFIG, ReportConfig
from devicetrends.plans.cleaning import clean_checkins
from devicetrends.plans.matrix import series_columns, weekly_matrix
from devicetrends.sources.checkins import CHECKIN_SCHEMA, bind_checkins

# Files are read however old they are; by default a stream skips those dated
# over a week before the newest.
ANY_AGE = "36500d"


def checkin_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of check-in rows from Parquet files under ``source`` (a folder or glob).

    The schema is taken from the files present at start (the declared one when
    there are none yet) and checked like a batch read: required columns are
    bound by name.
    """
    try:
        schema = spark.read.parquet(source).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        # Nothing delivered yet: expect the declared columns.
        schema = CHECKIN_SCHEMA
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return bind_checkins(reader.parquet(source))


def run_weekly_matrix_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> str:
    """Process every file available under ``source`` and return the matrix table path.

    ``state_dir`` holds the checkpoint and the stored matrix; running again
    with the same folder resumes from the checkpoint.
    """
    matrix_path = os.path.join(state_dir, "matrix")
    stream = weekly_matrix(clean_checkins(checkin_stream(spark, source, max_files_per_trigger), config), config)

    def store(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(matrix_path)

    query = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return matrix_path


def read_stream_matrix(spark: SparkSession, matrix_path: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stored matrix, or an empty matrix when no batch has been stored yet."""
    columns = ["week_end", *series_columns(config)]
    schema = "week_end date, " + ", ".join(f"`{c}` bigint" for c in columns[1:])
    try:
        return spark.read.parquet(matrix_path).select(*columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
