"""Writing results: badge documents and report tables.

Badge documents are written as text partitioned by project with dynamic
partition overwrite: writing a project's document replaces only the folder
``project=<key>`` and leaves documents of other projects in place. Tables are
Parquet, overwritten as a whole, so writing again gives the same folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_badges(badges: DataFrame, folder: str) -> DataFrame:
    """Write one JSON document per badge row under ``folder/project=<key>/``.

    Creates the folder when absent, replaces the documents of the projects
    written and keeps all others. Returns (project, document) for the written
    projects, read back from the folder.
    """
    (
        badges.select("project", F.col("payload").alias("value"))
        .repartition("project")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("project")
        .text(folder)
    )
    written = badges.select("project")
    return read_badges(badges.sparkSession, folder).join(written, "project", "left_semi")


def write_badge_files(badges: DataFrame, folder: str) -> None:
    """Write each badge row's document as one plain file, ``folder/<project>.json``.

    A project's earlier file is replaced and other files stay. The folder may be
    in any store that Spark can write. Badges are one row per configured project.
    """
    spark = badges.sparkSession
    for row in badges.select("project", "payload").collect():
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{row.project}.json")
        out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
        try:
            out.write(bytearray(row.payload.encode("utf-8")))
        finally:
            out.close()


def read_badges(spark: SparkSession, folder: str) -> DataFrame:
    """(project, document) of every badge document in the folder; empty when there is none."""
    docs = spark.read.text(folder)
    if "project" not in docs.columns:
        return spark.createDataFrame([], "project string, document string")
    return docs.select("project", F.col("value").alias("document"))


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Overwrite the Parquet table ``folder/name`` and return its path."""
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path
