"""Helpers shared by the corpus operators: tables by name and blank characters."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devicetrends.session import settled

BLANKS = " \t\n\x0b\x0c\r"
TEXTS = 500
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose texts Python gets in batches of ``TEXTS`` rows from now on in this session.

    Spark's own default of 10,000 rows suits numbers. Of whole texts, such a
    batch takes tens of megabytes or more, several times over, in every task.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS)
    return docs


def numbered_in(rows: DataFrame, numbers: DataFrame, number_col: str = "row") -> DataFrame:
    """The ``rows`` whose number is in ``numbers``, a table with one column of integers.

    Sixty-four neighbouring numbers share one entry of bits. A list of millions
    is then short enough for Spark to send to every task, and rows that hold
    whole texts stay where they are instead of being shuffled. Spark still
    shuffles them if even the bits are too many for that.
    """
    listed = numbers.toDF("number").select(F.shiftright("number", 6).alias("entry"), F.expr("int(number & 63)").alias("bit"))
    marks = settled(listed.groupBy("entry").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    number = rows[number_col]
    marked = (F.shiftright(number, 6) == marks.entry) & (F.getbit(marks.bits, number.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return rows.join(marks, marked, "left_semi")


def without_blanks(text: Column) -> Column:
    """The text with every ASCII blank deleted; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text
