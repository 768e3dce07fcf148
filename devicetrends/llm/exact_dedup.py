"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Texts are compared without their ASCII blanks. Only a text whose length and
then whose prefix occur at least twice can have an equal, so only those are
hashed whole. Which lengths and prefixes recur is kept in a bit table that
grows with the number of rows, up to a size that every executor can hold. Two
different keys may share a bit, which costs a needless full hash but never
changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicetrends.llm.tables import without_blanks
from devicetrends.session import settled

PREFIX = 64
#: The bit table has about 32 bits or more for each document, in rows of 64 bits, and this many rows at most.
BIT_ROWS = 1 << 21


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Every document with the one of its equals that stays.

    Texts are equal when they are identical after deleting blanks; null counts
    as empty. Of equal texts, the one with the most characters stays, then the
    smallest id, where a null id comes last; of wholly repeated rows, one.
    Returns ``(id, keep_id, group_size, kept)`` and the columns named in
    ``carry``, one row for each input row; other columns are ignored.
    """
    body = without_blanks(F.col(text_col))
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
        body.alias("body"),
        *(F.col(c).alias(f"carry_{i}") for i, c in enumerate(carry)),
    ).withColumn("size", F.octet_length("body"))
    keys = settled(sized.select("size", _prefix().alias("prefix")))
    bit_rows = min(BIT_ROWS, 1 << (keys.count() // 2).bit_length())
    same_size = settled(_recurring(keys, bit_rows, F.col("size")))
    same_start = settled(_recurring(_seen(keys, same_size, bit_rows, F.col("size")), bit_rows, F.col("size"), F.col("prefix")))

    maybe = _seen(sized.withColumn("prefix", _prefix()), same_start, bit_rows, F.col("size"), F.col("prefix"), keep_rest=True)
    rows = settled(
        maybe.select(
            "id", "chars", F.monotonically_increasing_id().alias("row"), *(f"carry_{i}" for i in range(len(carry))),
            F.when(F.col("seen"), F.unhex(F.sha2("body", 256))).alias("digest"),
        )
    )
    best = F.min(F.struct((-F.col("chars")).alias("fewer"), F.col("id").isNull().alias("unnamed"), "id", "row"))
    groups = settled(rows.where("digest is not null").groupBy("digest").agg(F.count("*").alias("n"), best.alias("best")))
    alone = rows.where("digest is null").withColumns(
        {"keep_id": F.col("id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}
    )
    grouped = rows.join(groups, "digest").withColumns(
        {"keep_id": F.col("best.id"), "group_size": F.col("n"), "kept": F.col("row") == F.col("best.row")}
    )
    named = [F.col("id").alias(id_col), "keep_id", "group_size", "kept", *(F.col(f"carry_{i}").alias(c) for i, c in enumerate(carry))]
    return grouped.select(named).union(alone.select(named))


def _prefix() -> Column:
    return F.xxhash64(F.substring("body", 1, PREFIX))


def _place(bit_rows: int, *key: Column) -> tuple[Column, Column]:
    """The row and the bit that stand for a key in the bit table."""
    place = F.xxhash64(*key)
    return F.shiftrightunsigned(place, 6).bitwiseAND(F.lit(bit_rows - 1)), place.bitwiseAND(F.lit(63)).cast("int")


def _recurring(rows: DataFrame, bit_rows: int, *key: Column) -> DataFrame:
    """The bit table of keys that more than one row has."""
    at, bit = _place(bit_rows, *key)
    often = rows.groupBy(at.alias("at"), bit.alias("bit")).agg(F.count("*").alias("n")).where("n > 1")
    return often.groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))


def _seen(rows: DataFrame, table: DataFrame, bit_rows: int, *key: Column, keep_rest: bool = False) -> DataFrame:
    """The rows whose key the table holds, or all rows with that as a flag ``seen``."""
    at, bit = _place(bit_rows, *key)
    # The table has BIT_ROWS rows of 16 bytes at most, whatever the input.
    joined = rows.withColumns({"at": at, "bit": bit}).join(F.broadcast(table), "at", "left")
    joined = joined.withColumn("seen", F.coalesce(F.expr("getbit(bits, bit) = 1"), F.lit(False)))
    return (joined if keep_rest else joined.where("seen")).drop("at", "bit", "bits")
