"""Reading the weekly check-in totals.

The totals table has ten required columns. They are bound by name, whatever
their order, and any column that is missing or cannot be read as its declared
type fails the job instead of silently turning into nulls. Extra columns are
ignored.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicetrends.session import settled

CHECKIN_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("week_end", T.DateType()),
        T.StructField("hits", T.LongType()),
        T.StructField("os_name", T.StringType()),
        T.StructField("os_version", T.StringType()),
        T.StructField("os_variant", T.StringType()),
        T.StructField("os_arch", T.StringType()),
        T.StructField("sys_age", T.StringType()),
        T.StructField("repo_tag", T.StringType()),
        T.StructField("repo_arch", T.StringType()),
    ]
)

CHECKIN_COLUMNS: tuple[str, ...] = tuple(f.name for f in CHECKIN_SCHEMA.fields)

# Stands for an empty field without quotes while CSV is read, so that quoted empty text stays text.
_NO_VALUE = "\x00"

# Lines of CSV files with line breaks in values are looked at in pieces of two to this power.
PIECE_BITS = 8

# How dates and numbers are written in text; a cast alone would also take '2025' for a date.
_WRITTEN_AS = {"date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "bigint": r"\A[+-]?[0-9]+\z"}

# The combination key of a check-in row: every column except the measure.
KEY_COLUMNS: tuple[str, ...] = tuple(c for c in CHECKIN_COLUMNS if c != "hits")

_WIDENS_TO_LONG = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class CheckinSchemaError(ValueError):
    """The input lacks a required column or holds one of an unreadable type."""


def _checked_cast(name: str, source: T.DataType, target: T.DataType) -> Column:
    c = F.col(f"`{name}`")
    if source == target:
        return c
    if isinstance(target, T.LongType) and isinstance(source, _WIDENS_TO_LONG):
        return c.cast(target)
    if isinstance(target, T.StringType) and isinstance(source, T.StringType):
        return c
    if isinstance(source, T.StringType):
        # Text that is present but does not parse stops the job.
        parsed = F.when(c.rlike(_WRITTEN_AS[target.simpleString()]), c.try_cast(target))
        return F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"column {name}: cannot read as {target.simpleString()}: "), c)),
        ).otherwise(parsed).cast(target)
    raise CheckinSchemaError(f"column {name} has type {source.simpleString()}, expected {target.simpleString()}")


def bind_checkins(df: DataFrame) -> DataFrame:
    """Select the ten check-in columns by exact name, typed as declared.

    Raises ``CheckinSchemaError`` when a required column is missing or has a
    type that cannot hold its values; text columns that should be dates or
    integers are parsed, and a value that does not parse fails the job.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name in CHECKIN_COLUMNS if name not in present]
    if missing:
        raise CheckinSchemaError(f"missing required column(s): {', '.join(missing)}")
    return df.select(
        *[_checked_cast(f.name, present[f.name], f.dataType).alias(f.name) for f in CHECKIN_SCHEMA.fields]
    )


def _csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The physical lines under ``path``, with their file, the block they start in and their place in that block."""
    return spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )


def _odd_quotes() -> Column:
    """Whether a line opens or closes a value that holds line breaks."""
    return (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1


def _file_kinds(lines: DataFrame) -> dict[tuple[str, bool], list[str]]:
    """Files by their header line and whether a value of theirs holds a line break; a carriage return stays.

    Only lines that name every column are kept as possible headers. Comparing
    all lines as text would sort them.
    """
    names_all = reduce(Column.__and__, (F.col("value").contains(name) for name in CHECKIN_COLUMNS))
    files = lines.groupBy("file").agg(
        F.min(F.when(F.col("block") == 0, F.col("place"))).alias("first"),
        F.count_if(_odd_quotes()).alias("odd_lines"),
        F.collect_list(F.when((F.col("block") == 0) & names_all, F.struct("place", "value"))).alias("headers"),
    )
    header = F.filter("headers", lambda line: line["place"] == F.col("first"))
    found: dict[tuple[str, bool], list[str]] = {}
    for file, odd_lines, headers in files.select("file", "odd_lines", header).orderBy("file").collect():
        if odd_lines % 2:
            raise CheckinSchemaError(f"{file}: a quoted value never ends")
        if not headers:
            raise CheckinSchemaError(f"{file}: the first line lacks required columns; these are {', '.join(CHECKIN_COLUMNS)}")
        found.setdefault((headers[0].value.removeprefix("\ufeff"), odd_lines > 0), []).append(file)
    return found


def _joined_records(lines: DataFrame) -> DataFrame:
    """The records of CSV files whose values hold line breaks, without the header, each as one text.

    Blocks of a file are read by different tasks, so whether a line starts
    inside a value depends on the quotes before it in the whole file. These are
    counted by short pieces of each block. Where a piece holds no line break,
    its lines are records as they stand; only the lines of other pieces are
    shuffled, put in order and joined.
    """
    keys = ["file", "block", "piece"]
    lines = lines.withColumn("piece", F.shiftright("place", PIECE_BITS))
    in_file = Window.partitionBy("file").orderBy("block", "piece")
    counted = lines.groupBy(*keys).agg(F.count_if(_odd_quotes()).alias("odd_lines")).withColumns({
        "earlier": F.coalesce(F.sum("odd_lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "nth": F.row_number().over(in_file),
    })
    # The first piece holds the header.
    mixed = F.broadcast(counted.where("nth = 1 OR odd_lines > 0 OR earlier % 2 = 1").select(*keys, "earlier", "nth"))
    whole = lines.join(mixed, keys, "left_anti").select("value")

    here = Window.partitionBy(*keys).orderBy("place")
    odd_before = F.coalesce(F.count_if("odd_quotes").over(here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = lines.join(mixed, keys).withColumn("odd_quotes", _odd_quotes())
    placed = placed.withColumns({"odd_before": F.col("earlier") + odd_before, "line": F.row_number().over(here)}).where("nth > 1 OR line > 1")
    inside = F.col("odd_quotes") | (F.col("odd_before") % 2 == 1)
    # The line that opens a value and those up to its end share this number.
    part = placed.where(inside).withColumn("record", F.floor(F.col("odd_before") / 2))
    in_order = F.array_sort(F.collect_list(F.struct("block", "place", "value")))
    joined = part.groupBy("file", "record").agg(F.array_join(F.transform(in_order, lambda x: x["value"]), "\n").alias("value"))
    return whole.union(placed.where(~inside).select("value")).union(joined.select("value"))


def _read_csv(spark: SparkSession, path: str | list[str], empty_is_null: bool = False) -> DataFrame:
    """CSV as common tools write it; each file's columns follow its own header.

    An empty field without quotes is null. With quotes it is empty text, or null
    for a date or a number and, with ``empty_is_null``, for text as well. A row
    with too few or too many fields fails the read. Large files are split over
    tasks, also when values hold line breaks.
    """
    parts = []
    lines = _csv_lines(spark, path)
    for (header, broken), files in _file_kinds(lines).items():
        names = [name.strip() for name in next(csv.reader([header.rstrip("\r")]), [])]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        options = {"mode": "FAILFAST", "escape": '"', "nullValue": _NO_VALUE, "emptyValue": ""}
        if broken:
            records = _joined_records(_csv_lines(spark, files))
            if header.endswith("\r"):
                records = records.select(F.regexp_replace("value", r"\r\z", "").alias("value"))
            record = F.from_csv("value", ", ".join(f"`{n}` string" for n in names), options | {"multiLine": "true", "lineSep": "\n"})
            rows = records.where("value <> ''").select(record.alias("row")).select("row.*")
        else:
            line_end = "\r\n" if header.endswith("\r") else "\n"
            rows = spark.read.schema(schema).options(header=True, columnPruning=False, lineSep=line_end, **options).csv(files)
        unread = {f.name for f in CHECKIN_SCHEMA.fields if empty_is_null or not isinstance(f.dataType, T.StringType)}
        parts.append(bind_checkins(rows.select(*(F.nullif(F.col(f"`{n}`"), F.lit("")).alias(n) if n in unread else F.col(f"`{n}`") for n in names))))
    if not parts:
        raise CheckinSchemaError(f"{path}: no header line")
    return reduce(DataFrame.unionByName, parts)


def read_totals(spark: SparkSession, path: str, fmt: str | None = None, empty_is_null: bool = False) -> DataFrame:
    """Read check-in totals from Parquet (default) or headed CSV files.

    Columns are bound by name; a missing or mistyped required column fails the
    read. One output row per input row: nothing is dropped or changed. In CSV,
    ``empty_is_null`` reads every empty field as null, quoted or not.
    """
    fmt = fmt or ("csv" if path.lower().endswith((".csv", ".csv.gz")) else "parquet")
    if fmt == "csv":
        return _read_csv(spark, path, empty_is_null)
    return bind_checkins(spark.read.format(fmt).load(path))


def import_totals(spark: SparkSession, csv_paths: str | list[str], table_path: str) -> DataFrame:
    """Replace the check-in table stored at ``table_path`` by the rows of CSV files, and return it.

    The table is partitioned by ``week_end``, so that one week is read without
    the others; rows without a week have a partition of their own. All files are
    read and checked before the table is touched: a missing required column, a
    value not of its type or a row with the wrong number of fields fails the
    import and leaves the table as it was. Repeated rows stay repeated.
    """
    # Rows in order share most of their values with the next one, which makes the shuffle by week much smaller.
    rows = settled(_read_csv(spark, csv_paths).sortWithinPartitions("week_end", "os_name", "os_version", "os_variant", "repo_tag", "os_arch", "sys_age"))
    rows.hint("rebalance", "week_end").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "week_end"
    ).parquet(table_path)
    return spark.read.schema(CHECKIN_SCHEMA).parquet(table_path).select(*CHECKIN_COLUMNS)
