"""Parsing delivered daily CSV extracts stored as text lines.

A delivered file arrives as a manifest row (``checkin_files``: file_id,
file_name, extract_day, delivered_at, declared_lines) and one row per text
line (``checkin_lines``: file_id, line_no, line). This module turns them into
typed check-in rows and a per-file verdict.

Everything runs as Spark expressions: the CSV grammar is checked with one
regular expression per line and fields are cut out with another, the header
of each file is found with a per-file aggregate and joined back to its lines,
and faults are folded into one row per file with partial aggregation. A file
holding a large share of all lines therefore never has to fit in one task.

Rules. One trailing carriage return is removed from every line and a leading
byte-order mark from line 1; empty lines are skipped. The first remaining line
is the header: comma-separated names in exact case, which must include the
ten check-in columns, each once. A file is rejected when its header is faulty
or missing, when declared_lines is given and differs from the number of
lines (empty ones included), when a data line is not valid CSV (double-quote
quoting, doubled quotes inside) or has a different field count than the
header, or when a non-empty date is not a yyyy-mm-dd calendar date or a
non-empty hits is not an optional minus and digits within 64 bits. Empty
fields are null; text is kept as is. Among accepted files sharing a file
name, only the latest delivery counts (ties: larger file_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicetrends.session import settled
from devicetrends.sources.checkins import CHECKIN_SCHEMA

# One CSV field: a quoted field with doubled quotes inside, or a bare field.
_FIELD = r'"(?:[^"]|"")*+"|[^,"]*+'
# A whole line made of fields separated by commas.
CSV_LINE_PATTERN = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# A field that starts the line or follows a comma and ends at a comma or the end.
CSV_FIELD_PATTERN = rf"(?<=\A|,)({_FIELD})(?=,|\z)"

DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"

DATE_COLUMNS = tuple(f.name for f in CHECKIN_SCHEMA.fields if f.dataType.simpleString() == "date")
REQUIRED = tuple(f.name for f in CHECKIN_SCHEMA.fields)

LOADED_COLUMNS = ("file_id", "line_no") + REQUIRED


def normalized_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing CR removed, and a BOM removed from line 1."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "\\A\uFEFF", "")).otherwise(text)
    return lines.select("file_id", "line_no", text.alias("text"))


def csv_fields(text: Column) -> Column:
    """The raw (still quoted) fields of a CSV line."""
    return F.regexp_extract_all(text, F.lit(CSV_FIELD_PATTERN), 1)


def unquote(raw: Column) -> Column:
    """Field value: quotes removed and doubled quotes restored; empty gives null."""
    quoted = raw.startswith('"')
    inner = F.regexp_replace(raw, r'\A"|"\z', "")
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw)
    return F.when(value == "", F.lit(None)).otherwise(value)


def file_headers(norm: DataFrame) -> DataFrame:
    """Per file: number of lines, the header line and its parsed column positions.

    The header's line number comes from a hash aggregate over integers, and its
    text from an equi-join on (file_id, line_no), so no step sorts all lines.
    """
    stats = norm.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.when(F.col("text") != "", F.col("line_no"))).alias("header_no"),
    )
    # The aggregate (one header line per file) also keeps filters on the parsed
    # header from being pushed down to every line of the scan.
    header_lines = (
        norm.join(
            stats.where(F.col("header_no").isNotNull()).select("file_id", F.col("header_no").alias("line_no")),
            ["file_id", "line_no"],
        )
        .groupBy("file_id")
        .agg(F.max("text").alias("header_text"))
    )
    with_names = stats.join(header_lines, "file_id", "left").select(
        "file_id",
        "n_lines",
        "header_no",
        F.col("header_text").rlike(CSV_LINE_PATTERN).alias("header_readable"),
        # A blank name stays empty text: a null would hide that a required one is missing.
        F.transform(csv_fields(F.col("header_text")), lambda raw: F.coalesce(unquote(raw), F.lit(""))).alias("names"),
    )
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.array_contains(F.col("names"), c))
    repeated = F.size(F.array_distinct(F.col("names"))) != F.size(F.col("names"))
    header_fault = (
        F.when(F.col("names").isNull(), F.lit("header: missing"))
        .when(~F.col("header_readable"), F.lit("header: malformed CSV"))
        .when(
            F.size(missing) > 0,
            F.concat(F.lit("header: missing column "), F.array_join(missing, ", ")),
        )
        .when(repeated, F.lit("header: repeated column name"))
    )
    return with_names.select(
        "file_id",
        "n_lines",
        "header_no",
        F.size("names").alias("n_fields"),
        *[F.array_position(F.col("names"), c).cast("int").alias(f"pos_{c}") for c in REQUIRED],
        header_fault.alias("header_fault"),
    )


# Line faults as small integer codes, so that a file's first fault is the
# minimum of line_no * FAULT_SLOTS + code: a hash aggregate over longs.
FAULT_MALFORMED = 1
FAULT_FIELD_COUNT = 2
FAULT_VALUE = 3  # plus the position of the column in REQUIRED
FAULT_SLOTS = 32


def fault_text(code: Column) -> Column:
    """Readable text of a line fault code."""
    expr = F.when(code == FAULT_MALFORMED, F.lit("malformed CSV")).when(
        code == FAULT_FIELD_COUNT, F.lit("field count differs from the header")
    )
    for i, name in enumerate(REQUIRED):
        expr = expr.when(code == FAULT_VALUE + i, F.lit(f"bad value in column {name}"))
    return expr


def _value_ok(name: str, value: Column) -> Column | None:
    if name in DATE_COLUMNS:
        return value.rlike(DATE_PATTERN) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    if name == "hits":
        return value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    return None


def parsed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed data lines with a per-line fault code, and the per-file header table.

    Returns ``(rows, headers)``. ``rows`` has the loaded columns plus
    ``fault_code`` (null for a good line); lines of files without a usable
    header are left out, since such files are rejected as a whole.
    """
    norm = normalized_lines(lines)
    headers = file_headers(norm)
    usable = headers.where(F.col("header_fault").isNull()).drop("n_lines", "header_fault")
    data = norm.where(F.col("text") != "").join(usable, "file_id").where(F.col("line_no") > F.col("header_no"))
    fields = F.transform(csv_fields(F.col("text")), unquote)
    with_fields = data.select(
        "file_id",
        "line_no",
        F.col("text").rlike(CSV_LINE_PATTERN).alias("readable"),
        fields.alias("fields"),
        "n_fields",
        *[F.col(f"pos_{c}") for c in REQUIRED],
    )
    values = {c: F.try_element_at(F.col("fields"), F.col(f"pos_{c}")) for c in REQUIRED}
    fault = F.when(~F.col("readable"), F.lit(FAULT_MALFORMED)).when(
        F.size("fields") != F.col("n_fields"), F.lit(FAULT_FIELD_COUNT)
    )
    for i, name in enumerate(REQUIRED):
        ok = _value_ok(name, values[name])
        if ok is not None:
            fault = fault.when(values[name].isNotNull() & ~ok, F.lit(FAULT_VALUE + i))
    typed = []
    for f in CHECKIN_SCHEMA.fields:
        v = values[f.name]
        if f.name in DATE_COLUMNS:
            typed.append(F.try_to_date(v, "yyyy-MM-dd").alias(f.name))
        elif f.name == "hits":
            typed.append(v.try_cast("bigint").alias(f.name))
        else:
            typed.append(v.alias(f.name))
    rows = with_fields.select("file_id", "line_no", *typed, fault.alias("fault_code"))
    return rows, headers


def file_verdicts(files: DataFrame, rows: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per manifest row: file attributes and ``reason`` (null when accepted)."""
    first_bad = rows.groupBy("file_id").agg(
        F.min(F.col("line_no").cast("bigint") * F.lit(FAULT_SLOTS) + F.col("fault_code")).alias("bad")
    )
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
    count_fault = F.when(
        F.col("declared_lines").isNotNull() & (F.col("declared_lines") != n_lines),
        F.concat(
            F.lit("line count "), n_lines.cast("string"), F.lit(" differs from declared "), F.col("declared_lines").cast("string")
        ),
    )
    bad_line = F.floor(F.col("bad") / F.lit(FAULT_SLOTS)).cast("bigint")
    line_fault = F.when(
        F.col("bad").isNotNull(),
        F.concat(F.lit("line "), bad_line.cast("string"), F.lit(": "), fault_text(F.pmod(F.col("bad"), F.lit(FAULT_SLOTS)))),
    )
    header_fault = F.coalesce(F.col("header_fault"), F.when(F.col("n_lines").isNull(), F.lit("header: missing")))
    reason = F.coalesce(header_fault, count_fault, line_fault)
    return (
        files.join(headers.select("file_id", "n_lines", "header_fault"), "file_id", "left")
        .join(first_bad, "file_id", "left")
        .select("file_id", "file_name", "extract_day", "delivered_at", "declared_lines", reason.alias("reason"))
    )


def counted_files(verdicts: DataFrame) -> DataFrame:
    """Accepted files that are the latest delivery of their file name."""
    latest = Window.partitionBy("file_name").orderBy(F.desc("delivered_at"), F.desc("file_id"))
    return (
        verdicts.where(F.col("reason").isNull())
        .withColumn("_n", F.row_number().over(latest))
        .where(F.col("_n") == 1)
        .select("file_id", "file_name", "extract_day", "delivered_at")
    )


def load_checkin_files(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of counted files and the rejected files.

    Returns ``(loaded, rejected)``: ``loaded`` has one row per data line of
    each counted file (file_id, line_no and the ten check-in columns);
    ``rejected`` has file_id, file_name, delivered_at and reason.
    """
    loaded, verdicts = judge_checkin_files(files, lines)
    rejected = verdicts.where(F.col("reason").isNotNull()).select("file_id", "file_name", "delivered_at", "reason")
    return loaded, rejected


def judge_checkin_files(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of counted files and every file's verdict (manifest columns and reason)."""
    rows, verdicts = accepted_rows(files, lines)
    return rows.join(counted_files(verdicts).select("file_id"), "file_id", "left_semi"), verdicts


def accepted_rows(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of all accepted files, superseded ones included, and every file's verdict.

    The lines are parsed once: their rows are stored with their fault codes,
    and both results are taken from there.
    """
    rows, headers = parsed_lines(lines)
    rows = settled(rows)
    verdicts = settled(file_verdicts(files, rows, headers))
    accepted = verdicts.where(F.col("reason").isNull()).select("file_id")
    return rows.join(accepted, "file_id", "left_semi").select(*LOADED_COLUMNS), verdicts


def loaded_with_files(loaded: DataFrame, files: DataFrame) -> DataFrame:
    """Loaded rows with their file's extract_day and delivered_at."""
    return loaded.join(files.select("file_id", "extract_day", "delivered_at"), "file_id")
