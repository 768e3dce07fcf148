"""Column expressions that format device counts for badges, legends and axes.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation over whole tables. One-decimal text uses the SQL
``format_number(x, '0.0')`` pattern form: it rounds the double nearest to
x / 1000 half-to-even on its exact binary value, which is how Python's
``'%.1f'`` rounds, and writes no thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed fields of a badge endpoint document, in key order.
BADGE_SCHEMA_VERSION = 1
BADGE_LABEL = "Active Users"
BADGE_LOGO = "linux"
BADGE_LOGO_COLOR = "white"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_decimal(x: Column) -> Column:
    """A double written with exactly one decimal, no grouping separators."""
    return F.call_function("format_number", x.cast("double"), F.lit("0.0"))


def thousands_one_decimal(count: Column | str) -> Column:
    """``count / 1000`` with one decimal plus 'k', e.g. 1150 -> '1.1k'."""
    c = _col(count)
    return F.concat(one_decimal(c / F.lit(1000.0)), F.lit("k"))


def thousands_whole(count: Column | str) -> Column:
    """``count / 1000`` truncated toward zero plus 'k', e.g. 10999 -> '10k'."""
    # Exact decimal division, then a cast that truncates toward zero.
    quotient = (_col(count).cast("decimal(20,0)") / F.lit(1000)).cast("bigint")
    return F.concat(quotient.cast("string"), F.lit("k"))


def compact_count(count: Column | str) -> Column:
    """Badge text of a device count.

    '0' for null or 0; the plain integer below 1,000 (negatives included);
    thousands with one decimal below 10,000; whole thousands above.
    """
    c = _col(count).cast("bigint")
    return (
        F.when(c.isNull() | (c == 0), F.lit("0"))
        .when(c < 1000, c.cast("string"))
        .when(c < 10000, thousands_one_decimal(c))
        .otherwise(thousands_whole(c))
    )


def legend_label(series: Column | str, hits: Column | str) -> Column:
    """Legend text: 'Name (12.3k)', always one decimal of thousands."""
    return F.concat(_col(series), F.lit(" ("), thousands_one_decimal(hits), F.lit(")"))


def badge_payload(message: Column | str, color: Column | str) -> Column:
    """Badge endpoint JSON: six keys in a fixed order."""
    return F.to_json(
        F.struct(
            F.lit(BADGE_SCHEMA_VERSION).alias("schemaVersion"),
            F.lit(BADGE_LABEL).alias("label"),
            _col(message).alias("message"),
            _col(color).alias("color"),
            F.lit(BADGE_LOGO).alias("namedLogo"),
            F.lit(BADGE_LOGO_COLOR).alias("logoColor"),
        )
    )
