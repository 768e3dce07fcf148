"""Formatter vectors for badge text, legend labels and axis tick text."""

from devicetrends.functions.formatting import compact_count, legend_label, thousands_one_decimal, thousands_whole
from pyspark.sql import functions as F

VECTORS = [
    # count, badge text, one decimal of thousands, whole thousands
    (None, "0", None, None),
    (-1500, "-1500", "-1.5k", "-1k"),
    (0, "0", "0.0k", "0k"),
    (64, "64", "0.1k", "0k"),
    (999, "999", "1.0k", "0k"),
    (1000, "1.0k", "1.0k", "1k"),
    (1050, "1.1k", "1.1k", "1k"),
    (1150, "1.1k", "1.1k", "1k"),
    (1250, "1.2k", "1.2k", "1k"),
    (1750, "1.8k", "1.8k", "1k"),
    (9950, "9.9k", "9.9k", "9k"),
    (9999, "10.0k", "10.0k", "9k"),
    (10000, "10k", "10.0k", "10k"),
    (10999, "10k", "11.0k", "10k"),
    (15200, "15k", "15.2k", "15k"),
    (1234567, "1234k", "1234.6k", "1234k"),
]


def test_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "n bigint")
    got = df.select(
        "n", compact_count("n").alias("a"), thousands_one_decimal("n").alias("b"), thousands_whole("n").alias("c")
    ).collect()
    assert [(r["n"], r["a"], r["b"], r["c"]) for r in got] == VECTORS


def test_one_decimal_matches_python_rounding_over_a_range(spark):
    # Every count from 1,000 to 9,999 plus ties up to a million: the text must
    # equal Python's '%.1f' of count / 1000.
    counts = list(range(1000, 10000)) + list(range(50, 1_000_000, 100))
    df = spark.createDataFrame([(c,) for c in counts], "n bigint")
    got = {r["n"]: r["t"] for r in df.select("n", thousands_one_decimal("n").alias("t")).collect()}
    bad = [c for c in counts if got[c] != f"{c / 1000:.1f}k"]
    assert bad == []


def test_legend_label(spark):
    df = spark.createDataFrame([("Bluefin", 1150), ("Bazzite", 10999), ("IoT", 0)], "s string, h bigint")
    got = [r[0] for r in df.select(legend_label("s", "h")).collect()]
    assert got == ["Bluefin (1.1k)", "Bazzite (11.0k)", "IoT (0.0k)"]


def test_no_python_udf_in_formatting(spark):
    df = spark.range(3).select(compact_count(F.col("id") * 5000).alias("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
