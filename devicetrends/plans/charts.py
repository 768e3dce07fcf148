"""Chart data: members, points, legends, styles and axes of every chart at once.

Drawing is left to whatever renders the tables. Here the charts are a small
literal table (chart, series, member order) joined to the latest-week ranking
and to the long matrix, so all charts come from one plan instead of a loop.
Every input is bounded by weeks times series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicetrends.config import AXIS_ONE_DECIMAL_BELOW, DEFAULT_CONFIG, Chart, ReportConfig
from devicetrends.functions.formatting import legend_label
from devicetrends.operators.reshape import latest_row, unpivot_series
from devicetrends.operators.windows import last_known_value, rank_series, stack_bounds


def charts_table(spark: SparkSession, charts: Sequence[Chart]) -> DataFrame:
    """(chart, series, stacked, override) with each member listed once per chart."""
    rows = []
    for chart in charts:
        seen = set()
        for member in chart.members:
            if member not in seen:
                seen.add(member)
                rows.append((chart.name, member, chart.stacked, chart.color_override))
    return spark.createDataFrame(rows, "chart string, series string, stacked boolean, override string")


def series_color(config: ReportConfig = DEFAULT_CONFIG, series: Column | str = "series") -> Column:
    colors = F.create_map(*[x for k, v in config.colors.items() for x in (F.lit(k), F.lit(v))])
    s = F.col(series) if isinstance(series, str) else series
    return F.try_element_at(colors, s)


def is_stacked(chart: Column | str = "chart") -> Column:
    """True when the last '_'-separated part of the chart name is 'stacked'."""
    c = F.col(chart) if isinstance(chart, str) else chart
    return F.substring_index(c, "_", -1) == F.lit("stacked")


def latest_ranking(wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """rank_series applied to the matrix's latest row."""
    return rank_series(unpivot_series(latest_row(wide), config).select("series", "hits"))


def chart_members(wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG, charts: Sequence[Chart] | None = None) -> DataFrame:
    """Per chart, the member series with a latest-week value, numbered in rank order."""
    spark = wide.sparkSession
    table = charts_table(spark, config.charts if charts is None else charts)
    ranked = latest_ranking(wide, config)
    joined = F.broadcast(table).join(ranked, "series")
    position = F.row_number().over(Window.partitionBy("chart").orderBy("rank")).alias("position")
    return joined.select("chart", "series", position)


def chart_points(
    wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG, charts: Sequence[Chart] | None = None
) -> DataFrame:
    """Every chart's plotted points: one row per member and matrix week.

    Null cells stay as null points. ``color`` is the chart's override or the
    series colour; ``lower`` and ``upper`` are the stacked bounds for stacked
    charts and null otherwise.
    """
    spark = wide.sparkSession
    chosen = config.charts if charts is None else charts
    members = chart_members(wide, config, chosen)
    styles = F.broadcast(charts_table(spark, chosen)).select("chart", "series", "override")
    long = unpivot_series(wide, config)
    points = (
        members.join(styles, ["chart", "series"])
        .join(long, "series")
        .select(
            "chart",
            "series",
            "week_end",
            "position",
            F.coalesce(F.col("override"), series_color(config)).alias("color"),
            "hits",
        )
    )
    bounded = stack_bounds(points)
    stacked = is_stacked()
    return bounded.select(
        "chart",
        "series",
        "week_end",
        "position",
        "color",
        "hits",
        F.when(stacked, F.col("lower")).cast("bigint").alias("lower"),
        F.when(stacked, F.col("upper")).cast("bigint").alias("upper"),
    )


def stack_series(wide: DataFrame, chart: Chart, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stacked-area bands of one stacked chart: per week, each member between running totals."""
    points = chart_points(wide, config, [chart])
    return points.select("chart", "series", "week_end", "position", "hits", "lower", "upper")


def chart_style(wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG, charts: Sequence[Chart] | None = None) -> DataFrame:
    """Per chart and shown member: whether the chart is stacked and its line colour."""
    spark = wide.sparkSession
    chosen = config.charts if charts is None else charts
    members = chart_members(wide, config, chosen)
    styles = F.broadcast(charts_table(spark, chosen)).select("chart", "series", "override")
    return members.join(styles, ["chart", "series"]).select(
        "chart",
        "series",
        is_stacked().alias("stacked"),
        F.coalesce(F.col("override"), series_color(config)).alias("color"),
    )


def legend_labels(wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Legend text of every series with a last known value."""
    last = last_known_value(unpivot_series(wide, config))
    return last.select("series", legend_label("series", "hits").alias("label"))


def chart_legend(wide: DataFrame, config: ReportConfig = DEFAULT_CONFIG, charts: Sequence[Chart] | None = None) -> DataFrame:
    """Legend rows per chart: rank order (reversed when stacked), label and series colour."""
    members = chart_members(wide, config, charts)
    labels = legend_labels(wide, config)
    n = F.count(F.lit(1)).over(Window.partitionBy("chart"))
    position = F.when(is_stacked(), n - F.col("position") + 1).otherwise(F.col("position")).cast("int")
    return members.join(labels, "series", "left").select(
        "chart", "series", position.alias("position"), "label", series_color(config).alias("color")
    )


def _axis_top(low: Column, high: Column) -> Column:
    """Top of a value axis with a 5% margin over the data range."""
    flat = F.when(high == 0, F.lit(0.055)).otherwise(high + F.lit(0.055) * F.abs(high))
    return F.when(high == low, flat).otherwise(high + (high - low) / F.lit(20.0))


def axis_scale(points: DataFrame) -> DataFrame:
    """Per chart with a value: axis top and whether ticks use one decimal of thousands.

    Line charts span the least to the greatest non-null value; stacked charts
    span 0 to the greatest non-null upper bound.
    """
    value = F.when(is_stacked(), F.col("upper")).otherwise(F.col("hits")).cast("double")
    stats = (
        points.select("chart", value.alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("chart")
        .agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    )
    low = F.when(is_stacked(), F.lit(0.0)).otherwise(F.col("lo"))
    top = _axis_top(low, F.col("hi"))
    one_decimal = top < F.lit(AXIS_ONE_DECIMAL_BELOW)
    return stats.select(
        "chart",
        top.alias("y_top"),
        one_decimal.alias("one_decimal"),
        F.when(one_decimal, F.lit("one_decimal_k")).otherwise(F.lit("whole_k")).alias("tick_format"),
    )


def _time_range(config: ReportConfig) -> list[Column]:
    start = config.cutoff.date()
    end = config.as_of.date()
    return [
        F.lit(start).alias("x_start"),
        F.lit(end).alias("x_end"),
        F.date_format(F.lit(start), "MM/yyyy").alias("x_start_label"),
        F.date_format(F.lit(end), "MM/yyyy").alias("x_end_label"),
    ]


def time_axis(points: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per chart with points: the displayed time range and its month/year labels."""
    counts = points.groupBy("chart").agg(F.count(F.lit(1)).alias("n_points"))
    return counts.select("chart", *_time_range(config), "n_points")


def chart_axes(points: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Axis ranges and tick styles of each chart with a value."""
    scale = axis_scale(points)
    return scale.select(
        "chart",
        F.lit(0.0).alias("y_bottom"),
        "y_top",
        "one_decimal",
        *_time_range(config),
    )
