"""Delivered extracts: current totals, week refresh, revision history and lateness.

Extracts overlap: every daily file repeats the three weeks before its day, and
later files revise earlier values. These plans decide which file wins.

* For a combination key, the newest extract holding it wins (latest
  extract_day, then delivered_at, then file_id). Keys compare exactly, null
  equal to null, as ``groupBy`` does.
* For a week, the newest extract holding rows of that week wins, and its rows
  replace the week in the check-in table.

All of them are aggregations with partial combining: first to one row per key
and file (few files hold a key), then to one row per key or week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicetrends.config import DEFAULT_CONFIG, ReportConfig
from devicetrends.operators.filters import release_repo
from devicetrends.plans.cleaning import keep_condition
from devicetrends.plans.matrix import tracked_facts
from devicetrends.session import settled
from devicetrends.sources.checkins import CHECKIN_COLUMNS, KEY_COLUMNS

_ORDER = ("extract_day", "delivered_at", "file_id")


def _newest(prefix: str = "") -> F.Column:
    """Ordering struct of a file: extract_day, then delivered_at, then file_id."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in _ORDER])


def key_file_totals(loaded_with_files: DataFrame) -> DataFrame:
    """One row per key and file: the sum of the file's non-null hits for the key."""
    return loaded_with_files.groupBy(*KEY_COLUMNS, *_ORDER).agg(F.sum("hits").alias("hits"))


def current_totals(loaded_with_files: DataFrame) -> DataFrame:
    """For every key, the value of the newest extract holding it."""
    return newest_per_key(key_file_totals(loaded_with_files))


def newest_per_key(per_file: DataFrame) -> DataFrame:
    """From per-(key, file) values, the value of the newest file for every key."""
    winner = F.max_by(F.struct("hits", "file_id", "extract_day"), _newest())
    return per_file.groupBy(*KEY_COLUMNS).agg(winner.alias("w")).select(
        *KEY_COLUMNS,
        F.col("w.hits").alias("hits"),
        F.col("w.file_id").alias("file_id"),
        F.col("w.extract_day").alias("extract_day"),
    )


def key_revision_history(loaded_with_files: DataFrame) -> DataFrame:
    """Each key's value in every counted file holding it, in extract order, with the change.

    The window is partitioned by the nine-column key and has one small row for
    each file that holds the key. Most keys are in the extracts of three weeks. One
    without a week may be in every extract; Spark spills its rows beyond memory.
    """
    per_file = key_file_totals(loaded_with_files)
    w = Window.partitionBy(*KEY_COLUMNS).orderBy(*_ORDER)
    prev = F.lag("hits").over(w)
    return per_file.select(
        *KEY_COLUMNS,
        "file_id",
        "extract_day",
        "hits",
        F.row_number().over(w).cast("int").alias("revision"),
        prev.alias("prev_hits"),
    ).withColumn("change", F.col("hits") - F.col("prev_hits"))


def week_winners(loaded_with_files: DataFrame) -> DataFrame:
    """Per covered week_end, the newest counted file holding rows of that week."""
    per_file = loaded_with_files.where(F.col("week_end").isNotNull()).select("week_end", *_ORDER).distinct()
    return per_file.groupBy("week_end").agg(F.max_by("file_id", _newest()).alias("file_id"))


def refresh_weeks(checkins: DataFrame, loaded_with_files: DataFrame) -> DataFrame:
    """The check-in table with every delivered week replaced by its newest extract.

    Rows of weeks no file covers (and rows without a week) stay as they are and
    as often as they occur; a covered week holds exactly its winning file's rows.
    The winners table has one row per week, so it is broadcast and the check-in
    table isn't shuffled.
    """
    winners = F.broadcast(week_winners(loaded_with_files))
    kept = checkins.join(winners.select("week_end"), "week_end", "left_anti").select(*CHECKIN_COLUMNS)
    fresh = loaded_with_files.join(winners, ["week_end", "file_id"], "left_semi").select(*CHECKIN_COLUMNS)
    return kept.unionByName(fresh)


def refresh_changes(checkins: DataFrame, loaded_with_files: DataFrame) -> DataFrame:
    """What ``refresh_weeks`` would change: every key whose number of rows or devices differs.

    Only rows of covered weeks can differ, so only those are counted, old and
    new ones in one aggregation. Nothing is written.
    """
    winners = F.broadcast(week_winners(loaded_with_files))
    old = checkins.join(winners.select("week_end"), "week_end", "left_semi").select(*CHECKIN_COLUMNS, F.lit(False).alias("new"))
    new = loaded_with_files.join(winners, ["week_end", "file_id"], "left_semi").select(*CHECKIN_COLUMNS, F.lit(True).alias("new"))
    both = old.union(new).groupBy(*KEY_COLUMNS).agg(
        F.count_if(~F.col("new")).alias("old_rows"),
        F.count_if("new").alias("new_rows"),
        F.sum(F.when(~F.col("new"), F.col("hits"))).alias("old_hits"),
        F.sum(F.when(F.col("new"), F.col("hits"))).alias("new_hits"),
    )
    status = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    differs = (F.col("old_rows") != F.col("new_rows")) | ~F.col("old_hits").eqNullSafe(F.col("new_hits"))
    return both.where(differs).select(*KEY_COLUMNS, status.alias("status"), "old_rows", "new_rows", "old_hits", "new_hits")


def counting_spans(accepted: DataFrame) -> DataFrame:
    """The days from which (``since``) and before which (``until``) each accepted file counts.

    A file counts from its delivery day until the next delivery of its name;
    ``until`` is null while there is none.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("delivered_at") / 86_400_000_000).cast("int"))
    following = F.lead("since").over(Window.partitionBy("file_name").orderBy("delivered_at", "file_id"))
    return settled(accepted.withColumn("since", day).withColumn("until", following).select("file_id", "since", "until"))


def totals_as_known(rows_with_files: DataFrame, accepted: DataFrame) -> DataFrame:
    """For every delivery day, each week's total as the files delivered until then gave it.

    ``accepted`` lists the good files and ``rows_with_files`` has their rows,
    superseded ones included. A file counts from its delivery day until the next
    delivery of its name. So a key's value changes only on days on which one of
    its files starts or stops to count: those changes are summed by week and
    day, and running sums over the days give the totals.
    """
    spans = counting_spans(accepted)
    days = spans.select(F.col("since").alias("known_day")).distinct()
    last_day = spans.agg(F.max("since")).first()[0]

    per_file = key_file_totals(rows_with_files).join(spans.where("until IS NULL OR since < until"), "file_id")
    # Of files that count on the same days only the newest matters. So a key that
    # every extract holds has an entry for each span of days, not for each file.
    best = F.max(F.struct(_newest().alias("newest"), F.coalesce("hits", F.lit(0)).alias("hits"))).alias("best")
    per_span = per_file.groupBy(*KEY_COLUMNS, "since", "until").agg(best)
    entry = F.struct(F.col("best.newest").alias("newest"), F.col("best.hits").alias("hits"), "since", "until")
    keys = per_span.groupBy(*KEY_COLUMNS).agg(F.collect_list(entry).alias("files"))
    turns = F.expr("array_sort(array_distinct(array_compact(concat(files.since, files.until))))")
    value = F.expr("transform(turns, t -> array_max(filter(files, f -> f.since <= t AND (f.until IS NULL OR t < f.until))).hits)")
    steps = keys.select("week_end", "files", turns.alias("turns")).select("week_end", "turns", value.alias("known"))
    steps = steps.select("week_end", "turns", "known", F.posexplode("turns").alias("at", "known_day"))
    now, before = F.expr("get(known, at)"), F.expr("get(known, at - 1)")
    changes = steps.groupBy("week_end", "known_day").agg(
        F.sum(now.isNotNull().cast("bigint") - before.isNotNull().cast("bigint")).alias("n_keys"),
        F.sum(F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("hits"),
    )
    changes = settled(changes)
    # Weeks by delivery days: bounded by the calendar.
    none, later = F.lit(0).cast("bigint"), F.sequence(F.min("known_day"), F.lit(last_day).cast("date"))
    grid = changes.groupBy("week_end").agg(later.alias("later")).select("week_end", F.explode("later").alias("known_day"))
    grid = grid.join(days, "known_day", "left_semi").select("week_end", "known_day", none.alias("n_keys"), none.alias("hits"))
    daily = changes.union(grid).groupBy("week_end", "known_day").agg(F.sum("n_keys").alias("n_keys"), F.sum("hits").alias("hits"))
    so_far = Window.partitionBy("week_end").orderBy("known_day")
    totals = daily.select("known_day", "week_end", F.sum("n_keys").over(so_far).alias("n_keys"), F.sum("hits").over(so_far).alias("hits"))
    latest = F.last("hits").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.try_divide(F.col("hits").cast("double"), latest.cast("double"))
    return totals.withColumn("share_of_latest", share).where("n_keys > 0")


def settled_totals_estimate(totals: DataFrame, settle_days: int = 42) -> DataFrame:
    """What the totals of recent weeks will be once all revisions are in.

    ``totals`` are those of ``totals_as_known``. Weeks at least ``settle_days``
    old show by how much totals still grow after a given age: a recent week's
    ``factor`` is what they have now over what was known of them at its age.
    """
    totals = settled(totals.where("week_end IS NOT NULL").select("week_end", "known_day", "hits"))
    first, last = totals.agg(F.min("known_day"), F.max("known_day")).first()
    # Weeks by delivery days: bounded by the calendar.
    age, following = F.datediff("known_day", "week_end"), F.lead("known_day").over(Window.partitionBy("week_end").orderBy("known_day"))
    known = totals.withColumns({"age": age, "next_age": F.coalesce(F.datediff(following, "week_end"), F.lit(2**31 - 1))})
    now = totals.groupBy("week_end").agg(F.max_by("hits", "known_day").alias("hits")).withColumn("age_days", F.datediff(F.lit(last), "week_end"))
    old = known.where((F.col("week_end") >= F.lit(first)) & (F.col("week_end") <= F.date_sub(F.lit(last), settle_days)))
    ages = F.sequence(F.greatest("age", F.lit(0)), F.least(F.col("next_age") - 1, F.lit(settle_days - 1)))
    seen = old.where((F.col("next_age") > 0) & (F.col("age") < settle_days)).select("hits", F.explode(ages).alias("age_days"))
    seen = seen.groupBy("age_days").agg(F.sum("hits").alias("seen"))
    final = old.groupBy("week_end").agg(F.max_by("hits", "known_day").alias("hits")).agg(F.sum("hits").alias("final"))
    final = final.withColumn("age_days", F.explode(F.sequence(F.lit(0), F.lit(settle_days - 1))))
    factor = F.try_divide(F.col("final").cast("double"), F.col("seen").cast("double"))
    recent = now.where(F.col("age_days").between(0, settle_days - 1))
    return (
        recent.join(seen.join(final, "age_days").select("age_days", factor.alias("factor")), "age_days", "left")
        .select("week_end", "age_days", "hits", "factor", (F.col("hits") * F.col("factor")).alias("estimate"))
    )


def matrix_changes(
    checkins: DataFrame, rows_with_files: DataFrame, accepted: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The matrix cells that each delivery day changed, with their old and new values.

    A day's matrix takes every delivered week from its newest file that counts
    on that day, and other weeks from ``checkins``. So a cell can change only
    where its week's winning file does: each file's cells are summed once, and
    only weeks and days on which the winner changed are compared.
    """
    spans = counting_spans(accepted)
    days = spans.select(F.col("since").alias("day")).distinct()
    first_day, last_day = spans.agg(F.min("since"), F.max("since")).first()
    held = rows_with_files.where("week_end IS NOT NULL").select("week_end", *_ORDER).distinct()
    # The files of a week that count over the same days have one winner, so the calendar bounds what is left.
    winners = held.join(spans.where("until IS NULL OR since < until"), "file_id").groupBy("week_end", "since", "until").agg(F.max(_newest()).alias("newest"))
    counted_days = F.sequence("since", F.coalesce(F.date_sub("until", 1), F.lit(last_day).cast("date")))
    none = F.lit(None).cast(winners.schema["newest"].dataType)
    daily = winners.select("week_end", F.explode(counted_days).alias("day"), "newest")
    every_day = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    daily = daily.union(winners.select("week_end").distinct().select("week_end", every_day, none)).join(days, "day", "left_semi")
    source = F.coalesce(F.max("newest")["file_id"].cast("string"), F.lit(""))  # no file: the check-in table
    daily = daily.groupBy("week_end", "day").agg(source.alias("source"))
    earlier = F.lag("source", 1, "").over(Window.partitionBy("week_end").orderBy("day"))
    turns = settled(daily.withColumn("old_source", earlier).where("source <> old_source"))

    used = turns.select("week_end", "source").union(turns.select("week_end", "old_source")).distinct()
    rows = checkins.select(*CHECKIN_COLUMNS, F.lit("").alias("source")).union(
        rows_with_files.select(*CHECKIN_COLUMNS, F.col("file_id").cast("string"))
    )
    facts = rows.where(keep_condition(config)).withColumn("is_release", release_repo(config.release_pattern))
    cells = tracked_facts(facts.join(F.broadcast(used), ["week_end", "source"], "left_semi"), config)
    cells = settled(cells.groupBy("week_end", "source", "series").agg(F.sum(F.coalesce("hits", F.lit(0).cast("bigint"))).alias("hits")))
    empty = F.lit(None).cast("bigint")
    new = turns.join(cells, ["week_end", "source"]).select("day", "series", "week_end", empty.alias("old_hits"), F.col("hits").alias("new_hits"))
    old = turns.drop("source").withColumnRenamed("old_source", "source").join(cells, ["week_end", "source"])
    both = new.union(old.select("day", "series", "week_end", "hits", empty)).groupBy("day", "series", "week_end")
    both = both.agg(F.max("old_hits").alias("old_hits"), F.max("new_hits").alias("new_hits"))
    return both.where(~F.col("old_hits").eqNullSafe(F.col("new_hits")))


def store_feed(path: str, changes: DataFrame) -> DataFrame:
    """Bring the feed of changes stored by day under ``path`` up to date and return it.

    Only days whose changes aren't stored yet are written, so storing the same
    changes again adds nothing. A late file can change an earlier day, which is
    then replaced; a day left without changes keeps a marker row without a series.
    """
    spark, changes = changes.sparkSession, settled(changes)
    columns = changes.columns
    stored = _read_stored(spark, path)
    if stored is None:
        days = changes.select("day").distinct()
    else:
        stored = stored.select(*columns).where("series IS NOT NULL")
        days = changes.exceptAll(stored).union(stored.exceptAll(changes)).select("day").distinct()
    # Delivery days: a calendar-bounded list.
    written = [r[0] for r in days.collect()]
    if written or stored is None:
        fresh = changes.where(F.col("day").isin(written))
        full = {r[0] for r in fresh.select("day").distinct().collect()}
        markers = spark.createDataFrame([(d,) for d in written if d not in full], "day date")
        fresh.unionByName(markers, allowMissingColumns=True).repartition("day").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("day").parquet(path)
    feed = _read_stored(spark, path)
    return changes if feed is None else feed.select(*columns).where("series IS NOT NULL")


def delivery_lateness(files: DataFrame) -> DataFrame:
    """How late each delivered file arrived and which delivery of its name it is.

    ``overtaken`` marks files for which a file with a later extract_day was
    delivered strictly earlier. It compares against the earliest delivery of
    every later extract day, a table with one row per day.
    """
    hours_late = (
        F.unix_micros(F.col("delivered_at")) - F.unix_date(F.col("extract_day")).cast("bigint") * F.lit(86_400_000_000)
    ).cast("double") / F.lit(3_600_000_000.0)
    by_name = Window.partitionBy("file_name")
    ordered = by_name.orderBy("delivered_at", "file_id")
    days = files.groupBy("extract_day").agg(F.min("delivered_at").alias("first_delivery"))
    later = Window.orderBy(F.desc("extract_day")).rowsBetween(Window.unboundedPreceding, -1)
    earliest_later = days.select("extract_day", F.min("first_delivery").over(later).alias("earliest_later"))
    return files.join(earliest_later, "extract_day", "left").select(
        "file_id",
        "file_name",
        hours_late.alias("hours_late"),
        F.row_number().over(ordered).cast("int").alias("delivery_no"),
        F.count(F.lit(1)).over(by_name).cast("int").alias("n_deliveries"),
        F.coalesce(F.col("earliest_later") < F.col("delivered_at"), F.lit(False)).alias("overtaken"),
    )


# Delivery lateness as SQL over a ``checkin_files`` view (DuckDB dialect), used
# to check the DataFrame version.
DELIVERY_LATENESS_SQL = """SELECT f.file_id, f.file_name,
  (epoch_us(f.delivered_at) - CAST(epoch(CAST(f.extract_day AS TIMESTAMP)) AS BIGINT) * 1000000) / 3600000000.0 AS hours_late,
  CAST(row_number() OVER (PARTITION BY f.file_name ORDER BY f.delivered_at, f.file_id) AS INTEGER) AS delivery_no,
  CAST(count(*) OVER (PARTITION BY f.file_name) AS INTEGER) AS n_deliveries,
  EXISTS (SELECT 1 FROM checkin_files g WHERE g.extract_day > f.extract_day AND g.delivered_at < f.delivered_at) AS overtaken
FROM checkin_files f"""


def write_refreshed_weeks(checkins_path: str, loaded_with_files: DataFrame) -> list:
    """Replace the covered weeks of a stored check-in table partitioned by week_end.

    Only the partitions of weeks that some counted file covers are rewritten,
    each with the rows of its winning file; every other week is left as it is.
    Writing the same files again gives the same table. Returns the weeks
    written (one per covered week, a calendar-bounded list).
    """
    winners = week_winners(loaded_with_files)
    fresh = loaded_with_files.join(winners, ["week_end", "file_id"], "left_semi").select(*CHECKIN_COLUMNS)
    (
        fresh.hint("rebalance", "week_end")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_end")
        .parquet(checkins_path)
    )
    return [r[0] for r in winners.select("week_end").collect()]


def merge_current_totals(
    current_path: str, files: DataFrame, loaded_with_files: DataFrame, counted: DataFrame | None = None
) -> None:
    """Merge delivered rows into a stored current-totals table partitioned by week_end.

    For every key of the delivered weeks, the stored value and the values of the
    new files compete on (extract_day, delivered_at, file_id); the newest wins.
    Only the weeks the new files touch are rewritten, so other keys stay as they
    are, and merging the same files again changes nothing. The stored winners'
    delivery times come from the manifest ``files``. With ``counted``, the files
    of the manifest that still count, stored values of its other files go. A week
    of which nothing is left keeps a marker row with a null ``file_id``.
    """
    spark = loaded_with_files.sparkSession
    fresh = settled(key_file_totals(loaded_with_files))
    touched = fresh.select("week_end")
    stored = stored_current(spark, current_path)
    if stored is not None:
        stored = stored.join(files.select("file_id", "delivered_at"), "file_id", "left").select(*KEY_COLUMNS, *_ORDER, "hits")
        if counted is not None:
            void = files.select("file_id").join(counted.select("file_id"), "file_id", "left_anti")
            touched = touched.union(stored.join(void, "file_id", "left_semi").select("week_end"))
            stored = stored.join(void, "file_id", "left_anti")
    # A short, calendar-bounded list, collected so that the stored table is read
    # with partition pruning.
    weeks = [r[0] for r in touched.distinct().collect()]
    dated = [w for w in weeks if w is not None]
    here = F.col("week_end").isin(dated) if dated else F.lit(False)
    if len(dated) < len(weeks):
        here = here | F.col("week_end").isNull()
    merged = newest_per_key(fresh if stored is None else fresh.unionByName(stored.where(here)))
    merged = settled(merged)
    left = {r[0] for r in merged.select("week_end").distinct().collect()}
    markers = spark.createDataFrame([(w,) for w in weeks if w not in left], "week_end date")
    (
        merged.unionByName(markers, allowMissingColumns=True)
        .hint("rebalance", "week_end")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_end")
        .parquet(current_path)
    )


def stored_current(spark: SparkSession, current_path: str) -> DataFrame | None:
    """The stored current totals without their marker rows, or None when nothing is stored yet."""
    stored = _read_stored(spark, current_path)
    return None if stored is None else stored.where(F.col("file_id").isNotNull())


def _read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing is stored there."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if not any(reason in str(exc) for reason in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            raise
        return None


def refresh_stored_weeks(table_path: str, weeks_path: str, checkins: DataFrame, loaded_with_files: DataFrame) -> DataFrame:
    """Bring a stored copy of ``checkins`` up to date with the delivered weeks, and return it.

    The copy is made once, by week; after that only covered weeks are written.
    ``weeks_path`` remembers which they were: if one of them is no longer
    covered, as after a faulty re-delivery, the copy is made afresh.
    """
    spark = checkins.sparkSession
    covered = {r[0] for r in week_winners(loaded_with_files).collect()}
    before = _read_stored(spark, weeks_path)
    if before is None or {r[0] for r in before.collect()} - covered:
        by_week = checkins.hint("rebalance", "week_end").write.mode("overwrite").option("partitionOverwriteMode", "static")
        by_week.partitionBy("week_end").parquet(table_path)
    spark.createDataFrame([(w,) for w in covered], "week_end date").coalesce(1).write.mode("overwrite").parquet(weeks_path)
    write_refreshed_weeks(table_path, loaded_with_files)
    return spark.read.schema(checkins.schema).parquet(table_path).select(*checkins.columns)
