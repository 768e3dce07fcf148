"""Conversations rebuilt from mail-style quotations.

Messages quote what they answer: ``>`` before a line, once more for every
older level. Each quoted passage is looked up, by a hash of its normalised text,
among the passages that messages of the same conversation wrote themselves,
which tells the message that is answered. Where only part of a passage was
quoted, its single lines tell. The quotes are then no longer needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicetrends.llm.tables import BLANKS
from devicetrends.session import settled

QUOTE_MARKS = r"^(?:[ \t]*>)+"
#: Turns searched in one go for the latest writer of a text; longer conversations are searched block by block.
BLOCK = 4096


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, placed behind the one it answers.

    ``messages`` has ``conv_id``, ``turn`` (its time order), ``role`` and
    ``text``. A passage is a run of lines of one quote level. It belongs to the
    latest earlier message that wrote it, in any spacing, line breaks and letter
    case, and so does each of its lines. A message answers the one that its
    least nested linked quotes come from; of several, whole passages count
    before single lines, then the one with most lines, then the latest.
    Returns ``(conv_id, turn, role, text, quoted_lines, reply_to,
    thread, depth)``, one row for each input row: ``reply_to`` is the answered
    turn or null, ``thread`` the turn that began the exchange and ``depth`` the
    number of replies in between. Rows are sorted by conversation, thread and
    turn, so an answer follows what it answers. Null text counts as empty; rows
    with a null conversation or turn answer nothing and aren't answered.
    Messages that repeat a turn share their links. Other columns are ignored.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\r?\n")
    own = F.array_join(F.filter(lines, lambda line: ~line.rlike(QUOTE_MARKS)), "\n")
    written = messages.select("conv_id", "turn", "role", F.btrim(own, F.lit(BLANKS)).alias("text"), lines.alias("lines"))
    links = settled(_replies(written))
    threads = _threads(links)
    placed = written.withColumn("quoted_lines", F.size(F.filter("lines", lambda line: line.rlike(QUOTE_MARKS)))).drop("lines")
    placed = placed.join(threads, ["conv_id", "turn"], "left")
    columns = ["conv_id", "turn", "role", "text", "quoted_lines", "reply_to"]
    return placed.select(
        *columns, F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth")
    ).orderBy("conv_id", "thread", "turn")


def _replies(written: DataFrame) -> DataFrame:
    """``(conv_id, turn, reply_to)`` of the messages that answer another."""
    passages = settled(_passages(written.where("conv_id is not null and turn is not null")))
    quoted = passages.where("level > 0").groupBy("conv_id", "turn", "level", "whole", "passage").agg(F.sum("lines").alias("lines"))
    linked = quoted.join(_latest_writers(passages), ["conv_id", "turn", "passage"])
    sources = linked.groupBy("conv_id", "turn", "level", "whole", "reply_to").agg(F.sum("lines").alias("lines"))
    best = F.max_by("reply_to", F.struct(-F.col("level"), "whole", "lines", "reply_to"))
    return sources.groupBy("conv_id", "turn").agg(best.alias("reply_to"))


def _passages(written: DataFrame) -> DataFrame:
    """Every passage and every line of the messages: ``(conv_id, turn, level, whole, lines, passage)``, the last one hashed."""
    levels = F.transform("lines", lambda line: F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", "")))
    bodies = F.transform("lines", lambda line: _normal(F.regexp_replace(line, QUOTE_MARKS, "")))
    read = written.select("conv_id", "turn", levels.alias("levels"), bodies.alias("bodies"))
    begins = F.filter(F.sequence(F.lit(0), F.size("levels") - 1), lambda i: (i == 0) | (F.get("levels", i) != F.get("levels", i - 1)))
    read = read.withColumn("begins", begins)

    def passage(begin: Column, place: Column) -> Column:
        end = F.coalesce(F.get("begins", place + 1), F.size("levels"))
        lines = F.filter(F.slice("bodies", begin + 1, end - begin), lambda line: line != "")
        return F.struct(F.get("levels", begin).alias("level"), lines.alias("bodies"))

    runs = read.select("conv_id", "turn", F.explode(F.transform("begins", passage)).alias("run")).select("conv_id", "turn", "run.*")
    whole = F.struct(F.lit(True).alias("whole"), F.size("bodies").alias("lines"), F.xxhash64(F.array_join("bodies", " ")).alias("passage"))
    single = F.transform("bodies", lambda line: F.struct(F.lit(False).alias("whole"), F.lit(1).alias("lines"), F.xxhash64(line).alias("passage")))
    parts = F.explode(F.concat(F.array(whole), single)).alias("part")
    return runs.where(F.size("bodies") > 0).select("conv_id", "turn", "level", parts).select("conv_id", "turn", "level", "part.*")


def _latest_writers(passages: DataFrame) -> DataFrame:
    """``(conv_id, turn, passage, reply_to)``: for each quoted passage the latest earlier turn that wrote it."""
    text = ["conv_id", "passage"]
    wrote = F.max(F.when(F.col("level") == 0, F.col("turn"))).alias("wrote")
    turns = passages.groupBy(*text, "turn").agg(wrote, F.max("level").alias("level"))
    turns = settled(turns.withColumn("block", F.floor(F.col("turn") / BLOCK)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    within = before.partitionBy(*text, "block").orderBy("turn")
    over = before.partitionBy(*text).orderBy("block")
    blocks = turns.groupBy(*text, "block").agg(F.max("wrote").alias("wrote"))
    blocks = blocks.select(*text, "block", F.max("wrote").over(over).alias("older")).where("older is not null")
    near = turns.withColumn("near", F.max("wrote").over(within)).where("level > 0")
    found = near.join(blocks, [*text, "block"], "left").withColumn("reply_to", F.coalesce("near", "older"))
    return found.where("reply_to is not null").select(*text, "turn", "reply_to")


def _normal(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def _threads(links: DataFrame) -> DataFrame:
    """The links with the turn that each chain of replies began with, found by doubling the steps taken."""
    reached = links.withColumns({"thread": F.col("reply_to"), "depth": F.lit(1)})
    while True:
        further = reached.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        stepped = settled(reached.join(further, ["conv_id", "thread"], "left"))
        if stepped.where("next is not null").isEmpty():
            return reached
        reached = stepped.select(
            "conv_id", "turn", "reply_to", F.coalesce("next", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
        )
