"""Personal data in texts: known forms first, then identifiers that stand in the same contexts.

Addresses and numbers of a known form are the seeds. The two words in front of
them are lexical patterns, which other identifiers of looser form follow as
well. Patterns and instances form a graph, on which each lends the other its
confidence for some rounds. A pattern that several different seeds bear out and
that leads to little else names what follows it. What it names is a seed of the
next generation, which bears out further patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicetrends.session import settled

#: In the order in which spans with an equal start are listed.
KINDS = ("email", "ip", "card", "phone")
#: A possessive quantifier or a look behind keeps each search linear in the text's length and changes no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts without a match of these have no identifier of the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
#: What may follow the last digit in a word of digits, brackets and hyphens.
WORD_END = r"(?=[^\p{L}0-9@\x20\x09-\x0D]*+(?![^\x20\x09-\x0D]))"
#: Such a word with up to six digits, which is only part of a number if others follow, and one of any length.
SHORT, ANY = (rf"\(?[0-9](?:[()-]*+[0-9]){n}+{WORD_END}" for n in ("{0,5}", "*"))
GROUPS = rf"[^\p{{L}}0-9@\x20\x09-\x0D]*+{SHORT}(?:\)?\x20{SHORT})*+(?:\)?\x20{ANY})?"
#: Groups of digits with single blanks in between, or else a word with a digit or an at sign.
LOOSE = rf"(?<![^\x20\x09-\x0D])(?:{GROUPS}|[^\x20\x09-\x0D0-9@]*+[0-9@](?:[^\x20\x09-\x0D]*[A-Za-z0-9])?)"
#: What these need to pass for a kind. Long rows of groups are tables, not numbers of a card or phone.
LIKE = {
    "email": "@.",
    "ip": r"^[0-9]+([.:][0-9]+){3}",
    "card": r"^(?=[^\x20]*+$|(?:[^0-9]*+[0-9]){12,19}+$)(?:[^0-9]*+[0-9]){12}",
    "phone": r"^(?=[^\x20]*+$|(?:[^0-9]*+[0-9]){7,15}+$)(?:[^0-9]*+[0-9]){7}",
}
#: What stands between the members of a list: marks and one word at most.
LISTED = r"^[\s,;/&()]*+(?:\p{L}++[\s,;/&()]*+)?$"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: The last two words of a text that ends in a blank, for the text read backwards.
LAST_WORDS = r"^[\x20\x09-\x0D]+[^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        doubled = F.transform(
            F.split(F.reverse(digits), ""), lambda d, i: (d.cast("int") * (1 + i % 2)) % 10 + F.when((i % 2 == 1) & (d.cast("int") > 4), 1).otherwise(0)
        )
        return F.length(digits).between(14, 19) & (F.aggregate(doubled, F.lit(0), lambda a, d: (a + d).cast("int")) % 10 == 0)
    return F.lit(True)


def _cut(text: Column, pattern: str, hint: str) -> Column:
    """A pattern's matches in a text and the gaps around them, or null without its hint."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(hint), F.struct(gaps.alias("gaps"), values.alias("values")))


def _matches(cut: str, kind: int, valid) -> Column:
    """The matches of a cut text in order, each with the two words before it.

    Those are read from the last match but one onwards, so a word with more
    than two matches in it counts from there. Invalid matches have no value.
    """
    gaps, values = F.col(f"{cut}.gaps"), F.col(f"{cut}.values")
    last_gaps, last = (F.concat(F.array(F.lit("")), a) for a in (gaps, values))
    pieces = F.arrays_zip(
        gaps.alias("gap"), values.alias("value"), last_gaps.alias("last_gap"), last.alias("last"), F.concat(F.array(F.lit("")), last).alias("older")
    )

    def match(piece: Column, place: Column) -> Column:
        gap, value = piece["gap"], piece["value"]
        before = F.concat(piece["older"], piece["last_gap"], piece["last"], gap)
        return F.struct(
            F.lit(kind).alias("kind"),
            place.alias("place"),
            F.length(gap).alias("gap"),
            F.length(value).alias("length"),
            F.when(valid(value), value).alias("value"),
            F.reverse(F.regexp_extract(F.reverse(before), LAST_WORDS, 0)).alias("context"),
            gap.rlike(LISTED).alias("listed"),
        )

    return F.coalesce(F.transform(F.filter(pieces, lambda piece: piece["value"].isNotNull()), match), F.array())


def _placed(matches: DataFrame) -> DataFrame:
    """The valid matches with their ``start`` and ``end`` in code points, loose ones only outside of the others.

    A match that continues a list has the words before the list as its ``lead``.
    All of this reads each text's matches once, in order.
    """
    in_order = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rising, falling = (Window.partitionBy("row").orderBy(order) for order in (F.asc("start"), F.desc("start")))
    end = F.sum(F.col("gap") + F.col("length")).over(in_order).cast("int")
    lead = F.last(F.when(~F.col("listed"), F.col("context")), ignorenulls=True).over(in_order)
    spans = matches.repartition("row").withColumns({"end": end, "lead": F.coalesce(lead, F.lit(""))}).where("value IS NOT NULL")
    spans = spans.withColumn("start", F.col("end") - F.col("length"))
    reached = F.max(F.expr("CASE WHEN kind >= 0 THEN end END")).over(rising)
    ahead = F.min(F.expr("CASE WHEN kind >= 0 THEN start END")).over(falling)
    spans = spans.withColumns({"reached": F.coalesce(reached, F.lit(0)), "ahead": F.coalesce(ahead, F.col("end"))})
    spans = spans.where("kind >= 0 OR (reached <= start AND ahead >= end)")
    plain = {c: F.lower(F.regexp_replace(c, r"[^\p{L}\p{N}]+", " ")) for c in ("context", "lead")}
    return spans.select("row", "start", "kind", "end", "value", "context", "lead").withColumns(plain)


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 3,
    min_seeds: int = 5,
    confidence: float = 0.7,
    generations: int = 2,
) -> DataFrame:
    """The personal data in every whole text.

    Returns ``(id, base, found)``, one row for each input row. Both are arrays
    of ``(start, kind, end)`` in order, where ``kind`` is a place in ``KINDS``
    and positions count code points, the end excluded. ``base`` holds what has
    a known form: leftmost matches that don't overlap within their kind and
    pass its check. ``found`` holds further identifiers, outside of those, that
    follow a pattern with ``min_seeds`` different seeds and ``confidence``, or
    continue a list that does. They are seeds themselves in the next of the
    ``generations``. Digits in groups with single blanks in between are one
    identifier, which ends with its first group of seven digits or more. Null
    text counts as empty. Other columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    cuts = {k: _cut(text, PATTERNS[k], HINTS[k]) for k in KINDS} | {"loose": _cut(text, LOOSE, "[0-9@]")}
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), *(cut.alias(k) for k, cut in cuts.items()))
    known = [_matches(k, i, lambda v, k=k: _valid(k, v)) for i, k in enumerate(KINDS)]
    rows = settled(rows.select("id", "row", F.concat(*known, _matches("loose", -1, lambda v: F.length(v) >= 3)).alias("matches")))
    spans = settled(_placed(rows.select("row", F.explode("matches").alias("match")).select("row", "match.*")))

    mentions = spans.where("trim(context) <> ''").withColumn("instance", F.xxhash64("value"))
    links = settled(mentions.select("context", "instance", F.expr("nullif(kind, -1)").alias("own")).distinct())
    seeded = links
    for _ in range(generations):
        found = settled(_follow(mentions.where("kind < 0"), _score(seeded, rounds, min_seeds, confidence)))
        named = found.groupBy("instance").agg(F.min("kind").alias("named"))
        seeded = links.join(named, "instance", "left").select("context", "instance", F.coalesce("own", "named").alias("own"))

    span, base = F.struct("start", "kind", "end"), F.col("base")
    both = spans.where("kind >= 0").select("row", span.alias("span"), F.lit(True).alias("base"))
    both = both.union(found.select("row", span, F.lit(False))).groupBy("row")
    both = both.agg(*(F.array_sort(F.collect_list(F.when(of, F.col("span")))).alias(name) for name, of in (("base", base), ("found", ~base))))
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    joined = rows.select("id", "row").join(both, "row", "left")
    return joined.select(F.col("id").alias(id_col), *(F.coalesce(c, nothing).alias(c) for c in ("base", "found")))


def _follow(loose: DataFrame, trusted: DataFrame) -> DataFrame:
    """The loose mentions that a trusted context names and that look like its kind."""
    likeness = F.coalesce(*(F.when((F.col("trusted_kind") == i) & F.col("value").rlike(LIKE[k]), F.lit(True)) for i, k in enumerate(KINDS)), F.lit(False))
    contexts = F.posexplode(F.array_distinct(F.array("context", "lead"))).alias("place", "context")
    new = loose.select("row", "start", "end", "value", "instance", contexts).join(trusted, "context").where(likeness)
    return new.groupBy("row", "start", "end", "instance").agg(F.min_by("trusted_kind", "place").alias("kind"))


def _score(links: DataFrame, rounds: int, min_seeds: int, confidence: float) -> DataFrame:
    """The contexts that name a kind of identifier: ``(context, trusted_kind)``.

    ``links`` has each context's different instances, and for seeds their kind
    as ``own``. A seed is certain to be of its kind. Any other instance is as
    likely of a kind as the contexts it stands in are on average, and a context
    is as likely to name a kind as its instances are to be of it.
    """
    useful = links.where("own IS NOT NULL").groupBy("context", F.col("own").alias("kind")).agg(F.count("*").alias("seeds"))
    useful = useful.where(F.col("seeds") >= min_seeds)
    # One row for each instance and kind that a context of its could name.
    graph = settled(links.join(useful, "context").select("context", "instance", "kind", F.expr("double(own = kind)").alias("known")))
    scored = graph.withColumn("score", F.coalesce("known", F.lit(0.0)))
    for _ in range(rounds):
        contexts = settled(scored.groupBy("context", "kind").agg(F.avg("score").alias("trust")))
        lent = settled(graph.join(contexts, ["context", "kind"]).groupBy("instance", "kind").agg(F.avg("trust").alias("lent")))
        scored = graph.join(lent, ["instance", "kind"]).withColumn("score", F.coalesce("known", "lent"))
    best = contexts.groupBy("context").agg(F.max(F.struct("trust", "kind")).alias("best"))
    return settled(best.where(F.col("best.trust") >= confidence).select("context", F.col("best.kind").alias("trusted_kind")))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
