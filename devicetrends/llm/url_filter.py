"""URL rules by a blocked Bloom filter in front of an exact join.

A rule names a host and the start of a path, and holds for the host's
subdomains too. So the rules that fit a URL are among a few keys: the ends of
its host, each with the starts of its path. A Bloom filter of the listed keys,
small enough to go to every task, drops almost all keys that no rule has. The
rest are joined to the rules exactly, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicetrends.session import settled

#: The filter has this many blocks of 4 x 64 bits, at most.
BLOCKS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(_part(url, "^.*?://([^/?#]*)"), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return _part(url, "^.*?://[^/?#]*([^?#]*)")


def _part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, f"(?s){pattern}", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, one row for each input row.

    ``rules`` has ``host`` (lower case), ``path`` (a start of paths, from its
    slash on) and ``verdict``. A rule fits its host and all subdomains, if the
    path starts with the rule's. The longest one wins, then the one with the
    longer host, then the greatest verdict. ``rule`` is null and ``verdict`` is
    ``default`` where none fits, as for a null URL. The four new columns replace
    input columns of these names. Rules with a null are ignored.
    """
    rules = settled(rules.select("host", "path", "verdict").dropna().distinct())
    # One row: the deepest host and the different path lengths in the list bound the keys of a URL.
    labels, lengths = rules.agg(
        F.coalesce(F.max(_labels("host")), F.lit(0)), F.array_sort(F.collect_set(F.length("path")))
    ).first()
    judged = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})

    places = judged.select("host", "path").distinct()
    deepest = F.least(_labels("host"), F.lit(max(labels, 1))).alias("deepest")
    places = places.select("host", "path", deepest)
    ends = F.expr("transform(sequence(1, deepest), n -> substring_index(host, '.', -n))")
    starts = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths or [0]))
    keys = places.select("host", "path", F.explode(ends).alias("rule_host"), F.array_compact(starts).alias("starts"))
    keys = keys.select("host", "path", "rule_host", F.explode("starts").alias("rule_path"))
    block, *bits = _place("rule_host", "rule_path")
    # At most BLOCKS rows of five integers, whatever the length of the list.
    possible = keys.withColumn("block", block).join(F.broadcast(_bloom(rules)), "block")
    for i, bit in enumerate(bits):
        possible = possible.where(F.col(f"bits_{i}").bitwiseAND(bit) != 0)

    listed = rules.toDF("rule_host", "rule_path", "rule_verdict")
    fits = possible.join(listed, ["rule_host", "rule_path"])
    found = F.struct(
        F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.col("rule_verdict").alias("verdict"),
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    best = settled(fits.groupBy("host", "path").agg(F.max(found).alias("found")))
    return (
        judged.drop("rule", "verdict")
        .join(best, ["host", "path"], "left")
        .withColumns({"rule": F.col("found.rule"), "verdict": F.coalesce("found.verdict", F.lit(default))})
        .drop("found")
    )


def _labels(host: str) -> Column:
    return F.length(host) - F.length(F.replace(F.col(host), F.lit("."), F.lit(""))) + 1


def _place(host: str, path: str) -> list[Column]:
    """The block that stands for a key, and one bit in each of the block's four words."""
    spots = [f"cast(shiftrightunsigned(xxhash64({path}, {host}), {6 * i}) & 63 as int)" for i in range(4)]
    return [F.pmod(F.xxhash64(host, path), F.lit(BLOCKS)), *(F.expr(f"shiftleft(1L, {spot})") for spot in spots)]


def _bloom(rules: DataFrame) -> DataFrame:
    block, *bits = _place("host", "path")
    return rules.groupBy(block.alias("block")).agg(*(F.bit_or(b).alias(f"bits_{i}") for i, b in enumerate(bits)))
