"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. As many whole passes over a source as fit
its budget come first. The rest is drawn after Efraimidis and Spirakis: each
document gets an exponential random key, divided by its quality weight, and the
documents with the smallest keys are taken until their words fill the budget.
The running sum over a source goes by bins of its keys: whole bins are summed
as aggregates, and only the bin in which the budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicetrends.llm.tables import WORD
from devicetrends.session import settled

#: A bin holds at most about 2 / BINS of a source, as quality weights run from 1 to 2.
BINS = 4096


def quality_weight(text: Column, words: Column) -> Column:
    """From 1 to 2: higher for texts of up to 100 words and more whose words have a usual length."""
    usual = F.try_divide(F.length(text), words).between(3, 15)
    return F.when(usual, 1 + F.least(words, F.lit(100)) / 100).otherwise(F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``: one row for each source) with each source's ``target``.

    The sources in code point order, null last, weigh ``weights``, over and
    over. They divide ``share`` of all words by weight. No target exceeds
    ``most`` times its source; what is above goes to the others by weight.
    """
    by_name, whole = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    listed = F.array(*(F.lit(float(w)) for w in weights))
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    # Sources are filled in the order in which a rising common level reaches their limits.
    filling = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(filling), F.lit(0.0))
    total = share * F.sum("source_size").over(whole)
    limited = (
        sizes.withColumn("weight", F.element_at(listed, place.cast("int")))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("others", F.sum("weight").over(whole) - before("weight"))
        .withColumn("full", before("limit") + F.col("full_at") * F.col("others") <= total)
    )
    left = total - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(whole)
    level = F.try_divide(left, F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole))
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * level))
    return limited.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 7,
    quality_col: str | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """How often the mix takes every document.

    Returns ``(id, source, size, source_size, target, copies)``, one row for
    each input row: sizes in words, the source's target and the number of times
    the document is taken, ``most`` at most. What a source gives differs from
    its target by at most half of one document. Null text has no words; a null
    source is a source. Equal input gives an equal mix. ``quality_col`` names a
    column with a quality from 0 to 1, such as a classifier's score, which then
    takes the place of the measure by length. Columns named in ``carry`` are
    returned as well, others are ignored. Ids may repeat or be missing.
    """
    words = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)).cast("long")
    kept = [F.col(c).alias(f"carry_{i}") for i, c in enumerate(carry)]
    weight = quality_weight(F.col(text_col), words) if quality_col is None else 1 + F.greatest(F.lit(0.0), F.least(F.lit(1.0), quality_col))
    # The text counts too, so that rows without an id get keys of their own.
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 11) + 0.5) / float(1 << 53)
    key = -F.log(chance) / F.coalesce(F.nanvl(weight, F.lit(1.0)), F.lit(1.0))
    rows = settled(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size"), key.alias("key"), *kept))
    rows = rows.withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * BINS))

    bins = settled(rows.groupBy("source", "bin").agg(F.sum("size").alias("words")))
    sizes = bins.groupBy("source").agg(F.sum("words").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = source_targets(sizes, weights, share, most).withColumn("passes", passes)
    targets = settled(targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))

    # BINS rows of a source at most.
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    filled = bins.withColumn("so_far", so_far).join(targets.select(F.col("source").alias("of"), "rest"), F.expr("source <=> of"))
    last = filled.where("so_far >= rest").groupBy("of").agg(F.min(F.struct("bin", F.expr("so_far - words AS before"))).alias("last"))
    plan = settled(
        targets.join(last, F.expr("source <=> of"), "left")
        .select(F.col("source").alias("of"), "source_size", "target", "passes", "rest", "last.*")
        .withColumnRenamed("bin", "last_bin")
    )
    planned = rows.join(plan, F.expr("source <=> of"))
    drawn = Window.partitionBy("source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(drawn), F.lit(0)) + F.col("size") / 2
    parts = [
        planned.where("bin = last_bin").withColumn("extra", (F.col("rest") > 0) & (middle <= F.col("rest"))),
        planned.where("NOT bin <=> last_bin").withColumn("extra", F.expr("rest > 0 AND coalesce(bin < last_bin, false)")),
    ]
    copies = (F.col("passes") + F.col("extra").cast("long")).alias("copies")
    both = parts[0].unionByName(parts[1])
    return both.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", copies, *(F.col(f"carry_{i}").alias(c) for i, c in enumerate(carry)))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes each of them; ``settings`` are those of ``mix_sources``."""
    columns = dict.fromkeys([id_col, text_col, source_col, settings.get("quality_col") or id_col])
    whole = docs.select(*columns, F.struct(*docs.columns).alias("whole"))
    mix = mix_sources(whole, id_col, text_col, source_col, carry=("whole",), **settings).where("copies > 0")
    return mix.select("whole", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("whole.*")
