"""Near-duplicate documents by SimHash fingerprints compared exactly, tile by tile.

A fingerprint is the bitwise majority of the hashes of a text's word shingles,
so texts that share most shingles differ in few bits. Distinct fingerprints
are laid into tiles by the population counts of their four 16-bit quarters. A
differing bit changes one of those counts by one, so two tiles whose counts
differ by more than the radius in total can't hold a link and never meet. The
others are compared whole with numpy: exclusive-or, then a bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicetrends.llm.components import connected_components
from devicetrends.llm.tables import in_small_batches, numbered_in
from devicetrends.session import passing_tables, settled

HASH_SEED = 42
QUARTER = 0xFFFF
#: Fingerprints in a tile, about.
TILE = 1024


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A-Z are lower-cased and words are what ASCII blanks separate. Every
    shingle of ``shingle_words`` words counts, repeats included; a shorter
    text is one shingle. Null and blank texts have fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255):  # 255 ones fit a byte, which sums fastest
        bits = np.unpackbits(hashes[start : start + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates.

    Two documents are linked when their fingerprints differ in ``max_bits``
    bits or fewer; groups are the connected components of those links. Returns
    ``(id, fingerprint, component_id)``, one row for each input row: the
    fingerprint as 16 hexadecimal digits and the smallest id of the group. Null
    and blank texts share fingerprint zero and are linked like any other. A row
    without an id joins its group but never names it, and a group without any id
    has a null one. Other columns are ignored.
    """
    prints = settled(in_small_batches(docs).select(F.col(id_col).alias("id"), _simhash(text_col, shingle_words).alias("print")))
    rooted = _rooted(prints.groupBy("print").agg(F.min("id").alias("first_id")), max_bits)
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = settled(rooted.join(names, "root").select("print", "component_id"))
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all its columns.

    Groups are those of ``simhash_groups``. The row with the smallest id stays,
    where a null id comes last; of several rows with that id, one.
    """
    whole, row = F.struct(*(docs[c] for c in docs.columns)).alias("whole"), F.monotonically_increasing_id().alias("row")
    prints = settled(in_small_batches(docs).select(F.col(id_col).alias("id"), row, _simhash(text_col, shingle_words).alias("print"), whole))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    kept = _rooted(prints.groupBy("print").agg(first), max_bits).groupBy("root").agg(F.min("first").alias("first"))
    return numbered_in(prints, kept.select("first.row")).select("whole.*")


def _simhash(text_col: str, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return simhash(text_col)


def _rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Rows with different fingerprints, each with the ``root`` that all fingerprints of its group share."""
    with passing_tables():
        distinct = settled(distinct)
        groups = connected_components(_links(distinct.select("print"), max_bits))
        joined = distinct.join(groups, distinct.print == groups.node, "left")
        return settled(joined.select(*(distinct[c] for c in distinct.columns), F.coalesce("component", "print").alias("root")), keep=True)


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that join the same fingerprints as all pairs within ``max_bits`` do."""
    quarters = [F.bit_count(F.shiftrightunsigned("print", 16 * i).bitwiseAND(F.lit(QUARTER))) for i in range(4)]
    placed = prints.select("print", F.struct(*(q.alias(f"q{i}") for i, q in enumerate(quarters))).alias("counts"))
    # At most 17 ** 4 rows, whatever the input: a quarter has 0 to 16 ones.
    parts = placed.groupBy("counts").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = settled(
        placed.join(F.broadcast(parts), "counts")
        .groupBy("counts", F.pmod(F.xxhash64("print"), "parts").alias("part"))
        .agg(F.collect_list("print").alias("prints"))
    )
    steps = [s for s in product(range(-max_bits, max_bits + 1), repeat=4) if sum(map(abs, s)) <= max_bits and s >= (0,) * 4]
    near = F.array(
        *(F.struct(*((F.col(f"counts.q{i}") + F.lit(d)).alias(f"q{i}") for i, d in enumerate(s))) for s in steps)
    )
    # Only the tiles' keys meet at first, so that no fingerprint is copied for a neighbour that doesn't exist.
    key = F.struct("counts", "part")
    keys = tiles.select("counts", "part")
    pairs = keys.select(key.alias("own"), F.explode(near).alias("counts")).join(keys, "counts")
    pairs = pairs.where("own.counts <> counts or own.part <= part").select("own", key.alias("other"))
    pairs = pairs.join(tiles.select(key.alias("own"), F.col("prints").alias("a")), "own")
    pairs = pairs.join(tiles.select(key.alias("other"), F.col("prints").alias("b")), "other").select("a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_tile_links(a.values.to_numpy(), b.values.to_numpy(), max_bits) for a, b in zip(*batch.columns)]
            if found := [x for x in found if x is not None]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["x", "y"])

    return pairs.mapInArrow(compare, "x long, y long")


def _tile_links(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Each fingerprint of two tiles that has a partner, with the least one that it reaches within them."""
    # Of a signed number, numpy would count the bits of its absolute value.
    i, j = np.nonzero(np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= max_bits)
    linked = a[i] != b[j]
    if not linked.any():
        return None
    nodes, ends = np.unique(np.concatenate([a[i[linked]], b[j[linked]]]), return_inverse=True)
    x, y = np.split(ends, 2)
    least = np.arange(len(nodes))
    while True:
        lower = least.copy()
        for end, other in ((x, y), (y, x)):
            np.minimum.at(lower, end, least[other])
        lower = lower[lower]
        if (lower == least).all():
            rest = np.flatnonzero(least != np.arange(len(nodes)))
            return nodes[rest], nodes[least[rest]]
        least = lower
