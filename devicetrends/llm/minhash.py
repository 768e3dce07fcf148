"""Near-duplicate documents by MinHash signatures, joined by their Hamming distance.

A signature has 32 positions of 16 bits, each the least of a text's shingles
under a hash of its own. Two texts differ in a position with the probability
that their sets don't share a shingle, so near-duplicates differ in few.

Signatures are cut into eight chunks of four positions. If two differ in at
most 15 positions, some chunk holds at most one error. So each chunk is a key
four times over, each time without one of its positions, and all pairs up to
that distance share a key. Texts that overlap to 85 percent differ in more
positions about once in 100,000 pairs.

Every link is confirmed on the whole sets, which take more room than the texts
and are made only for texts that share a key with another. A sketch of a
fortieth of a set's size tells how much two sets differ at least, so whole sets
are moved for few pairs that aren't links. In a hot key, most texts are copies
of one that they all resemble: linking them to it first leaves few comparisons.
Texts that crowd a key without being linked are told apart by their rarest
shingles, of which linked texts always share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicetrends.llm.components import connected_components
from devicetrends.llm.tables import in_small_batches, numbered_in
from devicetrends.session import passing_tables, settled

CHUNKS, WIDTH = 8, 4
POSITIONS = CHUNKS * WIDTH
#: With one error allowed in each chunk, all pairs that differ in no more positions share a key.
MAX_DIFFERENT = 2 * CHUNKS - 1
#: Texts of one key that are compared at a time.
TILE = 512
#: Keys with more texts of different groups are replaced by finer ones.
CROWDED = 64
BLOCK = 4096
#: Shingles are counted by their last bits, so that the counts have a fixed size.
COUNTERS = 1 << 20
_rng = np.random.default_rng(12)
FACTORS = _rng.integers(1 << 63, size=POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _rng.integers(1 << 63, size=POSITIONS, dtype=np.uint64)


def shingle_hashes(text: str | None, shingle_words: int = 3) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct word shingles; a shorter text is one shingle, a blank one none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return np.unique(np.fromiter((digest(join(s)) for s in shingles), np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set: 16 bits for each position."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), BLOCK):
        np.minimum(least, (hashes[start : start + BLOCK, None] * FACTORS + OFFSETS).min(axis=0), out=least)
    return least.astype("<u2")


def odd_bits(hashes: np.ndarray) -> bytes:
    """A sketch of a set: whether an odd number of its hashes falls on each bit, of one or two for a hash."""
    size = 64 << (max(len(hashes) - 1, 0) >> 6).bit_length()
    falls = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits(falls % 2 == 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """How many hashes at least are in only one of two sets, by their sketches."""
    a, b = (np.frombuffer(odd, np.uint64)[None] for odd in (a, b))
    size = min(a.shape[1], b.shape[1])
    return int(np.bitwise_count(_folded(a, size) ^ _folded(b, size)).sum())


def _sketched(text_col: str, shingle_words: int) -> Column:
    @F.pandas_udf("n long, signature binary, digest binary")
    def sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            sets = (shingle_hashes(t, shingle_words) for t in batch)
            rows = [(len(s), signature(s).tobytes(), xxhash.xxh3_128_digest(s.tobytes())) for s in sets]
            yield pd.DataFrame(rows, columns=["n", "signature", "digest"])

    return sketch(text_col)


def _whole_set(text_col: str, shingle_words: int) -> Column:
    @F.pandas_udf("hashes binary, odd binary")
    def hashes(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            sets = (shingle_hashes(t, shingle_words) for t in batch)
            yield pd.DataFrame([(s.tobytes(), odd_bits(s)) for s in sets], columns=["hashes", "odd"])

    return hashes(text_col)


def minhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Every document with its group of near-duplicates.

    Two documents are linked when their sets of word shingles share at least
    ``percent`` percent of what they hold together; groups are the connected
    components of those links. A-Z are lower-cased and words are what ASCII
    blanks separate. Null and blank texts are linked with nothing. Returns
    ``(id, n_shingles, component_id)``, one row for each input row, with the
    smallest id of the group; a row without an id joins its group but never
    names it. Other columns are ignored.
    """
    sketch = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _sketched(text_col, shingle_words).alias("set"))
    rows = settled(sketch.select("id", "text", F.monotonically_increasing_id().alias("row"), "set.*"))
    # Equal sets are one node from here on.
    nodes = settled(rows.where("n > 0").groupBy("digest").agg(F.min("row").alias("node")))
    with passing_tables():
        sketches = rows.select(F.col("row").alias("node"), "n", "signature").join(nodes.select("node"), "node", "left_semi")
        placed = _placed(settled(sketches))
        # Most texts share no key with another: the others' whole sets are few.
        texts = numbered_in(rows.select("row", "n", "text"), placed.select("node"))
        sets = settled(texts.select(F.col("row").alias("node"), "n", _whole_set("text", shingle_words).alias("set")).select("node", "n", "set.*"))
        groups = settled(connected_components(_links(placed, sets, percent)), keep=True)

    named = rows.where("n > 0").select("id", "n", "digest").join(nodes, "digest").join(groups, "node", "left")
    named = settled(named.select("id", "n", F.coalesce("component", "node").alias("group")))
    names = named.groupBy("group").agg(F.min("id").alias("component_id"))
    linked = named.join(names, "group").select("id", "n", "component_id")
    alone = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def _keys() -> Column:
    """Each chunk's positions but one, for every one of them."""
    keys = []
    for chunk in range(CHUNKS):
        for error in range(WIDTH):
            kept = [F.substring("signature", 2 * (chunk * WIDTH + i) + 1, 2) for i in range(WIDTH) if i != error]
            keys.append(F.xxhash64(F.lit(chunk * WIDTH + error), F.concat(*kept)))
    return F.array(*keys)


def _placed(sketches: DataFrame) -> DataFrame:
    """Every set with each key that it shares with another, and with the number of sets that have the key."""
    keyed = sketches.select("node", "n", F.explode(_keys()).alias("key"))
    sizes = settled(keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))
    return settled(keyed.join(sizes, "key"))


def _links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the same sets as all pairs with enough in common do; ``sets`` has those that share a key."""
    # The text that resembles most others has the fullest keys: it is each key's first choice.
    fullness = placed.groupBy("node").agg(F.sum("size").alias("fullness"))
    ranked = placed.join(fullness, "node")
    hub = F.max(F.struct("fullness", "node", "n"))
    hubs = settled(ranked.groupBy("key").agg(hub.alias("hub")).select("key", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n")))
    to_hub = placed.join(hubs, "key").where(F.col("node") != F.col("hub")).where(_sizes_allow("n", "hub_n", percent))
    first = settled(_confirmed(to_hub.select(F.col("node").alias("x"), F.col("hub").alias("y")).distinct(), sets, percent))
    groups = connected_components(first)

    # Only pairs of different groups are still open, and none within a key's largest group is.
    groups = settled(sets.select("node", "n").join(groups, "node", "left").select("node", "n", F.coalesce("component", "node").alias("group")))
    groups = settled(groups.join(groups.groupBy("group").agg(F.count("*").alias("group_size")), "group"))
    unsettled = _still_open(placed.select("key", "node"), groups)
    crowded = unsettled.where(F.col("size") > CROWDED).select("node")
    rarest = _still_open(_rarest_shingles(numbered_in(sets, crowded, "node"), percent), groups)
    near = _meeting(unsettled.where(F.col("size") <= CROWDED), sets, "odd")
    candidates = settled(near.mapInArrow(lambda batches: _near_pairs(batches, percent), "x long, y long").distinct())
    # Crowded sets may have too many near ones to list all pairs: those that have any meet again as whole sets.
    near = _meeting(rarest, sets, "odd").mapInArrow(lambda batches: _with_near_ones(batches, percent), "key long, node long")
    rarest = settled(rarest.join(near.distinct(), ["key", "node"], "left_semi"))
    whole = numbered_in(sets, rarest.select("node"), "node")
    linked = _meeting(rarest, whole, "hashes").mapInArrow(lambda batches: _linked_sets(batches, percent), "x long, y long")
    return first.union(_confirmed(candidates, sets, percent)).union(settled(linked))


def _meeting(members: DataFrame, sets: DataFrame, value: str) -> DataFrame:
    """Pairs of tiles ``a`` and ``b`` in which all members of a key meet, but for those of its largest group."""
    parts = members.groupBy("key", "in_main").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = members.join(parts, ["key", "in_main"]).join(sets.select("node", value), "node")
    part = F.pmod(F.xxhash64("node"), "parts").alias("part")
    tiles = settled(tiles.groupBy("key", "in_main", part).agg(F.collect_list(F.struct("node", "n", "group", value)).alias("members")))
    rest = tiles.where("NOT in_main").select("key", F.col("part").alias("own_part"), F.col("members").alias("a"))
    return rest.join(tiles, "key").where("in_main OR own_part <= part").select("a", F.col("members").alias("b"), "key")


def _still_open(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of keys that hold more than one group, with the key's size and whether they are in its largest group.

    Of keys with the same members, one is enough. There are many: near-copies
    share most keys, and each changed word makes several shingles.
    """
    grouped = settled(keyed.join(groups, "node"))
    main = F.max(F.struct("group_size", "group")).alias("main")
    members = [F.bit_xor(F.xxhash64(F.lit(i), "node")).alias(f"members_{i}") for i in range(2)]
    keys = grouped.groupBy("key").agg(F.count("*").alias("size"), F.min("group").alias("low"), F.max("group").alias("high"), main, *members)
    different = keys.where("low < high").groupBy("size", "members_0", "members_1").agg(F.min(F.struct("key", "main.group")).alias("first"))
    found = grouped.join(different.select("size", "first.key", F.col("first.group").alias("main")), "key")
    return settled(found.select("key", "node", "n", "group", "size", (F.col("group") == F.col("main")).alias("in_main")))


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Keys for sets that crowd the same keys though most aren't linked: the shingles that few of them have.

    Of two sets with enough in common, one can't miss all the rarest shingles of
    the other: as many as may be missing, and one more. So each of these is a key.
    """

    times = np.zeros((COUNTERS // BLOCK, BLOCK), np.int64)
    for block, counted in zip(*_shingle_counts(sets).toArrow().to_pydict().values()):
        times[block] = np.frombuffer(counted, np.int64)
    shared = sets.sparkSession.sparkContext.broadcast(times.ravel())

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.zeros(0, np.uint64)]
            for hashes in _hashes(batch.column(1)):
                found = shared.value[_counter(hashes)]
                first = np.argsort(found, kind="stable")[: len(hashes) - -(-len(hashes) * percent // 100) + 1]
                keys.append(hashes[first[found[first] > 1]])  # no other set has a shingle counted once
            nodes = np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(keys).view(np.int64))], ["node", "key"])

    return sets.select("node", "hashes").mapInArrow(rarest, "node long, key long")


def _shingle_counts(sets: DataFrame) -> DataFrame:
    """How often each counter's shingles occur, in blocks of ``BLOCK`` counters.

    A task passes on one row for each block, however many sets it reads and however long they are.
    """

    def blocks(times: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(times.any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array([times[i].tobytes() for i in used], pa.binary())], ["block", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            times += np.bincount(_counter(np.concatenate([*_hashes(batch.column(0)), np.zeros(0, np.uint64)])), minlength=COUNTERS)
        yield blocks(times.reshape(-1, BLOCK))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros((COUNTERS // BLOCK, BLOCK), np.int64)
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                times[block] += np.frombuffer(part.as_buffer(), np.int64)
        yield blocks(times)

    kind = "block long, times binary"
    return sets.select("hashes").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind)


def _hashes(sets: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), np.uint64) for v in sets]


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def _sizes_allow(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can have enough in common."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _near_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs of two tiles, of different groups, that may have enough in common by their sketches."""
    for batch in batches:
        for a, b in zip(*batch.columns[:2]):
            for x, y in _near(a.values, b.values, percent):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["x", "y"])


def _with_near_ones(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The members of two tiles that are in such a pair."""
    for batch in batches:
        for a, b, key in zip(*batch.columns):
            found = [np.unique(np.concatenate(pair)) for pair in _near(a.values, b.values, percent)]
            nodes = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(nodes), key.as_py())), pa.array(nodes)], ["key", "node"])


def _near(a: pa.StructArray, b: pa.StructArray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for node, n, group, odd in _by_size(a):
        for node_b, n_b, group_b, odd_b in _by_size(b):
            size = min(odd.shape[1], odd_b.shape[1])
            own, others = _folded(odd, size), _folded(odd_b, size)
            rows = 1 + (1 << 20) // others.size
            for start in range(0, len(node), rows):
                part = slice(start, start + rows)
                apart = np.bitwise_count(own[part, None] ^ others).sum(axis=2, dtype=np.int64)
                apart = np.maximum(apart, abs(n[part, None] - n_b))
                i, j = np.nonzero(_enough(n[part, None] + n_b, apart, percent) & (group[part, None] != group_b))
                yield node[part][i], node_b[j]


def _by_size(members: pa.StructArray) -> Iterator[tuple[np.ndarray, ...]]:
    """A tile's nodes, set sizes, groups and sketches, those with sketches of one size at a time."""
    node, n, group, odd = members.flatten()
    sizes = pc.binary_length(odd).to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield *(c.to_numpy()[at] for c in (node, n, group)), np.frombuffer(b"".join(odd.take(pa.array(at)).to_pylist()), np.uint64).reshape(len(at), -1)


def _folded(odd: np.ndarray, size: int) -> np.ndarray:
    """Sketches of ``size`` columns: the halves of a longer one make one of half its size."""
    while odd.shape[1] > size:
        odd = np.bitwise_xor(*np.split(odd, 2, axis=1))
    return odd


def _enough(n: np.ndarray, apart: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets with ``n`` hashes, of which ``apart`` are in only one of them, have enough in common."""
    return 100 * (n - apart) >= percent * (n + apart)


def _linked_sets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join the same sets of two tiles as all pairs with enough in common do, counted on the whole sets."""
    for batch in batches:
        for tiles in zip(*batch.columns[:2]):
            (node, n, group, sets), (node_b, n_b, group_b, sets_b) = (
                (*(c.to_numpy() for c in t.values.flatten()[:3]), _hashes(t.values.field("hashes")))
                for t in tiles
            )
            both = np.intersect1d(np.concatenate(sets), np.concatenate(sets_b))
            common = np.zeros((len(n), len(n_b)), np.float64)
            for start in range(0, len(both), BLOCK):
                block = both[start : start + BLOCK]
                common += _holds(sets, block) @ _holds(sets_b, block).T
            i, j = np.nonzero((100 * common >= percent * (n[:, None] + n_b - common)) & (group[:, None] != group_b))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _least_reached(node[i], node_b[j])], ["x", "y"])


def _holds(sets: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Which of the sorted ``hashes`` each set holds, as ones and zeros."""
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    held = np.zeros((len(sets), len(hashes)), np.float32)
    if len(hashes):
        place = np.minimum(np.searchsorted(hashes, every), len(hashes) - 1)
        found = hashes[place] == every
        held[owner[found], place[found]] = 1
    return held


def _least_reached(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of some links that reaches a smaller one, with the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([x, y]), return_inverse=True)
    a, b = np.split(ends, 2)
    least = np.arange(len(nodes))
    while True:
        lower = least.copy()
        np.minimum.at(lower, a, least[b])
        np.minimum.at(lower, b, least[a])
        lower = lower[lower]
        if (lower == least).all():
            rest = np.flatnonzero(least != np.arange(len(nodes)))
            return nodes[rest], nodes[least[rest]]
        least = lower


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets have enough in common."""
    near = settled(_within(pairs, sets, "odd", least_difference, percent))
    whole = numbered_in(sets, near.select(F.explode(F.array("x", "y"))), "node")
    return _within(near, whole, "hashes", _difference, percent)


def _difference(a: bytes, b: bytes) -> int:
    """How many hashes are in only one of two sets."""
    return len(np.setxor1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))


def _within(pairs: DataFrame, sets: DataFrame, value: str, difference: Callable[[bytes, bytes], int], percent: int) -> DataFrame:
    """The pairs with enough in common if their sets differ by no more than ``difference`` finds in their values."""
    held = sets.select("node", "n", value)
    loaded = pairs.join(held.toDF("x", "n_x", "a"), "x").join(held.toDF("y", "n_y", "b"), "y").select("x", "y", F.expr("n_x + n_y").alias("n"), "a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.fromiter(map(difference, *(batch.column(i).to_pylist() for i in (3, 4))), np.int64, len(batch))
            yield batch.select(["x", "y"]).filter(pa.array(_enough(batch.column(2).to_numpy(), apart, percent)))

    return loaded.mapInArrow(compare, "x long, y long")
