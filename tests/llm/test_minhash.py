import random
from pathlib import Path

import numpy as np
from corpus_rows import documents, odd_texts, prose

from devicetrends.llm import minhash
from devicetrends.llm.minhash import MAX_DIFFERENT, _keys, least_difference, minhash_groups, odd_bits, shingle_hashes, signature
from devicetrends.session import checkpoint_root, settled


def plain_groups(texts):
    """Components by comparing all pairs."""
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def changed(text, rng, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    rng, texts = random.Random(1), odd_texts()
    for seed in range(50, 62):
        text = prose(seed, 150)
        texts += [changed(text, rng, rng.randrange(1, 9)) for _ in range(12)]
        for _ in range(6):  # a chain whose ends have little in common
            text = changed(text, rng, 3)
            texts.append(text)
    want = plain_groups(texts)
    found = minhash_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want and len(found) == len(texts)
    assert len({g for _, g in want.values()}) < len(texts) - 100


def test_crowded_keys_lose_no_link(spark):
    rng, base = random.Random(5), prose(3, 34)
    # Most of these made-up copies differ too much to be linked; a few are copies of copies.
    texts = [changed(base, rng, 2) for _ in range(500)]
    texts += [f"{t} more" for t in texts[:40]] + [f"{t} more again" for t in texts[20:60]]
    found = minhash_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(texts)


def test_signatures_up_to_the_distance_share_a_key(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(200):
        a = signature(shingle_hashes(prose(i)))
        b = a.copy()
        b[rng.choice(len(b), MAX_DIFFERENT, replace=False)] += 1
        rows += [(i, bytearray(a.tobytes())), (i, bytearray(b.tobytes()))]
    keys = {}
    for r in spark.createDataFrame(rows, "pair long, signature binary").select("pair", _keys().alias("keys")).collect():
        keys.setdefault(r.pair, []).append(set(r["keys"]))
    assert all(a & b for a, b in keys.values())


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, "a b c d"), (7, "A b  c d"), (7, "a b c d"), (None, None), (3, " "), (None, "lone words here")]
    found = minhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, found)) == sorted(
        f"Row(doc_id={i}, n_shingles={n}, component_id={c})" for i, n, c in [(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 0, None), (3, 0, 3), (None, 1, None)]
    )
    assert minhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_sets_are_stored_only_for_texts_that_may_be_linked(spark):
    stored = lambda: sum(p.stat().st_size for p in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))
    rng, words = random.Random(4), [a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    texts, before = [" ".join(rng.choices(words, k=2000)) for _ in range(300)], stored()
    found = minhash_groups(documents(spark, texts)).collect()
    assert {r.component_id for r in found} == set(range(300))
    # Each of the sets takes 8 bytes for a shingle, 4.8 MB in all.
    assert stored() - before < 3_500_000


def test_sketches_tell_most_texts_apart_and_never_linked_ones():
    rng, apart = random.Random(6), 0
    for seed in range(300):
        text = prose(seed, rng.choice([1, 40, 150, 900]))
        a, b = (shingle_hashes(t) for t in (text, changed(text, rng, rng.randrange(1 + len(text.split()) // 8))))
        least, different = least_difference(odd_bits(a), odd_bits(b)), len(np.setxor1d(a, b))
        assert least <= different
        apart += least > different / 2
    assert apart > 150
    short, long = (odd_bits(np.arange(n, dtype=np.uint64)) for n in (60, 70))
    assert len(short) < len(long) and least_difference(short, long) <= 10


def test_crowded_sets_are_not_listed_shingle_by_shingle(spark, monkeypatch):
    rng, words, rows = random.Random(8), [a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"], []
    base = " ".join(rng.choices(words, k=1000))
    # Made-up copies that resemble each other too little to be linked.
    texts = [changed(base, rng, 40) for _ in range(150)]

    def counted(df, keep=False):
        table = settled(df, keep)
        rows.append(table.count())
        return table

    monkeypatch.setattr(minhash, "settled", counted)
    found = minhash_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(texts)
    assert max(rows) < 150 * 1000 / 5


def test_counts_of_shingles_take_no_more_rows_for_more_shingles(spark, monkeypatch):
    hashes = lambda numbers: np.sort(np.array(numbers, np.uint64) * np.uint64(4097))
    common, gathered = range(300), []
    # Two sets each share 50 shingles that no other has.
    sets = [hashes([*common, *range(1000 + 50 * (i // 2), 1050 + 50 * (i // 2))]) for i in range(40)]
    rows = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "node long, hashes binary")
    to_arrow = type(rows).toArrow
    monkeypatch.setattr(type(rows), "toArrow", lambda df: gathered.append(to_arrow(df)) or gathered[-1])
    keys = {}
    for r in minhash._rarest_shingles(rows, 85).collect():
        keys.setdefault(r.node, set()).add(r.key)
    assert sum(map(len, gathered)) <= minhash.COUNTERS // minhash.BLOCK
    for i, s in enumerate(sets):
        assert len(keys[i]) == 350 - 298 + 1 and set(np.setdiff1d(s, hashes(common)).tolist()) <= keys[i]
