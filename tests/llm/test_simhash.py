import random

import xxhash
from corpus_rows import documents, odd_texts

from devicetrends.llm.components import connected_components
from devicetrends.llm.simhash import _links, simhash_groups


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    """Component names by repeated comparison of all pairs."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if name[b] < name[a] and linked(a, b):
                    name[a], changed = name[b], True
    return name


def test_groups_equal_comparison_of_all_pairs(spark):
    texts = odd_texts()
    found = {r.doc_id: r for r in simhash_groups(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    names = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == names
    assert len(set(names.values())) < len(names) - 5


def test_links_join_what_all_pairs_join(spark):
    rng = random.Random(5)
    signed = lambda p: p - (p >> 63 << 64)
    prints = {signed(rng.getrandbits(64)) for _ in range(40)}
    for p in list(prints):  # chains whose ends are further apart than the radius
        for _ in range(6):
            p ^= signed(1 << rng.randrange(64) | 1 << rng.randrange(64))
            prints.add(p)
    prints |= {p ^ signed(1 << 63 | 1) for p in list(prints)[:20]}  # the sign is a bit like any other
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    found = {r.node: r.component for r in connected_components(_links(df, 3)).collect()}
    names = smallest_reachable(sorted(prints), lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 3)
    assert {p: found.get(p, p) for p in prints} == names


def test_components_of_chains_hubs_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, n) for n in range(200, 260)] + [(300, 301), (301, 302), (302, 300), (5, 5), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 141)}, **{n: 7 for n in range(200, 260)}, 301: 300, 302: 300}


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(4, "same text here"), (4, "same text here"), (None, "same text here"), (None, "quite another thing to say")]
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
