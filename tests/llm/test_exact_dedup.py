from collections import defaultdict

from corpus_rows import documents, odd_texts

from devicetrends.llm import exact_dedup
from devicetrends.llm.exact_dedup import exact_duplicates


def test_groups_equal_plain_grouping(spark):
    texts = odd_texts()
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups["".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r")].append(i)
    want = {}
    for members in groups.values():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        want |= {i: (keep, len(members), i == keep) for i in members}
    found = exact_duplicates(documents(spark, texts), carry=("source", "size")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == want
    assert {r.size for r in found} == {"extra"} and len(found) == len(texts)


def test_equal_starts_and_lengths_are_told_apart(spark):
    start = "s" * 200
    found = exact_duplicates(documents(spark, [start + "ab", start + "ba", start + "a b", "t" + start + "b"])).collect()
    assert {r.doc_id: r.keep_id for r in found} == {0: 2, 1: 1, 2: 2, 3: 3}


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(4, "ab"), (4, "ab"), (None, "a b"), (None, "c"), (None, "c"), (3, None)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (2, False), (2, True), (3, False), (3, False), (3, True)]
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_text_ids_and_few_whole_hashes(spark, monkeypatch):
    hashed = []
    real = exact_dedup.settled
    monkeypatch.setattr(exact_dedup, "settled", lambda df: hashed.append(real(df)) or hashed[-1])
    texts = [f"{'x' * (i % 50)} {i}" for i in range(2000)] + ["same text"] * 3
    rows = [(f"id{i:05}", t) for i, t in enumerate(texts)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).where("group_size > 1").collect()
    assert {(r.doc_id, r.keep_id) for r in found} == {(f"id0{i}", "id02000") for i in (2000, 2001, 2002)}
    whole = next(t for t in hashed if "digest" in t.columns and "row" in t.columns).where("digest is not null").count()
    assert whole < 150
