import pytest
from pyspark.sql import functions as F
from corpus_rows import documents, odd_texts, prose

from devicetrends.llm.mixing import mix_sources, mixed_documents


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share out by weight, cut what is above the limit and share that out again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left = total - sum(fixed.values())
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: most * sizes[s] for s in free if shares[s] > most * sizes[s]}
        if not above:
            return fixed | shares
        fixed |= above


@pytest.mark.parametrize("skew", [1, 6])
def test_targets_and_what_is_taken(spark, skew):
    texts = [prose(s, 5 + s % 50) for s in range(600)]
    sources = [None if i % 11 == 0 else "abcdeé"[min(i % 6 * skew, i % 5)] for i in range(600)]
    docs = documents(spark, texts + odd_texts(), sources + ["a"] * len(odd_texts()))
    found = mix_sources(docs).collect()
    assert len(found) == len(texts) + len(odd_texts())
    sizes = {r.source: r.source_size for r in found}
    want = plain_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert size == sum(r.size for r in own)
        assert own[0].target == pytest.approx(want[source])
        assert abs(sum(r.copies * r.size for r in own) - want[source]) <= max(r.size for r in own) / 2 + 1e-6
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1 and max(r.copies for r in own) <= 2
    assert sorted(map(tuple, mix_sources(docs.repartition(7)).select("doc_id", "copies").collect())) == sorted((r.doc_id, r.copies) for r in found)


def test_documents_are_repeated_as_planned(spark):
    docs = documents(spark, [prose(s) for s in range(50)])
    mix = mix_sources(docs)
    copies = {r.doc_id: r.copies for r in mix.collect()}
    rows = mixed_documents(docs)
    assert rows.columns == docs.columns
    found = [r.doc_id for r in rows.collect()]
    assert {i: found.count(i) for i in copies} == copies


def test_no_words_and_no_rows(spark):
    assert {r.copies for r in mix_sources(documents(spark, [None, "", " "])).collect()} <= {0, 1, 2}
    assert mix_sources(documents(spark, [])).collect() == []


def test_rows_count_one_by_one_when_ids_repeat_or_lack(spark):
    texts = [prose(s, 20 + s % 9) for s in range(400)]
    rows = [(None if i % 3 else i % 4, t, "abc"[i % 3 if i % 2 else 0]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r.source: r.target for r in mix_sources(docs).collect()}
    taken = dict.fromkeys(targets, 0)
    for row in mixed_documents(docs).collect():
        taken[row.source] += len(row.text.split())
    assert all(abs(taken[s] - target) <= 28 / 2 for s, target in targets.items())


def test_a_given_quality_decides_what_is_drawn(spark):
    texts = [prose(s, 30) for s in range(3000)]
    docs = documents(spark, texts, ["a"] * len(texts)).withColumn("good", (F.col("doc_id") % 2).cast("double"))
    mix = mix_sources(docs, share=0.3, quality_col="good").where("copies = 1")
    taken = [r.doc_id % 2 for r in mix.collect()]
    assert 0.58 < sum(taken) / len(taken) < 0.72
